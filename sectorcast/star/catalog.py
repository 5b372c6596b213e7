"""Publish the star schema under stable names in the Spark catalog, for SQL-only dashboards.

The five tables are external and point to the directories of the latest complete release. A load
writes new directories before updating the table locations, so each table is updated atomically. As
with any Parquet table, a session that has already read one needs ``REFRESH TABLE`` to see a later
load.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sectorcast.functions.wind import GALE, STRONG, register_wind_functions
from sectorcast.loads.deliveries import filter_delivered_between
from sectorcast.sources.tables import read_daily, read_hourly
from sectorcast.sources.warehouse import Warehouse
from sectorcast.star.dimensions import FACT_TABLE
from sectorcast.star.refresh import STAR_TABLES, load_star, reset_star


class StarCatalog:
    """Exposes a warehouse's star tables in a catalog schema, leaving other objects untouched."""

    def __init__(self, warehouse: Warehouse, schema: str) -> None:
        if not re.fullmatch(r"\w+(\.\w+)?", schema):
            raise ValueError(f"{schema!r} is not a plain schema name")
        self.warehouse = warehouse
        self.schema = schema

    def reset(self) -> None:
        """Create the five tables empty with their declared schemas, or truncate existing ones."""
        reset_star(self.warehouse)
        self.publish()

    def load(self, daily_df: DataFrame, hourly_df: DataFrame) -> None:
        """Overwrite the tables with data from the daily and hourly feeds."""
        load_star(self.warehouse, daily_df, hourly_df)
        self.publish()

    def publish(self) -> None:
        """Point the tables at the latest warehouse snapshot and register the two wind functions."""
        spark = self.warehouse.spark
        snapshot = self.warehouse.snapshot()
        schema_location = _quote_sql_string((self.warehouse.root / "catalog").path)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {schema_location}"
        )
        paths_by_table = {table: snapshot.paths(table) for table in STAR_TABLES}
        if any(len(paths) != 1 for paths in paths_by_table.values()):
            raise ValueError(
                "a merge has added to the star since its refresh; refresh it first"
            )
        for table, (path,) in paths_by_table.items():
            full_name = f"{self.schema}.{table}"
            location_clause = f"LOCATION {_quote_sql_string(path)}"
            if spark.catalog.tableExists(full_name):
                spark.sql(f"ALTER TABLE {full_name} SET {location_clause}")
            else:
                columns_ddl = STAR_TABLES[table].toDDL()
                spark.sql(
                    f"CREATE TABLE {full_name} ({columns_ddl}) USING parquet {location_clause}"
                )
        register_wind_functions(spark, schema=self.schema)


def query_dashboard_counts(spark: SparkSession, schema: str) -> DataFrame:
    """Query table sizes and fact table wind counts via the catalog, as a SQL dashboard would."""
    wind_exprs = (
        f"count_if({schema}.get_wind_category(wind_speed_midday) IN ('{STRONG}', '{GALE}'))",
        f"count_if({schema}.get_wind_direction(wind_direction_midday) = 'N')",
    )
    queries = []
    for table in STAR_TABLES:
        windy_expr, northerly_expr = (
            wind_exprs if table == FACT_TABLE else ("bigint(NULL)",) * 2
        )
        column_count = len(spark.table(f"{schema}.{table}").columns)
        queries.append(
            f"SELECT '{table}' AS table_name, {column_count} AS column_count, count(*) AS row_count,"
            f" {windy_expr} AS windy_rows, {northerly_expr} AS northerly_rows FROM {schema}.{table}"
        )
    return spark.sql(" UNION ALL ".join(queries))


def run_publish_star_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
    first_load_before: str = "2024-03-01",
) -> DataFrame:
    """Create, load, reset and reload the catalog tables, returning dashboard counts per stage.

    ``schema`` defaults to a generated name. After the final stage it holds data for all deliveries.
    """
    catalog = StarCatalog(Warehouse(spark, target), schema or f"star_{uuid4().hex}")
    feeds = read_daily(spark, data_dir), read_hourly(spark, data_dir)
    initial_feeds = [
        filter_delivered_between(feed, None, first_load_before) for feed in feeds
    ]
    stages = {
        "created": catalog.reset,
        "loaded": lambda: catalog.load(*initial_feeds),
        "reset": catalog.reset,
        "reloaded": lambda: catalog.load(*feeds),
    }
    result_rows = []
    for stage, run_stage in stages.items():
        run_stage()
        counts_df = query_dashboard_counts(spark.newSession(), catalog.schema)
        result_rows += [(stage, *row) for row in counts_df.collect()]
    return spark.createDataFrame(
        result_rows, f"stage string, {counts_df.schema.toDDL()}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
