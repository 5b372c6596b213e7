"""Table maintenance utilities: dry-run loads, snapshots and column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType, StructType

from sectorcast import schemas
from sectorcast.functions.geo import with_coordinates
from sectorcast.operators.latest import current_three_hourly
from sectorcast.operators.stacking import row_counts, union_all
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily, read_hourly, read_three_hourly
from sectorcast.sources.warehouse import Warehouse
from sectorcast.star.dimensions import FACT_TABLE
from sectorcast.star.fact import build_enriched_forecasts
from sectorcast.star.refresh import Star, read_star, reset_star, read_or_load_star
from sectorcast.star.staging import STAGING_DAILY, STAGING_HOURLY, staged_feeds

THREE_HOURLY_SNAPSHOT_TABLE = "three_hourly_snapshot"
INTRADAY_FORECASTS_TABLE = "intraday_forecasts"


def run_three_hourly_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the snapshot table with the current three-hourly forecasts."""
    columns = ("screen_temperature", "wind_speed", "visibility")
    current_df = current_three_hourly(read_three_hourly(spark, data_dir), *columns)
    return Warehouse(spark, target).replace(THREE_HOURLY_SNAPSHOT_TABLE, current_df)


def run_intraday_forecasts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both intraday feeds to one table, with null wind and visibility for hourly rows."""
    with Warehouse(spark, target).release() as release:
        release.create(INTRADAY_FORECASTS_TABLE, schemas.THREE_HOURLY)
        for reader in (read_three_hourly, read_hourly):
            release.append(INTRADAY_FORECASTS_TABLE, reader(spark, data_dir))
        return with_coordinates(release.read(INTRADAY_FORECASTS_TABLE))


def run_staging_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds, count the rows and drop the staging tables: a dry run before a refresh."""
    with staged_feeds(
        spark, read_daily(spark, data_dir), read_hourly(spark, data_dir)
    ) as staged_dfs:
        tables = dict(zip((STAGING_DAILY, STAGING_HOURLY), staged_dfs))
        return materialize(row_counts(tables, "table_name"))


def run_typed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the current daily measures to the fact table's types, failing as a load would."""
    derived_cols = ("avg_temperature_day", "past_day_temperature_delta")
    measure_fields = [f for f in schemas.FACT if isinstance(f.dataType, DecimalType)]
    target_schema = StructType(
        [schemas.DIM_LOCATION["postcode"], schemas.DIM_DATE["date"], *measure_fields]
    )
    return schemas.conform_to_schema(
        build_enriched_forecasts(read_daily(spark, data_dir)), target_schema
    ).drop(*derived_cols)


def count_values_per_column(star: Star) -> DataFrame:
    """Return the data type and non-null count of every column in the star schema."""

    def profile_columns(table: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', '{dtype}', count({name})" for name, dtype in df.dtypes
        )
        stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_name, column_type, filled)"
        return df.selectExpr(stack_expr).select(lit(table).alias("table_name"), "*")

    return union_all(profile_columns(table, df) for table, df in star.items())


def run_star_column_fill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List every column of the five star schema tables with its data type and non-null count."""
    return count_values_per_column(
        read_or_load_star(Warehouse(spark, target), data_dir)
    )


def run_create_star_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create or reset the five star schema tables, then read them back and list their columns.

    ``discarded`` is each column's non-null count before the reset. Without a ``target``, the reset
    is a dry run on a temporary star schema built from the feeds in ``data_dir``.
    """
    warehouse = Warehouse(spark, target)
    has_star = target is None or FACT_TABLE in warehouse.snapshot()
    star_before = read_or_load_star(warehouse, data_dir) if has_star else None
    reset_star(warehouse)
    star_after = read_star(warehouse)
    discarded_df = (
        count_values_per_column(star_before or star_after)
        .drop("column_type")
        .withColumnRenamed("filled", "discarded")
    )
    return count_values_per_column(star_after).join(
        discarded_df, ["table_name", "column_name"]
    )
