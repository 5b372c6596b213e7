"""Register tables as temporary views for ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sectorcast.functions.clock import lead_hours_sql
from sectorcast.functions.wind import register_wind_functions
from sectorcast.sources.tables import INPUT_SCHEMAS, read_table
from sectorcast.sources.warehouse import Warehouse
from sectorcast.star.dimensions import FACT_TABLE
from sectorcast.star.fact import forecast_view


def register_inputs(spark: SparkSession, data_dir: str) -> None:
    """Register each input table in ``data_dir`` as a temporary view of the same name."""
    for table in INPUT_SCHEMAS:
        read_table(spark, data_dir, table).createOrReplaceTempView(table)


def register_warehouse(warehouse: Warehouse) -> None:
    """Register the latest release's tables as temporary views and define the SQL functions.

    The functions are ``get_wind_direction``, ``get_wind_category`` and ``get_lead_hours``.
    If the warehouse contains the star schema, also register ``forecast_view``, which joins
    the fact table to all dimensions.
    """
    snapshot = warehouse.snapshot()
    tables = {table: snapshot.read(table) for table in snapshot}
    if FACT_TABLE in tables:
        tables["forecast_view"] = forecast_view(tables)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_wind_functions(warehouse.spark)
    warehouse.spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_lead_hours(issued TIMESTAMP_NTZ, valid DATE)"
        f" RETURNS BIGINT RETURN {lead_hours_sql('issued', 'valid')}"
    )
