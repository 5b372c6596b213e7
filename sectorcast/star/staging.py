"""Staging tables: isolated, unfiltered copies of the feed columns used by the star schema.

A refresh reads the daily feed twice. Staging ensures that both passes see the same rows even if
new deliveries arrive at the source in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sectorcast import schemas
from sectorcast.functions.geo import with_coordinates
from sectorcast.parallel import in_parallel
from sectorcast.sources.scratch import create_scratch_dir
from sectorcast.sources.tables import (
    DAILY_FEED,
    HOURLY_FEED,
    Source,
    read_source,
    table_path,
)
from sectorcast.sources.warehouse import Warehouse

STAGING_DAILY = "staging_daily_weather"
STAGING_HOURLY = "staging_hourly_weather"
STAGING_SCHEMAS = {STAGING_DAILY: schemas.DAILY, STAGING_HOURLY: schemas.HOURLY}


def read_staging_rows(spark: SparkSession, table: str, source: Source) -> DataFrame:
    """Read all rows from a source using the staging table's schema."""
    return read_source(spark, source, STAGING_SCHEMAS[table]).drop("delivered_at")


def stage(warehouse: Warehouse, table: str, source: Source) -> DataFrame:
    """Create or replace a persistent staging table and return the stored rows."""
    return warehouse.replace(table, read_staging_rows(warehouse.spark, table, source))


@contextmanager
def staged_feeds(
    spark: SparkSession, daily: Source, hourly: Source
) -> Iterator[list[DataFrame]]:
    """Yield temporary daily and hourly staging tables and drop them on exit, even on error."""
    sources = {STAGING_DAILY: daily, STAGING_HOURLY: hourly}
    staging_dir = create_scratch_dir(spark, "staging")

    def copy_to_staging(table: str) -> DataFrame:
        df = read_staging_rows(spark, table, sources[table])
        path = (staging_dir / table).path
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield in_parallel(spark, copy_to_staging, sources)
    finally:
        staging_dir.remove()


def run_stage_hourly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the hourly feed into its staging table."""
    source = table_path(data_dir, HOURLY_FEED)
    return with_coordinates(stage(Warehouse(spark, target), STAGING_HOURLY, source))


def run_stage_daily(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the daily feed into its staging table."""
    source = table_path(data_dir, DAILY_FEED)
    return with_coordinates(stage(Warehouse(spark, target), STAGING_DAILY, source))
