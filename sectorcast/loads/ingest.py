"""Ingest daily forecasts from text file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorcast import schemas
from sectorcast.functions.geo import with_coordinates
from sectorcast.sources.export import parse_export
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_table
from sectorcast.sources.warehouse import Warehouse

STAGING_EXPORT_TABLE = "staging_daily_export"
EXPORT_QUARANTINE_TABLE = "daily_export_quarantine"


def ingest_export(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Stage valid lines, quarantine invalid ones unmodified, and return each line's load status.

    The staging table has the daily feed's columns, so it can be used as the source of a refresh.
    """
    parsed_df = materialize(parse_export(lines))
    with warehouse.release() as release:
        tables = release.replace_all(
            {
                STAGING_EXPORT_TABLE: parsed_df.filter("is_sound").select(
                    "line_id", *schemas.DAILY.names
                ),
                EXPORT_QUARANTINE_TABLE: parsed_df.filter("NOT is_sound").select(
                    schemas.EXPORT_LINES.names
                ),
            }
        )
    loaded_df = tables[STAGING_EXPORT_TABLE].selectExpr(
        "line_id", "'loaded' AS status", *schemas.DAILY.names
    )
    rejected_df = tables[EXPORT_QUARANTINE_TABLE].selectExpr(
        "line_id", "'rejected' AS status"
    )
    return with_coordinates(loaded_df).unionByName(
        rejected_df, allowMissingColumns=True
    )


def run_ingest_daily_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse exported text lines into typed daily rows, quarantining malformed lines for inspection."""
    return ingest_export(
        Warehouse(spark, target), read_table(spark, data_dir, "daily_export")
    )
