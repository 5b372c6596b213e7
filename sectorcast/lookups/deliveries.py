"""Queries over the raw feeds, including superseded and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from sectorcast.functions.clock import (
    date_key,
    to_calendar_date,
    lead_hours,
    seconds_between,
)
from sectorcast.functions.geo import with_coordinates
from sectorcast.operators.keys import with_surrogate_key
from sectorcast.operators.latest import SECTOR_DAY_KEYS
from sectorcast.operators.stacking import row_counts, wind_readings
from sectorcast.sources.tables import (
    INPUT_SCHEMAS,
    read_daily,
    read_hourly,
    read_source,
    read_three_hourly,
)
from sectorcast.views import register_inputs


def run_input_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every input table as a view and return its row count."""
    register_inputs(spark, data_dir)
    tables = {
        table: read_source(spark, table, schema)
        for table, schema in INPUT_SCHEMAS.items()
    }
    return row_counts(tables, "table_name")


def run_known_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw sector values across the daily and hourly feeds."""
    daily, hourly = (
        reader(spark, data_dir).select("pc_sect")
        for reader in (read_daily, read_hourly)
    )
    return daily.union(hourly).distinct()


def run_sector_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last issue time per sector and coordinates to track location changes."""
    return (
        with_coordinates(read_daily(spark, data_dir))
        .groupBy("pc_sect", "longitude", "latitude")
        .agg(
            F.min("issued_at").alias("first_issue"),
            F.max("issued_at").alias("last_issue"),
        )
    )


def run_issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sector and issue time pairs in the daily feed."""
    return read_daily(spark, data_dir).select("pc_sect", "issued_at").distinct()


def run_keyed_issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each issue of the daily feed a surrogate key that other tables can reference."""
    return with_surrogate_key(run_issue_log(spark, data_dir), "issue_key")


def run_issues_per_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct forecast issues per sector and date."""
    by_sector_day = read_daily(spark, data_dir).groupBy(SECTOR_DAY_KEYS)
    return by_sector_day.agg(count_distinct("issued_at").alias("issues"))


def run_resent_forecasts(
    spark: SparkSession, data_dir: str, min_rows: int = 2
) -> DataFrame:
    """Find duplicate daily forecasts: issues delivered at least ``min_rows`` times."""
    counts_df = (
        read_daily(spark, data_dir).groupBy(*SECTOR_DAY_KEYS, "issued_at").count()
    )
    return counts_df.filter(col("count") >= min_rows).drop("count")


def run_lead_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rows by lead time, in hours from issue to the start of the validity date."""
    lead_time = lead_hours("issued_at", "validity_date").alias("lead_hours")
    return (
        read_daily(spark, data_dir)
        .groupBy(lead_time)
        .agg(count("*").alias("row_count"))
    )


def run_daily_rows_per_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rows per star schema date key, for reconciliation with the fact table."""
    key = date_key("validity_date").alias("date_key")
    return read_daily(spark, data_dir).groupBy(key).agg(count("*").alias("row_count"))


def run_hourly_rows_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly rows per validity date."""
    validity_date = to_calendar_date("validity_date_and_time").alias("v_date")
    return (
        read_hourly(spark, data_dir)
        .groupBy(validity_date)
        .agg(count("*").alias("row_count"))
    )


def run_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each three-hourly measure per delivery date."""
    measures = ("screen_temperature", "wind_speed", "visibility")
    return (
        read_three_hourly(spark, data_dir)
        .groupBy(to_calendar_date("delivered_at").alias("delivery_date"))
        .agg(*[count_if(isnull(name)).alias(f"without_{name}") for name in measures])
    )


def run_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every three-hourly row with its delivery latency in seconds."""
    delay = seconds_between(col("issued_at"), col("delivered_at")).alias(
        "delay_seconds"
    )
    return with_coordinates(read_three_hourly(spark, data_dir)).select("*", delay)


def run_delivered_winds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the midday and midnight wind columns into one row per reading."""
    return wind_readings(read_daily(spark, data_dir))
