"""Deduplicate raw forecast issues and derive daily means and day-over-day changes.

All other plans build on these steps. After deduplication a sector has one row per date, so the
number of dates bounds the size of every window partitioned by sector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lag, lit, when

from sectorcast import schemas
from sectorcast.functions.clock import to_calendar_date
from sectorcast.functions.geo import with_coordinates
from sectorcast.functions.numeric import rounded_mean
from sectorcast.operators.hourly import latest_hourly
from sectorcast.operators.latest import (
    SECTOR_DAY_KEYS,
    get_latest_records,
    get_ranking_columns,
)
from sectorcast.sources.tables import read_daily, read_hourly


def latest_daily(daily: DataFrame) -> DataFrame:
    """Return the full latest row per sector and date. Null is treated as a distinct key value."""
    return get_latest_records(
        daily,
        schemas.DAILY,
        SECTOR_DAY_KEYS,
        get_ranking_columns(schemas.DAILY, ["point"]),
    )


def daily_means(temperatures: DataFrame) -> DataFrame:
    """Return the count and mean of current temperatures per sector and ``validity_date``.

    The hours of a day may come from different issues, and partial days are also averaged.
    """
    validity_date = to_calendar_date("validity_date_and_time").alias("validity_date")
    return temperatures.groupBy("pc_sect", validity_date).agg(
        count("screen_temperature").alias("hours"),
        rounded_mean("screen_temperature").alias("daily_avg"),
    )


def with_daily_mean(sector_days: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``daily_avg`` from the hourly feed; null for a day without hourly values."""
    return sector_days.join(
        daily_means(latest_hourly(hourly)).drop("hours"), SECTOR_DAY_KEYS, "left"
    )


def with_temperature_delta(
    sector_days: DataFrame, mean: str = "daily_avg"
) -> DataFrame:
    """Add ``prev_avg`` and ``past_day_temperature_delta`` to rows unique per sector and date.

    The delta is the absolute change from the sector's previous row, even across missing dates.
    It is null if the row's own mean is null, and otherwise 0 if there is no previous mean.
    """
    date_window = Window.partitionBy("pc_sect").orderBy(asc_nulls_last("validity_date"))
    abs_change = coalesce(F.abs(col(mean) - col("prev_avg")), lit(0))
    delta = when(col(mean).isNotNull(), abs_change).cast(schemas.MEASURE)
    with_previous = sector_days.withColumn("prev_avg", lag(mean).over(date_window))
    return with_previous.withColumn("past_day_temperature_delta", delta)


def compute_temperature_delta(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the mean, previous mean and delta for every sector and date in the daily feed."""
    return with_temperature_delta(
        with_daily_mean(daily.select(SECTOR_DAY_KEYS).distinct(), hourly)
    )


def run_latest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hourly feed, keeping the latest issue per sector and valid time."""
    return latest_hourly(read_hourly(spark, data_dir))


def run_latest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily feed, keeping the latest issue per sector and date."""
    return with_coordinates(latest_daily(read_daily(spark, data_dir)))


def run_daily_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest hourly temperatures by sector and date."""
    means = daily_means(latest_hourly(read_hourly(spark, data_dir)))
    return means.selectExpr("validity_date AS v_date", "pc_sect", "daily_avg")


def run_temperature_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each sector's daily mean from one forecast date to the next."""
    return compute_temperature_delta(
        read_daily(spark, data_dir), read_hourly(spark, data_dir)
    )
