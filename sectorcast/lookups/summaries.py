"""Aggregations of the current daily forecasts by sector or period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, mode, when

from sectorcast.functions.clock import season
from sectorcast.functions.numeric import precise_mean, rounded_mean
from sectorcast.functions.weather import (
    FROST_THRESHOLD_C,
    clean_wind_speed,
    clean_visibility,
)
from sectorcast.lookups.days import read_current_forecasts
from sectorcast.plans.wind import get_latest_wind_readings
from sectorcast.sources.tables import read_daily

_MAX_TEMP_COL = "max_temperature_day"
_MIN_TEMP_COL = "min_temperature_night"
_VISIBILITY_COL = "visibility_approx_local_midday"


def run_sector_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's rounded mean midday conditions, excluding sentinel values."""
    wind_col = "wind_speed_approx_local_midday"
    by_sector = read_current_forecasts(
        spark, data_dir, _VISIBILITY_COL, wind_col, _MAX_TEMP_COL
    ).groupBy("pc_sect")
    return by_sector.agg(
        rounded_mean(clean_visibility(_VISIBILITY_COL), places=0).alias(
            "mean_visibility"
        ),
        rounded_mean(clean_wind_speed(wind_col), places=1).alias("mean_wind_speed"),
        rounded_mean(_MAX_TEMP_COL, places=2).alias("mean_maximum"),
    )


def run_mean_amplitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's mean daily temperature range (day maximum minus night minimum)."""
    by_sector = read_current_forecasts(
        spark, data_dir, _MAX_TEMP_COL, _MIN_TEMP_COL
    ).groupBy("pc_sect")
    return by_sector.agg(
        precise_mean(col(_MAX_TEMP_COL) - col(_MIN_TEMP_COL)).alias("mean_amplitude")
    )


def run_frost_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of sectors with frost forecast on each date."""
    frost_flag = when(col(_MIN_TEMP_COL) < FROST_THRESHOLD_C, 1).otherwise(0)
    by_date = read_current_forecasts(spark, data_dir, _MIN_TEMP_COL).groupBy(
        "validity_date"
    )
    return by_date.agg(avg(frost_flag).alias("frost_share"))


def run_peak_winds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum wind speed per sector."""
    readings_df = get_latest_wind_readings(read_daily(spark, data_dir))
    return readings_df.groupBy("pc_sect").agg(
        F.max("wind_speed").alias("peak_wind_speed")
    )


def run_usual_night_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's most frequent night weather, breaking ties by ascending sort order."""
    description_col = "significant_weather_type_night"
    by_sector = read_current_forecasts(spark, data_dir, description_col).groupBy(
        "pc_sect"
    )
    return by_sector.agg(
        mode(description_col, deterministic=True).alias("usual_night_weather")
    )


def run_seasonal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest and lowest temperature per season."""
    days_df = read_current_forecasts(spark, data_dir, _MAX_TEMP_COL, _MIN_TEMP_COL)
    by_season = days_df.groupBy(season("validity_date").alias("season"))
    return by_season.agg(
        F.max(_MAX_TEMP_COL).alias("highest"), F.min(_MIN_TEMP_COL).alias("lowest")
    )


def run_forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sectors with a forecast by year, quarter, month and day, for drill-down."""
    date_parts = [
        expr(f"{part}(validity_date) AS {part}")
        for part in ("year", "quarter", "month", "day")
    ]
    return (
        read_current_forecasts(spark, data_dir)
        .groupBy(date_parts)
        .agg(count("*").alias("sectors"))
    )


def run_monthly_best_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum midday visibility per sector and month, excluding sentinel values."""
    days_df = read_current_forecasts(spark, data_dir, _VISIBILITY_COL)
    return spark.sql(
        """
        SELECT pc_sect, trunc(validity_date, 'month') AS valid_month,
            max(visibility_approx_local_midday) AS best_visibility
        FROM {days}
        GROUP BY 1, valid_month
        """,
        days=days_df.withColumn(_VISIBILITY_COL, clean_visibility(_VISIBILITY_COL)),
    )


def run_days_above_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose maximum temperature exceeds the sector's mean maximum that month."""
    return spark.sql(
        """
        WITH days AS (
            SELECT *, trunc(validity_date, 'month') AS valid_month FROM {forecasts}
        ), months AS (
            SELECT pc_sect, valid_month, avg(max_temperature_day) AS usual FROM days GROUP BY ALL
        )
        SELECT pc_sect, validity_date, max_temperature_day
        FROM days JOIN months USING (pc_sect, valid_month)
        WHERE max_temperature_day > usual
        """,
        forecasts=read_current_forecasts(spark, data_dir, _MAX_TEMP_COL),
    )
