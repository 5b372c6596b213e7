"""Day-level queries over the current daily forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lag, month

from sectorcast.functions.clock import SEASON_MONTHS, hours, day_start
from sectorcast.functions.weather import (
    FOG_THRESHOLD_M,
    FROST_THRESHOLD_C,
    fog_level,
    clean_wind_speed,
)
from sectorcast.functions.wind import (
    LIGHT,
    STANDARD_SCALE,
    compass_point,
    wind_category,
)
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.plans.forecasts import with_daily_mean
from sectorcast.plans.wind import get_latest_wind_readings
from sectorcast.sources.tables import read_daily, read_hourly

_MAX_TEMPERATURE_COL = "max_temperature_day"
_MIN_TEMPERATURE_COL = "min_temperature_night"
_DAY_WIND_COL = "wind_speed_approx_local_midday"
_NIGHT_WIND_COL = "wind_speed_approx_local_midnight"
_NIGHT_VISIBILITY_COL = "visibility_approx_local_midnight"


def read_current_forecasts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the sector, date and ``columns`` of the current daily forecasts in ``data_dir``."""
    return current_daily(read_daily(spark, data_dir), *columns)


def run_temperature_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's high, low and midpoint temperature with short column names for export."""
    return read_current_forecasts(
        spark, data_dir, _MAX_TEMPERATURE_COL, _MIN_TEMPERATURE_COL
    ).selectExpr(
        "pc_sect AS postcode",
        "validity_date AS date",
        f"{_MAX_TEMPERATURE_COL} AS high",
        f"{_MIN_TEMPERATURE_COL} AS low",
        "CAST((high + low) / 2 AS DECIMAL(7, 3)) AS midpoint",
    )


def run_validity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily forecast's start and end timestamps, for calendars and time axes."""
    start = day_start("validity_date")
    return read_current_forecasts(spark, data_dir, "issued_at").select(
        "pc_sect",
        "issued_at",
        start.alias("valid_from"),
        (start + hours(24)).alias("valid_until"),
    )


def run_frost_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nights with a minimum temperature below freezing."""
    return read_current_forecasts(spark, data_dir, _MIN_TEMPERATURE_COL).filter(
        col(_MIN_TEMPERATURE_COL) < FROST_THRESHOLD_C
    )


def run_gritting_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frost nights that are also foggy or calm, when roads are likely to ice over."""
    nights_df = read_current_forecasts(
        spark, data_dir, _MIN_TEMPERATURE_COL, _NIGHT_VISIBILITY_COL, _NIGHT_WIND_COL
    )
    is_foggy = col(_NIGHT_VISIBILITY_COL) < FOG_THRESHOLD_M
    is_calm = wind_category(_NIGHT_WIND_COL) == LIGHT
    return nights_df.filter(
        (col(_MIN_TEMPERATURE_COL) < FROST_THRESHOLD_C) & (is_foggy | is_calm)
    )


def run_days_described_as(
    spark: SparkSession, data_dir: str, like: str = "%Clear%"
) -> DataFrame:
    """Return the days whose weather description matches a case-sensitive SQL LIKE pattern."""
    description_col = "significant_weather_type_day"
    return read_current_forecasts(spark, data_dir, description_col).filter(
        col(description_col).like(like)
    )


def run_breezy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose midday wind speed is in the moderate range."""
    is_moderate = col(_DAY_WIND_COL).between(
        STANDARD_SCALE.moderate_from, STANDARD_SCALE.moderate_to
    )
    return read_current_forecasts(spark, data_dir, _DAY_WIND_COL).filter(is_moderate)


def run_days_in_months(
    spark: SparkSession, data_dir: str, months: Sequence[int] = SEASON_MONTHS["Winter"]
) -> DataFrame:
    """Return daily temperatures for the given months (winter by default) across all years."""
    days_df = read_current_forecasts(
        spark, data_dir, _MAX_TEMPERATURE_COL, _MIN_TEMPERATURE_COL
    )
    return days_df.filter(month("validity_date").isin(*months))


def run_night_fog_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fog level of every night, including clear nights."""
    level = fog_level(col(_NIGHT_VISIBILITY_COL), wind_category(_NIGHT_WIND_COL))
    nights_df = read_current_forecasts(
        spark, data_dir, _NIGHT_VISIBILITY_COL, _NIGHT_WIND_COL
    )
    return nights_df.select(*SECTOR_DAY_KEYS, level.alias("fog_level"))


def run_night_chill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each night's minimum temperature minus its feels-like minimum."""
    feels_like_col = "min_feels_like_temperature_night"
    nights_df = read_current_forecasts(
        spark, data_dir, _MIN_TEMPERATURE_COL, feels_like_col
    )
    return nights_df.select(
        *SECTOR_DAY_KEYS,
        (col(_MIN_TEMPERATURE_COL) - col(feels_like_col)).alias("night_chill"),
    )


def run_felt_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's feels-like maximum, falling back to the actual maximum when null."""
    feels_like_col = "max_feels_like_temperature_day"
    days_df = read_current_forecasts(
        spark, data_dir, _MAX_TEMPERATURE_COL, feels_like_col
    )
    return days_df.select(
        *SECTOR_DAY_KEYS,
        coalesce(feels_like_col, _MAX_TEMPERATURE_COL).alias("felt_maximum"),
    )


def run_previous_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's maximum temperature with that of the sector's previous forecast date."""
    previous_max = lag(_MAX_TEMPERATURE_COL).over(
        Window.partitionBy("pc_sect").orderBy("validity_date")
    )
    return read_current_forecasts(spark, data_dir, _MAX_TEMPERATURE_COL).withColumn(
        "previous_maximum", previous_max
    )


def run_means_within_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each day's hourly mean lies between the daily feed's minimum and maximum."""
    days_df = read_current_forecasts(
        spark, data_dir, _MIN_TEMPERATURE_COL, _MAX_TEMPERATURE_COL
    )
    is_in_range = col("daily_avg").between(
        col(_MIN_TEMPERATURE_COL), col(_MAX_TEMPERATURE_COL)
    )
    return with_daily_mean(days_df, read_hourly(spark, data_dir)).withColumn(
        "feeds_agree", is_in_range
    )


def run_wind_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute midnight-to-midday wind speed change, or null if either is unknown."""
    speed_shift = F.abs(
        clean_wind_speed(_DAY_WIND_COL) - clean_wind_speed(_NIGHT_WIND_COL)
    ).alias("speed_shift")
    return read_current_forecasts(
        spark, data_dir, _DAY_WIND_COL, _NIGHT_WIND_COL
    ).select(*SECTOR_DAY_KEYS, speed_shift)


def run_wind_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each wind reading to its compass point."""
    readings_df = get_latest_wind_readings(read_daily(spark, data_dir)).drop(
        "wind_speed"
    )
    return readings_df.withColumn("wind_direction", compass_point("wind_degrees"))


def run_wind_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each wind reading to its speed category."""
    readings_df = get_latest_wind_readings(read_daily(spark, data_dir)).drop(
        "wind_degrees"
    )
    return readings_df.withColumn("wind_speed_category", wind_category("wind_speed"))


def run_warmest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all sector-days by maximum temperature, descending."""
    return read_current_forecasts(spark, data_dir, _MAX_TEMPERATURE_COL).orderBy(
        desc(_MAX_TEMPERATURE_COL), *SECTOR_DAY_KEYS
    )


def run_coldest_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort nights by date descending, then by minimum temperature ascending."""
    nights_df = read_current_forecasts(spark, data_dir, _MIN_TEMPERATURE_COL)
    return nights_df.orderBy(
        desc("validity_date"), asc_nulls_last(_MIN_TEMPERATURE_COL), "pc_sect"
    )
