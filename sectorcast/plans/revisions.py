"""Forecast version history, revision metrics and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, sqrt, struct

from sectorcast import schemas
from sectorcast.functions.clock import to_calendar_date, month_start
from sectorcast.functions.numeric import precise_mean
from sectorcast.operators.latest import (
    SECTOR_DAY_KEYS,
    current_daily,
    get_daily_versions,
    get_ranking_columns,
    drop_null_keys,
)
from sectorcast.operators.skew import has_skewed_key
from sectorcast.operators.timeline import MAX_WINDOW_ROWS, get_max_as_of, with_history
from sectorcast.sources.tables import read_daily, read_table
from sectorcast.sources.warehouse import Partitioning, Warehouse

VERSION_HISTORY = "forecast_version_history"


def build_version_history(
    daily: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return every issue of each daily forecast with its version number and ``superseded_at``."""
    value_cols = [
        "max_temperature_day",
        "min_temperature_night",
        "significant_weather_day",
    ]
    versions = get_daily_versions(daily, *value_cols).withColumn(
        "version", struct("issued_at", "max_temperature_day")
    )
    is_skewed = has_skewed_key(daily, SECTOR_DAY_KEYS, max_window_rows)
    return with_history(
        versions, SECTOR_DAY_KEYS, "issued_at", "version", by_hour=is_skewed
    ).selectExpr(
        *SECTOR_DAY_KEYS,
        "issued_at",
        "earlier_events + 1 AS version_no",
        "next_time AS superseded_at",
        *value_cols,
        "max_temperature_day - earlier_max.max_temperature_day AS max_change",
    )


def compute_revision_by_lead(daily: DataFrame) -> DataFrame:
    """Compute error metrics of earlier issues against the final one, by month and lead days."""
    value_cols = ["max_temperature_day", "significant_weather_day"]
    final_versions = current_daily(daily, "issued_at", *value_cols).toDF(
        *SECTOR_DAY_KEYS, "final_issued_at", "final_max", "final_weather"
    )
    error = col("max_temperature_day") - col("final_max")
    is_same_weather = col("significant_weather_day").eqNullSafe(col("final_weather"))
    return (
        get_daily_versions(daily, *value_cols)
        .join(final_versions, SECTOR_DAY_KEYS)
        .filter("issued_at < final_issued_at")
        .groupBy(
            month_start("validity_date").alias("valid_month"),
            datediff("validity_date", to_calendar_date("issued_at")).alias("lead_days"),
        )
        .agg(
            count("*").alias("versions"),
            count_if(~is_same_weather).alias("weather_changes"),
            count(error).alias("compared"),
            precise_mean(error).alias("bias"),
            precise_mean(F.abs(error)).alias("mean_abs_error"),
            sqrt(precise_mean(error * error)).alias("rmse"),
        )
    )


def forecast_at_planning_time(
    legs: DataFrame, daily: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return each leg's midday wind forecast as of its planning time, and the final forecast."""
    speed_col = "wind_speed_approx_local_midday"
    as_of_keys = [*SECTOR_DAY_KEYS, "delivered_at"]
    planned_legs = legs.select(
        "leg_id", "pc_sect", to_calendar_date("enter_at"), "planned_at"
    ).toDF("leg_id", *as_of_keys)
    deliveries = drop_null_keys(daily, as_of_keys).select(
        *as_of_keys,
        struct(*get_ranking_columns(schemas.DAILY, [speed_col])).alias("known"),
    )
    as_of_forecasts = get_max_as_of(
        drop_null_keys(planned_legs, as_of_keys),
        deliveries,
        SECTOR_DAY_KEYS,
        "delivered_at",
        "known",
        max_window_rows,
    )
    return (
        planned_legs.distinct()
        .join(as_of_forecasts, as_of_keys, "left")
        .join(current_daily(daily, "issued_at", speed_col), SECTOR_DAY_KEYS, "left")
        .selectExpr(
            "leg_id",
            "known.issued_at AS known_issued_at",
            f"known.{speed_col} AS known_wind_speed",
            "issued_at AS final_issued_at",
            f"{speed_col} AS final_wind_speed",
        )
    )


def run_forecast_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every issue with its effective period (SCD Type 2), for point-in-time queries."""
    history = build_version_history(read_daily(spark, data_dir))
    return Warehouse(spark, target).replace(
        VERSION_HISTORY, history, Partitioning("validity_date")
    )


def run_forecast_revision_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the typical size of forecast revisions by lead time."""
    return compute_revision_by_lead(read_daily(spark, data_dir))


def run_forecast_at_planning_time(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compare the forecast available when each truck leg was planned with the final forecast."""
    legs = read_table(spark, data_dir, "truck_legs")
    return forecast_at_planning_time(legs, read_daily(spark, data_dir), **options)
