"""Imputation of the daily mean temperature for sector-days with no hourly data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from sectorcast.functions.clock import to_calendar_date
from sectorcast.functions.numeric import to_hundredths, precise_mean
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.operators.moments import Moments, moment_sums
from sectorcast.plans.feed_health import get_non_null_temperatures
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily, read_hourly

_MIN_MAX_TEMP_COLS = ["max_temperature_day", "min_temperature_night"]
# The fit requires integers. At this fixed-point scale, the mean's rounding error is negligible.
_UNITS_PER_DEGREE = 10**10


def impute_daily_means(
    daily: DataFrame, hourly: DataFrame, full_day: int = 24
) -> DataFrame:
    """Impute the mean for days without hourly values from the day maximum and night minimum.

    A single least-squares model for all sectors is fitted on the days with at least ``full_day``
    hourly values. The estimates are null if the fit has no unique solution.
    """
    means_df = (
        get_non_null_temperatures(hourly)
        .groupBy(
            "pc_sect", to_calendar_date("validity_date_and_time").alias("validity_date")
        )
        .agg(
            count("*").alias("hours"), precise_mean("screen_temperature").alias("mean")
        )
    )
    days_df = materialize(
        current_daily(daily, *_MIN_MAX_TEMP_COLS)
        .dropna()
        .join(means_df, SECTOR_DAY_KEYS, "left")
    )

    features = [to_hundredths(name) for name in _MIN_MAX_TEMP_COLS]
    scaled_mean = (col("mean") * _UNITS_PER_DEGREE).cast("decimal(15,0)")
    training_df = (
        days_df.filter(col("hours") >= full_day)
        .select(*features, scaled_mean)
        .toDF("high", "low", "y")
    )
    moments = Moments.of(
        training_df.select(moment_sums(training_df.columns)).first()[0]
    )

    estimate = lit(None).cast("double")
    for residual in moments.residuals()[len(features) :]:
        # Solve for the mean that makes the residual zero.
        terms = [x * float(weight) for x, weight in zip(features, residual.weights)]
        estimate = -sum(terms, lit(float(residual.constant))) / _UNITS_PER_DEGREE
    return days_df.filter("hours IS NULL").select(
        *SECTOR_DAY_KEYS,
        *_MIN_MAX_TEMP_COLS,
        estimate.alias("estimated_mean"),
        lit(moments.rows).cast("long").alias("training_rows"),
    )


def run_daily_mean_imputation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Impute the daily mean temperature for sector-days missing from the hourly feed."""
    feeds = read_daily(spark, data_dir), read_hourly(spark, data_dir)
    return impute_daily_means(*feeds, **options)
