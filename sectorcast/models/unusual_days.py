"""Multivariate anomaly scores for daily temperature and wind forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from sectorcast.functions.clock import season
from sectorcast.functions.numeric import to_hundredths
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.operators.moments import Moments, moment_sums
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily

MEASURES = [
    "max_temperature_day",
    "min_temperature_night",
    "max_feels_like_temperature_day",
    "min_feels_like_temperature_night",
    "wind_speed_approx_local_midday",
    "wind_speed_approx_local_midnight",
]


def unusual_weather_scores(daily: DataFrame) -> DataFrame:
    """Score each sector-day by its squared Mahalanobis distance from the seasonal mean.

    Days with a null measure are dropped, and each season is pooled across all years. A season's
    scores are null if its covariance matrix is singular.
    """
    complete_days = current_daily(daily, *MEASURES).dropna()
    days = materialize(
        complete_days.withColumns(
            {
                "season": season("validity_date"),
                **{name: to_hundredths(name) for name in MEASURES},
            }
        )
    )
    score = lit(None).cast("double")
    for season_name, sums in (
        days.groupBy("season").agg(moment_sums(MEASURES)).collect()
    ):
        squared_distance = expr(_squared_distance_sql(Moments.of(sums)))
        score = when(col("season") == season_name, squared_distance).otherwise(score)
    # Cast once here rather than in each term to keep the generated code small enough to compile.
    as_doubles = days.withColumns({name: col(name).cast("double") for name in MEASURES})
    return as_doubles.select(*SECTOR_DAY_KEYS, "season", score.alias("score"))


def _squared_distance_sql(moments: Moments) -> str:
    """Build the SQL expression for the squared Mahalanobis distance.

    Successive residuals are uncorrelated, so this is the sum of squared standardised residuals.
    """
    residuals = moments.residuals()
    if not residuals[-1].sum_of_squares:
        return "NULL"
    squares = []
    for residual in residuals:
        terms = [
            f"{float(weight)}D * {name}"
            for weight, name in zip(residual.weights, MEASURES)
        ]
        variance = float(residual.sum_of_squares / (moments.rows - 1))
        squares.append(
            f"pow({' + '.join(terms)} + {float(residual.constant)}D, 2) / {variance}D"
        )
    return " + ".join(squares)


def run_unusual_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per sector and day to detect extreme weather and corrupt rows."""
    return unusual_weather_scores(read_daily(spark, data_dir))
