"""Spatial and temporal outlier detection for daily maximum temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, percentile, unix_date

from sectorcast.functions.geo import is_valid_point
from sectorcast.functions.numeric import to_hundredths
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.operators.skew import has_skewed_key
from sectorcast.operators.spatial import with_patch, join_within_distance
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily

_MAX_TEMP_COL = "max_temperature_day"


def spatial_temperature_outliers(
    daily: DataFrame,
    radius_km: float = 10,
    min_neighbours: int = 3,
    deviation_above: float = 5,
    max_patch_rows: int = 100,
) -> DataFrame:
    """Return maxima that deviate from the same-day median of other sectors within ``radius_km``.

    Rows with the same point and value share one median, and contribute to other medians as a single
    weighted row. If any patch (a group of sectors all in range of each other) has more than
    ``max_patch_rows`` rows on one date, rows that provably are not outliers are pruned first, to
    avoid a quadratic self-join in dense areas.
    """
    current = current_daily(daily, _MAX_TEMP_COL, "point")
    readings = materialize(
        current.filter(col(_MAX_TEMP_COL).isNotNull() & is_valid_point())
    )
    readings = candidates = readings.withColumn("value", to_hundredths(_MAX_TEMP_COL))
    patches = with_patch(readings, radius_km, "patch")
    if has_skewed_key(patches, ["validity_date", "patch"], max_patch_rows):
        candidates = _find_outlier_candidates(patches, radius_km, deviation_above)

    reading_keys = ["validity_date", "point", "value"]
    neighbours = (
        readings.groupBy(reading_keys)
        .count()
        .toDF("validity_date", "other_point", "other", "count")
    )
    weight = expr("count - int(other_point = point AND other = value)")
    medians = (
        join_within_distance(
            candidates.select(reading_keys).distinct(),
            neighbours,
            radius_km,
            ["validity_date"],
        )
        .groupBy(reading_keys)
        .agg(
            F.sum(weight).alias("neighbours"),
            percentile("other", 0.5, weight).alias("median"),
        )
    )
    return (
        readings.join(medians, reading_keys)
        .selectExpr(
            *SECTOR_DAY_KEYS,
            _MAX_TEMP_COL,
            "neighbours",
            "CAST(median / 100 AS DECIMAL(8, 3)) AS neighbour_median",
            "CAST((value - median) / 100 AS DECIMAL(8, 3)) AS deviation",
        )
        .filter(
            (col("neighbours") >= min_neighbours)
            & (F.abs("deviation") > deviation_above)
        )
    )


def _find_outlier_candidates(
    readings: DataFrame, radius_km: float, threshold: float
) -> DataFrame:
    """Return a superset of the outliers, using only row counts per patch and one-degree bucket.

    At least half of an outlier's neighbours differ from it by more than ``threshold`` in the same
    direction. For each direction, a row's balance adds every potential neighbour that may differ
    by that much, and subtracts every row in its own patch that cannot.
    """
    group_keys = ["validity_date", "patch", "degree"]
    readings = readings.withColumn("degree", floor(col("value") / 100))
    counts = materialize(
        readings.groupBy(group_keys).agg(F.min("point").alias("point"), count("*"))
    )
    neighbour_counts = counts.toDF(
        "validity_date", "other_patch", "other_degree", "other_point", "others"
    )
    balances_sql = ", ".join(
        f"sum(CASE WHEN {diff} + 1 > {threshold} THEN others WHEN other_patch = patch THEN -others END)"
        for diff in ("degree - other_degree", "other_degree - degree")
    )
    # Join at three times the radius, because each of two neighbours is within one radius of its
    # group's representative point. Allow a balance of -1, because each row subtracts itself once.
    candidate_groups = (
        join_within_distance(
            counts.select(*group_keys, "point"),
            neighbour_counts,
            3 * radius_km,
            ["validity_date"],
        )
        .groupBy(group_keys)
        .agg(expr(f"greatest({balances_sql}) AS balance"))
        .filter("balance >= -1")
    )
    return readings.join(candidate_groups, group_keys, "semi")


def find_temperature_anomalies(
    daily: DataFrame, window_days: int = 14, min_days: int = 7, z_above: float = 3
) -> DataFrame:
    """Return maxima more than ``z_above`` standard deviations from their sector's trailing mean."""
    baseline_window = (
        Window.partitionBy("pc_sect")
        .orderBy(unix_date("validity_date"))
        .rangeBetween(-window_days, -1)
    )
    # Integer arithmetic avoids rounding errors for a constant baseline or a z-score at the threshold.
    x, n = col("x"), col("baseline_days")
    return (
        current_daily(daily, _MAX_TEMP_COL)
        .filter(col(_MAX_TEMP_COL).isNotNull())
        .withColumn("x", to_hundredths(_MAX_TEMP_COL))
        .select(
            "*",
            count(x).over(baseline_window).alias("baseline_days"),
            F.sum(x).over(baseline_window).alias("total"),
            F.sum(x * x).over(baseline_window).alias("squares"),
        )
        .selectExpr(
            "*",
            "baseline_days * x - total AS excess",
            "baseline_days * squares - total * total AS spread",
        )
        .filter((n >= min_days) & (col("spread") > 0))
        .filter(
            "CAST(excess * excess AS DECIMAL(20)) * (baseline_days - 1)"
            f" > {z_above}BD * {z_above}BD * spread * baseline_days"
        )
        .selectExpr(
            *SECTOR_DAY_KEYS,
            _MAX_TEMP_COL,
            "baseline_days",
            "sqrt(spread / (baseline_days * (baseline_days - 1))) / 100 AS baseline_stddev",
            "excess / (100 * baseline_days) / baseline_stddev AS z_score",
        )
    )


def run_spatial_temperature_outliers(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find daily maxima that are inconsistent with nearby sectors and are likely data errors."""
    return spatial_temperature_outliers(read_daily(spark, data_dir), **options)


def run_temperature_anomalies(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find daily maxima that deviate sharply from their sector's baseline (14 days by default)."""
    return find_temperature_anomalies(read_daily(spark, data_dir), **options)
