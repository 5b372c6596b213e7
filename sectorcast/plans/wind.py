"""Analyses of wind direction and strength."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from sectorcast.functions.wind import (
    CATEGORIES,
    STANDARD_SCALE,
    WindScale,
    compass_point,
    is_risky_wind,
    register_wind_functions,
    wind_category,
)
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.operators.stacking import WIND_COLUMNS, wind_readings
from sectorcast.sources.tables import read_daily


def get_latest_wind_readings(daily: DataFrame) -> DataFrame:
    """Return the midday and midnight wind readings of every current forecast."""
    return wind_readings(current_daily(daily, *WIND_COLUMNS))


def count_wind_classes(daily: DataFrame) -> DataFrame:
    """Count all readings, including superseded ones, by wind class using the SQL functions."""
    register_wind_functions(daily.sparkSession)
    return (
        wind_readings(daily)
        .selectExpr(
            "time_of_day",
            "get_wind_direction(wind_degrees) AS wind_direction",
            "get_wind_category(wind_speed) AS wind_speed_category",
        )
        .groupBy("time_of_day", "wind_direction", "wind_speed_category")
        .agg(count("*").alias("readings"))
    )


def wind_rule_change(
    daily: DataFrame, new_scale: WindScale, old_scale: WindScale = STANDARD_SCALE
) -> DataFrame:
    """Count current readings and distinct sectors for each pair of old and new wind category."""
    return (
        get_latest_wind_readings(daily)
        .groupBy(
            "time_of_day",
            wind_category("wind_speed", old_scale).alias("old_category"),
            wind_category("wind_speed", new_scale).alias("new_category"),
        )
        .agg(count("*").alias("readings"), count_distinct("pc_sect").alias("sectors"))
    )


def find_wind_risk_sectors(
    daily: DataFrame, scale: WindScale = STANDARD_SCALE
) -> DataFrame:
    """Return the current readings classified as Strong or Gale, including those with a null speed."""
    risky_readings = get_latest_wind_readings(daily).filter(
        is_risky_wind("wind_speed", scale)
    )
    return risky_readings.select(
        *SECTOR_DAY_KEYS,
        "time_of_day",
        "wind_speed",
        wind_category("wind_speed", scale).alias("wind_speed_category"),
        compass_point("wind_degrees").alias("wind_direction"),
    )


def wind_rose(daily: DataFrame, scale: WindScale = STANDARD_SCALE) -> DataFrame:
    """Count readings by sector, direction and category, with each direction's share of the sector."""
    category_counts = [
        count_if(col("strength") == name).alias(name.lower()) for name in CATEGORIES
    ]
    sector_total = F.sum("readings").over(Window.partitionBy("pc_sect"))
    return (
        get_latest_wind_readings(daily)
        .withColumn("strength", wind_category("wind_speed", scale))
        .groupBy("pc_sect", compass_point("wind_degrees").alias("wind_direction"))
        .agg(*category_counts, count("*").alias("readings"))
        .withColumn("share", col("readings") / sector_total)
        .drop("readings")
    )


def run_wind_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the wind classification SQL functions and use them to count readings by class."""
    return count_wind_classes(read_daily(spark, data_dir))


def run_wind_rule_change(
    spark: SparkSession, data_dir: str, strong_from: float = 30, **thresholds: float
) -> DataFrame:
    """Report how readings would be reclassified under alternative ``WindScale`` thresholds."""
    proposed_scale = replace(STANDARD_SCALE, strong_from=strong_from, **thresholds)
    return wind_rule_change(read_daily(spark, data_dir), proposed_scale)


def run_wind_risk_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sectors and times at which wind is a risk to high-sided vehicles."""
    return find_wind_risk_sectors(read_daily(spark, data_dir))


def run_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of wind direction and strength in each sector."""
    return wind_rose(read_daily(spark, data_dir))
