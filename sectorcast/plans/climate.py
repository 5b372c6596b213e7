"""Spatial, cross-measure and day-to-day statistics of the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    expr,
    hour,
    inline,
    lead,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from sectorcast import schemas
from sectorcast.functions import postcodes
from sectorcast.functions.clock import month_start, season
from sectorcast.functions.geo import is_valid_point
from sectorcast.functions.numeric import correlation
from sectorcast.functions.weather import FOG_THRESHOLD_M, degree_days
from sectorcast.operators.latest import current_daily, get_ranking_columns
from sectorcast.operators.spatial import join_within_distance
from sectorcast.plans.feed_health import get_non_null_temperatures
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily, read_hourly

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_MAX_TEMP_COL = "max_temperature_day"


def compute_neighbour_temperature_correlation(
    daily: DataFrame, radius_km: float = 10, min_days: int = 10
) -> DataFrame:
    """Correlate daily maximum temperatures between sectors within ``radius_km`` of each other.

    Pairs must share at least ``min_days`` dates. Each sector is located at its latest valid point.
    Temperatures are collected into one array per month, so the join shuffles about a thirtieth of
    the rows that a join on date would.
    """
    latest_point = F.max(when(is_valid_point(), struct("validity_date", "point")))
    temps_by_day = map_from_entries(
        collect_list(
            struct(dayofmonth("validity_date"), col(_MAX_TEMP_COL).cast("double"))
        )
    )
    sector_months = materialize(
        current_daily(daily, _MAX_TEMP_COL, "point")
        .groupBy("pc_sect", month_start("validity_date").alias("month"))
        .agg(
            latest_point.alias("last"),
            count(_MAX_TEMP_COL).alias("days"),
            temps_by_day.alias("maxima"),
        )
        .withColumn(
            "maxima", expr("transform(sequence(1, 31), d -> try_element_at(maxima, d))")
        )
    )
    locations = (
        sector_months.groupBy("pc_sect")
        .agg(F.max("last")["point"].alias("point"), F.sum("days").alias("days"))
        .filter(col("point").isNotNull() & (col("days") >= min_days))
        .drop("days")
    )
    sector_pairs = join_within_distance(
        locations.toDF("sector_a", "point"),
        locations.toDF("sector_b", "other_point"),
        radius_km,
    ).filter("sector_a < sector_b")
    monthly_series = sector_months.select("pc_sect", "month", "maxima")
    return (
        sector_pairs.join(monthly_series.toDF("sector_a", "month", "a"), "sector_a")
        .join(monthly_series.toDF("sector_b", "month", "b"), ["sector_b", "month"])
        .select("sector_a", "sector_b", "distance_km", inline(arrays_zip("a", "b")))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("sector_a", "sector_b", "distance_km")
        .agg(
            count("*").alias("shared_days"),
            correlation(col("a"), col("b")).alias("correlation"),
        )
        .filter(col("shared_days") >= min_days)
    )


def compute_sector_measure_correlations(
    daily: DataFrame, min_days: int = 3
) -> DataFrame:
    """Correlate wind with wind chill and visibility, and diurnal range with visibility, by sector."""
    measure_pairs = {
        "wind_chill_corr": (
            "wind_speed_approx_local_midday",
            f"{_MAX_TEMP_COL} - max_feels_like_temperature_day",
        ),
        "wind_visibility_corr": (
            "wind_speed_approx_local_midnight",
            "visibility_approx_local_midnight",
        ),
        "amplitude_visibility_corr": (
            f"{_MAX_TEMP_COL} - min_temperature_night",
            "visibility_approx_local_midday",
        ),
    }
    input_cols = get_ranking_columns(
        schemas.DAILY, ["wind_speed_approx_local_midnight"]
    )
    correlation_aggs = [
        correlation(expr(x), expr(y), min_days).alias(name)
        for name, (x, y) in measure_pairs.items()
    ]
    by_sector = current_daily(daily, *input_cols).groupBy("pc_sect")
    return by_sector.agg(count("*").alias("days"), *correlation_aggs)


def compute_weather_transitions(daily: DataFrame) -> DataFrame:
    """Compute day-to-day weather code transition counts and probabilities per season."""
    sector_window = Window.partitionBy("pc_sect").orderBy("validity_date")
    from_code_total = F.sum("transitions").over(
        Window.partitionBy("season", "from_code")
    )
    return (
        current_daily(daily, "significant_weather_day")
        .withColumnRenamed("significant_weather_day", "from_code")
        .filter("from_code IS NOT NULL")
        .select(
            "*",
            lead("from_code").over(sector_window).alias("to_code"),
            lead("validity_date").over(sector_window).alias("next_date"),
        )
        .filter("datediff(next_date, validity_date) = 1")
        .groupBy(season("validity_date").alias("season"), "from_code", "to_code")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_code_total)
    )


def compute_postcode_rollup(daily: DataFrame) -> DataFrame:
    """Roll up monthly temperature, heating degree days and fog by district, area and country."""
    visibility_col = "visibility_approx_local_midnight"
    # Pre-aggregate by sector so that each postcode is parsed once per month, not once per day.
    sector_months = (
        current_daily(daily, _MAX_TEMP_COL, visibility_col)
        .groupBy("pc_sect", month_start("validity_date").alias("valid_month"))
        .agg(
            count("*").alias("days"),
            F.sum(_MAX_TEMP_COL).alias("warmth"),
            count(_MAX_TEMP_COL).alias("maxima"),
            F.sum(degree_days(_MAX_TEMP_COL)).alias("need"),
            count_if(col(visibility_col) < FOG_THRESHOLD_M).alias("fogs"),
        )
        .withColumns(
            {
                "district": postcodes.district("pc_sect"),
                "area": postcodes.area("pc_sect"),
            }
        )
    )
    levels_sql = (
        "stack(3, 'district', district, 'area', area, 'all', 'ALL') AS (level, region)"
    )
    mean_max_temp = F.round(try_divide(F.sum("warmth"), F.sum("maxima")), 2)
    return (
        sector_months.selectExpr("*", levels_sql)
        .groupBy("level", "region", "valid_month")
        .agg(
            F.sum("days").alias("sector_days"),
            mean_max_temp.cast(schemas.MEASURE).alias("mean_max"),
            F.sum("need").cast("decimal(18,2)").alias("degree_days"),
            F.sum("fogs").alias("fog_nights"),
        )
    )


def compute_temperature_quantiles(hourly: DataFrame) -> DataFrame:
    """Compute the p05, p50 and p95 of the latest forecast temperatures per month and hour of day.

    Temperatures have two decimal places, so a full histogram is as compact as a quantile sketch,
    needs only a hash aggregation and gives exact quantiles.
    """
    time_col = "validity_date_and_time"
    temp_col = "screen_temperature"
    window = Window.partitionBy("valid_month", "hour_of_day")
    cdf = F.sum("count").over(window.orderBy(temp_col)) / F.sum("count").over(window)
    quantile_aggs = [
        F.min(when(col("share_so_far") >= probability, col(temp_col))).alias(name)
        for name, probability in QUANTILES.items()
    ]
    return (
        get_non_null_temperatures(hourly)
        .groupBy(
            month_start(time_col).alias("valid_month"),
            hour(time_col).alias("hour_of_day"),
            col(temp_col).cast(schemas.MEASURE).alias(temp_col),
        )
        .count()
        .withColumn("share_so_far", cdf)
        .groupBy("valid_month", "hour_of_day")
        .agg(F.sum("count").alias("readings"), *quantile_aggs)
    )


def run_neighbour_temperature_correlation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report temperature correlations between nearby sectors to assess their use as proxies."""
    return compute_neighbour_temperature_correlation(
        read_daily(spark, data_dir), **options
    )


def run_sector_measure_correlations(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report the correlations between weather measures in each sector."""
    return compute_sector_measure_correlations(read_daily(spark, data_dir), **options)


def run_weather_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-to-day transition probabilities between weather types for each season."""
    return compute_weather_transitions(read_daily(spark, data_dir))


def run_postcode_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each month at every level of the postcode hierarchy."""
    return compute_postcode_rollup(read_daily(spark, data_dir))


def run_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature quantiles for each month and hour of day."""
    return compute_temperature_quantiles(read_hourly(spark, data_dir))
