"""Completeness, freshness and consistency checks for the forecast feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    sequence,
    timestamp_add,
    unix_date,
    xxhash64,
)

from sectorcast import schemas
from sectorcast.functions.clock import (
    to_calendar_date,
    hour_start,
    hours,
    lead_hours,
    day_start,
    seconds_between,
)
from sectorcast.operators.hourly import get_latest_hourly
from sectorcast.operators.latest import (
    SECTOR_DAY_KEYS,
    SECTOR_TIME_KEYS,
    current_daily,
    current_three_hourly,
    drop_null_keys,
)
from sectorcast.plans.forecasts import daily_means
from sectorcast.sources.tables import read_daily, read_hourly, read_three_hourly

_VALID_TIME_COL = "validity_date_and_time"


def find_lead_time_alerts(daily: DataFrame, excess_hours: int = 24) -> DataFrame:
    """Return current forecasts with a lead time at least ``excess_hours`` above the sector median.

    Dates beyond the day after the feed's latest issue are not due for an update, and are ignored.
    """
    valid_df = drop_null_keys(daily, [*SECTOR_DAY_KEYS, "issued_at"])
    cutoff_date = valid_df.select(date_add(F.max("issued_at").cast("date"), 1)).scalar()
    median_lead_sql = "percentile_disc(0.5) WITHIN GROUP (ORDER BY lead_hours) OVER (PARTITION BY pc_sect)"
    return (
        current_daily(valid_df.filter(col("validity_date") <= cutoff_date), "issued_at")
        .withColumn("lead_hours", lead_hours("issued_at", "validity_date"))
        .withColumn("usual_lead_hours", expr(median_lead_sql).cast("long"))
        .filter(col("lead_hours") >= col("usual_lead_hours") + excess_hours)
    )


def get_non_null_temperatures(hourly: DataFrame) -> DataFrame:
    """Return sector, valid time and temperature of the latest hourly forecasts, excluding nulls."""
    return (
        get_latest_hourly(hourly)
        .filter("screen_temperature IS NOT NULL")
        .drop("issued_at")
    )


def find_hourly_coverage_gaps(hourly: DataFrame) -> DataFrame:
    """Return each sector's runs of clock hours with no temperature, between two covered hours."""
    # Encode each day as a bitmask of covered hours, so that only the run boundaries need sorting.
    daily_bitmasks = (
        get_non_null_temperatures(hourly)
        .groupBy("pc_sect", to_calendar_date(_VALID_TIME_COL).alias("day"))
        .agg(expr(f"bit_or(1 << hour({_VALID_TIME_COL})) AS covered"))
    )
    run_boundaries = (
        daily_bitmasks.selectExpr(
            "*",
            "covered & ~(covered << 1) AS firsts",
            "covered & ~(covered >> 1) AS lasts",
            "explode(sequence(0, 23)) AS hour",
        )
        .filter("getbit(firsts | lasts, hour) = 1")
        .select(
            "pc_sect",
            timestamp_add("HOUR", "hour", day_start("day")).alias("time"),
            expr("getbit(firsts, hour) = 1 AS begins_run"),
        )
    )
    time = col("time")
    gap_start = lag(time).over(Window.partitionBy("pc_sect").orderBy(time)) + hours(1)
    return (
        run_boundaries.withColumn("gap_start", gap_start)
        .filter("begins_run AND gap_start < time")
        .select(
            "pc_sect",
            "gap_start",
            (time - hours(1)).alias("gap_end"),
            expr("(time - gap_start) DIV INTERVAL 1 HOUR AS missing_hours"),
        )
    )


def interpolate_hourly_gaps(hourly: DataFrame, max_gap_hours: int = 13) -> DataFrame:
    """Interpolate the clock hours between known temperatures at most ``max_gap_hours`` apart."""
    prev_time = col("known_before")
    next_time = col("known_after")
    fill_time = col(_VALID_TIME_COL)

    def week_index(time: Column) -> Column:
        return floor(unix_date(time.cast("date")) / 7)

    # Partition each series by week. Rows at the start of a week are also copied into the previous
    # one, so that a gap spanning the boundary has both of its endpoints.
    known_points = (
        get_non_null_temperatures(hourly)
        .toDF("pc_sect", "known_before", "from_value")
        .withColumn(
            "week",
            explode(
                sequence(
                    week_index(prev_time - hours(max_gap_hours)), week_index(prev_time)
                )
            ),
        )
    )
    week_window = Window.partitionBy("pc_sect", "week").orderBy(prev_time)
    gaps = known_points.select(
        "*",
        lead(prev_time).over(week_window).alias("known_after"),
        lead("from_value").over(week_window).alias("to_value"),
    ).filter(
        (hour_start("known_before") + hours(1) < next_time)
        & (next_time - prev_time <= hours(max_gap_hours))
        & (col("week") == week_index(prev_time))
    )
    scaled_delta = (col("to_value") - col("from_value")) * seconds_between(
        prev_time, fill_time
    )
    interpolated = F.round(
        col("from_value") + scaled_delta / seconds_between(prev_time, next_time), 2
    )
    return (
        gaps.withColumn("step", explode(sequence(lit(1), lit(max_gap_hours))))
        .withColumn(
            _VALID_TIME_COL, timestamp_add("HOUR", "step", hour_start("known_before"))
        )
        .filter(fill_time < next_time)
        .withColumn("filled_temperature", interpolated.cast(schemas.MEASURE))
        .select(*SECTOR_TIME_KEYS, "filled_temperature", prev_time, next_time)
    )


def reconcile_three_hourly(hourly: DataFrame, three_hourly: DataFrame) -> DataFrame:
    """Compare the daily means of both feeds. ``best_mean`` prefers hourly over three-hourly."""
    hourly_means = daily_means(get_latest_hourly(hourly))
    three_hourly_means = daily_means(
        current_three_hourly(three_hourly, "screen_temperature")
    )
    joined = hourly_means.alias("fine").join(
        three_hourly_means.alias("coarse"), SECTOR_DAY_KEYS, "full"
    )
    return joined.selectExpr(
        "pc_sect",
        "validity_date AS v_date",
        "coalesce(fine.hours, 0) AS hourly_values",
        "coalesce(coarse.hours, 0) AS three_hourly_values",
        "fine.daily_avg AS hourly_mean",
        "coarse.daily_avg AS three_hourly_mean",
        "fine.daily_avg - coarse.daily_avg AS difference",
        "coalesce(fine.daily_avg, coarse.daily_avg) AS best_mean",
    )


def estimate_feed_coverage(hourly: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct sectors and sector-hours by delivery day, month and overall.

    The feed is scanned once into daily HyperLogLog sketches, which are merged for longer periods.
    With 14 bits their standard error is 0.8%.
    """
    key_hashes = {
        "sectors": xxhash64("pc_sect"),
        "sector_hours": xxhash64(*SECTOR_TIME_KEYS),
    }
    daily_sketches = (
        drop_null_keys(hourly, SECTOR_TIME_KEYS)
        .groupBy(to_calendar_date("delivered_at").alias("day"))
        .agg(
            count("*").alias("delivered_rows"),
            *[
                hll_sketch_agg(key_hash, sketch_bits).alias(name)
                for name, key_hash in key_hashes.items()
            ],
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", "explode(array(string(day), left(string(day), 7), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.sum("delivered_rows").alias("delivered_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ],
        )
    )


def find_heavy_hitter_sectors(hourly: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the sectors that account for at least ``min_share`` of a feed's rows.

    Map-side partial aggregation keeps the shuffle small enough to use exact counts.
    """
    counts = (
        drop_null_keys(hourly, ["pc_sect"])
        .groupBy("pc_sect")
        .agg(count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(col("estimated_rows") / col("total_rows") >= min_share)


def run_lead_time_alerts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find stale forecasts that are overdue for reissue, which indicates a stalled feed."""
    return find_lead_time_alerts(read_daily(spark, data_dir), **options)


def run_hourly_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each sector's hourly temperatures, which bias its daily means."""
    return find_hourly_coverage_gaps(read_hourly(spark, data_dir))


def run_hourly_gap_fill(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Interpolate temperatures for the short gaps in each sector's hourly series."""
    return interpolate_hourly_gaps(read_hourly(spark, data_dir), **options)


def run_three_hourly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly feed's daily means with the three-hourly feed, also used as fallback."""
    feeds = read_hourly(spark, data_dir), read_three_hourly(spark, data_dir)
    return reconcile_three_hourly(*feeds)


def run_feed_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the spatial and temporal coverage of the hourly deliveries."""
    return estimate_feed_coverage(read_hourly(spark, data_dir), **options)


def run_heavy_sectors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the sectors whose reissues make up a disproportionate share of the hourly feed."""
    return find_heavy_hitter_sectors(read_hourly(spark, data_dir), **options)
