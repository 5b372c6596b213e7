"""Feed archiving and delivery monitoring jobs. ``settings`` are passed to ``StreamJob``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, floor, lead

from sectorcast.functions.clock import (
    to_calendar_date,
    hour_start,
    hours,
    interval_to_seconds,
)
from sectorcast.loads.compaction import HOURLY_ARCHIVE, not_among
from sectorcast.loads.slices import SLICE, SlicedPartitioning, Slices
from sectorcast.loads.upsert import upsert_latest
from sectorcast.operators.hourly import HOURLY_FORECAST_COLS
from sectorcast.sources.scratch import ScratchScope
from sectorcast.sources.tables import DAILY_FEED, HOURLY_FEED
from sectorcast.sources.warehouse import Partitioning, Release
from sectorcast.streaming.runner import StreamJob

FEED_FRESHNESS = "feed_freshness"
FEED_SILENCES = "feed_silences"
DELIVERY_SESSIONS = "delivery_spells"

LATE_AFTER_HOURS = 3
SILENT_AFTER_HOURS = 48


def update_archive(release: Release, hourly: DataFrame, period: str) -> None:
    """Append forecasts that are not yet archived, scanning only the batch's partitions."""
    partitioning = SlicedPartitioning(
        "validity_date_and_time", release.period(HOURLY_ARCHIVE, period)
    )
    # Co-locate all hours of a forecast issue, which compresses much better.
    slices = Slices(hourly, partitioning.column, ["pc_sect", "issued_at"])
    new_df = slices.thin_crowds(hourly, DataFrame.distinct)
    if HOURLY_ARCHIVE in release:
        new_df = not_among(
            new_df, release.read(HOURLY_ARCHIVE, partitioning.partitions_of(hourly))
        )
    release.append(
        HOURLY_ARCHIVE, slices.deal(new_df).distinct().drop(SLICE), partitioning
    )


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return the row count, distinct sector count and latest issue time per valid date."""
    return archive_df.groupBy(
        to_calendar_date("validity_date_and_time").alias("v_date")
    ).agg(
        count("*").alias("stored_rows"),
        count_distinct("pc_sect").alias("sectors"),
        F.max("issued_at").alias("newest_issue"),
    )


def feed_freshness(
    feed_df: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Aggregate row counts and delay since issue per delivery hour, for batch or streaming input."""
    issued_at = col("issued_at")
    delivered_at = col("delivered_at")
    max_delay = floor(interval_to_seconds(F.max(delivered_at - issued_at))).cast("long")
    return feed_df.groupBy(hour_start("delivered_at").alias("delivery_hour")).agg(
        count("*").alias("delivered_rows"),
        count_if(issued_at.isNull()).alias("undated_rows"),
        count_if(delivered_at - issued_at > hours(late_after_hours)).alias("late_rows"),
        max_delay.alias("max_delay_seconds"),
    )


def update_freshness(release: Release, counts: DataFrame, period: str) -> None:
    """Upsert the running counts for the hours updated by a batch. Counts never decrease."""
    partitioning = Partitioning("delivery_hour", period)
    with ScratchScope() as scratch:
        upsert_latest(
            release,
            FEED_FRESHNESS,
            scratch.materialize(counts),
            ["delivery_hour"],
            partitioning,
        )


def update_silences(release: Release, deliveries: DataFrame, period: str) -> None:
    """Merge a batch into each sector's delivery sessions and recompute the gaps that follow them.

    The stored state is one row per session, which is too small to need partitioning.
    """
    gap_threshold = hours(SILENT_AFTER_HOURS)
    last_at = col("last_at")
    bounds_aggs = F.min("first_at").alias("first_at"), F.max(last_at).alias("last_at")
    # The gap threshold exceeds a day, so pre-aggregate each sector-day to its first and last delivery.
    intervals_df = (
        deliveries.selectExpr(
            "pc_sect", "delivered_at AS first_at", "delivered_at AS last_at"
        )
        .groupBy("pc_sect", to_calendar_date("first_at").alias("day"))
        .agg(*bounds_aggs)
        .drop("day")
    )
    if DELIVERY_SESSIONS in release:
        intervals_df = intervals_df.unionByName(release.read(DELIVERY_SESSIONS))
    sector_window = Window.partitionBy("pc_sect").orderBy("first_at")
    prev_delivery_at = F.max(last_at).over(
        sector_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions_df = (
        intervals_df.withColumn(
            "ends_silence", col("first_at") - prev_delivery_at >= gap_threshold
        )
        .withColumn("spell", count_if("ends_silence").over(sector_window))
        .groupBy("pc_sect", "spell")
        .agg(*bounds_aggs)
    )
    sessions_df = release.replace(DELIVERY_SESSIONS, sessions_df.drop("spell"))
    gaps_df = (
        sessions_df.withColumn("resumed_at", lead("first_at").over(sector_window))
        .filter(sessions_df.select(F.max(last_at)).scalar() - last_at >= gap_threshold)
        .select("pc_sect", last_at.alias("silent_since"), "resumed_at")
    )
    release.replace(FEED_SILENCES, gaps_df)


def run_stream_hourly_archive(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the hourly feed into a deduplicated archive, no matter how late duplicates arrive."""
    job = StreamJob(spark, data_dir, **settings)
    snapshot = job.run(
        HOURLY_ARCHIVE,
        job.feed(HOURLY_FEED).select(HOURLY_FORECAST_COLS),
        update_archive,
    )
    return summarize_archive(snapshot.read(HOURLY_ARCHIVE))


def run_stream_feed_freshness(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the hourly feed and track volume and latency per delivery hour.

    Running counts are kept in Spark's state store: one small row per hour, regardless of volume.
    """
    job = StreamJob(spark, data_dir, **settings)
    counts = feed_freshness(job.feed(HOURLY_FEED))
    return job.run(FEED_FRESHNESS, counts, update_freshness, "update").read(
        FEED_FRESHNESS
    )


def run_stream_feed_silences(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the daily feed and list each sector's delivery gaps of 48 hours or more.

    The feed's latest delivery is used as the current time. ``resumed_at`` is null for ongoing gaps.
    """
    job = StreamJob(spark, data_dir, **settings)
    deliveries = (
        job.feed(DAILY_FEED)
        .filter("pc_sect IS NOT NULL")
        .select("pc_sect", "delivered_at")
    )
    return job.run(FEED_SILENCES, deliveries, update_silences).read(FEED_SILENCES)
