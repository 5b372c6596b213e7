"""Streaming jobs that maintain the latest forecasts and the tables derived from them.

Each job upserts a batch into its current forecasts and recomputes its output for the affected
partitions. Superseded values are therefore fully replaced, and results do not depend on arrival
order. Every job passes its ``settings`` to ``StreamJob``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from sectorcast import schemas
from sectorcast.functions.geo import with_coordinates
from sectorcast.functions.weather import FOG_THRESHOLD_M, TEMPERATURE_SHOCK_THRESHOLD_C
from sectorcast.loads.sector_days import (
    DAILY_VALUE_COLUMNS,
    SECTOR_DAY_FACTS_TABLE,
    merge_sector_days,
)
from sectorcast.loads.upsert import upsert_latest, revise_means
from sectorcast.operators.hourly import HOURLY_FORECAST_COLS
from sectorcast.operators.latest import (
    SECTOR_DAY_KEYS,
    SECTOR_TIME_KEYS,
    get_max_per_key,
    get_ranking_columns,
)
from sectorcast.sources.tables import DAILY_FEED, HOURLY_FEED, THREE_HOURLY_FEED
from sectorcast.sources.warehouse import Partitioning, Release
from sectorcast.streaming.runner import StreamJob

CURRENT_DAILY = "current_daily"
CURRENT_THREE_HOURLY = "current_three_hourly"
DAILY_MEANS = "daily_means"
ACTIVE_SHOCKS = "standing_shocks"
VISIBILITY_BOARD = "visibility_board"


def update_current_daily(release: Release, daily: DataFrame, period: str) -> set[str]:
    """Upsert daily rows into ``current_daily`` and return the affected partitions."""
    partitioning = Partitioning("validity_date", period)
    return upsert_latest(
        release,
        CURRENT_DAILY,
        daily.select(schemas.DAILY.names),
        SECTOR_DAY_KEYS,
        partitioning,
    )


def update_daily_means(release: Release, hourly: DataFrame, period: str) -> None:
    """Upsert the daily means. A revised hourly value overwrites the previous one, even if null."""
    means_df, affected_partitions = revise_means(release, hourly, period)
    if DAILY_MEANS in release:
        existing_df = release.read(DAILY_MEANS, affected_partitions)
        combined_df = means_df.selectExpr("*", "true AS is_new").union(
            existing_df.selectExpr("*", "false")
        )
        means_df = get_max_per_key(
            combined_df, SECTOR_DAY_KEYS, ["is_new", "hours", "daily_avg"]
        ).drop("is_new")
    release.replace_partitions(
        DAILY_MEANS,
        means_df,
        Partitioning("validity_date", period),
        affected_partitions,
    )


def update_shocks(release: Release, both_feeds: DataFrame, period: str) -> None:
    """Insert, update and delete temperature shocks in the affected partitions.

    In ``both_feeds``, rows from one feed have a null in the other feed's time column.
    """
    affected_partitions = merge_sector_days(
        release, release.number, both_feeds, both_feeds, period
    )
    facts_df = release.read(SECTOR_DAY_FACTS_TABLE, affected_partitions)
    shocks_df = facts_df.filter(
        col("past_day_temperature_delta") > TEMPERATURE_SHOCK_THRESHOLD_C
    ).selectExpr(
        *SECTOR_DAY_KEYS,
        "avg_temperature_day AS daily_avg",
        "prev_avg",
        "past_day_temperature_delta",
    )
    partitioning = Partitioning("validity_date", period)
    release.replace_partitions(
        ACTIVE_SHOCKS, shocks_df, partitioning, affected_partitions
    )


def visibility_board(three_hourly: DataFrame) -> DataFrame:
    """Aggregate current forecasts per valid time: sector count, fog count and worst visibility."""
    return (
        three_hourly.filter("visibility >= 0")
        .groupBy("validity_date_and_time")
        .agg(
            count("*").alias("sectors"),
            count_if(col("visibility") < FOG_THRESHOLD_M).alias("low_sectors"),
            F.min("visibility").alias("worst_visibility"),
            F.min(struct("visibility", "pc_sect"))["pc_sect"].alias("worst_sect"),
        )
    )


def update_visibility_board(
    release: Release, three_hourly: DataFrame, period: str
) -> None:
    """Upsert a batch and recompute the visibility board for the affected partitions."""
    partitioning = Partitioning("validity_date_and_time", period)
    affected_partitions = upsert_latest(
        release, CURRENT_THREE_HOURLY, three_hourly, SECTOR_TIME_KEYS, partitioning
    )
    board_df = visibility_board(release.read(CURRENT_THREE_HOURLY, affected_partitions))
    release.replace_partitions(
        VISIBILITY_BOARD, board_df, partitioning, affected_partitions
    )


def run_stream_latest_daily(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the daily feed and maintain the latest forecast for each sector and date."""
    job = StreamJob(spark, data_dir, **settings)
    snapshot = job.run(CURRENT_DAILY, job.feed(DAILY_FEED), update_current_daily)
    return with_coordinates(snapshot.read(CURRENT_DAILY))


def run_stream_daily_mean_temperature(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the hourly feed and maintain each sector's daily means as hourly values are revised."""
    job = StreamJob(spark, data_dir, **settings)
    snapshot = job.run(
        DAILY_MEANS,
        job.feed(HOURLY_FEED).select(HOURLY_FORECAST_COLS),
        update_daily_means,
    )
    return snapshot.read(DAILY_MEANS).withColumnRenamed("validity_date", "v_date")


def run_stream_temperature_shocks(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream both feeds and maintain the temperature shocks that still apply after revisions."""
    job = StreamJob(spark, data_dir, **settings)
    daily = job.feed(DAILY_FEED).select(*SECTOR_DAY_KEYS, *DAILY_VALUE_COLUMNS)
    hourly = job.feed(HOURLY_FEED).select(HOURLY_FORECAST_COLS)
    both_feeds = daily.unionByName(hourly, allowMissingColumns=True)
    return job.run(ACTIVE_SHOCKS, both_feeds, update_shocks).read(ACTIVE_SHOCKS)


def run_stream_visibility_board(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the three-hourly feed and maintain a visibility summary for each valid time."""
    job = StreamJob(spark, data_dir, **settings)
    ranking_cols = get_ranking_columns(schemas.THREE_HOURLY, ["visibility"])
    stream_df = job.feed(THREE_HOURLY_FEED).select(*SECTOR_TIME_KEYS, *ranking_cols)
    return job.run(VISIBILITY_BOARD, stream_df, update_visibility_board).read(
        VISIBILITY_BOARD
    )
