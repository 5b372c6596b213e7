"""Streaming weather alerts from the daily feed. ``settings`` are passed to ``StreamJob``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, struct

from sectorcast import schemas
from sectorcast.functions.weather import FOG_THRESHOLD_M, FROST_THRESHOLD_C, fog_level
from sectorcast.functions.wind import is_risky_wind, wind_category
from sectorcast.loads.deliveries import filter_delivered_between
from sectorcast.operators.latest import (
    SECTOR_DAY_KEYS,
    get_max_per_key,
    get_ranking_columns,
    drop_null_keys,
)
from sectorcast.operators.skew import has_skewed_key, salted_join
from sectorcast.operators.timeline import MAX_WINDOW_ROWS, with_history
from sectorcast.sources.tables import DAILY_FEED, read_table
from sectorcast.sources.warehouse import Partitioning, Release
from sectorcast.streaming.current import CURRENT_DAILY, update_current_daily
from sectorcast.streaming.runner import StreamJob

FOG_ALERT_LOG = "fog_alert_log"
FOG_DELIVERIES = "fog_deliveries"
SITE_WARNINGS = "site_warnings"

_FOG_FORECAST_COLS = get_ranking_columns(
    schemas.DAILY, ["wind_speed_approx_local_midnight"]
)
_DELIVERY_KEYS = [*SECTOR_DAY_KEYS, "delivered_at"]


def fog_alert_changes(
    deliveries: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return the fog level changes per sector, date and delivery time. The initial level is 0."""
    deduped_df = get_max_per_key(deliveries, _DELIVERY_KEYS, _FOG_FORECAST_COLS).select(
        *_DELIVERY_KEYS, struct(*_FOG_FORECAST_COLS).alias("arrived")
    )
    is_skewed = has_skewed_key(deliveries, SECTOR_DAY_KEYS, max_window_rows)
    return (
        with_history(
            deduped_df, SECTOR_DAY_KEYS, "delivered_at", "arrived", by_hour=is_skewed
        )
        .withColumns(
            {"old": col("earlier_max"), "new": greatest("earlier_max", "arrived")}
        )
        .select(
            *_DELIVERY_KEYS,
            _fog_level_column("old"),
            _fog_level_column("new"),
            "new.issued_at",
        )
        .filter("old_level != new_level")
    )


def _fog_level_column(struct_col: str) -> Column:
    visibility = col(f"{struct_col}.visibility_approx_local_midnight")
    wind = wind_category(f"{struct_col}.wind_speed_approx_local_midnight")
    return fog_level(visibility, wind).alias(f"{struct_col}_level")


def update_fog_alerts(release: Release, deliveries: DataFrame, period: str) -> None:
    """Append a batch's fog level changes to the alert log.

    Out-of-order data (delivered at or before the latest processed delivery) can invalidate later
    log entries. In that case, the affected partitions are recomputed from all their deliveries.
    """
    partitioning = Partitioning("validity_date", period)
    is_first_batch = FOG_DELIVERIES not in release
    appended_df = release.append(
        FOG_DELIVERIES,
        get_max_per_key(deliveries, _DELIVERY_KEYS, _FOG_FORECAST_COLS),
        partitioning,
    )
    affected_partitions = release.written_partitions(FOG_DELIVERIES)
    history_df = (
        appended_df
        if is_first_batch
        else release.read(FOG_DELIVERIES, affected_partitions)
    )
    time_range = appended_df.selectExpr(
        "string(min(delivered_at))", "string(max(delivered_at))"
    ).first()
    earliest, latest = (timestamp or "" for timestamp in time_range)
    high_water_mark = release.progress(FOG_ALERT_LOG, "")
    if is_first_batch or earliest <= high_water_mark:
        release.replace_partitions(
            FOG_ALERT_LOG,
            fog_alert_changes(history_df),
            partitioning,
            affected_partitions,
        )
    else:
        changes_df = fog_alert_changes(
            history_df.join(
                appended_df.select(SECTOR_DAY_KEYS), SECTOR_DAY_KEYS, "semi"
            )
        )
        release.append(
            FOG_ALERT_LOG,
            filter_delivered_between(changes_df, earliest, None),
            partitioning,
        )
    release.record_progress(FOG_ALERT_LOG, max(high_water_mark, latest))


def site_warnings(current_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return each site's dates with risky wind, fog or frost in its sector's current forecasts."""
    has_risky_wind = is_risky_wind("wind_speed_approx_local_midday") | is_risky_wind(
        "wind_speed_approx_local_midnight"
    )
    hazards_df = current_df.select(
        *SECTOR_DAY_KEYS,
        "issued_at",
        has_risky_wind.alias("wind"),
        expr(f"(visibility_approx_local_midnight < {FOG_THRESHOLD_M}) IS TRUE AS fog"),
        expr(f"(min_temperature_night < {FROST_THRESHOLD_C}) IS TRUE AS frost"),
    ).filter("wind OR fog OR frost")
    warnings_df = salted_join(
        hazards_df, sites_df.select("pc_sect", "site_id"), ["pc_sect"]
    )
    return warnings_df.select(
        "site_id", "validity_date", "issued_at", "wind", "fog", "frost"
    )


def run_stream_fog_alert_changes(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the daily feed and log each time a fog alert is raised, changed or cleared.

    Changes are sequenced by ``delivered_at``, regardless of file arrival order.
    """
    job = StreamJob(spark, data_dir, **settings)
    valid_df = drop_null_keys(job.feed(DAILY_FEED), SECTOR_DAY_KEYS)
    stream_df = valid_df.select(*SECTOR_DAY_KEYS, *_FOG_FORECAST_COLS, "delivered_at")
    return job.run(FOG_ALERT_LOG, stream_df, update_fog_alerts).read(FOG_ALERT_LOG)


def run_stream_site_warnings(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream the daily feed and maintain wind, fog and frost warnings for each company site."""
    job = StreamJob(spark, data_dir, **settings)
    sites_df = read_table(spark, data_dir, "company_sites")

    def update_warnings(release: Release, daily: DataFrame, period: str) -> None:
        affected_partitions = update_current_daily(release, daily, period)
        warnings_df = site_warnings(
            release.read(CURRENT_DAILY, affected_partitions), sites_df
        )
        partitioning = Partitioning("validity_date", period)
        release.replace_partitions(
            SITE_WARNINGS, warnings_df, partitioning, affected_partitions
        )

    return job.run(SITE_WARNINGS, job.feed(DAILY_FEED), update_warnings).read(
        SITE_WARNINGS
    )
