"""Incremental loads of new forecast issues, whose cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sectorcast.functions.clock import to_calendar_date
from sectorcast.operators.hourly import get_latest_hourly
from sectorcast.operators.latest import SECTOR_DAY_KEYS, get_max_per_key, drop_null_keys
from sectorcast.plans.forecasts import daily_means
from sectorcast.sources.warehouse import Partitioning, Release

HOURLY_ISSUES_TABLE = "hourly_issues"


def upsert_latest(
    release: Release,
    table: str,
    incoming_df: DataFrame,
    keys: Sequence[str],
    partitioning: Partitioning,
) -> set[str]:
    """Upsert the latest row per key into ``table`` and return the rewritten partitions.

    Existing and incoming rows are ranked by their non-key columns in order, ``issued_at`` first.
    The upsert is therefore idempotent and independent of arrival order: a late-arriving older issue
    never overwrites a newer one. Only partitions with incoming rows are read and rewritten. Rows
    with a null key are dropped.
    """
    candidates_df = drop_null_keys(incoming_df, keys)
    affected_partitions = set()
    if table in release:
        affected_partitions = partitioning.partitions_of(candidates_df)
        candidates_df = candidates_df.unionByName(
            release.read(table, affected_partitions)
        )
    order_cols = [name for name in incoming_df.columns if name not in keys]
    release.replace_partitions(
        table,
        get_max_per_key(candidates_df, keys, order_cols),
        partitioning,
        affected_partitions,
    )
    return release.written_partitions(table)


def revise_means(
    release: Release, hourly: DataFrame, period: str, also_for: DataFrame | None = None
) -> tuple[DataFrame, set[str]]:
    """Append hourly deliveries and return the affected ``daily_means`` and their partitions.

    ``also_for`` specifies additional sector-days to compute means for. The hourly feed is too large
    to rewrite its partitions on every batch, so its issues are appended to ``hourly_issues``. They
    are deduplicated to the latest issue on read, and only for the affected sector-days.
    """
    partitioning = Partitioning("validity_date_and_time", period)
    is_first_batch = HOURLY_ISSUES_TABLE not in release
    appended_df = release.append(
        HOURLY_ISSUES_TABLE, get_latest_hourly(hourly), partitioning
    )
    keys_df = _with_validity_date(appended_df).select(SECTOR_DAY_KEYS)
    partitions = release.written_partitions(HOURLY_ISSUES_TABLE)
    if also_for is not None:
        keys_df = keys_df.union(also_for.select(SECTOR_DAY_KEYS))
        partitions |= Partitioning("validity_date", period).partitions_of(also_for)
    if is_first_batch:
        return daily_means(appended_df), partitions
    issues_df = _with_validity_date(release.read(HOURLY_ISSUES_TABLE, partitions))
    affected_df = issues_df.join(keys_df.distinct(), SECTOR_DAY_KEYS, "semi")
    return daily_means(get_latest_hourly(affected_df)), partitions


def _with_validity_date(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn(
        "validity_date", to_calendar_date("validity_date_and_time")
    )
