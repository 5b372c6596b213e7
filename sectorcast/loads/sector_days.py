"""Incremental upsert of delivery batches into the sector-day fact table.

The temperature delta depends on the sector's previous date, regardless of the gap between them. A
small table of each sector's consecutive date ranges is used to look up the dates adjacent to a
delivery. A batch therefore rewrites only its own dates and the next ones, reads the previous ones,
and skips the rest of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, lag, lead, struct, when

from sectorcast import schemas
from sectorcast.loads.deliveries import load_pending_batches
from sectorcast.loads.upsert import revise_means
from sectorcast.operators.latest import SECTOR_DAY_KEYS, drop_null_keys
from sectorcast.plans.forecasts import with_temperature_delta
from sectorcast.sources.scratch import ScratchScope
from sectorcast.sources.tables import read_daily, read_hourly
from sectorcast.sources.warehouse import Partitioning, Release, Warehouse

SECTOR_DAY_FACTS_TABLE = "sector_day_facts"
DATE_RUNS_TABLE = "sector_date_runs"
DAILY_VALUE_COLUMNS = ["issued_at", "max_temperature_day", "min_temperature_night"]

# A change in any of these columns updates the row's last_changed_batch.
_TRACKED_COLUMNS = [
    *DAILY_VALUE_COLUMNS,
    "avg_temperature_day",
    "past_day_temperature_delta",
]


def merge_sector_days(
    release: Release,
    batch: int,
    daily: DataFrame,
    hourly: DataFrame,
    period: str = "day",
) -> set[str]:
    """Merge one batch of both feeds into ``sector_day_facts`` and return the rewritten partitions.

    The merge is idempotent, and the result matches a full rebuild from all rows received so far.
    """
    partitioning = Partitioning("validity_date", period)
    if SECTOR_DAY_FACTS_TABLE not in release:
        release.create(SECTOR_DAY_FACTS_TABLE, schemas.SECTOR_DAY_FACT, partitioning)
    incoming_df = schemas.conform_to_schema(
        drop_null_keys(daily, SECTOR_DAY_KEYS).select(
            *SECTOR_DAY_KEYS, *DAILY_VALUE_COLUMNS
        ),
        schemas.SECTOR_DAY_FACT,
    ).select(*SECTOR_DAY_KEYS, _forecast_struct())
    means_df, affected_partitions = revise_means(
        release, hourly, period, also_for=incoming_df
    )
    if not affected_partitions:
        return affected_partitions

    runs_df = _extend_date_runs(release, incoming_df)
    updates_df = means_df.unionByName(incoming_df, allowMissingColumns=True)
    with ScratchScope() as scratch:
        lookback_partitions = set()
        if release.partitions(SECTOR_DAY_FACTS_TABLE):
            updates_df = scratch.materialize(
                _with_adjacent_dates(_max_per_sector_day(updates_df), runs_df)
            )
            batch_keys_df, previous_keys_df, next_keys_df = (
                updates_df.selectExpr(
                    "pc_sect", f"{date_col} AS validity_date"
                ).dropna()
                for date_col in ("validity_date", "previous_date", "next_date")
            )
            affected_partitions, lookback_partitions = partitioning.partitions_of(
                batch_keys_df.union(next_keys_df)
            ), partitioning.partitions_of(previous_keys_df)
            updates_df = updates_df.drop("previous_date", "next_date").unionByName(
                next_keys_df, True
            )
        existing_df = release.read(SECTOR_DAY_FACTS_TABLE, affected_partitions)
        lookback_df = release.read(
            SECTOR_DAY_FACTS_TABLE, lookback_partitions - affected_partitions
        )
        facts_df = _merge_facts(existing_df, updates_df, lookback_df, batch)
        release.replace_partitions(
            SECTOR_DAY_FACTS_TABLE, facts_df, partitioning, affected_partitions
        )
    return release.written_partitions(SECTOR_DAY_FACTS_TABLE)


def _forecast_struct() -> Column:
    return struct(*DAILY_VALUE_COLUMNS).alias("forecast")


def _max_per_sector_day(df: DataFrame) -> DataFrame:
    value_cols = df.drop(*SECTOR_DAY_KEYS).columns
    return df.groupBy(SECTOR_DAY_KEYS).agg(
        *[F.max(name).alias(name) for name in value_cols]
    )


def _extend_date_runs(release: Release, incoming_df: DataFrame) -> DataFrame:
    """Merge the incoming dates into each sector's runs of consecutive dates (gaps and islands).

    The number of runs per sector is bounded by the number of calendar dates.
    """
    run_exprs = "pc_sect", "validity_date AS first_date", "validity_date AS last_date"
    if DATE_RUNS_TABLE in release:
        existing_df = release.read(DATE_RUNS_TABLE)
    else:
        existing_df = release.read(SECTOR_DAY_FACTS_TABLE).selectExpr(*run_exprs)
    sector_window = Window.partitionBy("pc_sect").orderBy("first_date")
    max_previous_date = F.max("last_date").over(
        sector_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_df = (
        existing_df.union(incoming_df.selectExpr(*run_exprs).distinct())
        .withColumn("follows_gap", datediff("first_date", max_previous_date) > 1)
        .withColumn("run", count_if("follows_gap").over(sector_window))
        .groupBy("pc_sect", "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return release.replace(DATE_RUNS_TABLE, runs_df.drop("run"))


def _with_adjacent_dates(days_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Keep the sector-days that have a fact row, adding ``previous_date`` and ``next_date``."""
    sector_window = Window.partitionBy("pc_sect").orderBy("first_date")
    runs_df = runs_df.withColumns(
        {
            "before": lag("last_date").over(sector_window),
            "after": lead("first_date").over(sector_window),
        }
    )
    matched_df = days_df.join(runs_df, "pc_sect").filter(
        "validity_date BETWEEN first_date AND last_date"
    )
    return matched_df.selectExpr(
        *days_df.columns,
        "if(validity_date > first_date, validity_date - 1, before) AS previous_date",
        "if(validity_date < last_date, validity_date + 1, after) AS next_date",
    )


def _merge_facts(
    existing_df: DataFrame, updates_df: DataFrame, lookback_df: DataFrame, batch: int
) -> DataFrame:
    """Apply ``updates_df`` to the existing facts, recomputing the delta only for updated rows."""
    old_values = struct(
        struct(*_TRACKED_COLUMNS).alias("tracked"), "prev_avg", "last_changed_batch"
    )
    existing_df = existing_df.select(
        *SECTOR_DAY_KEYS, _forecast_struct(), old_values.alias("old")
    )
    # Combine existing rows, incoming rows and new means in one aggregation to avoid two joins.
    merged_df = _max_per_sector_day(
        updates_df.selectExpr("*", "true AS has_news").unionByName(existing_df, True)
    )
    merged_df = merged_df.filter("forecast IS NOT NULL").withColumn(
        "avg_temperature_day",
        expr("nvl2(hours, daily_avg, old.tracked.avg_temperature_day)"),
    )
    merged_df = merged_df.unionByName(
        lookback_df.select(*SECTOR_DAY_KEYS, "avg_temperature_day"), True
    )
    delta_col = "past_day_temperature_delta"
    facts_df = with_temperature_delta(merged_df, mean="avg_temperature_day").filter(
        "forecast IS NOT NULL"
    )
    facts_df = facts_df.selectExpr(
        *SECTOR_DAY_KEYS,
        "forecast.*",
        "avg_temperature_day",
        "if(has_news, prev_avg, old.prev_avg) AS prev_avg",
        f"if(has_news, {delta_col}, old.tracked.{delta_col}) AS {delta_col}",
        "old",
    )
    is_unchanged = struct(*_TRACKED_COLUMNS).eqNullSafe(col("old.tracked"))
    last_changed = when(is_unchanged, col("old.last_changed_batch")).otherwise(batch)
    return facts_df.withColumn("last_changed_batch", last_changed)


def run_incremental_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[str] = ("2024-03-01", "2024-03-15", "2024-03-25"),
    period: str = "day",
) -> DataFrame:
    """Incrementally upsert the sector-day facts, one delivery batch at a time."""
    warehouse = Warehouse(spark, target)
    feeds = read_daily(spark, data_dir), read_hourly(spark, data_dir)
    load_pending_batches(
        warehouse,
        SECTOR_DAY_FACTS_TABLE,
        partial(merge_sector_days, period=period),
        feeds,
        cutoffs,
    )
    return warehouse.read(SECTOR_DAY_FACTS_TABLE).drop("prev_avg")
