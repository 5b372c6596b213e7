"""Split a feed into incremental batches by delivery time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from sectorcast import schemas
from sectorcast.functions.clock import to_calendar_date
from sectorcast.parallel import in_parallel
from sectorcast.sources.warehouse import Warehouse


def filter_delivered_between(
    feed: DataFrame, since: str | None, before: str | None
) -> DataFrame:
    """Return rows delivered in ``[since, before)``, given as ISO dates or times. None is unbounded."""
    if since is not None:
        feed = feed.filter(col("delivered_at") >= lit(since).cast(schemas.TIME))
    if before is not None:
        feed = feed.filter(col("delivered_at") < lit(before).cast(schemas.TIME))
    return feed


def load_pending_batches(
    warehouse: Warehouse,
    job_name: str,
    merge_fn: Callable[..., object],
    feeds: Sequence[DataFrame],
    cutoffs: Sequence[str],
) -> None:
    """Call ``merge_fn(release, batch_number, *batch_dfs)`` for every batch with unloaded rows.

    Batch 1 ends at the first cutoff, batch 2 at the second, and the last batch is unbounded. Each
    is committed atomically with a checkpoint of the loaded row counts per feed and delivery day. A
    restart resumes from the earliest day with more rows than were checkpointed, however old that
    day is and even if the cutoffs have changed. That day's already loaded rows are replayed, so
    ``merge_fn`` must be idempotent.
    """
    if any(a >= b for a, b in pairwise(map(datetime.fromisoformat, cutoffs))):
        raise ValueError(f"cutoffs must increase: {list(cutoffs)}")
    ends = [*cutoffs, None]
    delivered_counts = in_parallel(
        warehouse.spark, partial(_count_rows_by_day, ends=ends), feeds
    )
    loaded = warehouse.snapshot().progress(job_name)
    for batch_number, (before, *due) in enumerate(
        zip(ends, *delivered_counts), start=1
    ):
        # The initial batch runs even when empty, so that the tables are created.
        is_initial_load = not isinstance(loaded, list)
        loaded = [{} for _ in feeds] if is_initial_load else loaded
        start_days = list(map(_find_first_pending_day, loaded, due))
        if not is_initial_load and not any(start_days):
            continue
        batch_dfs = [
            filter_delivered_between(feed, since, before) if since else feed.limit(0)
            for feed, since in zip(feeds, start_days)
        ]
        loaded = [Counter(old) | Counter(new) for old, new in zip(loaded, due)]
        with warehouse.release() as release:
            merge_fn(release, batch_number, *batch_dfs)
            release.record_progress(job_name, loaded)


def _count_rows_by_day(
    feed: DataFrame, ends: Sequence[str | None]
) -> list[dict[str, int]]:
    """For each cutoff in ``ends``, count the rows delivered before it, by delivery day.

    The aggregate has one row per calendar day, so it is safe to collect to the driver.
    """
    delivered_at = col("delivered_at")
    counts = [count_if(delivered_at < lit(end).cast(schemas.TIME)) for end in ends[:-1]]
    grouped_by_day = feed.filter(delivered_at.isNotNull()).groupBy(
        to_calendar_date("delivered_at").cast("string")
    )
    rows = grouped_by_day.agg(*counts, count("*")).collect()
    return [{day: totals[index] for day, *totals in rows} for index in range(len(ends))]


def _find_first_pending_day(
    loaded: Mapping[str, int], due: Mapping[str, int]
) -> str | None:
    return min(
        (day for day, row_count in due.items() if row_count > loaded.get(day, 0)),
        default=None,
    )
