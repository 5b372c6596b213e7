"""Skew-tolerant window functions and as-of lookups over per-key event histories.

A window over a sector's dates has at most one row per date, but a window over the issues or
deliveries of one forecast is unbounded. When a key is skewed, events are therefore partitioned by
hour as well, and the per-key window processes only one summary row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lead, lit

from sectorcast.functions.clock import hour_start
from sectorcast.operators.skew import has_skewed_key

MAX_WINDOW_ROWS = 50_000


def with_history(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    by_hour: bool,
) -> DataFrame:
    """Add each event's running count, running maximum and next event time within its key.

    Events must be unique per key and ``time_col``, which must be non-null. ``earlier_events``
    counts the key's preceding events, ``earlier_max`` is their maximum ``value_col`` and
    ``next_time`` is the time of the following event. ``by_hour`` partitions each key by hour at the
    cost of two extra shuffles and does not change the result.
    """
    if not by_hour:
        key_window = Window.partitionBy(*keys).orderBy(time_col)
        return events.withColumns(
            _history_columns(key_window, lit(1), value_col, time_col)
        )

    events = events.withColumn("_hour", hour_start(time_col))
    hourly_summaries = events.groupBy(*keys, "_hour").agg(
        count("*").alias("_events"),
        F.max(value_col).alias(value_col),
        F.min(time_col).alias(time_col),
    )
    history_cols = _history_columns(
        Window.partitionBy(*keys).orderBy(time_col), col("_events"), value_col, time_col
    )
    hourly_history = hourly_summaries.select(
        *keys,
        "_hour",
        *[column.alias(f"_{name}") for name, column in history_cols.items()],
    )
    return (
        with_history(events, [*keys, "_hour"], time_col, value_col, by_hour=False)
        .join(hourly_history, [*keys, "_hour"])
        .select(
            *events.drop("_hour").columns,
            expr("earlier_events + _earlier_events AS earlier_events"),
            greatest("earlier_max", "_earlier_max").alias("earlier_max"),
            coalesce("next_time", "_next_time").alias("next_time"),
        )
    )


def get_max_as_of(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return the maximum event value at or before each distinct key and time in ``queries``.

    Queries are unioned with the events and resolved with a window, which avoids joining each query
    to every event of its key.
    """
    query_times = queries.select(*keys, time_col, lit(True).alias("_asked"))
    combined = events.select(*keys, time_col, value_col).unionByName(
        query_times, allowMissingColumns=True
    )
    is_skewed = has_skewed_key(combined, keys, max_window_rows)
    timeline = combined.groupBy(*keys, time_col).agg(
        F.max(value_col).alias(value_col), F.max("_asked").alias("_asked")
    )
    return (
        with_history(timeline, keys, time_col, value_col, by_hour=is_skewed)
        .filter("_asked")
        .select(*keys, time_col, greatest(value_col, "earlier_max").alias(value_col))
    )


def _history_columns(
    window: WindowSpec, event_count: Column, value_col: str, time_col: str
) -> dict[str, Column]:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        "earlier_events": coalesce(F.sum(event_count).over(preceding_rows), lit(0)),
        "earlier_max": F.max(value_col).over(preceding_rows),
        "next_time": lead(time_col).over(window),
    }
