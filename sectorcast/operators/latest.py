"""Deduplicate forecasts to their latest issue.

The row with the latest ``issued_at`` is kept. Ties are broken by the feed's subsequent columns in
schema order, with nulls lowest, so the result does not depend on input order or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sectorcast import schemas

SECTOR_DAY_KEYS = ["pc_sect", "validity_date"]
SECTOR_TIME_KEYS = ["pc_sect", "validity_date_and_time"]


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_cols`` of the top row per key, by descending ``order_cols``.

    Null keys are retained. Spark keeps one row per key in each task before the shuffle, so even a
    heavily reissued key costs only one shuffled row per task.
    """
    if len(order_cols) == 1:
        return df.groupBy(*keys).agg(F.max(order_cols[0]).alias(order_cols[0]))
    order_by = ", ".join(f"{name} DESC" for name in order_cols)
    row_num = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return (
        df.selectExpr(*keys, *order_cols, f"{row_num} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def get_ranking_columns(schema: StructType, columns: Sequence[str]) -> list[str]:
    """Return the schema's column names from ``issued_at`` through the last of ``columns``.

    Later columns only break ties between rows that match on all of these, so they can be pruned.
    """
    order_cols = schema.names[schema.names.index("issued_at") :]
    return order_cols[: max(map(order_cols.index, columns), default=0) + 1]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, using a filter that supports predicate pushdown."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def get_latest_records(
    df: DataFrame, schema: StructType, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the latest record for each key."""
    order_cols = [
        name for name in get_ranking_columns(schema, columns) if name not in keys
    ]
    return get_max_per_key(df, keys, order_cols).selectExpr(*keys, *columns)


def current_daily(daily: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest daily forecast per non-null sector and date."""
    return get_latest_records(
        drop_null_keys(daily, SECTOR_DAY_KEYS), schemas.DAILY, SECTOR_DAY_KEYS, columns
    )


def get_daily_versions(daily: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from one daily forecast per non-null sector, date and issue time."""
    keys = [*SECTOR_DAY_KEYS, "issued_at"]
    return get_latest_records(drop_null_keys(daily, keys), schemas.DAILY, keys, columns)


def current_three_hourly(three_hourly: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest three-hourly forecast per non-null sector and time."""
    return get_latest_records(
        drop_null_keys(three_hourly, SECTOR_TIME_KEYS),
        schemas.THREE_HOURLY,
        SECTOR_TIME_KEYS,
        columns,
    )
