"""Detect skewed keys and salt joins on them to avoid overloading a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from sectorcast.operators.latest import drop_null_keys
from sectorcast.parallel import shuffle_partitions, spread
from sectorcast.sources.scratch import materialize

MAX_MATCHES_PER_KEY = 64

_SALT_BUCKETS_PER_TASK = 4


def find_skewed_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the non-null keys that have more than ``max_rows`` rows, with their ``count``."""
    return drop_null_keys(df, keys).groupBy(*keys).count().filter(f"count > {max_rows}")


def has_skewed_key(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether any non-null key has more than ``max_rows`` rows. Only counts are shuffled."""
    return not find_skewed_keys(df, keys, max_rows).isEmpty()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_partners: int = MAX_MATCHES_PER_KEY,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner join two DataFrames, salting skewed keys to distribute their output across tasks.

    Adaptive query execution splits join partitions with large inputs, but not those that only fan
    out in the join. For a key with more than ``max_partners`` right rows, those rows are hashed
    into salt buckets and the left rows are replicated to every bucket. Falls back to a plain join
    if no key is skewed.
    """
    keys = list(keys)
    skewed_keys = find_skewed_keys(right, keys, max_partners)
    if skewed_keys.isEmpty():
        return left.join(right if may_broadcast else right.hint("merge"), keys)

    # A few salt buckets per task balance the hash distribution; more would only add replication.
    num_tasks = (
        f"least(ceil(count / {max_partners}), {shuffle_partitions(left.sparkSession)})"
    )
    salt_counts = materialize(
        skewed_keys.selectExpr(
            *keys, f"{num_tasks} * {_SALT_BUCKETS_PER_TASK} AS _slices"
        )
    )
    num_salts = expr("coalesce(_slices, 1)")
    join_sides = [
        (left, explode(sequence(lit(0), num_salts - 1))),
        (right, pmod(xxhash64(*right.columns), num_salts)),
    ]
    salted_left, salted_right = (
        spread(
            df.join(salt_counts, keys, "left").withColumn("_slice", salt),
            *keys,
            "_slice",
        )
        for df, salt in join_sides
    )
    return salted_left.join(salted_right.hint("merge"), [*keys, "_slice"]).drop(
        "_slice", "_slices"
    )
