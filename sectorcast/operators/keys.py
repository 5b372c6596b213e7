"""Generate surrogate keys without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

KEY_BUCKETS = 4096


def with_surrogate_key(
    df: DataFrame, key_col: str, above: Column | int = 0
) -> DataFrame:
    """Prepend a unique bigint ``key_col`` greater than ``above``. Input rows must be distinct.

    Rows are hashed into buckets and numbered in parallel, with each bucket using its own residue
    modulo ``KEY_BUCKETS``. Unlike a hash, the keys cannot collide; unlike
    ``monotonically_increasing_id``, they are deterministic across partitionings and task retries.
    """
    bucket = pmod(xxhash64(*df.columns), lit(KEY_BUCKETS))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*df.columns))
    return df.select(
        (row_number.cast("long") * KEY_BUCKETS - bucket + above).alias(key_col), "*"
    )
