"""Corpus table readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import table_path

BROADCAST_BYTES = 8 << 20

_NUM_SALTS = 1024
_KEY_BYTES = 16

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast variable that also serializes its value's class, for executors without this package."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Value:
        """Deserialize a new copy of the value. Call this once per task."""
        return pickle.loads(self._pickled.value)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(col_name: str = "text") -> Column:
    """Replace nulls in a text column with the empty string, keeping the column name."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def to_valid_utf8(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD, keeping the column name."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with the empty string."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def is_held_out(folds: int, fold: int = 2, key: str = "doc_id") -> Column:
    """Return whether the CRC-32 of ``key``, cast to string, falls in ``fold``; false if null."""
    return (crc32(col(key).cast("string")) % folds).eqNullSafe(fold)


def text_digest() -> Column:
    """Hash the text. Combined with ``doc_id``, this distinguishes rows with null or duplicate ids."""
    return xxhash64(text_or_empty()).alias("digest")


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected_df`` on ``doc_id`` and ``digest``.

    The rejected keys are broadcast if their count is small enough. Otherwise the documents are
    shuffled once.
    """
    return _join_on_document_key(
        docs, materialize(rejected_df.select("doc_id", "digest").distinct()), "anti"
    )


def deduplicate_documents(docs: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` and ``digest`` in ``duplicate_keys_df``."""
    row_json = to_json(struct("*"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", text_digest()).orderBy(row_json)
    )
    duplicates_df = _join_on_document_key(docs, duplicate_keys_df, "semi")
    ranked_df = duplicates_df.select(
        struct("*").alias("row"), row_number.alias("place")
    )
    return ranked_df.filter("place = 1").select("row.*")


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    digest = xxhash64(coalesce(col("docs.text").cast("string"), lit("")))
    join_condition = [expr("docs.doc_id <=> keys.doc_id"), digest == col("keys.digest")]
    if keys_df.count() * _KEY_BYTES <= BROADCAST_BYTES:
        keys_df = broadcast(keys_df)
    return docs.alias("docs").join(keys_df.alias("keys"), join_condition, how)


def skew_safe_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if its measured size is within ``broadcast_bytes``. Otherwise
    ``df`` is salted with a hash of the ``salt_by`` column, and each lookup row is replicated once
    for every salt its key uses. Both inputs are read twice, so they should be materialized or cheap
    to recompute.
    """
    join_keys = list(join_keys)
    size_bytes = lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    if (size_bytes or 0) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), join_keys, "left")
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(_NUM_SALTS)))
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")
