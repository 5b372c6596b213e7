"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input schema, including any extra columns.

Null and empty texts fail the quality rules. If passed directly to a later stage, they form a single
duplicate group, are never flagged as contaminated, are left unchanged by PII removal, and are
packed as a single end-of-document token. Texts are never truncated. A null id, language or source
is treated as a regular value. Duplicate rows get the same result from every filter, and
deduplication keeps one of them. Empty input produces empty output.

Stages that send text to Python workers lower the session's Arrow batch size. This does not affect
the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorcast.llm.corpus import read_corpus
from sectorcast.llm.decontamination import drop_contaminated
from sectorcast.llm.packing import pack_for_training
from sectorcast.llm.quality_rules import drop_low_quality
from sectorcast.llm.sanitising import sanitise_documents
from sectorcast.llm.simhash import drop_near_duplicates
from sectorcast.sources.scratch import ScratchScope, freeing_scratch, materialize


def _configure_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size. Tasks process 1 MB chunks, so larger batches waste off-heap memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    _configure_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    _configure_small_batches(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that could reveal them."""
    _configure_small_batches(spark)
    return sanitise_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return the placement of each chunk."""
    _configure_small_batches(spark)
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the final stage's output.

    Each stage's output is materialized to shared storage as Parquet and deleted once the next
    stage's output is written. A cleaning stage's intermediate tables are deleted as soon as its own
    output is written.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with ScratchScope() as scope:
        for _, stage in cleaning_stages:
            with freeing_scratch():
                docs = scope.advance(docs, stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
