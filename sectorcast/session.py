"""SparkSession factory and default configuration for the sectorcast jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance settings only: every job returns the same rows without them.
DEFAULT_SPARK_CONF = {
    # Split join partitions skewed by a hot sector, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Batches and reports rerun the same stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The feeds compress to a few bytes per row, so split even small files across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, overridden by ``settings``."""
    config = {"spark.app.name": "sectorcast", **DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.config(map=config).getOrCreate()
