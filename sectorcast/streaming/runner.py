"""Write a stream to a warehouse with exactly-once semantics.

Forecasts can arrive weeks late and must never be dropped, so a watermark cannot be used to evict
them from Spark's state store. Jobs instead keep this state in warehouse tables partitioned by valid
date, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sectorcast.schemas import create_empty_df
from sectorcast.sources.tables import read_feed_stream
from sectorcast.sources.warehouse import Release, Snapshot, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """Source, sink and trigger configuration for a streaming job.

    ``target`` holds the tables and checkpoint; rerunning with the same target resumes the job.
    ``every`` is the trigger interval, e.g. ``"1 minute"``; if unset, the job stops once caught up.
    ``period`` is the partition granularity, and therefore the smallest unit a batch rewrites.
    """

    spark: SparkSession
    data_dir: str
    target: str | None = None
    files_per_batch: int | None = None
    every: str | None = None
    period: str = "day"

    def feed(self, name: str) -> DataFrame:
        """Read the named feed from ``data_dir`` as a streaming DataFrame."""
        return read_feed_stream(self.spark, self.data_dir, name, self.files_per_batch)

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Release, DataFrame, str], None],
        output_mode: str = "append",
    ) -> Snapshot:
        """Run ``process_batch(release, batch_df, period)`` per batch and return the final snapshot.

        The batch ID is published atomically with the tables, making writes idempotent. If Spark
        replays a batch after a crash between publishing and checkpointing, it is not reapplied.
        """
        warehouse = Warehouse(self.spark, self.target)
        checkpoint_dir = warehouse.root / "checkpoints" / name

        def read_query_id() -> str:
            """Read the query ID that scopes batch IDs, which restart at 0 with a new checkpoint."""
            return json.loads((checkpoint_dir / "metadata").read_text())["id"]

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= warehouse.snapshot().progress(read_query_id(), -1):
                # Force evaluation: a stateful query only commits its state if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with warehouse.release() as release:
                process_batch(release, batch_df, self.period)
                release.record_progress(read_query_id(), batch_id)

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(publish_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if warehouse.snapshot().progress(read_query_id()) is None:
            # A feed with no files triggers no batches, but the tables must still exist for readers.
            with warehouse.release() as release:
                process_batch(
                    release, create_empty_df(self.spark, stream_df.schema), self.period
                )
        return warehouse.snapshot()
