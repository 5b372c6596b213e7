"""Scratch space for intermediate results, on shared storage that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from sectorcast.sources.files import HadoopPath, ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scratch_scope: ContextVar[ScratchScope | None] = ContextVar(
    "enclosing_steps", default=None
)


def create_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    """A new folder inside the one that ``spark.checkpoint.dir`` names."""
    return ManagedDirectory(HadoopPath(spark, _get_scratch_root(spark)), label)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so later joins broadcast the result only if it really is small. The table is
    kept by default, because a lazy result may read it at any time. Use ``ScratchScope`` for tables
    that no result depends on, and ``freeing_scratch`` when the caller writes the result itself.
    """
    if scope := _active_scratch_scope.get():
        return scope.materialize(frame)
    return _materialize(frame, create_scratch_dir(frame.sparkSession, "step"))


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the tables that this thread wrote with ``materialize`` inside the block."""
    with ScratchScope() as scope:
        token = _active_scratch_scope.set(scope)
        try:
            yield
        finally:
            _active_scratch_scope.reset(token)


class ScratchScope:
    """Context manager that tracks temporary scratch tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedDirectory] = {}

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._folders)

    def materialize(self, frame: DataFrame, **write_options: str) -> DataFrame:
        """Write ``frame`` to a scratch table owned by this scope and read it back."""
        folder = create_scratch_dir(frame.sparkSession, "step")
        materialized_df = _materialize(frame, folder, **write_options)
        self._folders[materialized_df] = folder
        return materialized_df

    def advance(self, previous_df: DataFrame, frame: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then delete the table behind ``previous_df``."""
        materialized_df = self.materialize(frame)
        self.free(previous_df)
        return materialized_df

    def free(self, *dfs: DataFrame) -> None:
        """Delete the scratch tables behind ``dfs``, skipping any that this scope does not own."""
        for df in dfs:
            if df in self._folders:
                self._folders.pop(df).remove()


def _materialize(
    frame: DataFrame, folder: ManagedDirectory, **write_options: str
) -> DataFrame:
    frame.write.options(**write_options).parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="sectorcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
