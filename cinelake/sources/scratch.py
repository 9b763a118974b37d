"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.location import Location

_RUN_FOLDER = f"cinelake-{uuid.uuid4().hex}"

_run_scratch_folders: list[ScratchFolder] = []
_active_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar(
    "scratch_folders", default=_run_scratch_folders
)


class ScratchFolder(Location):
    """A new folder of this run's own below the cluster's `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{_get_scratch_root(spark)}/{_RUN_FOLDER}/{name}")
        _active_scratch_folders.get().append(self)

    def discard(self) -> None:
        """Delete the directory. DataFrames that read from it can no longer be evaluated."""
        self._file_system.delete(self._hadoop_path, True)


def cleanup_scratch() -> None:
    """Delete this run's scratch directories. Call only after its results have been written."""
    folders = _active_scratch_folders.get()
    while folders:
        folders.pop().discard()


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    token = _active_scratch_folders.set([])
    try:
        yield
    finally:
        cleanup_scratch()
        _active_scratch_folders.reset(token)


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    folder: ScratchFolder | None = None,
) -> DataFrame:
    """Write `df` to scratch storage and read it back, with truncated lineage and a known size.

    The result belongs to `read_session` if given, otherwise to the DataFrame's own session.
    """
    folder = folder or ScratchFolder(df.sparkSession, "step")
    df.write.parquet(folder.path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder.path)


def materialize_and_count(
    df: DataFrame,
    read_session: SparkSession | None = None,
    where: Column | bool = True,
    folder: ScratchFolder | None = None,
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `where` (all by default) in the same pass."""
    observation = Observation()
    observed_df = df.observe(observation, F.count_if(F.lit(where)).alias("rows"))
    return materialize(observed_df, read_session, folder), observation.get["rows"]


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="cinelake-")
