"""Optimizations based on input size. They affect query plans but never results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.settings import BROADCAST_KEYS, SMALL_INPUT_BYTES
from cinelake.sources.location import Location
from cinelake.sources.scratch import materialize_and_count

# Inputs with more files than this are treated as large without checking file sizes.
_FEW_FILES = 32
# Spark cannot split a Parquet row group, which is usually no larger than this.
_ROW_GROUP_BYTES = 128 << 20


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input files are small enough for a single task to process."""
    return estimate_input_bytes(rows) < SMALL_INPUT_BYTES.get(rows.sparkSession)


def repartition_for_parallelism(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition, round-robin or by `columns`, so expensive work on a small scan uses all cores.

    Large inputs already have enough row groups for every core and are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(rows) >= n_cores * _ROW_GROUP_BYTES:
        return rows
    return rows.repartition(n_cores, *columns)


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates that may match `keys` and unmatched rows, without a shuffle.

    This avoids shuffling a large table for a join that affects few of its rows. Key values must be
    small, and the keys are counted before being broadcast. If there are too many, all rows are
    returned as candidates.
    """
    if not is_small_input(rows):
        keys, n_keys = materialize_and_count(keys.distinct())
        if n_keys <= BROADCAST_KEYS.get(rows.sparkSession):
            matched = rows.join(F.broadcast(keys), keys.columns, "left_semi")
            unmatched = rows.join(F.broadcast(keys), keys.columns, "left_anti")
            return matched.select(*rows.columns), unmatched.select(*rows.columns)
    return rows, rows.limit(0)


def list_input_files(rows: DataFrame) -> Sequence[str]:
    """Return the input file paths. Unlike `inputFiles`, this fetches them lazily from the JVM."""
    return rows._jdf.inputFiles()


def estimate_input_bytes(rows: DataFrame) -> float:
    """Return the total input file size in bytes, or infinity if there are no files or too many."""
    files = list_input_files(rows)
    if not 0 < len(files) <= _FEW_FILES:
        return math.inf
    return sum(Location(rows.sparkSession, unquote(uri)).size() for uri in files)
