"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.words import chunk_batches
from cinelake.operators.sizing import (
    list_input_files,
    split_by_candidate_keys,
    repartition_for_parallelism,
)
from cinelake.session import copy_session
from cinelake.settings import BROADCAST_KEYS
from cinelake.sources.scratch import ScratchFolder, materialize, materialize_and_count

Batches = Iterator[pa.RecordBatch]

_STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow buffers are off-heap, with several copies in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_COUNTER_BLOCKS = 1024
_BLOCK_COLUMNS = "block bigint, kind string, counters binary"


def select_and_repartition(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns, repartitioning small inputs that have fewer files than cores."""
    selected = df.select(*columns)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_parallelism(selected)
        if len(list_input_files(df)) < n_cores
        else selected
    )


def with_step_session(df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a separate session tuned for low memory and disk usage on write.

    The session uses small Arrow batches and cleans up shuffle files eagerly. The caller's session
    configuration is unchanged.
    """
    spark = df.sparkSession
    view_name = f"step_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    step_df = copy_session(spark, _STEP_OPTIONS).table(view_name)
    spark.catalog.dropTempView(view_name)
    return step_df


def store(df: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Materialize a large intermediate result to shared scratch storage and read it back."""
    return materialize(with_step_session(df), df.sparkSession, folder)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a materialized DataFrame, shuffling only matching texts if it is small."""
    candidate_docs, _ = split_by_candidate_keys(
        docs.select("doc_id", "text"), df.select("doc_id")
    )
    return df.join(candidate_docs, "doc_id")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`."""
    return exclude_keys(
        docs, docs["doc_id"], *materialize_and_count(excluded.select("doc_id"))
    )


def exclude_keys(
    docs: DataFrame, join_key: Column, keys: DataFrame, n_keys: int
) -> DataFrame:
    """Anti-join documents on `join_key` against short keys, broadcasting them if few enough."""
    should_broadcast = n_keys <= BROADCAST_KEYS.get(docs.sparkSession)
    return docs.join(
        F.broadcast(keys) if should_broadcast else keys,
        join_key == keys[0],
        "left_anti",
    )


def split_words(text: Column, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it in a higher-order array function."""
    return F.transform(F.array(value), body)[0]


def count_over_texts(
    docs: DataFrame, size: int, update_fn: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Accumulate `size` counters by applying `update_fn(counters, texts)` to all texts.

    Each task computes partial counts, which are summed by block on the executors. Only the totals
    are collected to the driver, so the result size is independent of the corpus size.
    """

    def count_partition(batches: Batches) -> Batches:
        counters = np.zeros(size, np.int32)
        for chunk in chunk_batches(batches):
            update_fn(counters, chunk["text"])
        yield from _pack_blocks(enumerate(np.array_split(counters, _COUNTER_BLOCKS)))

    def sum_blocks(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["block"]] += np.frombuffer(
                    row["counters"], row["kind"]
                ).astype(np.int64)
        yield from _pack_blocks(sums.items())

    partials = with_step_session(
        docs.select("text").mapInArrow(count_partition, _BLOCK_COLUMNS)
    )
    totals = np.zeros(size, np.int64)
    blocks = np.array_split(totals, _COUNTER_BLOCKS)
    for row in (
        partials.repartition("block").mapInArrow(sum_blocks, _BLOCK_COLUMNS).collect()
    ):
        blocks[row.block][:] = np.frombuffer(row.counters, row.kind)
    return totals


def _pack_blocks(blocks: Iterable[tuple[int, np.ndarray]]) -> Batches:
    """Serialize each block using the smallest signed dtype that fits, skipping all-zero blocks."""
    rows = []
    for block_id, counters in blocks:
        if max_abs := int(np.abs(counters).max(initial=0)):
            packed = counters.astype(np.min_scalar_type(-max_abs - 1))
            rows.append(
                {
                    "block": block_id,
                    "kind": packed.dtype.str,
                    "counters": packed.tobytes(),
                }
            )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
