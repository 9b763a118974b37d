"""Exact substring deduplication across the corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so each span of a document is
routed only to the shard that could contain its first occurrence:

1. A window's anchor is its minimizer, the k-gram with the lowest hash. Identical windows have the
   same anchor, and adjacent windows usually do too. A window with a new anchor is not a duplicate.
2. The remaining windows are merged into spans and streamed through the index of the shard holding
   the first document with their anchor. Matching statistics identify those that occurred earlier.
3. An unmatched window can only duplicate another unmatched window. These few windows are routed
   again in a second pass, using the hash of the whole window as the anchor.

Hashes are used only for routing; every removed passage is an exact match in an index. A duplicate
can be missed only in step 3, on a 64-bit hash collision with an earlier, different window.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.fm_index import FmIndex
from cinelake.llm.steps import (
    Batches,
    select_and_repartition,
    split_words,
    store,
    with_texts,
)
from cinelake.llm.words import (
    Words,
    chunk_batches,
    expand_counts,
    gram_hashes,
    lists,
    mix64,
    counts_to_offsets,
    run_bounds,
)
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.operators.skew import HotKeys
from cinelake.settings import HOT_KEY_ROWS

_ANCHOR_WORDS = 8
_STREAMED_BYTES = 2 << 20
# Each row is a run of a document's windows with start offsets in [`start`, `stop`). A null anchor
# marks confirmed duplicates. `again` means the anchor may occur earlier in the same document.
_RUNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "anchor": pa.int64(),
        "again": pa.bool_(),
    }
)
_RUN_COLUMNS = "doc_id bigint, start int, stop int, anchor bigint, again boolean"
_RESULT_COLUMNS = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, n_words: bigint>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_words: int = 1_000_000
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document, based on the original input. Words are split on ASCII whitespace and compared without
    normalisation. `shard_words` bounds per-task memory and does not affect the result.

    Returns each row's `doc_id`, `n_words`, `n_removed`, `removed` intervals and `text` (the
    remaining words joined by single spaces). Null text is treated as empty. Rows sharing an id are
    treated as one document: they are not deduplicated against each other and have the same
    intervals removed. Rows with a null id are not compared and have nothing removed. Extra columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts = select_and_repartition(docs, "doc_id", "text")

    def find_runs(batches: Batches) -> Batches:
        return (
            _find_anchored_runs(chunk, min_words) for chunk in chunk_batches(batches)
        )

    pending_runs = store(
        texts.dropna(subset="doc_id").mapInArrow(find_runs, _RUN_COLUMNS)
    )
    n_words = F.sum(F.col("stop") - F.col("start")) + min_words * F.count_if(
        F.col("start") == 0
    )
    n_shards = (pending_runs.agg(n_words).first()[0] or 0) // shard_words + 1

    first_pass = _search_shards(pending_runs, docs, n_shards, shard_words, min_words)
    unmatched_runs = first_pass.filter("anchor IS NOT NULL")
    second_pass = _search_shards(unmatched_runs, docs, n_shards, shard_words, min_words)
    repeats = store(
        first_pass.union(second_pass)
        .filter("anchor IS NULL")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "stop")).alias("repeats"))
    )

    def deduplicate_batches(batches: Batches) -> Batches:
        return (_remove_repeats(chunk, min_words) for chunk in chunk_batches(batches))

    candidates, unaffected = split_by_candidate_keys(texts, repeats.select("doc_id"))
    joined = candidates.join(repeats, "doc_id", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    return joined.mapInArrow(deduplicate_batches, _RESULT_COLUMNS)


def _search_shards(
    pending_runs: DataFrame,
    docs: DataFrame,
    n_shards: int,
    shard_words: int,
    min_words: int,
) -> DataFrame:
    """Look up runs with a previously seen anchor in the shard of that anchor's first document.

    Each shard indexes only the documents that anchors point to. A skewed shard that would receive
    far more than `shard_words` words is replicated across several tasks, which split its queries.
    """
    anchor_leaders = store(
        pending_runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    routed_runs = (
        HotKeys.counted(anchor_leaders, "anchor")
        .join(pending_runs, anchor_leaders.drop("count").hint("shuffle_hash"))
        .filter("doc_id > leader OR again")
    )
    spans = store(
        _merge_adjacent_runs(routed_runs).withColumn(
            "shard", F.pmod(F.xxhash64("leader"), n_shards)
        )
    )

    span_length = F.col("stop") - F.col("start") + min_words - 1
    shard_load = F.sum(span_length) * HOT_KEY_ROWS.get(docs.sparkSession) / shard_words
    hot_shards = HotKeys.counted(
        spans.groupBy("shard").agg(shard_load.alias("count")), "shard"
    )
    build_side = hot_shards.replicate(
        spans.select(F.col("leader").alias("doc_id"), "shard").distinct()
    )
    probe_side = hot_shards.scatter(spans.drop("leader"))
    request = F.struct(
        F.xxhash64(*hot_shards.join_columns).alias("task"), "start", "stop"
    )
    requests = (
        probe_side.unionByName(build_side, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_list(request).alias("requests"),
            F.count("start").alias("n_streamed"),
        )
    )
    span_text = F.array_join(F.slice("words", F.col("start") + 1, span_length), " ")
    passages = (
        with_texts(store(requests), docs)
        .withColumn(
            "words", F.when(F.col("n_streamed") > 0, split_words(F.col("text")))
        )
        .select("doc_id", "text", "words", F.inline("requests"))
        .select("task", "doc_id", "start", F.coalesce(span_text, "text").alias("text"))
    )

    def search_partition(batches: Batches) -> Batches:
        shard_index = None
        for (_, is_probe), group in groupby(
            _split_by_task_and_role(batches), _get_task_and_role
        ):
            if is_probe:
                for chunk in chunk_batches(group, _STREAMED_BYTES):
                    yield from shard_index.search(chunk)
            else:
                shard_index = ShardIndex(pa.concat_batches(list(group)), min_words)

    sorted_passages = passages.repartition("task").sortWithinPartitions(
        "task", "start", "doc_id"
    )
    return store(sorted_passages.mapInArrow(search_partition, _RUN_COLUMNS))


class ShardIndex:
    """An FM-index over a shard's full documents, which must be sorted by `doc_id`."""

    def __init__(self, documents: pa.RecordBatch, min_words: int) -> None:
        words = Words(documents["text"])
        encoded = words.spellings().dictionary_encode()
        self._min_words = min_words
        self._vocabulary = encoded.dictionary
        self._doc_ids = documents["doc_id"].to_numpy()
        self._doc_starts = counts_to_offsets(words.counts + 1)
        symbols = np.insert(encoded.indices.to_numpy() + 1, words.first[1:], 0)
        self._index = FmIndex(symbols, min_words)

    def search(self, spans: pa.RecordBatch) -> Batches:
        """Yield runs of windows that occur earlier in the shard, then unmatched windows' hashes."""
        words = Words(spans["text"])
        symbols = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
            + 1
        )
        _, first_matches = self._index.matching_statistics(
            np.insert(symbols, words.first[1:], 0)
        )

        span_idx, offset = expand_counts(
            np.maximum(words.counts - self._min_words + 1, 0)
        )
        word_idx = words.first[span_idx] + offset
        doc_ids = spans["doc_id"].to_numpy()[span_idx]
        starts = spans["start"].to_numpy()[span_idx] + offset
        match_pos = first_matches[word_idx + span_idx]
        doc_idx = np.maximum(
            np.searchsorted(self._doc_starts, match_pos, side="right") - 1, 0
        )
        source_ids = self._doc_ids[doc_idx]
        source_starts = match_pos - self._doc_starts[doc_idx]
        is_earlier = np.where(
            source_ids == doc_ids, source_starts < starts, source_ids < doc_ids
        )
        is_duplicate = (match_pos >= 0) & is_earlier

        run_starts, run_ends = _find_marked_runs(is_duplicate, offset == 0)
        yield _build_run_batch(
            doc_ids[run_starts], starts[run_starts], starts[run_ends] + 1
        )
        unmatched = np.flatnonzero(~is_duplicate)
        hashes = gram_hashes(words.hashes(), self._min_words)[word_idx[unmatched]]
        yield _build_run_batch(
            doc_ids[unmatched], starts[unmatched], starts[unmatched] + 1, hashes
        )


def _find_anchored_runs(chunk: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Find runs of windows that share a minimizer position, taking the leftmost k-gram on ties."""
    words = Words(chunk["text"])
    gram_size = min(_ANCHOR_WORDS, min_words)
    hashes = gram_hashes(words.hashes(), gram_size)
    minimizers = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered, n_grams = 1, min_words - gram_size + 1
    while step := min(n_covered, n_grams - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step

    doc_idx, starts = expand_counts(np.maximum(words.counts - min_words + 1, 0))
    anchor_positions = (
        minimizers[words.first[doc_idx] + starts].view(np.int64) & 0xFFFFFFFF
    )
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1) != 0)
    doc_idx = doc_idx[run_starts]
    anchors = hashes[anchor_positions[run_starts]]
    # Dictionary codes are assigned in order, so a new maximum marks an anchor new to its document.
    codes = (
        pa.array(anchors ^ mix64(doc_idx.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    seen_in_doc = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    stops = starts[run_starts] + np.diff(run_starts, append=len(anchor_positions))
    return _build_run_batch(
        chunk["doc_id"].to_numpy()[doc_idx],
        starts[run_starts],
        stops,
        anchors,
        seen_in_doc,
    )


def _build_run_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray | None = None,
    seen_in_doc: np.ndarray | bool = True,
) -> pa.RecordBatch:
    anchors = (
        pa.nulls(len(starts), pa.int64()) if anchors is None else anchors.view(np.int64)
    )
    return pa.record_batch(
        [doc_ids, starts, stops, anchors, np.full(len(starts), seen_in_doc)], _RUNS
    )


def _merge_adjacent_runs(routed_runs: DataFrame) -> DataFrame:
    """Merge adjacent runs with the same `doc_id` and `leader` into spans."""
    window = Window.partitionBy("doc_id", "leader").orderBy("start")
    return (
        routed_runs.withColumn("apart", F.col("start") > F.lag("stop").over(window))
        .withColumn("stretch", F.count_if("apart").over(window))
        .groupBy("doc_id", "leader", "stretch")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("stretch")
    )


def _split_by_task_and_role(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        is_probe = batch["start"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in run_bounds(batch["task"].to_numpy() + is_probe):
            yield batch.slice(start, stop - start)


def _get_task_and_role(part: pa.RecordBatch) -> tuple[int, bool]:
    return part["task"][0].as_py(), part["start"][0].is_valid


def _find_marked_runs(
    mask: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values; `is_first` starts a new run."""
    extends_run = mask & np.roll(mask, 1) & ~is_first
    return np.flatnonzero(mask & ~extends_run), np.flatnonzero(
        mask & ~np.roll(extends_run, -1)
    )


def _remove_repeats(chunk: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = Words(chunk["text"])
    repeats = chunk["repeats"]
    row_idx, _ = expand_counts(repeats.value_lengths().fill_null(0).to_numpy())
    starts, stops = (field.to_numpy() for field in repeats.flatten().flatten())
    deltas = np.zeros(len(words) + 1, np.int32)
    for offsets, delta in ((starts, 1), (stops + min_words - 1, -1)):
        np.add.at(
            deltas,
            words.first[row_idx] + np.minimum(offsets, words.counts[row_idx]),
            delta,
        )
    is_removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0

    is_first = np.zeros(len(words) + 1, bool)
    is_first[words.first] = True
    run_starts, run_ends = _find_marked_runs(is_removed, is_first[:-1])
    doc_idx = np.searchsorted(words.first, run_starts, side="right") - 1
    fields = [run_starts - words.first[doc_idx], run_ends + 1 - run_starts]
    intervals = pa.StructArray.from_arrays(fields, ["first_word", "n_words"])
    n_removed = np.bincount(doc_idx, fields[1], len(chunk)).astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": lists(intervals, np.bincount(doc_idx, minlength=len(chunk))),
            "text": pc.binary_join(
                lists(words.spellings(~is_removed), words.counts - n_removed), " "
            ),
        }
    )
