"""Exact deduplication of a growing folder of documents with stateful Structured Streaming.

The stream keeps one entry per digest in RocksDB, on disk and with no TTL: the duplicate count, the
id of the row to keep, and a locator (file and row) of the first occurrence. The state is an
aggregate, so duplicates are pre-aggregated in each task before the shuffle, and it never holds text.
When a digest repeats, both texts are fetched through their locators and compared byte by byte.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.steps import exclude_keys
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.operators.skew import HotKeys
from cinelake.session import copy_session
from cinelake.sources.frames import create_empty_df
from cinelake.sources.location import Location, literal_pattern
from cinelake.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_and_count,
    temporary_scratch,
)

_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAM_OPTIONS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    # The stream stops once it has caught up, so state stores need not stay open on the executors.
    f"{_STATE_STORE}.unloadOnCommit": "true",
}
# Limits the work lost if a stream with a large backlog is interrupted.
_BYTES_PER_BATCH = 1 << 40

# Vectored reads keep an off-heap copy of a whole text column per thread.
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "parquet.hadoop.vectored.io.enabled": "false",
}

_DOCUMENT_COLUMNS = "doc_id bigint, text string"
_LOCATOR = "struct<file: string, row: bigint>"
# Output of each micro-batch. Rows with a `locator` are documents; the rest are state entries.
_STATE_SCHEMAS = {
    "rows": {
        "digest": "binary",
        "doc_id": "bigint",
        "sha256": "binary",
        "locator": _LOCATOR,
        "first_copy": _LOCATOR,
        "keeper": f"struct<doc_id: bigint, locator: {_LOCATOR}>",
        "count": "bigint",
    },
    "collisions": {"digest": "binary", "locator": _LOCATOR, "text": "string"},
}


class ExactDeduplicator:
    """Finds duplicate texts in the Parquet file or folder `source`, which has doc_id and text.

    State and results are stored in `folder`, or in scratch storage for one run. Files may be added
    to the source at any time, but must not change afterwards. State is keyed by the first
    `digest_bytes` of the SHA-256; hash collisions are detected and resolved.

    Null text is treated as empty, and texts are compared without normalization. Among duplicates,
    the row with the largest id is kept. Null ids rank lowest and ties are broken by file and row
    position, so exactly one row is kept. Other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        digest_bytes: int = 16,
    ) -> None:
        self._spark = spark
        self._source = Location(spark, source)
        self._folder = (
            Location(spark, folder) if folder else ScratchFolder(spark, "dedup")
        )
        self._digest_bytes = digest_bytes

    def catch_up(self, files_per_batch: int | None = None) -> ExactDeduplicator:
        """Ingest the files added since the last call. Safe to retry after a failure."""
        reader = copy_session(self._spark, _STREAM_OPTIONS).readStream.schema(
            _DOCUMENT_COLUMNS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        # Use a glob pattern so that the source can also be a single file.
        parent, _, name = self._source.uri.rpartition("/")
        sha256 = F.unhex(F.sha2(_text_or_empty(), 256)).alias("sha256")
        documents = (
            reader.options(**_READ_OPTIONS)
            .parquet(f"{parent}/{{{name}}}")
            .select("doc_id", _row_locator(F.col("_metadata")), sha256)
            .withColumn("digest", F.substring("sha256", 1, self._digest_bytes))
        )
        state_entries = (
            documents.withColumn("arrival", F.struct(F.current_timestamp(), "locator"))
            .groupBy("digest")
            .agg(F.min("arrival")["locator"].alias("first_copy"), *_group_aggregates())
        )
        query = (
            documents.unionByName(state_entries, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
            .option("checkpointLocation", (self._folder / "checkpoint").path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, text_sha256 and locator per ingested row."""
        rows = self._ledger("rows")
        collisions = self._ledger("collisions")
        documents = rows.filter("locator IS NOT NULL").drop(
            "first_copy", "keeper", "count"
        )
        # `keeper` and `count` never decrease, so their maximum per digest is the latest state.
        groups = (
            rows.filter("locator IS NULL")
            .groupBy("digest")
            .agg(F.max("keeper").alias("keeper"), F.max("count").alias("count"))
        )
        if not collisions.isEmpty():
            documents, groups = _resolve_hash_collisions(documents, groups, collisions)
        groups = materialize(groups)
        return (
            HotKeys.counted(groups, "digest")
            .join(documents, groups)
            .select(
                "doc_id",
                F.col("keeper.doc_id").alias("keep_id"),
                F.col("count").alias("group_size"),
                (F.col("locator") == F.col("keeper.locator")).alias("kept"),
                F.lower(F.hex("sha256")).alias("text_sha256"),
                "locator",
            )
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's rows and collisions with a single rename, unless already committed."""
        batch_dir = self._folder / f"ledger/batch-{batch_id}"
        if batch_dir.exists():
            # The batch must still be consumed for the state store to be updated.
            batch_df.write.format("noop").mode("append").save()
            return
        staging_dir = self._folder / f"ledger/_draft-{uuid.uuid4().hex}"
        batch_df.write.parquet((staging_dir / "rows").path)
        with temporary_scratch():
            rows = self._spark.read.schema(batch_df.schema).parquet(
                (staging_dir / "rows").path
            )
            _find_hash_collisions(rows).write.parquet((staging_dir / "collisions").path)
        staging_dir.publish_as(batch_dir)

    def _ledger(self, dataset: str) -> DataFrame:
        empty_df = create_empty_df(self._spark, _STATE_SCHEMAS[dataset])
        if not (self._folder / "ledger/batch-0").exists():
            return empty_df
        batch_glob = self._folder / f"ledger/batch-*/{dataset}"
        return self._spark.read.schema(empty_df.schema).parquet(batch_glob.path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that `ExactDeduplicator` keeps for each distinct text, with all its columns.

    The stream needs a file source, so rows are staged in scratch storage while it runs. Duplicates
    are then removed by id and text, and a kept row is restored if it shares both with a dropped row.
    """
    spark = docs.sparkSession
    doc_id = docs["doc_id"].cast("bigint")
    columns = [
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    ]
    staged = docs.select("*", doc_id).toDF(*columns, "doc_id")
    dropped_folder, tied_folder = (ScratchFolder(spark, "step") for _ in range(2))
    with temporary_scratch():
        source = ScratchFolder(spark, "documents")
        staged.write.parquet(source.path)
        decisions = ExactDeduplicator(spark, source.path).catch_up().decisions()
        key = _document_key(F.col("doc_id"), F.col("text_sha256")).alias("identity")
        duplicates = materialize(
            decisions.filter("group_size > 1").select(key, "kept", "locator")
        )
        keys_to_drop = duplicates.filter("NOT kept").select("identity").distinct()
        dropped_keys, n_dropped = materialize_and_count(
            keys_to_drop, folder=dropped_folder
        )

        to_restore = duplicates.filter("kept").join(
            dropped_keys, "identity", "left_semi"
        )
        rows = (
            spark.read.schema(staged.schema)
            .options(**_READ_OPTIONS)
            .parquet(source.path)
        )
        candidates, _ = _split_by_locators(
            rows.select(*columns, _row_locator(F.col("_metadata"))), to_restore
        )
        tied_rows = candidates.join(to_restore, "locator", "left_semi").select(*columns)
        tied_rows = materialize(tied_rows, folder=tied_folder)
    input_key = _document_key(doc_id, F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    return exclude_keys(docs, input_key, dropped_keys, n_dropped).union(tied_rows)


def _document_key(doc_id: Column, sha256: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(sha256).alias("content"))


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def _row_locator(metadata: Column) -> Column:
    fields = [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]
    return F.struct(*fields).alias("locator")


def _group_aggregates() -> list[Column]:
    return [
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count("*").alias("count"),
    ]


def _split_by_locators(
    df: DataFrame, locators: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches for `locators` and the rest. Only hashes are broadcast."""
    hash_col = F.xxhash64("locator").alias("short")
    candidates, rest = split_by_candidate_keys(
        df.select("*", hash_col), locators.select(hash_col)
    )
    return candidates.drop("short"), rest.drop("short")


def _find_hash_collisions(batch_df: DataFrame) -> DataFrame:
    """Return the documents in a batch whose text differs from their digest's first occurrence."""
    spark = batch_df.sparkSession
    state_entries = batch_df.filter("locator IS NULL")
    hot_keys = HotKeys.counted(state_entries, "digest")
    repeated_digests = state_entries.filter("count > 1").select("digest", "first_copy")
    new_docs = batch_df.filter("locator IS NOT NULL").select("digest", "locator")
    hits = materialize(
        hot_keys.join(new_docs, repeated_digests).filter("locator != first_copy")
    )

    locators = hits.select(F.explode(F.array("locator", "first_copy")).alias("locator"))
    # Re-read only the referenced files, which the stream has already listed.
    files = [
        unquote(row.file)
        for row in locators.select("locator.file").distinct().collect()
    ]
    if not files:
        return create_empty_df(spark, _STATE_SCHEMAS["collisions"])
    reader = spark.read.schema(_DOCUMENT_COLUMNS).options(**_READ_OPTIONS)
    docs = reader.parquet(*map(literal_pattern, files))
    texts, _ = _split_by_locators(
        docs.select(_row_locator(F.col("_metadata")), _text_or_empty()), locators
    )

    originals = repeated_digests.join(
        texts.toDF("first_copy", "original"), "first_copy"
    )
    pairs = hot_keys.join(
        hits.join(texts, "locator", "left"), originals.drop("first_copy"), "left"
    )
    missing_row_error = F.raise_error(
        F.lit("a source file has changed since it was taken in")
    )
    is_collision = F.coalesce(F.col("text") != F.col("original"), missing_row_error)
    return pairs.filter(is_collision).select(*_STATE_SCHEMAS["collisions"])


def _resolve_hash_collisions(
    documents: DataFrame, groups: DataFrame, collisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append each colliding text's bytes to its digest and re-aggregate the affected groups."""
    colliding_digests = collisions.select("digest").distinct()
    extended_digest = F.concat("digest", F.concat(F.lit("+"), "text").cast("binary"))
    affected = (
        documents.join(colliding_digests, "digest", "left_semi")
        .join(collisions.drop("digest"), "locator", "left")
        .withColumn("digest", F.coalesce(extended_digest, "digest"))
        .drop("text")
    )
    resolved_groups = affected.groupBy("digest").agg(*_group_aggregates())
    return (
        materialize(
            documents.join(colliding_digests, "digest", "left_anti").unionByName(
                affected
            )
        ),
        groups.join(colliding_digests, "digest", "left_anti").unionByName(
            resolved_groups
        ),
    )
