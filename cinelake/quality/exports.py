"""Validate pending CSV files before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.conversions import convert
from cinelake.functions.csv_text import (
    CORRUPT_RECORD_COLUMN,
    first_record_fields,
    parse_record,
)
from cinelake.operators.skew import salted_lookup_join
from cinelake.plans.landing import (
    file_digest,
    record_checksum,
    find_pending_exports,
    flag_new_files,
)
from cinelake.schema import FEEDS, Feed
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.export_files import read_csv_records
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize

_FILE = ["file_id", "dataset", "exported_at"]
_NO_FINDINGS = {
    "header_matches": False,
    "n_records": 0,
    "n_rejected": 0,
    "n_keyless": 0,
}


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit both feeds' pending files for header mismatches, invalid records and duplicate files.

    Ingestion reads fields by position, so a file where `header_matches` is false may load values
    into the wrong columns. `n_rejected` counts records that would be quarantined and `n_keyless`
    those that would load with a null movie id. `copy_of` is the lowest `file_id` with identical
    records, or null if that is the file itself. Files already ingested are excluded.
    """
    catalogue = Catalogue(spark, folder)
    files = materialize(
        union_all(_audit_feed_exports(catalogue, feed) for feed in FEEDS)
    )
    originals = files.groupBy("dataset", "digest").agg(
        F.min("file_id").alias("original")
    )
    return salted_lookup_join(files, originals, "dataset", "digest").select(
        *_FILE, *_NO_FINDINGS, F.nullif("original", "file_id").alias("copy_of")
    )


def upload_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each manually uploaded file is safe to ingest, and the reason if not.

    The `verdict` is the first match among `unknown_feed`, `empty`, `already_exported` and
    `sent_before` (identical content, ignoring trailing newlines), `no_header`, `other_fields`,
    `reordered`, and `ok`. Header comparison ignores case, surrounding spaces and a byte order
    mark. `missing_fields` lists the feed's fields that are absent from the header.
    """
    catalogue = Catalogue(spark, folder)
    expected_fields = F.coalesce(
        *[
            F.when(F.col("dataset") == feed.name, F.lit(list(feed.fields)))
            for feed in FEEDS
        ]
    )
    raw_header = first_record_fields(F.ltrim("content", F.lit("\ufeff")))
    header = F.transform(raw_header, lambda name: F.lower(F.btrim(name, F.lit('" '))))
    uploads = materialize(
        catalogue.uploads().select(*_FILE, _text_digest(), header.alias("header"))
    ).withColumn("expected", expected_fields)

    upload_digests = uploads.select(
        "dataset", "digest", F.struct("exported_at", "file_id").alias("sent")
    )
    export_digests = catalogue.exports().select("dataset", _text_digest())
    digest_history = (
        union_all([upload_digests, export_digests])
        .groupBy("dataset", "digest")
        .agg(
            F.min("sent")["file_id"].alias("first"),
            F.bool_or(F.isnull("sent")).alias("exported"),
        )
    )
    verdict = (
        F.when(F.isnull("expected"), "unknown_feed")
        .when(F.size("header") == 0, "empty")
        .when(F.col("exported"), "already_exported")
        .when(F.col("first") != F.col("file_id"), "sent_before")
        .when(~F.arrays_overlap("header", "expected"), "no_header")
        .when(F.sort_array("header") != F.sort_array("expected"), "other_fields")
        .when(F.col("header") != F.col("expected"), "reordered")
        .otherwise("ok")
    )
    missing_fields = F.array_except("expected", "header").alias("missing_fields")
    uploads_with_history = salted_lookup_join(
        uploads, digest_history, "dataset", "digest"
    )
    return uploads_with_history.select(*_FILE, verdict.alias("verdict"), missing_fields)


def _text_digest() -> Column:
    return F.sha2(F.rtrim("content", F.lit("\r\n")), 256).alias("digest")


def _audit_feed_exports(catalogue: Catalogue, feed: Feed) -> DataFrame:
    pending = find_pending_exports(catalogue.lake, catalogue.exports(), feed)
    parsed = F.col("parsed")
    is_header = F.col("position") == 0
    is_well_formed = parsed[CORRUPT_RECORD_COLUMN].isNull()
    field_values = F.array(*[parsed[name] for name in feed.fields])
    is_valid_header = (
        is_header & is_well_formed & (field_values == F.lit(list(feed.fields)))
    )
    movie_id = convert(parsed[feed.film_id], "string", "bigint")
    file_stats = (
        read_csv_records(pending)
        .withColumn("parsed", parse_record(F.col("record"), feed.fields))
        .groupBy("file_id")
        .agg(
            (F.count_if(is_valid_header) > 0).alias("header_matches"),
            F.count_if(~is_header).alias("n_records"),
            F.count_if(~is_header & ~is_well_formed).alias("n_rejected"),
            F.count_if(~is_header & is_well_formed & movie_id.isNull()).alias(
                "n_keyless"
            ),
            file_digest(record_checksum()).alias("digest"),
        )
    )
    files = pending.select(*_FILE, "name").join(file_stats, "file_id", "left")
    new_files = flag_new_files(catalogue.lake, feed, files).filter("is_new")
    return new_files.fillna(_NO_FINDINGS | {"digest": ""})
