"""Ingest CSV exports into bronze, landing each file exactly once."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.conversions import convert
from cinelake.functions.csv_text import CORRUPT_RECORD_COLUMN, parse_record
from cinelake.operators.sizing import repartition_for_parallelism
from cinelake.schema import CREDITS_FEED, MOVIES_FEED, Feed
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.export_files import read_csv_records
from cinelake.sources.lake import Lake
from cinelake.sources.scratch import (
    materialize,
    materialize_and_count,
    temporary_scratch,
)

ROWS_PER_FILE = 500

_LEDGER_COLUMNS = {
    "file_id": "bigint",
    "n_landed": "bigint",
    "n_quarantined": "bigint",
    "last_record_no": "bigint",
}
_CONTENT_COLUMNS = {"name": "string", "digest": "string", "last_record_no": "bigint"}
_QUARANTINE_COLUMNS = {
    "file_id": "bigint",
    "exported_at": "timestamp_ntz",
    "position": "bigint",
    "raw_text": "string",
}


def current_landing_day() -> date:
    """Return the current landing day, which is today's date in UTC."""
    return datetime.now(timezone.utc).date()


def land_exports(
    lake: Lake,
    exports_df: DataFrame,
    feed: Feed,
    day: date | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Append the feed's pending export files to its bronze folder.

    The valid rows, the records quarantined for a wrong field count and the file ledger entries are
    committed atomically as one batch, so an interrupted run lands either all of its files or none.

    Landed files are not read again. A file that has only been touched or copied since is read once,
    detected as unchanged, and recorded in the ledger without landing any rows.
    """
    pending_df = find_pending_exports(lake, exports_df, feed)
    if pending_df.isEmpty():
        return
    record_no = F.monotonically_increasing_id() + (_get_max_record_no(lake, feed) + 1)
    with temporary_scratch():
        records_df = materialize(
            read_records(pending_df, feed).withColumn("record_no", record_no)
        )
        entries_df = _build_ledger_entries(lake, feed, pending_df, records_df)
        ledger_df, n_unchanged = materialize_and_count(
            entries_df, where=~F.col("is_new")
        )
        unchanged_df = ledger_df.filter("NOT is_new")
        new_df = (
            records_df.join(unchanged_df, "file_id", "left_anti")
            if n_unchanged
            else records_df
        )
        lake.bronze(feed).append(
            new_df.filter(_is_data_record(malformed=False)).withColumn(
                "landed_on", F.lit(day or current_landing_day())
            ),
            {
                "files": ledger_df.drop("is_new"),
                "quarantine": new_df.filter(_is_data_record(malformed=True)).select(
                    *_QUARANTINE_COLUMNS
                ),
            },
            rows_per_file,
        )


def find_pending_exports(lake: Lake, exports_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's exports that are not in the ledger. `name` is null for non-file exports."""
    feed_exports_df = exports_df.filter(F.col("dataset") == feed.name)
    pending_df = feed_exports_df.join(
        read_landed_files(lake, feed), "file_id", "left_anti"
    )
    if "name" in exports_df.columns:
        return pending_df
    return repartition_for_parallelism(pending_df, "file_id").withColumn(
        "name", F.lit(None).cast("string")
    )


def flag_new_files(lake: Lake, feed: Feed, files: DataFrame) -> DataFrame:
    """Add `is_new`, which is false if a file's `digest` matches the latest one for its `name`."""
    ledger_df = lake.bronze(feed).attached("files", _CONTENT_COLUMNS).dropna()
    latest_digests_df = ledger_df.groupBy("name").agg(
        F.max_by("digest", "last_record_no").alias("_seen")
    )
    is_new = F.coalesce(F.col("digest") != F.col("_seen"), F.lit(True))
    return files.join(latest_digests_df, "name", "left").select(
        *files.columns, is_new.alias("is_new")
    )


def read_records(exports_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each CSV record into a row with the feed's typed fields and a `position` (header is 0).

    `raw_text` is set only for records with a wrong field count. `checksum` is used by `file_digest`.
    """
    parsed = F.col("parsed")
    typed_columns = [
        convert(parsed[name], "string", data_type).alias(name)
        for name, data_type in feed.fields.items()
    ]
    metadata_columns = [
        parsed[CORRUPT_RECORD_COLUMN].alias("raw_text"),
        record_checksum().alias("checksum"),
    ]
    records_df = read_csv_records(exports_df).withColumn(
        "parsed", parse_record(F.col("record"), feed.fields)
    )
    return records_df.select(
        "file_id", "exported_at", "position", *typed_columns, *metadata_columns
    )


def record_checksum() -> Column:
    """Return an array of two 64-bit hashes of the `record` and `position` columns."""
    return F.array(F.xxhash64("position", "record"), F.xxhash64("record", "position"))


def file_digest(checksum: Column) -> Column:
    """Aggregate a file's record checksums into a 128-bit digest."""
    return F.concat_ws("-", *[F.hex(F.bit_xor(checksum[i])) for i in (0, 1)])


def read_landed_files(lake: Lake, feed: Feed) -> DataFrame:
    """Read the ledger of landed files, with their accepted and quarantined record counts."""
    return lake.bronze(feed).attached("files", _LEDGER_COLUMNS)


def read_quarantined_records(lake: Lake, feed: Feed) -> DataFrame:
    """Read the records quarantined for having too few or too many fields."""
    return lake.bronze(feed).attached("quarantine", _QUARANTINE_COLUMNS)


def ingest_movies_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest pending movies CSV files into the lake at `output` and return the bronze rows."""
    return _ingest(spark, folder, output, MOVIES_FEED)


def ingest_credits_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest pending credits CSV files into the lake at `output` and return the bronze rows."""
    return _ingest(spark, folder, output, CREDITS_FEED)


def _ingest(
    spark: SparkSession, folder: str, output: str | None, feed: Feed
) -> DataFrame:
    lake = Lake(spark, output)
    land_exports(lake, Catalogue(spark, folder).exports(), feed)
    return lake.bronze(feed).read().select("file_id", "exported_at", *feed.fields)


def _is_data_record(malformed: bool) -> Column:
    return (F.col("position") > 0) & (F.col("raw_text").isNotNull() == malformed)


def _build_ledger_entries(
    lake: Lake, feed: Feed, pending_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    file_stats_df = records_df.groupBy("file_id").agg(
        F.count_if(_is_data_record(malformed=False)).alias("n_landed"),
        F.count_if(_is_data_record(malformed=True)).alias("n_quarantined"),
        F.max("record_no").alias("last_record_no"),
        file_digest(F.col("checksum")).alias("digest"),
    )
    files = pending_df.select("file_id", "name").join(file_stats_df, "file_id", "left")
    count_columns = {
        name: F.when(F.col("is_new"), F.zeroifnull(name)).otherwise(0)
        for name in ("n_landed", "n_quarantined")
    }
    return flag_new_files(lake, feed, files).withColumns(count_columns)


def _get_max_record_no(lake: Lake, feed: Feed) -> int:
    """Return the highest `record_no` in use. Only the first ingestion has to scan the bronze rows."""
    bronze = lake.bronze(feed)
    if not bronze.location.names():
        return 0
    ledger_max = read_landed_files(lake, feed).agg(F.max("last_record_no")).first()[0]
    return ledger_max or bronze.read().agg(F.max("record_no")).first()[0] or 0
