"""List CSV exports and split them into records, whether stored as table rows or as files.

Files are read line by line in input splits, so they can be arbitrarily large. Whether a line ends a
record depends on whether it starts inside a quoted field. Each split is therefore evaluated for
both initial quote states, and one summary row per split is used to resolve the actual state.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cinelake.functions.csv_text import ends_in_quotes, split_records
from cinelake.sources.frames import create_empty_df
from cinelake.sources.location import Location, literal_pattern, strip_scheme
from cinelake.sources.scratch import materialize

_RECORD_COLUMNS = {
    "file_id": "bigint",
    "exported_at": "timestamp_ntz",
    "position": "bigint",
    "record": "string",
}
_SPLIT_KEYS = ["file_id", "split"]
# Possible initial states of a line or split: outside or inside a quoted field.
_QUOTE_STATES = ("outside", "inside")


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `*.csv` files under `<folder>/<feed>/` without opening them.

    Each row has the file's path, its `name` relative to `folder`, its feed as `dataset` and its
    modification time as `exported_at`. `file_id` is a hash of the name, modification time and size.
    `folder` must exist.
    """
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    depth = strip_scheme(Location(spark, folder).uri).rstrip("/").count("/")
    relative_path_regex = rf"^\w+:(?://[^/]*)?+(?:/[^/]*){{{depth}}}/(.*)"
    name = F.regexp_extract("_metadata.file_path", relative_path_regex, 1)
    mtime = F.col("_metadata.file_modification_time")
    return reader.load(str(folder), "binaryFile").select(
        F.xxhash64(name, mtime, "_metadata.file_size").alias("file_id"),
        F.substring_index(name, "/", 1).alias("dataset"),
        F.convert_timezone(None, F.lit("UTC"), mtime.cast("timestamp_ntz")).alias(
            "exported_at"
        ),
        name.alias("name"),
        _file_metadata().alias("file"),
    )


def read_csv_records(exports: DataFrame) -> DataFrame:
    """Return one row per CSV `record` with its `file_id`, `exported_at` and zero-based `position`.

    `exports` must either have a `content` column or come from `list_export_files`. Record order is
    preserved within each file.
    """
    if "content" in exports.columns:
        records = F.posexplode(split_records("content")).alias("position", "record")
        exploded_df = exports.select("file_id", "exported_at", records)
        return exploded_df.withColumn("position", F.col("position").cast("bigint"))

    spark = exports.sparkSession
    files = materialize(exports.select("file_id", "exported_at", "name", "file"))
    paths = files.select("file.path").toArrow()[0].to_pylist()
    if not paths:
        return create_empty_df(spark, _RECORD_COLUMNS)
    patterns = [literal_pattern(unquote(path)) for path in paths]
    lines = spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True).select(
        _file_fingerprint(_file_metadata()).alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    records = _assemble_records(lines).withColumnRenamed("file_id", "stamp")
    # A file modified since the listing has no matching fingerprint and is left for the next run.
    listing_df = files.withColumn("stamp", _file_fingerprint(F.col("file")))
    return (
        records.join(listing_df, "stamp")
        .orderBy("name", "position")
        .select(*_RECORD_COLUMNS)
    )


def _file_metadata() -> Column:
    fields = {
        "file_path": "path",
        "file_modification_time": "modified",
        "file_size": "size",
    }
    return F.struct(
        *[F.col(f"_metadata.{field}").alias(name) for field, name in fields.items()]
    )


def _file_fingerprint(metadata: Column) -> Column:
    path = F.regexp_replace(metadata["path"], r"^\w+:(//[^/]*)?", "")
    return F.xxhash64(path, metadata["modified"], metadata["size"])


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines from input splits into (file_id, position, record) rows."""
    text = F.col("text")
    window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    end_states = [ends_in_quotes(text), ends_in_quotes(F.concat(F.lit('"'), text))]
    lines = _propagate_quote_state(
        lines.withColumns(dict(zip(_QUOTE_STATES, end_states))), window
    )
    record_counts = {
        f"records_{state}": F.count_if(
            ~F.col(f"entry_{state}") & ~text.isin("", "\r")
        ).over(window)
        for state in _QUOTE_STATES
    }
    lines = materialize(lines.withColumns(record_counts))

    def resolve(prefix: str) -> Column:
        when_inside = F.when(F.col("begins_inside"), F.col(f"{prefix}inside"))
        return when_inside.otherwise(F.col(f"{prefix}outside"))

    file_window = Window.partitionBy("file_id").orderBy("split")
    last_values = [
        F.max_by(name, "line").alias(name) for name in [*_QUOTE_STATES, *record_counts]
    ]
    splits = (
        _propagate_quote_state(
            lines.groupBy(*_SPLIT_KEYS).agg(*last_values), file_window
        )
        .withColumn("begins_inside", F.col("entry_outside"))
        .withColumn(
            "before", F.sum(resolve("records_")).over(file_window) - resolve("records_")
        )
        .select(*_SPLIT_KEYS, "begins_inside", "before")
    )
    indexed_lines = lines.join(splits, _SPLIT_KEYS).select(
        "file_id",
        (F.col("before") + resolve("records_") - 1).alias("position"),
        (resolve("entry_") | resolve("")).alias("is_part"),
        F.struct("split", "line", "text").alias("line"),
    )
    single_line = indexed_lines.filter("NOT is_part").select(
        "file_id", "position", "line.text"
    )
    multiline = (
        indexed_lines.filter("is_part")
        .groupBy("file_id", "position")
        .agg(
            F.array_join(F.sort_array(F.collect_list("line"))["text"], "\n").alias(
                "text"
            )
        )
    )
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    records = single_line.unionByName(multiline).select(
        "file_id", "position", record.alias("record")
    )
    return records.filter("record != ''")


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Propagate the CSV quote state across an ordered window of lines or splits.

    On input, `outside` and `inside` indicate whether a row ends inside quotes if it starts in that
    state. On output, they are relative to the initial state of the window's first row, and
    `entry_<state>` holds the state before each row. A row preserves, toggles or resets the state,
    so the result depends only on the last reset and the toggles since.
    """
    outside, inside = (F.col(state) for state in _QUOTE_STATES)
    parity = F.col("flipped")
    last_reset = F.last(
        F.when(outside == inside, outside != parity), ignorenulls=True
    ).over(window)
    initial = {state: F.lit(state == "inside") for state in _QUOTE_STATES}
    return (
        df.withColumn("flipped", F.count_if(outside & ~inside).over(window) % 2 == 1)
        .withColumns(
            {c: F.coalesce(last_reset, start) != parity for c, start in initial.items()}
        )
        .withColumns(
            {
                f"entry_{c}": F.coalesce(F.lag(c).over(window), start)
                for c, start in initial.items()
            }
        )
        .drop("flipped")
    )
