"""Bronze delivery audits, column profiles, type conversion failures and change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.conversions import convert
from cinelake.functions.figures import is_finite
from cinelake.operators.sequences import add_sequence_columns
from cinelake.operators.skew import HotKeys
from cinelake.plans.normalise import movie_id, recency_key, explode_records
from cinelake.schema import FEEDS, MOVIES, MOVIES_FEED, RECENCY
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df, union_all

CONVERTED_COLUMNS = ("budget", "revenue", "runtime", "release_date", "vote_count")
TRACKED_COLUMNS = ("title", "status", "release_date", "budget", "revenue")

_DIGEST_LENGTH = 64


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, duplicates, late records, null keys and new movies per feed and landing date.

    `n_rows` includes duplicates; all other counts are based on distinct records.
    """
    catalogue = Catalogue(spark, folder)
    delay = F.datediff("landed_on", F.col("exported_at").cast("date")).alias("delay")
    records = union_all(
        catalogue.bronze(feed).select(
            F.lit(feed.name).alias("feed"),
            "landed_on",
            movie_id(feed),
            "record_no",
            delay,
        )
        for feed in FEEDS
    )
    daily_movie_stats = (
        records.groupBy(*records.columns)
        .count()
        .groupBy("feed", "landed_on", "movie_id")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("records"),
            F.count_if(F.col("delay") > 0).alias("late"),
            F.max("delay").alias("delay"),
        )
        .withColumn(
            "first_day", F.min("landed_on").over(Window.partitionBy("feed", "movie_id"))
        )
    )
    has_movie_id = F.col("movie_id").isNotNull()
    record_count = F.col("records")
    return daily_movie_stats.groupBy("feed", "landed_on").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(record_count).alias("n_records"),
        F.sum(F.when(has_movie_id, 0).otherwise(record_count)).alias("n_keyless"),
        F.sum("late").alias("n_late"),
        F.max("delay").alias("max_delay_days"),
        F.count("movie_id").alias("n_films"),
        F.count_if(has_movie_id & (F.col("landed_on") == F.col("first_day"))).alias(
            "n_new_films"
        ),
        F.max(F.when(has_movie_id, record_count).otherwise(0)).alias(
            "top_film_records"
        ),
    )


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column of both feeds: type, nulls, blanks, distinct count, min/max."""
    catalogue = Catalogue(spark, folder)
    column_metadata, value_dfs = [], []
    for feed in FEEDS:
        bronze = catalogue.bronze(feed)
        source_types = [
            (name, dtype) for name, dtype in bronze.dtypes if name in feed.fields
        ]
        column_metadata += [(feed.name, *column) for column in source_types]
        unpivoted = F.inline(
            F.array(*[_profiled_value(*column) for column in source_types])
        )
        value_dfs.append(bronze.select(F.lit(feed.name).alias("feed"), unpivoted))

    # Group long strings by SHA-256 digest to avoid shuffling plot summaries and JSON lists.
    text = F.col("text")
    length = F.char_length("text")
    value_counts = (
        union_all(value_dfs)
        .groupBy(
            "feed",
            "column_name",
            "number",
            F.when(length < _DIGEST_LENGTH, text)
            .otherwise(F.sha2(text, 256))
            .alias("digest"),
            F.when(F.col("number").isNull(), length).alias("length"),
            (F.trim(text) == "").alias("blank"),
        )
        .count()
    )
    frequency = F.col("count")
    finite_value = F.when(is_finite("number"), F.col("number"))
    is_null = F.col("digest").isNull() & F.col("number").isNull()
    profile = value_counts.groupBy("feed", "column_name").agg(
        F.sum(frequency).alias("n_rows"),
        F.sum(F.when(is_null, frequency)).alias("n_null"),
        F.sum(F.when(F.col("blank"), frequency)).alias("n_blank"),
        F.count_if(~is_null).alias("n_distinct"),
        F.max("length").alias("max_length"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    metadata_schema = dict.fromkeys(["feed", "column_name", "data_type"], "string")
    return (
        create_literal_df(spark, column_metadata, metadata_schema)
        .join(profile, ["feed", "column_name"], "left")
        .fillna(0, ["n_rows", "n_null", "n_blank", "n_distinct"])
    )


def conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """List movie values that become null on type conversion, so they can be fixed upstream.

    `is_current` flags failures in a movie's latest record, whose values are missing from silver.
    """
    bronze = Catalogue(spark, folder).bronze(MOVIES_FEED)
    source_types = dict(bronze.dtypes)
    conversion_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("raw_value"),
            convert(F.col(name), source_types[name], MOVIES.columns[name])
            .isNull()
            .alias("lost"),
        )
        for name in CONVERTED_COLUMNS
    ]
    failures = (
        bronze.select(
            "record_no", movie_id(MOVIES_FEED), F.inline(F.array(*conversion_checks))
        )
        .filter("lost AND trim(raw_value) != ''")
        .select("record_no", "column_name", "movie_id", "raw_value")
        .distinct()
    )
    latest = bronze.groupBy("id").agg(F.max(recency_key()).alias(RECENCY))
    current_records = latest.select(
        f"{RECENCY}.record_no", F.lit(True).alias("is_current")
    )
    return failures.join(current_records, "record_no", "left").fillna(
        {"is_current": False}
    )


def movie_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each movie from bronze, since merges overwrite old values.

    A version is a run of consecutive records, in export order, with identical `TRACKED_COLUMNS`.
    """
    bronze = Catalogue(spark, folder).bronze(MOVIES_FEED).filter("id IS NOT NULL")
    order_by = ["exported_at", "record_no"]
    records = explode_records(bronze, MOVIES).select(
        "movie_id",
        *[f"{RECENCY}.{name}" for name in order_by],
        F.struct(*TRACKED_COLUMNS).alias("values"),
    )
    hot_keys = HotKeys.find(records, "movie_id")
    version_starts = (
        add_sequence_columns(records.distinct(), hot_keys, order_by, carry=["values"])
        .filter("NOT values <=> previous.values")
        .select(
            *records.columns,
            F.col("position").alias("start"),
            F.col("group_size").alias("last"),
        )
    )
    versions = add_sequence_columns(
        version_starts, hot_keys, order_by, carry=["start", "exported_at"]
    )
    next_start = F.coalesce("following.start", F.col("last") + 1)
    return versions.select(
        "movie_id",
        F.col("position").cast("int").alias("version"),
        "values.*",
        F.col("exported_at").alias("valid_from"),
        F.col("following.exported_at").alias("valid_to"),
        (next_start - F.col("start")).alias("n_records"),
    )


def _profiled_value(name: str, data_type: str) -> Column:
    """Build a struct with the value as a string, a double, or both if a double may be lossy."""
    value, null_value = F.col(name), F.lit(None)
    return F.struct(
        F.lit(name).alias("column_name"),
        (null_value if data_type == "double" else value).cast("string").alias("text"),
        (null_value if data_type == "string" else value).cast("double").alias("number"),
    )
