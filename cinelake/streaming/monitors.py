"""Streaming aggregate tables over the feeds, kept correct as late rows arrive.

Each job streams from the catalogue in `folder`, updates a table under `derived` in the lake at
`output` after every micro-batch and returns that table when it stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.conversions import convert
from cinelake.functions.figures import reported_or_null
from cinelake.functions.json_lists import parse_list
from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.plans.folding import reduce_into_table, upsert_latest
from cinelake.plans.normalise import movie_id, recency_key
from cinelake.plans.rewriting import rewrite_rows
from cinelake.schema import FEEDS, GENRES, MISSING_ID, MOVIES_FEED, RECENCY_COLUMN
from cinelake.session import copy_session
from cinelake.settings import SHUFFLE_PARTITIONS
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.lake import Lake
from cinelake.sources.scratch import materialize, temporary_scratch
from cinelake.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    read_bronze_stream,
    run_stream,
)

EXPORT_WINDOWS = {
    "feed": "string",
    "window_start": "timestamp_ntz",
    "n_rows": "bigint",
    "n_keyless": "bigint",
    "n_late": "bigint",
    "last_landed_on": "date",
}
FEED_MATCH = {
    "movie_id": "string",
    "export_date": "date",
    "movies_at": "timestamp_ntz",
    "credits_at": "timestamp_ntz",
    "match_status": "string",
    "same_title": "boolean",
}
GENRE_TOTALS = {
    "genre_id": "int",
    "n_films": "bigint",
    "n_reported": "bigint",
    "total_revenue": "double",
}

# Tasks pre-aggregate their rows, so the hourly state stays small regardless of feed size.
_WINDOW_STATE_PARTITIONS = 4
_FIRST_ROWS = {
    f"first_{feed.name}": "struct<exported_at:timestamp_ntz,record_no:bigint,title:string>"
    for feed in FEEDS
}
# Number of hash buckets for films (the `lot` column). Each bucket has its own subtotals.
_FILM_LOTS = 1 << 16
_FILM_TAKINGS = {
    "lot": "int",
    "movie_id": "string",
    "revenue": "double",
    "genre_ids": "array<int>",
}


def stream_export_windows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count total, null-key and late rows per feed and hourly export window.

    No watermark is set, so late rows are always counted. The state grows by 48 rows a day.
    """
    stream_session = copy_session(
        spark, {SHUFFLE_PARTITIONS.key: str(_WINDOW_STATE_PARTITIONS)}
    )
    catalogue = Catalogue(stream_session, folder)
    lake = Lake(spark, output)
    keys = ["window_start", "feed"]
    table = lake.derived("export_windows", EXPORT_WINDOWS, keys)
    records = union_all(
        read_bronze_stream(catalogue, feed, pace).select(
            F.lit(feed.name).alias("feed"), "exported_at", "landed_on", movie_id(feed)
        )
        for feed in FEEDS
    )
    counts = (
        records.groupBy("feed", F.window("exported_at", "1 hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("movie_id").isNull()).alias("n_keyless"),
            F.count_if(F.col("landed_on") > F.col("exported_at").cast("date")).alias(
                "n_late"
            ),
            F.max("landed_on").alias("last_landed_on"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(*EXPORT_WINDOWS)
    )

    def write_batch(batch: DataFrame) -> None:
        # Counts only increase, so the row with the highest count is the latest.
        reduce_into_table(
            table, batch, lambda df: deduplicate_by_max(df, keys, "n_rows")
        )

    run_stream(counts, write_batch, lake.checkpoint("export_windows"), pace)
    return table.read_or_empty()


def stream_feed_match(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Report, per film and export date, whether both feeds have a record and their titles match.

    The table stores each feed's earliest row, so a late row from the other feed is still matched.
    """
    catalogue = Catalogue(spark, folder)
    lake = Lake(spark, output)
    table = lake.derived(
        "feed_match", FEED_MATCH, ["movie_id", "export_date"], _FIRST_ROWS
    )
    records = union_all(
        read_bronze_stream(catalogue, feed, pace).select(
            movie_id(feed),
            F.col("exported_at").cast("date").alias("export_date"),
            F.struct("exported_at", "record_no", "title").alias(f"first_{feed.name}"),
        )
        for feed in FEEDS
    ).filter("movie_id IS NOT NULL")

    def write_batch(batch: DataFrame) -> None:
        reduce_into_table(table, batch, _match_first_rows)

    run_stream(records, write_batch, lake.checkpoint("feed_match"), pace)
    return table.read_or_empty()


def stream_genre_revenue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain film counts and revenue per genre, using the latest record for each film.

    Each batch recomputes only the affected hash buckets, then sums all subtotals. Subtracting old
    revenues instead would accumulate rounding errors and let one extreme value corrupt a total.
    """
    lake = Lake(spark, output)
    films = lake.derived(
        "film_takings", _FILM_TAKINGS, ["lot", "movie_id"], RECENCY_COLUMN
    )
    subtotals = lake.derived(
        "genre_subtotals", {"lot": "int", **GENRE_TOTALS}, ["lot", "genre_id"]
    )
    totals = lake.derived("genre_totals", GENRE_TOTALS, ["genre_id"])
    genre_ids = F.array_distinct(parse_list(GENRES.name, GENRES.element_columns)["id"])
    updates = read_bronze_stream(Catalogue(spark, folder), MOVIES_FEED, pace).select(
        F.pmod(F.hash("id"), _FILM_LOTS).alias("lot"),
        movie_id(MOVIES_FEED),
        convert(F.col("revenue"), "string", "double").alias("revenue"),
        F.filter(genre_ids, lambda genre_id: genre_id != MISSING_ID).alias("genre_ids"),
        recency_key(),
    )

    def recompute_subtotals(buckets: DataFrame) -> None:
        candidates, _ = split_by_candidate_keys(films.read_around(buckets), buckets)
        recomputed = (
            candidates.join(buckets, "lot", "left_semi")
            .select(
                "lot",
                F.explode("genre_ids").alias("genre_id"),
                reported_or_null("revenue"),
            )
            .groupBy("lot", "genre_id")
            .agg(
                F.count("*").alias("n_films"),
                F.count("revenue").alias("n_reported"),
                F.sum("revenue").alias("total_revenue"),
            )
        )
        if subtotals.exists():
            rewrite_rows(
                subtotals,
                buckets,
                lambda df: df.join(buckets, "lot", "anti").union(recomputed),
            )
        else:
            subtotals.replace(recomputed)

    def write_batch(batch: DataFrame) -> None:
        valid_rows = batch.filter("movie_id IS NOT NULL")
        upsert_latest(films, valid_rows)
        with temporary_scratch():
            recompute_subtotals(materialize(valid_rows.select("lot").distinct(), spark))
        sum_exprs = [F.sum(name).alias(name) for name in list(GENRE_TOTALS)[1:]]
        totals.replace(subtotals.read().groupBy("genre_id").agg(*sum_exprs))

    run_stream(updates, write_batch, lake.checkpoint("genre_totals"), pace)
    return totals.read_or_empty()


def _match_first_rows(sightings: DataFrame) -> DataFrame:
    earliest_rows = sightings.groupBy("movie_id", "export_date").agg(
        *[F.min(name).alias(name) for name in _FIRST_ROWS]
    )
    movies = F.col("first_movies")
    credits = F.col("first_credits")
    status = (
        F.when(credits.isNull(), "movies_only")
        .when(movies.isNull(), "credits_only")
        .otherwise("both")
    )
    return earliest_rows.select(
        "movie_id",
        "export_date",
        movies["exported_at"].alias("movies_at"),
        credits["exported_at"].alias("credits_at"),
        status.alias("match_status"),
        F.when(status == "both", movies["title"].eqNullSafe(credits["title"])).alias(
            "same_title"
        ),
        *_FIRST_ROWS,
    )
