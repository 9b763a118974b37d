"""Preview reports computed directly from bronze, before it is loaded into silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.analytics.revenue import compute_revenue_stats
from cinelake.functions.figures import reported_or_null
from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.operators.merge import upsert
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.operators.skew import HotKeys
from cinelake.plans.normalise import movie_id, build_silver_rows, explode_records
from cinelake.schema import (
    CAST,
    CREDITS_FEED,
    GENRES,
    MISSING_ID,
    MOVIES,
    MOVIES_FEED,
    RECENCY,
)
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize


def genre_revenue_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue by genre as if the movies and genres tables were rebuilt from bronze."""
    bronze = Catalogue(spark, folder).bronze(MOVIES_FEED).filter("id IS NOT NULL")
    genres = materialize(
        build_silver_rows(bronze, GENRES).filter(F.col("id") != MISSING_ID)
    )
    revenues = _get_latest_bronze_revenues(bronze)
    genre_films = (
        genres.selectExpr("movie_id", "id AS genre_id")
        .distinct()
        .join(revenues, "movie_id")
    )
    genre_names = views.names(genres, "genre_id", "genre_name")
    return genre_names.join(
        compute_revenue_stats(genre_films, ["genre_id"]), "genre_id", "right"
    )


def top_movie_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actors whose highest-grossing film would change if both feeds were merged."""
    catalogue = Catalogue(spark, folder)
    credits = catalogue.bronze(CREDITS_FEED)
    existing = catalogue.table(CAST).select(*CAST.merge_key, "id")
    incoming = explode_records(credits, CAST).select(*existing.columns, RECENCY)
    incoming = materialize(deduplicate_by_max(incoming, existing.columns, RECENCY))

    # Roles in films without new credits are unchanged by the merge, so they are ranked for both
    # states in a single pass.
    pre_merge, unaffected = split_by_candidate_keys(
        existing, credits.select(movie_id(CREDITS_FEED))
    )
    post_merge = upsert(pre_merge, incoming, CAST.merge_key, prefer=RECENCY)
    roles = union_all(
        df.select(
            "movie_id", F.col("id").alias("person_id"), F.lit(state).alias("state")
        )
        for state, df in {
            "old": pre_merge,
            "new": post_merge,
            "both": unaffected,
        }.items()
    )
    hot_keys = HotKeys.find(existing.unionByName(incoming.drop(RECENCY)), "movie_id")
    return (
        hot_keys.join(
            roles.filter("person_id IS NOT NULL"),
            _get_revenues_before_and_after_merge(catalogue),
        )
        .groupBy("person_id")
        .agg(*_top_film_aggregates("old"), *_top_film_aggregates("new"))
        .filter("NOT old_movie_id <=> new_movie_id")
    )


def _get_latest_bronze_revenues(bronze: DataFrame) -> DataFrame:
    films = explode_records(bronze, MOVIES).select("movie_id", "revenue", RECENCY)
    return deduplicate_by_max(films, ["movie_id"], RECENCY).select(
        "movie_id", reported_or_null("revenue")
    )


def _get_revenues_before_and_after_merge(catalogue: Catalogue) -> DataFrame:
    """Return each film's reported revenue before (`old`) and after (`new`) the merge."""
    existing = views.read_films(catalogue).select(
        "movie_id", reported_or_null("revenue").alias("old")
    )
    incoming = _get_latest_bronze_revenues(
        catalogue.bronze(MOVIES_FEED).filter("id IS NOT NULL")
    )
    joined = existing.join(
        incoming.withColumn("is_delivered", F.lit(True)), "movie_id", "full"
    )
    return joined.selectExpr("movie_id", "old", "IF(is_delivered, revenue, old) AS new")


def _top_film_aggregates(state: str) -> list[Column]:
    revenue = F.when(F.col("state").isin(state, "both"), F.col(state))
    top_film = F.min(F.when(revenue.isNotNull(), F.struct(-revenue, "movie_id")))
    return [
        top_film["movie_id"].alias(f"{state}_movie_id"),
        F.max(revenue).alias(f"{state}_revenue"),
    ]
