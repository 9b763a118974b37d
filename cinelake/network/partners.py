"""Recurring collaborations among cast and crew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import jaccard, reported_or_null
from cinelake.operators.closed_sets import find_closed_groups
from cinelake.operators.overlaps import find_shared_items
from cinelake.schema import CAST, CREW
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue

MIN_JOINT_FILMS = 2
MIN_TEAM_FILMS = 3
MIN_TEAM_SIZE = 3


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find actor pairs who share two or more films, with the total revenue of those films."""
    catalogue = Catalogue(spark, folder)
    cast = views.Credits(catalogue, CAST)
    shared_films = find_shared_items(cast.links(), MIN_JOINT_FILMS).toDF(
        "a", "b", "movie_id"
    )
    revenues = views.read_films(catalogue).select(
        "movie_id", reported_or_null("revenue")
    )
    return (
        cast.by_film.join(shared_films, revenues, "left")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_films"), F.sum("revenue").alias("total_revenue"))
        .filter(F.col("n_films") >= MIN_JOINT_FILMS)
        .select(
            F.col("a.owner").alias("person_a"),
            F.col("b.owner").alias("person_b"),
            "n_films",
            jaccard("n_films", "a.size", "b.size").alias("jaccard"),
            "total_revenue",
        )
    )


def recurring_crew_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed groups of three or more crew members who share three or more films.

    A group is closed if adding any person would reduce its number of shared films.
    """
    links = views.Credits(Catalogue(spark, folder), CREW).links()
    return find_closed_groups(links, MIN_TEAM_FILMS, MIN_TEAM_SIZE).select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("person_ids"),
        F.size("members").alias("n_people"),
        F.col("support").alias("n_films"),
    )
