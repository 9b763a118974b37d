"""Graph analytics on the network of people connected by shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import contraction, graph
from cinelake.operators.skew import salted_lookup_join
from cinelake.schema import CAST, CREW
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each credited person to a connected component of the collaboration graph.

    A component is identified by its smallest person id.
    """
    links = views.Credits(Catalogue(spark, folder), CAST, CREW).links()
    components = contraction.connected_components(links)
    return components.toDF("person_id", "component_id", "n_people", "n_films")


def actor_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films.

    `via_person_id` is the next hop on a shortest path to that actor.
    """
    links = views.Credits(Catalogue(spark, folder), CAST).links()
    return graph.bfs_from_max_degree(links).toDF(
        "person_id", "distance", "via_person_id"
    )


def person_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's PageRank centrality in the graph of cast and crew credits."""
    links = views.Credits(Catalogue(spark, folder), CAST, CREW).links()
    scores = graph.page_rank(links, RANK_ITERATIONS, RANK_DAMPING)
    return scores.toDF("person_id", "n_films", "score")


def crew_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each crew member to a community of people who mostly work with each other.

    A community is identified by its smallest person id. `inside_share` is the fraction of a
    member's colleagues on a film in the same community, averaged over the community's credits.
    """
    crew = views.Credits(Catalogue(spark, folder), CREW)
    links = crew.links()
    memberships = contraction.communities(links).toDF("person_id", "community")
    colleague_counts = links.groupBy("movie_id").agg(
        (F.count("*") - 1).alias("colleagues")
    )
    member_counts = (
        crew.by_person.join(links, memberships).groupBy("movie_id", "community").count()
    )
    n_members = F.col("count")
    inside_share = F.sum(n_members * (n_members - 1) / F.col("colleagues")) / F.sum(
        n_members
    )
    cohesion = (
        crew.by_film.join(member_counts, colleague_counts.filter("colleagues > 0"))
        .groupBy("community")
        .agg(inside_share.alias("inside_share"))
    )
    communities = (
        memberships.groupBy("community")
        .agg(F.min("person_id").alias("community_id"), F.count("*").alias("n_people"))
        .join(cohesion, "community", "left")
    )
    return salted_lookup_join(memberships, communities, "community").drop("community")
