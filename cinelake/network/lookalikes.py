"""Film similarity by keyword and crew overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.similarity import find_similar_sets
from cinelake.schema import CREW, KEYWORDS
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue

MIN_JACCARD = 0.5
MIN_SHARED_KEYWORDS = 3
MIN_CREW_SIZE = 5

_COLUMNS = ("movie_a", "movie_b", "n_shared", "jaccard")


def similar_films_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Find all film pairs with at least three shared keywords and Jaccard similarity >= 0.5."""
    keywords = views.read_list_entries(Catalogue(spark, folder), KEYWORDS, "keyword_id")
    return find_similar_sets(
        keywords, MIN_JACCARD, min_shared=MIN_SHARED_KEYWORDS
    ).toDF(*_COLUMNS)


def approx_similar_crews(spark: SparkSession, folder: str) -> DataFrame:
    """Find film pairs whose crews have five or more people and Jaccard similarity >= 0.5.

    Despite the name, the result is exact. Most people have few films, so the exact join generates
    barely more candidates than hashing would.
    """
    crews = (
        views.Credits(Catalogue(spark, folder), CREW)
        .links()
        .select("movie_id", "person_id")
    )
    return find_similar_sets(crews, MIN_JACCARD, min_size=MIN_CREW_SIZE).toDF(*_COLUMNS)
