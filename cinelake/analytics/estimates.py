"""Approximate reports that trade some accuracy for lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import decade, is_reported, release_year
from cinelake.schema import CAST, CREW
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all

PERCENTS = (10, 25, 50, 75, 90, 99)
NOTABLE_ONE_IN = 5000

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most the group's film count divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_people_per_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct people per genre and year; a null year marks the all-years total.

    The total is computed from the union of the yearly sketches, so the credits are read once.
    """
    catalogue = Catalogue(spark, folder)
    credits = views.Credits(catalogue, CAST, CREW)
    film_years = views.read_dated_films(catalogue).select("movie_id", release_year())
    film_genre_years = views.read_film_genres(catalogue).join(film_years, "movie_id")
    return (
        credits.by_film.join(
            credits.rows.select("movie_id", "person_id"), film_genre_years
        )
        .groupBy("genre_id", "release_year")
        .agg(F.hll_sketch_agg("person_id", _SKETCH_BITS).alias("people"))
        .withColumn("release_year", F.explode(F.array("release_year", F.lit(None))))
        .groupBy("genre_id", "release_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n_people"))
    )


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of reported revenue per genre and decade."""
    catalogue = Catalogue(spark, folder)
    films_with_revenue = views.read_dated_films(catalogue).filter(
        is_reported("revenue")
    )
    quantiles = F.percentile_approx(
        "revenue", [p / 100 for p in PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        views.read_film_genres(catalogue)
        .join(films_with_revenue.select("movie_id", decade(), "revenue"), "movie_id")
        .groupBy("genre_id", "decade")
        .agg(F.count("*").alias("n_films"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("index", "revenue"))
        .withColumn("percent", F.lit(list(PERCENTS))[F.col("index")])
        .select("genre_id", "decade", "percent", "n_films", "revenue")
    )


def approx_busiest_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (prolific people or catch-all IDs) with at least 1 in 5,000 credits.

    The counts are exact. Map-side partial aggregation shuffles only one count per person and
    task, so a sketch would save little.
    """
    catalogue = Catalogue(spark, folder)
    person_ids = union_all(
        catalogue.table(spec).select("id") for spec in (CAST, CREW)
    ).dropna()
    counts = person_ids.groupBy(F.col("id").alias("person_id")).agg(
        F.count("*").alias("n_credits")
    )
    return counts.withColumn(
        "total_credits", counts.agg(F.sum("n_credits")).scalar()
    ).filter(F.col("n_credits") * NOTABLE_ONE_IN >= F.col("total_credits"))
