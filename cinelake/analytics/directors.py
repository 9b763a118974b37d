"""Reports on directors and their recurring collaborators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import jaccard, reported_or_null
from cinelake.operators.overlaps import find_shared_items_between
from cinelake.operators.sequences import add_sequence_columns
from cinelake.schema import CAST, CREW
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.scratch import materialize

MIN_FILMS_TOGETHER = 2

# Revenues are summed in bands spanning this many powers of two, so that subtracting shared films
# from a director's total does not lose much smaller revenues to floating-point cancellation.
_BAND_BITS = 8


def director_crew_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure crew overlap between each director's consecutive films.

    A film's crew excludes the director being measured but includes co-directors.
    """
    catalogue = Catalogue(spark, folder)
    crew = views.Credits(catalogue, CREW)
    members = crew.film_wise.select("person_id", "movie_id").distinct()
    crew_sizes = members.groupBy("movie_id").agg((F.count("*") - 1).alias("size"))
    films = (
        views.read_dated_films(catalogue)
        .select("movie_id", "release_date")
        .join(crew_sizes, "movie_id")
    )
    filmographies = add_sequence_columns(
        crew.by_film.join(crew.directed(), films),
        crew.by_person.named("director_id"),
        order=["release_date", "movie_id"],
        carry=["size", "movie_id"],
    )
    pair_cols = [F.struct("size", "movie_id"), "previous"]
    consecutive_films = materialize(
        filmographies.filter("previous IS NOT NULL").select(
            "director_id",
            F.least(*pair_cols).alias("smaller"),
            F.greatest(*pair_cols).alias("larger"),
        )
    )

    # Expand only the smaller crew of each pair, so the larger crew's size adds no join fan-out.
    # The director is always in both crews, so subtract one from the count.
    film_pairs = consecutive_films.select(
        "smaller", "larger", "smaller.movie_id"
    ).distinct()
    overlap_counts = (
        crew.by_film.join(members, film_pairs)
        .withColumn("movie_id", F.col("larger.movie_id"))
        .join(members, ["person_id", "movie_id"], "left_semi")
        .groupBy("smaller", "larger")
        .agg((F.count("*") - 1).alias("shared"))
    )
    director_stats = (
        consecutive_films.join(overlap_counts, ["smaller", "larger"])
        .groupBy("director_id")
        .agg(
            (F.count("*") + 1).alias("n_films"),
            F.avg("shared").alias("mean_shared"),
            F.avg(jaccard("shared", "smaller.size", "larger.size")).alias(
                "mean_jaccard"
            ),
            F.bool_and(F.expr("shared > 0 AND shared = larger.size")).alias(
                "always_same"
            ),
        )
    )
    return views.names(catalogue.table(CREW), "director_id").join(
        director_stats, "director_id"
    )


def director_regular_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Return each director's recurring crew, with their jobs and share of the director's films."""
    crew = views.Credits(Catalogue(spark, folder), CREW)
    directed = crew.directed()
    shared_films = _get_shared_films(directed, crew.links())
    jobs = crew.rows.groupBy("person_id", "movie_id").agg(
        F.collect_set("job").alias("jobs")
    )
    recurring_crew = (
        shared_films.join(jobs, ["person_id", "movie_id"])
        .select(
            "director_id", "person_id", F.posexplode_outer("jobs").alias("index", "job")
        )
        .groupBy("director_id", "person_id")
        .agg(
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("films_together"),
            F.sort_array(F.collect_set("job")).alias("jobs"),
        )
        .filter(F.col("films_together") >= MIN_FILMS_TOGETHER)
    )
    film_counts = directed.groupBy("director_id").agg(
        F.count("*").alias("director_films")
    )
    crew_with_counts = crew.by_person.named("director_id").join(
        recurring_crew, film_counts
    )
    return crew.by_person.join(
        crew_with_counts, views.names(crew.rows, "person_id")
    ).selectExpr(
        "director_id",
        "person_id",
        "name",
        "films_together",
        "director_films",
        "films_together / director_films AS share",
        "jobs",
    )


def director_actor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each director's mean revenue with and without each of their recurring actors."""
    catalogue = Catalogue(spark, folder)
    crew = views.Credits(catalogue, CREW)
    cast = views.Credits(catalogue, CAST)
    revenues = views.read_films(catalogue).select(
        "movie_id", reported_or_null("revenue")
    )
    directed = materialize(crew.by_film.join(crew.directed(), revenues, "left"))
    shared_films = _get_shared_films(
        directed.select("director_id", "movie_id"), cast.links()
    )
    shared_revenues = shared_films.join(directed, ["director_id", "movie_id"])
    pairs = _aggregate_revenue(shared_revenues, "joint", "director_id", "person_id")
    pairs = pairs.filter(F.col("joint.films") >= MIN_FILMS_TOGETHER)
    other_bands = F.map_zip_with(
        "total.bands",
        "joint.bands",
        lambda _, total, joint: F.when(total["films"] == joint["films"], 0.0).otherwise(
            total["revenue"] - F.zeroifnull(joint["revenue"])
        ),
    )
    return (
        crew.by_person.named("director_id")
        .join(
            pairs,
            _aggregate_revenue(directed, "total", "director_id"),
            by=["person_id"],
        )
        .withColumn(
            "other",
            F.aggregate(F.map_values(other_bands), F.lit(0.0), lambda acc, x: acc + x),
        )
        .selectExpr(
            "director_id",
            "person_id AS actor_id",
            "joint.films AS films_together",
            "total.films AS director_films",
            "try_divide(joint.revenue, joint.reported) AS mean_revenue_with",
            "try_divide(other, total.reported - joint.reported) AS mean_revenue_without",
        )
    )


def _aggregate_revenue(films: DataFrame, name: str, *keys: str) -> DataFrame:
    """Aggregate film counts and revenue by `keys` into a struct `name`, with per-band subtotals."""
    band = F.zeroifnull(F.floor(F.log2("revenue") / _BAND_BITS)).alias("band")
    band_totals = films.groupBy(*keys, band).agg(
        F.count("*").alias("films"),
        F.count("revenue").alias("reported"),
        F.zeroifnull(F.sum("revenue")).alias("revenue"),
    )
    sums = [F.sum(metric).alias(metric) for metric in ("films", "reported", "revenue")]
    bands = F.map_from_entries(
        F.collect_list(F.struct("band", F.struct("films", "revenue")))
    )
    return band_totals.groupBy(*keys).agg(
        F.struct(*sums, bands.alias("bands")).alias(name)
    )


def _get_shared_films(directed: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the films shared by each director and person, covering at least all recurring pairs."""
    return (
        find_shared_items_between(directed, credits, MIN_FILMS_TOGETHER)
        .toDF("director_id", "person_id", "movie_id")
        .filter("director_id != person_id")
    )
