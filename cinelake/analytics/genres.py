"""Box-office reports by genre. A film counts once, with its full revenue, in each of its genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.analytics.revenue import compute_revenue_stats
from cinelake.functions.figures import (
    decade,
    is_finite,
    is_reported,
    release_year,
    reported_or_null,
)
from cinelake.operators.combinations import pairs_from_array
from cinelake.schema import COUNTRIES, GENRES, MISSING_CODE, MISSING_ID
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.scratch import materialize

CHART_LENGTH = 10
PRIOR_VOTES = 100


def genre_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue statistics per genre: total, mean, exact median and share."""
    catalogue = Catalogue(spark, folder)
    films = views.read_films(catalogue).select("movie_id", reported_or_null("revenue"))
    genre_films = views.read_film_genres(catalogue).join(films, "movie_id")
    genre_stats = materialize(compute_revenue_stats(genre_films, ["genre_id"]))
    grand_total = genre_stats.agg(F.sum("total_revenue")).scalar()
    return (
        views.names(catalogue.table(GENRES), "genre_id", "genre_name")
        .join(genre_stats, "genre_id", "right")
        .withColumn("revenue_share", F.col("total_revenue") / grand_total)
    )


def genre_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly genre revenue with its share, year-over-year ratio and 5-year rolling mean."""
    catalogue = Catalogue(spark, folder)
    films_with_revenue = views.read_dated_films(catalogue).filter(
        is_reported("revenue")
    )
    films = films_with_revenue.select("movie_id", release_year(), "revenue")
    yearly_totals = films.groupBy("release_year").agg(
        F.sum("revenue").alias("year_revenue")
    )
    genre_window = Window.partitionBy("genre_id").orderBy("release_year")
    prior_year = genre_window.rangeBetween(-1, -1)
    trailing_5y = genre_window.rangeBetween(-4, 0)
    total = F.col("total_revenue")
    rolling_mean = F.sum(total).over(trailing_5y) / F.sum("n_films").over(trailing_5y)
    return (
        views.read_film_genres(catalogue)
        .join(films, "movie_id")
        .groupBy("genre_id", "release_year")
        .agg(F.count("*").alias("n_films"), F.sum("revenue").alias("total_revenue"))
        .join(yearly_totals, "release_year")
        .select(
            "genre_id",
            "release_year",
            "n_films",
            total,
            (total / F.col("year_revenue")).alias("share_of_year"),
            (total / F.sum(total).over(prior_year)).alias("growth"),
            rolling_mean.alias("mean_revenue_5y"),
        )
    )


def genre_pair_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence lift and mean revenue for each pair of genres.

    Films are pre-aggregated by genre set, so pairs are generated per set rather than per film.
    """
    catalogue = Catalogue(spark, folder)
    films = views.read_films(catalogue).select("movie_id", reported_or_null("revenue"))
    genre_sets = materialize(
        views.read_entry_sets(catalogue, GENRES, "genres")
        .join(films, "movie_id")
        .groupBy("genres")
        .agg(*_film_aggregates())
    )
    genre_counts = (
        genre_sets.select(F.explode("genres").alias("genre"), "n_films")
        .groupBy("genre")
        .sum("n_films")
    )
    total_films = genre_sets.agg(F.sum("n_films")).scalar()
    return (
        pairs_from_array(genre_sets, "genres", "genre_a", "genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(*_rollup_aggregates())
        .join(genre_counts.toDF("genre_a", "films_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "films_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "n_films",
            (F.expr("n_films / films_a / films_b") * total_films).alias("lift"),
            "n_reported",
            F.try_divide("total_revenue", "n_reported").alias("mean_revenue"),
        )
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate film counts and revenue by genre, country and decade; nulls mark subtotals.

    A plain CUBE would double-count a film with two genres in a total across genres. Instead, each
    film is exploded directly into its subtotal groups. Only decade is rolled up, which is safe
    because each film has exactly one.
    """
    catalogue = Catalogue(spark, folder)
    by_decade = (
        views.read_dated_films(catalogue)
        .select("movie_id", decade(), reported_or_null("revenue"))
        .join(views.read_entry_sets(catalogue, GENRES, "genres"), "movie_id", "left")
        .join(
            views.read_entry_sets(catalogue, COUNTRIES, "countries"), "movie_id", "left"
        )
        .withColumn("genre_id", _explode_with_total("genres", MISSING_ID))
        .withColumn("country_code", _explode_with_total("countries", MISSING_CODE))
        .groupBy("genre_id", "country_code", "decade")
        .agg(*_film_aggregates())
    )
    return (
        by_decade.withColumn("decade", F.explode(F.array("decade", F.lit(None))))
        .groupBy("genre_id", "country_code", "decade")
        .agg(*_rollup_aggregates())
    )


def top_rated_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten films per genre, ranked by Bayesian average rating."""
    catalogue = Catalogue(spark, folder)
    rated = views.read_films(catalogue).filter(
        (F.col("vote_count") > 0) & is_finite("vote_average")
    )
    votes = F.col("vote_count").cast("double")
    rating = F.col("vote_average").cast("double")
    mean_rating = rated.agg(F.avg(rating)).scalar()
    score = (votes * rating + PRIOR_VOTES * mean_rating) / (votes + PRIOR_VOTES)
    # Spark pushes the top-N filter down into each task before shuffling by genre.
    rank_window = Window.partitionBy("genre_id").orderBy(F.desc("score"), "movie_id")
    return (
        views.read_film_genres(catalogue)
        .join(
            rated.select("movie_id", "title", "vote_count", score.alias("score")),
            "movie_id",
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= CHART_LENGTH)
        .select("genre_id", "position", "movie_id", "title", "vote_count", "score")
    )


def _explode_with_total(array_col: str, placeholder: int | str) -> Column:
    keys = F.coalesce(array_col, F.array(F.lit(placeholder)))
    return F.explode(F.concat(keys, F.array(F.lit(None))))


def _film_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_films"),
        F.count("revenue").alias("n_reported"),
        F.sum("revenue").alias("total_revenue"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("n_films", "n_reported", "total_revenue")
    ]
