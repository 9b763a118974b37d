"""Genre prediction from plots and keywords."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.models.split import CUTOFF
from cinelake.operators.skew import HotKeys, salted_lookup_join
from cinelake.schema import GENRES, KEYWORDS
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.scratch import materialize

_WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"
# Smoothing pseudo-count: shrinks each feature's genre distribution towards the prior.
_PRIOR_FILMS = 3
# Weight of the genre prior relative to the lift; it mainly breaks ties.
_USUAL_SHARE_WEIGHT = 0.1


def genre_suggestions(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Suggest a genre for each film that is undated, has no genre or is from `cutoff` or later.

    A film's features are its distinct plot words and its keywords. The remaining films are used to
    estimate each feature's lift over each genre's prior, beyond sampling noise, and a film gets the
    genre with the highest total lift. The model is a table, so it scales to any number of words
    and genres.
    """
    catalogue = Catalogue(spark, folder)
    films = views.read_films(catalogue)
    past_films = films.filter(F.col("release_date") < cutoff)
    labels = materialize(
        views.read_entry_sets(catalogue, GENRES, "genres").join(
            past_films, "movie_id", "left_semi"
        )
    )
    unlabelled = films.select("movie_id").join(labels, "movie_id", "left_anti")
    priors = materialize(_compute_genre_priors(labels))
    fallback = priors.agg(F.max(_score_genre(F.lit(0.0)))).scalar()

    features = materialize(_extract_features(catalogue, labels))
    # Salt the join to avoid skew from words that appear in nearly every plot.
    best_genres = (
        salted_lookup_join(
            features.filter("genres IS NULL"),
            materialize(_compute_lifts(features, priors)),
            "clue",
        )
        .groupBy("movie_id", "genre", "share")
        .agg(F.sum("lift").alias("lift"))
        .groupBy("movie_id")
        .agg(F.max(_score_genre(F.col("lift"))).alias("best"))
    )
    suggestion = F.greatest("best", fallback)["genre"].alias("genre_id")
    return unlabelled.join(best_genres, "movie_id", "left").select(
        "movie_id", suggestion
    )


def _score_genre(lift: Column) -> Column:
    return F.struct(
        (lift + _USUAL_SHARE_WEIGHT * F.col("share")).alias("score"), "genre"
    )


def _compute_genre_priors(labels: DataFrame) -> DataFrame:
    """Return the `share` of labelled films in each `genre`."""
    counts = labels.select(F.explode("genres").alias("genre")).groupBy("genre").count()
    share = F.col("count") / labels.agg(F.count("*")).scalar()
    return counts.select("genre", share.alias("share"))


def _compute_lifts(features: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each feature's smoothed lift over each genre's prior, keeping only positive lifts.

    For a feature in n films, sqrt(n) (at least two standard deviations) is subtracted as noise.
    """
    labelled = features.filter("genres IS NOT NULL")
    totals = labelled.groupBy("clue").agg(F.count("*").alias("films"))
    grouped = labelled.select("clue", F.explode("genres").alias("genre")).groupBy(
        "clue", "genre"
    )
    lift = F.expr(f"(count - films * share - sqrt(films)) / (films + {_PRIOR_FILMS})")
    return (
        grouped.count()
        .join(totals, "clue")
        .filter("count > sqrt(films)")
        .join(priors, "genre")
        .select("clue", "genre", "share", lift.alias("lift"))
        .filter("lift > 0")
    )


def _extract_features(catalogue: Catalogue, labels: DataFrame) -> DataFrame:
    """Return feature rows (movie_id, genres, clue); `clue` is a keyword id or 64-bit word hash."""
    words = F.explode(F.array_distinct(F.split(F.lower("overview"), _WORD_BREAK)))
    plot_features = (
        views.read_films(catalogue)
        .join(labels, "movie_id", "left")
        .select("movie_id", "genres", words.alias("word"))
        .select("movie_id", "genres", F.xxhash64("word").alias("clue"))
    )
    keyword_features = HotKeys.find(catalogue.table(KEYWORDS), "movie_id").join(
        views.read_list_entries(catalogue, KEYWORDS, "clue"), labels, "left"
    )
    return plot_features.unionByName(keyword_features)
