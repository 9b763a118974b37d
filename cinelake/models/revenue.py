"""Regression models that explain and forecast log revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import is_reported, reported_or_null
from cinelake.models.split import CUTOFF
from cinelake.operators import ridge
from cinelake.operators.ridge import term
from cinelake.schema import CREW, GENRES
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df
from cinelake.sources.scratch import materialize

_COEFFICIENTS = {"term": "string", "coefficient": "double", "n_films": "bigint"}

# Budgets below this threshold are assumed to have been entered in millions.
_SMALLEST_BUDGET = 1000
_USUAL_BUDGET = 1e7
_USUAL_RUNTIME = 100
_FORECAST_PENALTY = 3.0
# Smoothing pseudo-count: shrinks each director's mean residual towards zero.
_PRIOR_FILMS = 4
# Caps the log forecast so that extreme inputs cannot overflow a double.
_LARGEST_LOG = 700.0


def revenue_drivers_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effects of genre, release month and year on log revenue, given the budget."""
    films = _prepare_films(Catalogue(spark, folder)).filter(
        is_reported("budget") & is_reported("revenue")
    )
    terms = _build_regression_terms(term("log_budget", F.log("budget")))
    model = ridge.fit(films, terms, F.log("revenue"), penalty=1.0)
    return create_literal_df(spark, model, _COEFFICIENTS)


def revenue_forecast(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict revenue for films released on or after `cutoff`, using pre-release features.

    A ridge regression on budget, genres, date, runtime and language is trained on earlier films.
    Each prediction is adjusted by the residuals of earlier films by the same directors.
    """
    catalogue = Catalogue(spark, folder)
    is_before_cutoff = F.col("release_date") < cutoff
    target = F.when(is_before_cutoff, F.log(reported_or_null("revenue"))).alias(
        "target"
    )
    films = _prepare_films(catalogue).select(
        "movie_id",
        is_before_cutoff.alias("is_past"),
        target,
        _build_forecast_terms().alias("terms"),
    )
    training_set = films.filter("target IS NOT NULL")
    model = ridge.fit(training_set, F.col("terms"), F.col("target"), _FORECAST_PENALTY)
    prediction = ridge.predict(model, F.col("terms"))
    fitted = materialize(films.withColumn("fit", prediction).drop("terms"))

    forecast = F.col("fit") + F.zeroifnull("record")
    capped = F.when(forecast.isNotNull(), F.least(forecast, F.lit(_LARGEST_LOG)))
    return (
        fitted.filter("NOT is_past")
        .join(
            _compute_director_residuals(views.Credits(catalogue, CREW), fitted),
            "movie_id",
            "left",
        )
        .select("movie_id", (1 + F.exp(capped)).alias("predicted_revenue"))
    )


def _prepare_films(catalogue: Catalogue) -> DataFrame:
    genres = views.read_entry_sets(catalogue, GENRES, "genres")
    return views.read_dated_films(catalogue).join(genres, "movie_id", "left")


def _decades_since_2000() -> Column:
    return (F.year("release_date") - 2000) / 10


def _build_regression_terms(*extra_terms: Column) -> Column:
    month = term(F.format_string("month_%d", F.month("release_date")))
    genres = F.transform(
        F.coalesce("genres", F.array()),
        lambda genre: term(F.format_string("genre_%d", genre)),
    )
    return F.concat(
        F.array(term("decades", _decades_since_2000()), month, *extra_terms), genres
    )


def _build_forecast_terms() -> Column:
    budget = reported_or_null("budget")
    log_budget = F.log(
        F.when(budget < _SMALLEST_BUDGET, budget * 1e6).otherwise(budget)
    )
    # The language column can contain free text, so use feature hashing to bound its cardinality.
    language = F.format_string(
        "language_%d", F.pmod(F.hash("original_language"), F.lit(256))
    )
    return _build_regression_terms(
        term("log_budget", log_budget - F.log(F.lit(_USUAL_BUDGET))),
        term("no_budget", budget.isNull()),
        term("decades_without_budget", F.when(budget.isNull(), _decades_since_2000())),
        term("log_runtime", F.log(F.col("runtime") / _USUAL_RUNTIME)),
        term(language),
    )


def _compute_director_residuals(crew: views.Credits, fitted: DataFrame) -> DataFrame:
    """For each film, average its directors' smoothed mean residuals on the training set."""
    director_credits = crew.directed()
    residuals = fitted.filter("target IS NOT NULL").selectExpr(
        "movie_id", "target - fit AS miss"
    )
    director_residuals = (
        crew.by_film.join(director_credits, residuals, "left")
        .groupBy("director_id")
        .agg(
            (F.zeroifnull(F.sum("miss")) / (F.count("miss") + _PRIOR_FILMS)).alias(
                "record"
            )
        )
    )
    with_residuals = crew.by_person.named("director_id").join(
        director_credits, director_residuals
    )
    return with_residuals.groupBy("movie_id").agg(F.avg("record").alias("record"))
