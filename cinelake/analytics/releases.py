"""Box office analytics by release date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.analytics.revenue import compute_revenue_stats
from cinelake.functions.figures import is_reported, release_year, reported_or_null
from cinelake.operators.order_stats import compute_average_ranks
from cinelake.operators.skew import HotKeys
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue

DAYS_PER_YEAR = 365.25
_SEASON = ["release_month", "release_weekday"]


def release_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute film counts and revenue statistics for each calendar month with a release."""
    films = views.read_dated_films(Catalogue(spark, folder)).select(
        release_year(),
        F.month("release_date").alias("release_month"),
        F.quarter("release_date").alias("release_quarter"),
        reported_or_null("revenue"),
    )
    return compute_revenue_stats(
        films, ["release_year", "release_month", "release_quarter"]
    )


def release_revenue_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson and exact Spearman correlations between release date and revenue."""
    films_with_revenue = views.read_dated_films(Catalogue(spark, folder)).filter(
        is_reported("revenue")
    )
    films = films_with_revenue.select(
        F.unix_date("release_date").alias("day"), "revenue"
    )
    ranked = films
    for col_name in films.columns:
        ranks = compute_average_ranks(films, col_name).toDF(
            col_name, f"{col_name}_rank"
        )
        ranked = HotKeys.find(films, col_name).join(ranked, ranks)
    slope = F.try_divide(F.covar_pop("day", "revenue"), F.var_pop("day"))
    return ranked.agg(
        F.count("*").alias("n_films"),
        _safe_corr("day", "revenue").alias("pearson"),
        _safe_corr("day", F.log("revenue")).alias("pearson_log"),
        _safe_corr("day_rank", "revenue_rank").alias("spearman"),
        (slope * DAYS_PER_YEAR).alias("slope_per_year"),
    )


def release_season_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue seasonality by release month and weekday, relative to the yearly mean.

    Monday is weekday 1, and 0 marks a subtotal over all months or all weekdays. A film's index is
    its revenue divided by the mean revenue of its release year.
    """
    films_with_revenue = views.read_dated_films(Catalogue(spark, folder)).filter(
        is_reported("revenue")
    )
    films = films_with_revenue.select(
        release_year(),
        F.month("release_date").alias("release_month"),
        (F.weekday("release_date") + 1).alias("release_weekday"),
        "revenue",
    )
    year_window = Window.partitionBy("release_year")
    year_mean = F.sum("revenue").over(year_window) / F.sum("films").over(year_window)
    season_totals = (
        films.groupBy("release_year", *_SEASON)
        .agg(F.count("*").alias("films"), F.sum("revenue").alias("revenue"))
        .withColumn("indexes", F.col("revenue") / year_mean)
    )
    mean_index = (F.sum("indexes") / F.sum("films")).alias("mean_index")
    return (
        compute_revenue_stats(_with_subtotals(films), _SEASON)
        .join(
            _with_subtotals(season_totals).groupBy(*_SEASON).agg(mean_index),
            _SEASON,
            "left",
        )
        .select(*_SEASON, "n_films", "mean_revenue", "median_revenue", "mean_index")
    )


def _with_subtotals(rows: DataFrame) -> DataFrame:
    for col_name in _SEASON:
        rows = rows.withColumn(col_name, F.explode(F.array(col_name, F.lit(0))))
    return rows


def _safe_corr(x: Column | str, y: Column | str) -> Column:
    """Like `corr`, but return null instead of failing in ANSI mode if either column is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
