"""Box office analytics by production company, country and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import (
    is_reported,
    jaccard,
    release_year,
    reported_or_null,
)
from cinelake.operators.combinations import pairs_from_array
from cinelake.operators.order_stats import compute_group_stats
from cinelake.operators.skew import HotKeys
from cinelake.schema import COMPANIES, COUNTRIES, LANGUAGES, MISSING_CODE
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.scratch import materialize


def company_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue-to-budget ratios per company, using films that report both amounts."""
    catalogue = Catalogue(spark, folder)
    companies = catalogue.table(COMPANIES)
    films = views.read_films(catalogue).filter(
        is_reported("budget") & is_reported("revenue")
    )
    productions = HotKeys.find(companies, "movie_id").join(
        views.read_list_entries(catalogue, COMPANIES, "company_id"),
        films.selectExpr("movie_id", "budget", "revenue", "revenue / budget AS ratio"),
    )
    sum_exprs = {
        "total_budget": F.col("budget"),
        "total_revenue": F.col("revenue"),
        "n_profitable": (F.col("revenue") > F.col("budget")).cast("bigint"),
    }
    return (
        compute_group_stats(productions, ["company_id"], "ratio", sum_exprs)
        .join(
            views.names(companies, "company_id", "company_name"), "company_id", "left"
        )
        .selectExpr(
            "company_id",
            "company_name",
            "n_rows AS n_films",
            "total_budget",
            "total_revenue",
            "total_revenue / total_budget AS return_ratio",
            "median AS median_ratio",
            "n_profitable",
        )
    )


def company_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's market share and the market concentration per release year.

    A film's revenue is split equally among its companies. `concentration` is the Herfindahl index:
    the sum of the year's squared market shares.
    """
    catalogue = Catalogue(spark, folder)
    productions = views.read_list_entries(catalogue, COMPANIES, "company_id")
    revenue_allocations = (
        views.read_dated_films(catalogue)
        .filter(is_reported("revenue"))
        .join(productions.groupBy("movie_id").count(), "movie_id")
        .select(
            "movie_id",
            release_year(),
            (F.col("revenue") / F.col("count")).alias("portion"),
        )
    )
    company_totals = materialize(
        HotKeys.find(catalogue.table(COMPANIES), "movie_id")
        .join(productions, revenue_allocations)
        .groupBy("release_year", "company_id")
        .agg(
            F.count("*").alias("n_films"), F.sum("portion").alias("attributed_revenue")
        )
    )
    revenue = F.col("attributed_revenue")
    yearly_totals = company_totals.groupBy("release_year").agg(
        F.sum(revenue).alias("market"),
        (F.sum(revenue**2) / F.sum(revenue) / F.sum(revenue)).alias("concentration"),
    )
    # `yearly_totals` has one row per calendar year, so it is small enough to broadcast.
    return company_totals.join(F.broadcast(yearly_totals), "release_year").select(
        *company_totals.columns,
        (revenue / F.col("market")).alias("market_share"),
        "concentration",
    )


def country_coproductions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute film count, Jaccard similarity, release date range and revenue per country pair.

    Films are pre-aggregated by their set of countries, so pairs are generated once per set.
    """
    catalogue = Catalogue(spark, folder)
    agg_exprs = [
        F.sum("n_films").alias("n_films"),
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
        F.sum("total_revenue").alias("total_revenue"),
    ]
    films = views.read_films(catalogue).select(
        "movie_id",
        F.lit(1).alias("n_films"),
        F.col("release_date").alias("first_release"),
        F.col("release_date").alias("last_release"),
        reported_or_null("revenue").alias("total_revenue"),
    )
    countries = views.read_entry_sets(catalogue, COUNTRIES, "countries")
    set_totals = materialize(
        countries.join(films, "movie_id").groupBy("countries").agg(*agg_exprs)
    )
    exploded = set_totals.select(F.explode("countries").alias("country"), "n_films")
    films_per_country = exploded.groupBy("country").sum("n_films")
    return (
        pairs_from_array(set_totals, "countries", "country_a", "country_b")
        .groupBy("country_a", "country_b")
        .agg(*agg_exprs)
        .join(films_per_country.toDF("country_a", "films_a"), "country_a")
        .join(films_per_country.toDF("country_b", "films_b"), "country_b")
        .select(
            "country_a",
            "country_b",
            "n_films",
            jaccard("n_films", "films_a", "films_b").alias("jaccard"),
            "first_release",
            "last_release",
            "total_revenue",
        )
    )


def language_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute film count, share and mean revenue by original language and spoken language.

    Films without a spoken language are grouped under the placeholder code.
    """
    catalogue = Catalogue(spark, folder)
    # Wrap the join key in a struct to make the join null-safe.
    language_key = F.struct("original_language").alias("origin")
    films = views.read_films(catalogue).select(
        "movie_id", language_key, reported_or_null("revenue")
    )
    return (
        films.join(
            views.read_list_entries(catalogue, LANGUAGES, "spoken_language"),
            "movie_id",
            "left",
        )
        .fillna({"spoken_language": MISSING_CODE})
        .groupBy("origin", "spoken_language")
        .agg(
            F.count("*").alias("n_films"),
            F.count("revenue").alias("n_reported"),
            F.avg("revenue").alias("mean_revenue"),
        )
        .join(films.groupBy("origin").count(), "origin")
        .select(
            "origin.original_language",
            "spoken_language",
            "n_films",
            (F.col("n_films") / F.col("count")).alias("share"),
            "n_reported",
            "mean_revenue",
        )
    )
