"""Box-office reports by keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import is_reported
from cinelake.operators.skew import HotKeys
from cinelake.schema import KEYWORDS
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue

MIN_FILMS = 5


def keyword_revenue_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the geometric mean revenue of films with and without each keyword.

    The geometric mean keeps a single high-revenue outlier from dominating the result.
    """
    catalogue = Catalogue(spark, folder)
    keywords = catalogue.table(KEYWORDS)
    films_with_revenue = views.read_films(catalogue).filter(is_reported("revenue"))
    films = films_with_revenue.select("movie_id", F.log("revenue").alias("log_revenue"))
    totals = F.struct(F.count("*").alias("films"), F.sum("log_revenue").alias("logs"))
    return (
        HotKeys.find(keywords, "movie_id")
        .join(views.read_list_entries(catalogue, KEYWORDS, "keyword_id"), films)
        .groupBy("keyword_id")
        .agg(totals.alias("own"))
        .filter(F.col("own.films") >= MIN_FILMS)
        .join(views.names(keywords, "keyword_id", "keyword"), "keyword_id")
        .withColumn("total", films.agg(totals).scalar())
        .selectExpr(
            "keyword_id",
            "keyword",
            "own.films AS n_films",
            "exp(own.logs / own.films) AS typical_revenue",
            "exp(try_divide(total.logs - own.logs, total.films - own.films)) AS typical_without",
        )
        .withColumn("lift", F.col("typical_revenue") / F.col("typical_without"))
    )
