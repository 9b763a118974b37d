"""Full-refresh jobs that rebuild a silver table from all bronze records.

Each job reads the catalogue in `folder`, overwrites the table in the lake at `output` (a scratch
lake by default) and returns the written rows. Readers see the old table until the write completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import schema
from cinelake.plans.normalise import build_merge_source
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake


def silver_movies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild movies: one typed row per movie, with all values from its latest record."""
    return _rebuild_table(spark, folder, output, schema.MOVIES)


def silver_genres(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild genres: one row per distinct movie, genre id and name in bronze."""
    return _rebuild_table(spark, folder, output, schema.GENRES)


def silver_keywords(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild keywords: one row per distinct movie, keyword id and name in bronze."""
    return _rebuild_table(spark, folder, output, schema.KEYWORDS)


def silver_production_companies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild production companies: one row per distinct movie, company id and name in bronze."""
    return _rebuild_table(spark, folder, output, schema.COMPANIES)


def silver_production_countries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild production countries: one row per movie and country code, with the latest name."""
    return _rebuild_table(spark, folder, output, schema.COUNTRIES)


def silver_spoken_languages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild spoken languages: one row per movie and language code, with the latest name."""
    return _rebuild_table(spark, folder, output, schema.LANGUAGES)


def silver_cast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild cast: one row per distinct role in bronze, with the latest gender code."""
    return _rebuild_table(spark, folder, output, schema.CAST)


def silver_crew(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild crew: the latest row per movie, person and credit."""
    return _rebuild_table(spark, folder, output, schema.CREW)


def _rebuild_table(
    spark: SparkSession, folder: str, output: str | None, spec: schema.TableSpec
) -> DataFrame:
    table = Lake(spark, output).silver(spec)
    table.replace(
        build_merge_source(Catalogue(spark, folder).bronze(spec.feed, [spec]), spec)
    )
    return table.read()
