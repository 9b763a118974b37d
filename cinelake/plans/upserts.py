"""Jobs that upsert all bronze records into one silver table.

Each job reads the catalogue in `folder`, merges into the table in the lake at `output` (a scratch
lake by default) and returns the full merged table. A table missing from the lake is shallow-cloned
from the catalogue, whose files are never modified. With `strict`, a job fails if multiple source
rows match one target row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import schema
from cinelake.plans.creation import shallow_clone_tables
from cinelake.plans.loading import merge_table
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake


def upsert_movies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert movies by movie id."""
    return _upsert(spark, folder, output, schema.MOVIES)


def upsert_genres(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert genres by movie id and genre id."""
    return _upsert(spark, folder, output, schema.GENRES, strict)


def upsert_keywords(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert keywords by movie id and keyword id."""
    return _upsert(spark, folder, output, schema.KEYWORDS, strict)


def upsert_production_companies(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert production companies by movie id and company id."""
    return _upsert(spark, folder, output, schema.COMPANIES, strict)


def upsert_production_countries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert production countries by movie id and country code."""
    return _upsert(spark, folder, output, schema.COUNTRIES)


def upsert_spoken_languages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert spoken languages by movie id and language code."""
    return _upsert(spark, folder, output, schema.LANGUAGES)


def upsert_cast(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert cast by movie id and credit id."""
    return _upsert(spark, folder, output, schema.CAST, strict)


def upsert_crew(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert crew by movie id and credit id."""
    return _upsert(spark, folder, output, schema.CREW, strict)


def _upsert(
    spark: SparkSession,
    folder: str,
    output: str | None,
    spec: schema.TableSpec,
    strict: bool = False,
) -> DataFrame:
    lake = Lake(spark, output)
    catalogue = Catalogue(spark, folder)
    bronze = catalogue.bronze(spec.feed, [spec])
    shallow_clone_tables(lake, catalogue, [spec])
    merge_table(lake, bronze, spec, strict)
    return lake.silver(spec).read()
