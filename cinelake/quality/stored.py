"""Consistency and referential integrity checks for the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schema
from cinelake.operators.skew import salted_lookup_join
from cinelake.quality.entries import ENTRY_KEY_COLUMNS, select_entry_keys
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df, union_all

KINDS = {
    schema.GENRES: "genre",
    schema.KEYWORDS: "keyword",
    schema.COMPANIES: "company",
    schema.COUNTRIES: "country",
    schema.LANGUAGES: "language",
    schema.CAST: "person",
    schema.CREW: "person",
}


def silver_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the integrity of each list table against `movies`.

    Counts orphan rows, missing movies, placeholders, duplicate keys and title mismatches.
    """
    catalogue = Catalogue(spark, folder)
    movies_df = catalogue.table(schema.MOVIES).filter("movie_id IS NOT NULL")
    row_count = F.col("rows")
    has_movie_id = F.col("movie_id").isNotNull()
    movie_stats_df = (
        union_all(
            select_entry_keys(catalogue.table(spec), spec) for spec in schema.LISTS
        )
        .groupBy(*ENTRY_KEY_COLUMNS, "is_placeholder")
        .agg(F.count("*").alias("rows"))
        .groupBy("table_name", "movie_id")
        .agg(
            F.sum(F.when(F.col("is_placeholder"), row_count)).alias("placeholders"),
            F.count_if(has_movie_id & (row_count > 1)).alias("repeated_keys"),
            F.sum(row_count).alias("rows"),
        )
        .join(
            movies_df.select("movie_id", F.lit(True).alias("known")), "movie_id", "left"
        )
    )
    table_stats_df = movie_stats_df.groupBy("table_name").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(F.when(~has_movie_id, row_count)).alias("n_keyless"),
        F.sum(F.when(F.col("known"), row_count)).alias("known_rows"),
        F.count("known").alias("known_films"),
        F.sum("placeholders").alias("n_placeholders"),
        F.sum("repeated_keys").alias("n_repeated_keys"),
    )
    tables_df = create_literal_df(
        spark,
        [(spec.name, "title" in spec.columns) for spec in schema.LISTS],
        {"table_name": "string", "has_title": "boolean"},
    )
    return (
        tables_df.join(table_stats_df, "table_name", "left")
        .join(_count_matching_titles(catalogue, movies_df), "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            "n_rows",
            "n_keyless",
            F.expr("n_rows - n_keyless - known_rows").alias("n_orphans"),
            "n_placeholders",
            (movies_df.agg(F.count("*")).scalar() - F.col("known_films")).alias(
                "n_films_missing"
            ),
            "n_repeated_keys",
            F.expr("IF(has_title, known_rows - same_title, NULL)").alias(
                "n_title_mismatches"
            ),
        )
    )


def id_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids and codes that map to multiple names, along with the most frequent name."""
    catalogue = Catalogue(spark, folder)

    def select_names(spec: schema.TableSpec, kind: str) -> DataFrame:
        key = F.col("id" if kind == "person" else spec.entry_key)
        has_valid_key = key.isNotNull() if kind == "person" else key != spec.placeholder
        valid_df = catalogue.table(spec).filter(
            has_valid_key & F.col("name").isNotNull()
        )
        entry_key = key.cast("string").alias("entry_key")
        return valid_df.select(F.lit(kind).alias("kind"), entry_key, "name")

    names_df = union_all(select_names(spec, kind) for spec, kind in KINDS.items())
    return (
        names_df.groupBy("kind", "entry_key", "name")
        .count()
        .groupBy("kind", "entry_key")
        .agg(
            F.count("*").alias("n_names"),
            F.sum("count").alias("n_rows"),
            F.min(F.struct(-F.col("count"), "name"))["name"].alias("preferred_name"),
            F.max("count").alias("preferred_rows"),
        )
        .filter("n_names > 1")
    )


def duplicate_film_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find movies with multiple ids by release date and title, ignoring case and extra spaces."""
    normalised_title = F.regexp_replace(F.trim(F.lower("title")), " {2,}", " ")
    movies_df = (
        Catalogue(spark, folder)
        .table(schema.MOVIES)
        .select(
            "movie_id", "title", "release_date", normalised_title.alias("plain_title")
        )
        .filter(
            "movie_id IS NOT NULL AND release_date IS NOT NULL AND trim(title) != ''"
        )
    )
    groups_df = (
        movies_df.groupBy("plain_title", "release_date")
        .agg(F.min("movie_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    duplicates_df = salted_lookup_join(
        movies_df, groups_df, "plain_title", "release_date"
    )
    return duplicates_df.select(
        "movie_id", "title", "release_date", "group_id", "group_size"
    )


def _count_matching_titles(catalogue: Catalogue, movies_df: DataFrame) -> DataFrame:
    join_key = F.struct("movie_id", "title").alias("film")
    credits_df = union_all(
        catalogue.table(spec).select(F.lit(spec.name).alias("table_name"), join_key)
        for spec in schema.CREDITS_FEED.lists
    )
    return (
        credits_df.groupBy("table_name", "film")
        .count()
        .join(movies_df.select(join_key), "film")
        .groupBy("table_name")
        .agg(F.sum("count").alias("same_title"))
    )
