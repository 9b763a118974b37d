"""Recovery of data that the load drops as malformed or truncated. These jobs only propose fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.conversions import convert
from cinelake.functions.json_lists import repair_truncated_list, parse_list
from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.plans.normalise import explode_records
from cinelake.quality.deliveries import conversion_failures
from cinelake.quality.entries import ENTRY_KEY_COLUMNS, select_entry_keys
from cinelake.schema import FEEDS, LISTS, MOVIES, RECENCY, TableSpec
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize

_DECORATED_AMOUNT = r"^\s*\$?\s*((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)\s*$"
_MINUTES = r"(?i)^\s*(\d+)\s*min(?:utes|s)?\.?\s*$"
_SLASHED_DATE = r"^\s*(\d\d?)/(\d\d?)/(\d{4})\s*$"
_ENTRY_FIELDS = (
    "id",
    "name",
    "title",
    "cast_id",
    "character",
    "gender",
    "department",
    "job",
)


def recoverable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a cleaned value for each source value that fails type conversion but is unambiguous.

    Strips thousands separators and dollar signs from amounts, and units from runtimes. A date with
    slashes is reformatted only if day-first and month-first parsing cannot give different dates.
    """
    raw_value = F.col("raw_value")
    amount = F.replace(F.regexp_extract(raw_value, _DECORATED_AMOUNT, 1), F.lit(","))
    cleaned_values = {
        "budget": amount,
        "revenue": amount,
        "runtime": F.regexp_extract(raw_value, _MINUTES, 1),
        "release_date": _parse_if_unambiguous(raw_value).cast("string"),
    }
    proposals = []
    for name, text in cleaned_values.items():
        is_convertible = convert(text, "string", MOVIES.columns[name]).isNotNull()
        proposals.append(F.when((F.col("column_name") == name) & is_convertible, text))
    failures_df = conversion_failures(spark, folder)
    return failures_df.withColumn("proposal", F.coalesce(*proposals)).filter(
        "proposal IS NOT NULL"
    )


def salvaged_list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Recover complete entries from truncated lists that would otherwise be missing from silver.

    The load turns a truncated list into one placeholder row. Entries already in silver or in a
    parseable list are excluded. Each recovered entry has the fields and `record_no` of its latest
    occurrence, with nulls for columns that its table does not have.
    """
    catalogue = Catalogue(spark, folder)
    bronze_dfs = {
        feed: catalogue.bronze(feed).dropna(subset=feed.film_id) for feed in FEEDS
    }
    recovered_df = materialize(
        union_all(
            _extract_truncated_list_entries(bronze_dfs[spec.feed], spec)
            for spec in LISTS
        )
    )
    existing_df = union_all(
        select_entry_keys(df, spec)
        for spec in LISTS
        for df in (catalogue.table(spec), explode_records(bronze_dfs[spec.feed], spec))
    )
    existing_df, _ = split_by_candidate_keys(
        existing_df, recovered_df.select("movie_id")
    )
    missing_df = deduplicate_by_max(recovered_df, ENTRY_KEY_COLUMNS, RECENCY).join(
        existing_df.distinct(), list(ENTRY_KEY_COLUMNS), "anti"
    )
    return missing_df.select(*ENTRY_KEY_COLUMNS, *_ENTRY_FIELDS, f"{RECENCY}.record_no")


def _parse_if_unambiguous(text: Column) -> Column:
    first, second, year = (
        F.regexp_extract(text, _SLASHED_DATE, group) for group in (1, 2, 3)
    )
    candidates = [
        convert(F.concat_ws("-", year, month, day), "string", "date")
        for month, day in ((first, second), (second, first))
    ]
    return F.when(
        F.least(*candidates) == F.greatest(*candidates), F.coalesce(*candidates)
    )


def _extract_truncated_list_entries(bronze_df: DataFrame, spec: TableSpec) -> DataFrame:
    raw_json = F.col(spec.name)
    key = F.col(spec.entry_key)
    malformed_df = bronze_df.filter(parse_list(raw_json, spec.element_columns).isNull())
    entries_df = explode_records(
        malformed_df.withColumn(spec.name, repair_truncated_list(raw_json)), spec
    )
    key_columns = {"table_name": F.lit(spec.name), "entry_key": key.cast("string")}
    return entries_df.filter(key != spec.placeholder).withColumns(key_columns)
