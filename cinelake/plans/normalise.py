"""Normalise bronze records into silver table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.conversions import convert
from cinelake.functions.json_lists import parse_list
from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.schema import RECENCY, Feed, TableSpec


def recency_key(position: Column | None = None) -> Column:
    """Build the deduplication sort key: latest export, then latest record, then first element.

    The key is independent of ingestion time and order, so loads are deterministic.
    """
    precedence = F.lit(0) if position is None else -position
    return F.struct("exported_at", "record_no", precedence.alias("precedence")).alias(
        RECENCY
    )


def movie_id(feed: Feed) -> Column:
    """Return the feed's movie id cast to string, as stored in silver."""
    return F.col(feed.film_id).cast("string").alias("movie_id")


def explode_records(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode bronze records into typed rows for a table and add the `RECENCY` column.

    A record with an empty or malformed list still yields one row, with the placeholder as its key.
    """
    source_types = dict(bronze.dtypes)
    exprs = {"movie_id": movie_id(spec.feed)}
    for name in spec.film_columns:
        exprs[name] = convert(F.col(name), source_types[name], spec.columns[name])
    position = None
    if spec.entry_key:
        elements = F.posexplode_outer(parse_list(spec.name, spec.element_columns))
        bronze = bronze.select("*", elements.alias("_position", "_element"))
        position = F.col("_position")
        exprs.update({name: F.col(f"_element.{name}") for name in spec.element_columns})
        exprs[spec.entry_key] = F.coalesce(
            exprs[spec.entry_key], F.lit(spec.placeholder)
        )
    return bronze.select(
        *[exprs[name].alias(name) for name in spec.columns], recency_key(position)
    )


def build_merge_source(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row for each `spec.identity` key, including the `RECENCY` column."""
    return deduplicate_by_max(explode_records(bronze, spec), spec.identity, RECENCY)


def build_silver_rows(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Build deduplicated silver rows from the bronze records alone."""
    if len(spec.identity) == len(spec.columns):
        return explode_records(bronze, spec).drop(RECENCY).distinct()
    return build_merge_source(bronze, spec).drop(RECENCY)
