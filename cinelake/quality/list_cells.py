"""Data quality checks for the JSON list columns in bronze.

Each check reduces a cell to a few small values before deduplicating, to avoid shuffling the raw
JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions import json_lists
from cinelake.operators.sizing import repartition_for_parallelism
from cinelake.plans.normalise import movie_id
from cinelake.schema import FEEDS, LISTS, TableSpec
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df, union_all
from cinelake.sources.lake import Lake

BAD_CELLS = {
    "feed": "string",
    "record_no": "bigint",
    "column_name": "string",
    "movie_id": "string",
    "exported_at": "timestamp_ntz",
    "raw_text": "string",
}


def quarantine_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed JSON list cells, which a load turns into ordinary placeholder rows.

    The result overwrites the `bad_json_cells` table in the lake at `output`.
    """
    cells_df = _unpivot_list_cells(Catalogue(spark, folder))
    malformed_df = cells_df.filter(
        F.col("causes").isNull() & ~json_lists.is_absent(F.col("raw_text"))
    )
    table = Lake(spark, output).derived("bad_json_cells", BAD_CELLS)
    table.replace(malformed_df.select(*BAD_CELLS).distinct())
    return table.read()


def placeholder_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exploded list rows by cause: `ok`, or the reason the key is missing."""
    no_elements_cause = (
        F.when(F.col("causes").isNotNull(), "empty")
        .when(json_lists.is_absent(F.col("raw_text")), "absent")
        .otherwise("unreadable")
    )
    causes = F.when(F.size("causes") > 0, F.col("causes")).otherwise(
        F.array(no_elements_cause)
    )
    cause_count = F.size("causes") - F.size(F.array_remove("causes", F.col("cause")))
    record_counts_df = (
        _unpivot_list_cells(Catalogue(spark, folder))
        .withColumn("causes", causes)
        .withColumn("cause", F.explode(F.array_distinct("causes")))
        .select(
            "column_name", "cause", "record_no", "movie_id", cause_count.alias("rows")
        )
        .distinct()
    )
    column_total = F.sum("n_rows").over(Window.partitionBy("column_name"))
    return (
        record_counts_df.groupBy("column_name", "cause")
        .agg(
            F.sum("rows").alias("n_rows"), F.count_distinct("movie_id").alias("n_films")
        )
        .withColumn("share", F.col("n_rows") / column_total)
    )


def json_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile JSON list fields and value types; a null `declared_type` marks a dropped field."""
    record_columns = ["record_no", "landed_on"]
    field_columns = ["column_name", "key", "json_type"]
    keys = F.map_keys("element")
    keys_if_duplicated = F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
    later_keys = F.slice(
        "repeated_keys", F.col("pos") + 2, F.array_size("repeated_keys")
    )
    fields_df = (
        repartition_for_parallelism(
            _unpivot_list_cells(Catalogue(spark, folder), with_causes=False),
            "record_no",
        )
        .withColumn("cell", F.monotonically_increasing_id())
        .withColumn("element", F.explode(json_lists.parse_untyped(F.col("raw_text"))))
        .withColumn("repeated_keys", keys_if_duplicated)
        .select("*", F.posexplode("element"))
        .filter(~F.coalesce(F.array_contains(later_keys, F.col("key")), F.lit(False)))
        .withColumn("json_type", json_lists.json_type(F.col("value")))
    )
    # Count each duplicate of a record separately, then deduplicate the identical results.
    record_counts_df = (
        fields_df.groupBy("cell", *record_columns, *field_columns)
        .count()
        .drop("cell")
        .distinct()
    )
    field_name = json_lists.field_name(F.col("key")).alias("field_name")
    observed_df = record_counts_df.groupBy("column_name", field_name, "json_type").agg(
        F.sum("count").alias("n_elements"),
        F.count("*").alias("n_records"),
        F.min("landed_on").alias("first_landed_on"),
    )
    declared_df = create_literal_df(
        spark,
        [
            (spec.name, *column)
            for spec in LISTS
            for column in spec.element_columns.items()
        ],
        {"column_name": "string", "field_name": "string", "declared_type": "string"},
    )
    return observed_df.join(declared_df, ["column_name", "field_name"], "left")


def _unpivot_list_cells(catalogue: Catalogue, with_causes: bool = True) -> DataFrame:
    """Unpivot bronze to one row per list cell, scanning each feed once."""

    def build_cell_struct(spec: TableSpec) -> Column:
        causes = [_classify_elements(spec).alias("causes")] if with_causes else []
        name = F.lit(spec.name).alias("column_name")
        text = F.col(spec.name).alias("raw_text")
        return F.struct(name, text, *causes)

    return union_all(
        catalogue.bronze(feed).select(
            F.lit(feed.name).alias("feed"),
            "record_no",
            "exported_at",
            "landed_on",
            movie_id(feed),
            F.inline(F.array(*map(build_cell_struct, feed.lists))),
        )
        for feed in FEEDS
    )


def _classify_elements(spec: TableSpec) -> Column:
    """Return a status for each element, or null if the cell cannot be parsed as a list."""
    return F.transform(
        json_lists.parse_list(spec.name, spec.element_columns),
        lambda element: F.when(element.isNull(), "null_element")
        .when(element[spec.entry_key].isNull(), "no_key")
        .otherwise("ok"),
    )
