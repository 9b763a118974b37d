"""Project all seven list tables to a common schema so they can be checked in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.schema import TableSpec

ENTRY_KEY_COLUMNS = ("table_name", "movie_id", "entry_key")


def select_entry_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select `ENTRY_KEY_COLUMNS` and an `is_placeholder` flag, casting the entry key to string."""
    key = F.col(spec.entry_key)
    return df.select(
        F.lit(spec.name).alias("table_name"),
        "movie_id",
        key.cast("string").alias("entry_key"),
        (key == spec.placeholder).alias("is_placeholder"),
    )
