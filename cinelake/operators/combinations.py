"""Pairwise combinations of the elements of short arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_from_array(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode an array into one row per element pair, in array order. The array must be short."""
    tail = F.slice(array_col, F.col("_index") + 2, F.array_size(array_col))
    return (
        df.select("*", F.posexplode(array_col).alias("_index", first_col))
        .withColumn(second_col, F.explode(tail))
        .drop("_index")
    )
