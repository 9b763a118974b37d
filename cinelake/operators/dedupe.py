"""Deterministic row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` value per key, treating null keys as equal.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one row
    per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_winner")
    )
    return deduplicated.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )
