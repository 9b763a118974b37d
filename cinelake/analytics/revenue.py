"""Per-group revenue statistics shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.order_stats import compute_group_stats


def compute_revenue_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute film counts and revenue statistics per group. Unreported `revenue` must be null."""
    return compute_group_stats(
        df, keys, "revenue", {"total_revenue": F.col("revenue")}
    ).selectExpr(
        *keys,
        "n_rows AS n_films",
        "n_values AS n_reported",
        "total_revenue",
        "try_divide(total_revenue, n_values) AS mean_revenue",
        "median AS median_revenue",
    )
