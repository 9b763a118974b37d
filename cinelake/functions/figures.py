"""Predicates and metric expressions shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark sorts it above infinity."""
    return (F.col(col_name) > -_INFINITY) & (F.col(col_name) < _INFINITY)


def is_reported(col_name: str) -> Column:
    """Check whether an amount is positive and finite. The source encodes unknown amounts as 0."""
    return (F.col(col_name) > 0) & (F.col(col_name) < _INFINITY)


def reported_or_null(col_name: str) -> Column:
    """Replace unreported amounts with null so that aggregates skip them."""
    return F.when(is_reported(col_name), F.col(col_name)).alias(col_name)


def release_year() -> Column:
    """Extract the year from `release_date`."""
    return F.year("release_date").alias("release_year")


def decade() -> Column:
    """Return the first year of the decade containing `release_date`."""
    return (F.floor(F.year("release_date") / 10) * 10).cast("int").alias("decade")


def jaccard(intersection_size: str, size_a: str, size_b: str) -> Column:
    """Compute Jaccard similarity (intersection over union), or null if both sets are empty."""
    return F.try_divide(
        intersection_size, F.col(size_a) + F.col(size_b) - F.col(intersection_size)
    )
