"""Exact medians and ranks without shuffling all of a group's values to a single partition.

Values are counted in narrow log-scale buckets. Only a group's bucket counts go to a single task,
and the range of a double limits these to a few million. Cumulative counts give each bucket's
offset, so buckets can be ranked independently. Values may be concentrated in one bucket, so for
large inputs the buckets are first split into sub-buckets of at most a few million distinct doubles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinelake.operators.sizing import is_small_input

# Number of buckets and sub-buckets per power of two.
_COARSE_BUCKET_SCALE = 2.0**10
_FINE_BUCKET_SCALE = 2.0**31
# Shifts the log2 of every positive double above zero.
_LOG_OFFSET = 1075


def compute_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sum_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `n_rows`, the non-null count `n_values`, `median` and summed `sum_exprs` per group.

    The median of an even number of values is the mean of the middle two. NaN is not supported.
    """
    sum_exprs = {
        "n_rows": F.lit(1),
        "n_values": F.col(value_col).isNotNull().cast("int"),
        **(sum_exprs or {}),
    }
    group_window = Window.partitionBy("place.group")
    median_buckets = (
        df.groupBy(*keys, _log_bucket(value_col, _COARSE_BUCKET_SCALE))
        .agg(*[F.sum(expr).alias(f"band_{name}") for name, expr in sum_exprs.items()])
        .withColumn("place", _bucket_join_key(keys, F.col("band")))
        .select(
            "place",
            "band_n_values",
            _exclusive_running_sum(
                "band_n_values", group_window.orderBy("place.band")
            ).alias("before"),
            *[
                F.sum(f"band_{name}").over(group_window).alias(name)
                for name in sum_exprs
            ],
        )
        .filter(_contains_median("band_n_values"))
    )
    return (
        _refine_buckets(
            median_buckets, df, keys, value_col, wanted=_contains_median("copies")
        )
        .groupBy("place.group")
        .agg(
            *[F.max(name).alias(name) for name in sum_exprs],
            F.avg("value").alias("median"),
        )
        .select("group.*", *sum_exprs, "median")
    )


def compute_average_ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct value of `value_col` with its 1-based `rank`, averaged over ties."""
    group_window = Window.partitionBy("place.group").orderBy("place.band")
    buckets = (
        df.groupBy(_bucket_join_key([], _log_bucket(value_col, _COARSE_BUCKET_SCALE)))
        .count()
        .select("place", _exclusive_running_sum("count", group_window).alias("before"))
    )
    value_counts = _refine_buckets(buckets, df, [], value_col, wanted=F.lit(True))
    rank = F.col("before") + (F.col("copies") + 1) / 2
    return value_counts.select(F.col("value").alias(value_col), rank.alias("rank"))


def _refine_buckets(
    buckets: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    wanted: Column,
) -> DataFrame:
    """Refine buckets into each `value`, its count (`copies`) and its offset in the group (`before`).

    At each level, only sub-buckets that match the `wanted` predicate are kept and refined further.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    scales = (
        [_COARSE_BUCKET_SCALE]
        if is_small_input(df)
        else [_COARSE_BUCKET_SCALE, _FINE_BUCKET_SCALE]
    )
    bucket_window = Window.partitionBy("place").orderBy("part")
    for bucket, sub_bucket in pairwise(
        [*(_log_bucket(value_col, scale) for scale in scales), F.col(value_col)]
    ):
        sub_buckets = (
            value_counts.groupBy(*keys, bucket, sub_bucket.alias("part"))
            .agg(F.sum("copies").alias("copies"))
            .select(_bucket_join_key(keys, F.col("band")), "part", "copies")
            .join(buckets, "place")
            .withColumn(
                "before",
                F.col("before") + _exclusive_running_sum("copies", bucket_window),
            )
            .filter(wanted)
        )
        sub_bucket_key = F.struct("place.group", F.col("part").alias("band"))
        buckets = sub_buckets.withColumn("place", sub_bucket_key).drop("part", "copies")
    return sub_buckets.withColumnRenamed("part", "value")


def _log_bucket(value_col: str, scale: float) -> Column:
    magnitude = F.coalesce(F.log2(F.abs(value_col)) + _LOG_OFFSET, F.lit(0.0))
    return F.floor(F.signum(value_col) * magnitude * scale).alias("band")


def _bucket_join_key(keys: Sequence[str], bucket: Column) -> Column:
    """Combine the group keys and bucket into a struct that acts as a null-safe join key."""
    return F.struct(F.struct(*keys).alias("group"), bucket).alias("place")


def _exclusive_running_sum(count_col: str, window: WindowSpec) -> Column:
    return F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(count_col)


def _contains_median(count_col: str) -> Column:
    """Check whether the `count_col` values starting at offset `before` cover a median position."""
    return F.col("n_values").between(
        2 * F.col("before"), 2 * (F.col("before") + F.col(count_col))
    )
