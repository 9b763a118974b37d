"""Order rows within groups without sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.skew import HotKeys
from cinelake.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from cinelake.sources.scratch import materialize


def add_sequence_columns(
    df: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[Column | str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based `position`, `group_size`, and the lag/lead columns `previous` and `following`.

    Rows are grouped by `hot_keys.columns`, which must be non-null, and `order` must have no ties.
    `previous` and `following` are structs of the `carry` columns, or null at group boundaries.

    Regular groups use a single window. Hot groups are range-partitioned and windowed per range,
    and one summary row per range propagates counts and lag/lead values across range boundaries.
    """
    keys = list(hot_keys.columns)
    if not hot_keys:
        return _sequence_with_window(df, keys, order, carry)
    df = materialize(df)
    regular_groups = _sequence_with_window(
        df.filter(~hot_keys.is_hot), keys, order, carry
    )
    return regular_groups.unionByName(
        _sequence_with_range_partitions(
            df.filter(hot_keys.is_hot), hot_keys, order, carry
        )
    )


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Emit each row once per number from 1 to `end`, distributing long ranges across tasks."""
    spark = df.sparkSession
    chunk_size = HOT_KEY_ROWS.get(spark)
    start = F.col(output_col)
    chunks = df.withColumn(
        output_col, F.explode(F.sequence(F.lit(1), end, F.lit(chunk_size)))
    )
    repartitioned = chunks.repartition(SHUFFLE_PARTITIONS.get(spark), *chunks.columns)
    return repartitioned.withColumn(
        output_col, F.explode(F.sequence(start, F.least(start + chunk_size - 1, end)))
    )


def _sequence_with_window(
    df: DataFrame, keys: list[str], order: Sequence[Column | str], carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "group_size": F.count("*").over(unbounded_window),
            "previous": F.lag(F.struct(*carry)).over(window),
            "following": F.lead(F.struct(*carry)).over(window),
        }
    )


def _sequence_with_range_partitions(
    df: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[Column | str],
    carry: Sequence[str],
) -> DataFrame:
    keys = list(hot_keys.columns)
    n_ranges = min(
        sum(hot_keys.salts.values()), 4 * SHUFFLE_PARTITIONS.get(df.sparkSession)
    )
    # Spark resamples range boundaries on every evaluation, so materialize the partition IDs.
    partitioned = df.repartitionByRange(n_ranges, *keys, *order)
    with_range_id = materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    sequenced = _sequence_with_window(with_range_id, [*keys, "_range"], order, carry)

    position = F.col("position")
    carry_struct = F.struct(*carry)
    range_summaries = sequenced.groupBy(*keys, "_range").agg(
        F.count("*").alias("rows"),
        F.max(F.when(position == 1, carry_struct)).alias("head"),
        F.max(F.when(position == F.col("group_size"), carry_struct)).alias("tail"),
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    boundaries = range_summaries.select(
        *keys,
        "_range",
        (F.sum("rows").over(group_window) - F.col("rows")).alias("_rows_before"),
        F.sum("rows").over(Window.partitionBy(*keys)).alias("_rows"),
        F.lag("tail").over(group_window).alias("_before"),
        F.lead("head").over(group_window).alias("_after"),
    )
    return sequenced.join(boundaries, [*keys, "_range"]).select(
        *df.columns,
        (position + F.col("_rows_before")).alias("position"),
        F.col("_rows").alias("group_size"),
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("following", "_after").alias("following"),
    )
