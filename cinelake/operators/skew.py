"""Salted joins that preserve parallelism when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not so when one side was just aggregated on the join key. These joins salt hot keys instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.sizing import is_small_input
from cinelake.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

SALT_COLUMN = "_salt"

# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 200
# Assumed per-row cost of a many-to-many join, relative to a regular join.
_PAIRING_COST = 20


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys in `columns`. `salts` maps each key's hash to its salt bucket count."""

    columns: tuple[str, ...]
    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *columns: str, row_cost: int = 1) -> HotKeys:
        """Sample `df` to detect keys with too many rows for one task.

        The estimate affects only partitioning, never results. At most four keys per shuffle
        partition are selected, so that any other key fills at most a quarter of an average
        partition. `row_cost` lowers the threshold for joins with a high fan-out.
        """
        if is_small_input(df):
            return cls(columns)
        threshold = max(HOT_KEY_ROWS.get(df.sparkSession) // row_cost, 2)
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        estimated_counts = (
            df.select(*columns)
            .sample(fraction=fraction, seed=0)
            .groupBy(F.xxhash64(*columns).alias("key"))
            .agg((F.count("*") / fraction).alias("rows"))
        )
        return cls._largest(columns, estimated_counts, threshold)

    @classmethod
    def counted(cls, counts_df: DataFrame, *columns: str) -> HotKeys:
        """Detect hot keys like `find`, using precomputed row counts in the `count` column."""
        key_counts = counts_df.select(
            F.xxhash64(*columns).alias("key"), F.col("count").alias("rows")
        )
        return cls._largest(
            columns, key_counts, HOT_KEY_ROWS.get(counts_df.sparkSession)
        )

    @classmethod
    def _largest(
        cls, columns: tuple[str, ...], key_counts: DataFrame, threshold: int
    ) -> HotKeys:
        max_keys = 4 * SHUFFLE_PARTITIONS.get(key_counts.sparkSession)
        top_keys = (
            key_counts.filter(F.col("rows") >= threshold)
            .orderBy(F.desc("rows"))
            .take(max_keys)
        )
        if not top_keys:
            return cls(columns)
        bucket_size = max(threshold / 2, top_keys[0].rows / max_keys)
        # Rounding to powers of two leaves few distinct salt counts, each costing one set lookup per row.
        salts = {
            key: 2 ** max(1, math.ceil(math.log2(n_rows / bucket_size)))
            for key, n_rows in top_keys
        }
        return cls(columns, salts)

    def __bool__(self) -> bool:
        return bool(self.salts)

    def named(self, *columns: str) -> HotKeys:
        """Return a copy with the same hot keys under different column names."""
        return replace(self, columns=columns)

    @property
    def is_hot(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        return self._is_among(self.salts)

    @property
    def join_columns(self) -> list[str]:
        """The join keys, including the salt column if any key is hot."""
        return [*self.columns, SALT_COLUMN] if self else list(self.columns)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by the key columns if no key is hot, so that later steps share one shuffle.

        Skewed input is returned as is, so partial aggregation can reduce it before the shuffle.
        """
        return df if self else df.repartition(*self.columns)

    def scatter(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row with a hot key to one of that key's salt buckets.

        The salt hashes the partition id and the `by` columns (all columns by default), so duplicate
        rows are spread out too and a retried task assigns the same salts.
        """
        if not self:
            return df
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *(by or df.columns)), self._n_salts()
        )
        return df.withColumn(SALT_COLUMN, F.when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row with a hot key across all of that key's salt buckets."""
        if not self:
            return df
        max_salt = F.when(self.is_hot, self._n_salts() - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        how: str = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner, left, semi or anti join on the key columns, salting any hot keys."""
        joined_df = self.scatter(skewed_df, by).join(
            self.replicate(other_df), self.join_columns, how
        )
        return joined_df.drop(SALT_COLUMN)

    def _n_salts(self) -> Column:
        keys_by_salt_count = defaultdict(list)
        for key, n_salts in self.salts.items():
            keys_by_salt_count[n_salts].append(key)
        return F.coalesce(
            *[F.when(self._is_among(keys), n) for n, keys in keys_by_salt_count.items()]
        )

    def _is_among(self, hashes: Iterable[int]) -> Column:
        # A SQL string sends thousands of literals to the JVM in one call instead of one call each.
        quoted_columns = ", ".join(f"`{name}`" for name in self.columns)
        hash_literals = ", ".join(f"{key}L" for key in hashes)
        return F.expr(f"xxhash64({quoted_columns}) IN ({hash_literals})")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join `lookup_df` to the stored rows in `df`, salting any keys that are hot in `df`."""
    return HotKeys.find(df, *columns).join(df, lookup_df, how)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, *columns: str
) -> DataFrame:
    """Run a many-to-many join, returning each side's non-key columns as the structs `a` and `b`.

    The cost is quadratic in a key's row count, so the hot key threshold is much lower. When salting,
    the partition count is fixed to stop AQE from coalescing the small partitions again.
    """
    hot_keys = HotKeys.find(right, *columns, row_cost=_PAIRING_COST)
    a, b = hot_keys.replicate(pack_join_side(left, "a", *columns)), hot_keys.scatter(
        pack_join_side(right, "b", *columns)
    )
    if hot_keys:
        n_partitions = SHUFFLE_PARTITIONS.get(left.sparkSession)
        a, b = (
            side.repartition(n_partitions, *hot_keys.join_columns) for side in (a, b)
        )
    return a.join(b, hot_keys.join_columns).drop(SALT_COLUMN)


def pack_join_side(df: DataFrame, struct_name: str, *columns: str) -> DataFrame:
    """Keep the join keys and pack all other columns into a struct to disambiguate a self-join."""
    value_columns = [column for column in df.columns if column not in columns]
    return df.select(*columns, F.struct(*value_columns).alias(struct_name))
