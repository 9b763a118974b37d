"""Weighted source mixing with a cap on how often each document is repeated.

Target sizes are allocated by capped water-filling: sources that would exceed the epoch limit are
clamped, and the excess is redistributed by weight until no source exceeds its cap. Each document is
then repeated once per full epoch of its source, and a seeded sample covers the fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.steps import select_and_repartition, split_words
from cinelake.operators.sequences import add_sequence_columns
from cinelake.operators.skew import HotKeys
from cinelake.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Buckets the 62-bit sampling hash (`draw`) into 4,096 bands. Only one band per source is sorted.
_BAND_SHIFT = 50


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in `weights`, falling back to `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources sorted in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("everything", F.lit(0))
        sort_order = [F.asc_nulls_last("source")]
        ranked = add_sequence_columns(
            single_group, HotKeys.find(single_group, "everything"), sort_order
        )
        weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.lit(list(weights))[weight_idx].alias("weight")
        )

    return add_weights


class SourceMix:
    """A weighted mix of `docs` (doc_id, text, source) with `volume` times their total word count.

    Each document appears at most `max_epochs` times, rounded up. If that cap makes the volume
    unreachable, every source with a positive weight is sampled up to its cap. Documents are never
    truncated, so a source can miss its target by up to half a document. The mix is deterministic
    for a given input and seed.

    Null is treated as a separate source, and null text has zero words. Sources with no words or no
    positive weight are excluded. Every row counts, including rows with a null id. Duplicate rows
    are sampled together.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        volume: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
        self._draw = F.shiftrightunsigned(sample_hash, 2).alias("draw")
        size = F.size(split_words(F.col("text"))).cast("bigint").alias("size")
        df = select_and_repartition(docs, "doc_id", "text", "source")
        self._sizes = materialize(df.select("doc_id", _source_key(), self._draw, size))

        totals = self._sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
        sources = materialize(
            weighting(totals.withColumn("source", F.col("key.source")))
        )
        self._hot = HotKeys.counted(sources, "key")
        self._plan = materialize(
            self._with_cuts(_allocate_by_water_filling(sources, volume, max_epochs))
        )

    def allocation(self) -> DataFrame:
        """Return the allocation for each input row.

        Columns are doc_id, source, size, source_size, target, copies and taken (words contributed).
        """
        columns = ["doc_id", "key.source", "size", "source_size", "target", "copies"]
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._with_copies(self._sizes).select(*columns, sampled_words)

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, each repeated by its allocated copy count."""
        df = self._docs.select(F.struct("*").alias("row"), _source_key(), self._draw)
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._with_copies(df).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = (F.col("draw") < F.col("cut")).cast("bigint")
        joined = self._hot.join(df, self._plan, by=["draw"])
        return joined.withColumn("copies", F.col("whole_epochs") + extra_copy)

    def _with_cuts(self, targets: DataFrame) -> DataFrame:
        """Add each source's `whole_epochs` and sampling threshold `cut`.

        Rows whose `draw` is below the threshold get one extra copy.
        """
        whole_epochs = F.floor(
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        )
        plan = targets.select(
            "key", "source_size", "target", whole_epochs.alias("whole_epochs")
        )
        remaining = (
            F.col("target")
            - F.col("whole_epochs") * F.col("source_size")
            - F.col("before")
        )

        banded = self._sizes.withColumn("band", F.shiftright("draw", _BAND_SHIFT))
        boundary_bands = (
            _compute_cumulative_sizes(banded, ["key"], "band")
            .join(plan, "key")
            .filter((remaining > 0) & (remaining <= F.col("size")))
            .select("key", "band", remaining.alias("missing"))
        )
        overshoots = F.col("before") + F.col("size") / 2 >= F.col("missing")
        band_end = F.shiftleft(F.col("band") + 1, _BAND_SHIFT)
        thresholds = (
            _compute_cumulative_sizes(
                banded.join(boundary_bands, ["key", "band"]),
                boundary_bands.columns,
                "draw",
            )
            .groupBy(*boundary_bands.columns)
            .agg(
                F.min(F.when(overshoots, F.col("draw")).otherwise(band_end)).alias(
                    "cut"
                )
            )
        )
        return plan.join(thresholds.select("key", "cut"), "key", "left").fillna(
            0, ["cut"]
        )


def _source_key() -> Column:
    """Wrap `source` in a struct for a null-safe join key; null struct fields compare equal."""
    return F.struct("source").alias("key")


def _allocate_by_water_filling(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` word count using capped water-filling.

    The level (words per unit of weight) is raised until no additional sources are clamped.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = cap <= level * weight
        remaining = F.sum("source_size") * float(volume) - F.sum(
            F.when(is_clamped, cap).otherwise(0.0)
        )
        n_clamped, next_level = sources.agg(
            F.count_if(is_clamped), remaining / F.sum(F.when(~is_clamped, weight))
        ).first()
        if next_level is None or n_clamped <= prev_n_clamped:
            return sources.withColumn("target", F.least(cap, level * weight))
        level, prev_n_clamped = next_level, n_clamped


def _compute_cumulative_sizes(
    df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Sum `size` by group and `order_col`, adding the exclusive running total as `before`."""
    sizes = df.groupBy(*group_cols, order_col).agg(F.sum("size").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
    return sizes.withColumn("before", running_total - F.col("size"))
