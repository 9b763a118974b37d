"""Join-based upsert (MERGE): update matched rows, insert unmatched rows and never delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.operators.skew import salted_lookup_join

ACTION = "_action"
KEPT = "kept"
UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row."""


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    prefer: str | None = None,
    bookkeeping: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `target`, recording each row's outcome in the `ACTION` column.

    Null keys never match. Every matched target row takes all columns from its source row, so
    duplicate target rows are preserved. All unmatched source rows are inserted. If the source can
    have duplicate keys, `prefer` must name the column whose highest value selects the matching row.
    Rows that differ only in the `bookkeeping` (audit) columns are reported as unchanged.

    Uses a left join for the target and an anti join for the source because, unlike a full outer
    join, both can be salted on hot keys. The source is read twice and should be materialized.
    """
    keys = list(keys)
    values = F.struct(*[name for name in target.columns if name not in keys])
    unique_source = deduplicate_by_max(source, keys, prefer) if prefer else source
    joined = salted_lookup_join(
        target, unique_source.select(*keys, values.alias("_new")), *keys, how="left"
    )

    new_values = F.col("_new")
    compare_cols = [
        name for name in target.columns if name not in {*keys, *bookkeeping}
    ]
    is_unchanged = F.struct(
        *[new_values[name].alias(name) for name in compare_cols]
    ) == F.struct(*compare_cols)
    action = (
        F.when(new_values.isNull(), KEPT)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    merged = joined.select(
        *keys, F.coalesce(new_values, values).alias("_row"), action.alias(ACTION)
    )
    unmatched = salted_lookup_join(
        source, target.select(*keys).distinct(), *keys, how="left_anti"
    )
    inserted = unmatched.select(*target.columns, F.lit(INSERTED).alias(ACTION))
    return inserted.unionByName(merged.select(*keys, "_row.*", ACTION))


def find_duplicate_source_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return duplicate non-null source keys with their `source_rows` and `target_rows` counts."""
    keys = list(keys)
    duplicate_keys = (
        source.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("source_rows"))
        .filter("source_rows > 1")
    )
    target_counts = target.groupBy(*keys).agg(F.count("*").alias("target_rows"))
    return duplicate_keys.join(target_counts, keys, "left").fillna({"target_rows": 0})


def validate_unambiguous_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> None:
    """Raise `AmbiguousMergeError` if any target row matches more than one source row."""
    conflict = (
        find_duplicate_source_keys(target, source, keys)
        .filter("target_rows > 0")
        .first()
    )
    if conflict:
        key = {name: conflict[name] for name in keys}
        raise AmbiguousMergeError(
            f"{conflict.source_rows} source rows match the stored key {key}"
        )
