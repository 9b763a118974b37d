"""Test the generic operators against brute-force results, on regular and skewed data."""

import random
import statistics
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from cinelake.operators import overlaps, similarity
from cinelake.operators.closed_sets import find_closed_groups
from cinelake.operators.order_stats import compute_average_ranks, compute_group_stats
from cinelake.operators.sequences import explode_range, add_sequence_columns
from cinelake.operators.skew import SALT_COLUMN, HotKeys
from cinelake.settings import FREQUENT_ITEM_THRESHOLD
from cinelake.sources.frames import create_literal_df
from tests.support import (
    assert_same_rows,
    brute_force_closed_groups,
    configured,
    to_sorted_rows,
)

OWNER_ITEM_SCHEMA = {"owner": "int", "item": "int"}


def generate_random_sets(seed, owners=40, items=25, largest=14):
    rng = random.Random(seed)
    weights = [1 / (item + 1) for item in range(items)]
    return {
        owner: set(rng.choices(range(items), weights, k=rng.randint(1, largest)))
        for owner in range(owners)
    }


def create_owner_item_df(spark, sets):
    return create_literal_df(
        spark,
        [(o, item) for o, items in sets.items() for item in items],
        OWNER_ITEM_SCHEMA,
    )


def filter_pairs_by_min_count(rows, min_count):
    counts = Counter(row[:2] for row in rows)
    return [row for row in rows if counts[row[:2]] >= min_count]


def test_hot_key_is_detected_and_salted(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "'copy' AS value"
    )
    hot_keys = HotKeys.find(df, "key")
    max_rows = (
        hot_keys.scatter(df)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(hot_keys.salts) == 1 and max_rows <= 50_000
    assert not HotKeys.find(spark.range(300_000), "id")


def test_salt_count_scales_with_key_frequency(spark):
    df = spark.range(1_000_000).selectExpr("IF(id < 30000, 'warm', 'hot') AS key")
    replica_counts = (
        HotKeys.find(df, "key").replicate(df.distinct()).groupBy("key").count()
    )
    assert to_sorted_rows(replica_counts) == [("hot", 32), ("warm", 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = spark.range(200).selectExpr(
        "nullif(int(sqrt(id)), 13) AS key", "id % 3 AS value"
    )
    right_df = spark.range(30).selectExpr(
        "nullif(int(id % 20), 12) AS key", "id AS other"
    )
    hot_keys = HotKeys.find(left_df, "key")
    assert hot_keys
    assert_same_rows(
        hot_keys.join(left_df, right_df, how), left_df.join(right_df, "key", how)
    )


def test_sequence_columns_are_continuous_across_hot_key_splits(spark, as_if_large):
    sizes = {0: 300, 1: 40, 2: 5, 3: 2, 4: 1}
    df = create_owner_item_df(
        spark, {owner: range(size) for owner, size in sizes.items()}
    )
    result_df = add_sequence_columns(
        df, HotKeys.find(df, "owner"), [F.desc("item")], ["item"]
    )
    assert_same_rows(
        result_df.selectExpr(
            "* EXCEPT (previous, following)", "previous.item a", "following.item b"
        ),
        [
            (
                owner,
                n,
                size - n,
                size,
                n + 1 if n + 1 < size else None,
                n - 1 if n else None,
            )
            for owner, size in sizes.items()
            for n in range(size)
        ],
    )


def test_explode_range_is_continuous_across_chunks(spark, as_if_large):
    ends = [1, 3, 4, 5, 30]
    result_df = explode_range(
        create_literal_df(spark, list(zip(ends)), {"n": "int"}), F.col("n"), "i"
    )
    assert_same_rows(result_df, [(end, i + 1) for end in ends for i in range(end)])


def test_medians_are_exact(spark):
    rng = random.Random(0)
    pool = [
        None,
        0.0,
        1e-9,
        -3.5,
        1e300,
        *[1e7 + n for n in range(6)],
        *[2.0**n for n in range(6)],
    ]
    groups = {
        key: rng.choices(pool, k=rng.randint(1, 12)) for key in [None, *range(300)]
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                key,
                len(values),
                len(non_null),
                statistics.median(non_null) if non_null else None,
            )
        )
    df = create_literal_df(spark, rows, {"key": "int", "amount": "double"})
    assert to_sorted_rows(compute_group_stats(df, ["key"], "amount")) == to_sorted_rows(
        expected
    )


def test_tied_values_get_average_rank(spark):
    values = random.Random(0).choices([-40, -1, 0, 1, 9000, 9001, 9002, 10**9], k=60)
    df = create_literal_df(spark, list(zip(values)), {"amount": "int"})
    expected = [
        (v, sum(o < v for o in values) + (values.count(v) + 1) / 2) for v in set(values)
    ]
    assert_same_rows(compute_average_ranks(df, "amount"), expected)


def test_ranks_and_medians_handle_extreme_doubles(spark):
    magnitudes = [5e-324, 1e-300, 1e-9, 1.0, 1 + 2**-52, 1 + 2**-20, 1e300]
    values = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes[:3])])
    df = create_literal_df(
        spark, [(1, value) for value in values], {"key": "int", "x": "double"}
    )
    assert dict(compute_average_ranks(df, "x").collect()) == {
        v: i + 1 for i, v in enumerate(values)
    }
    assert compute_group_stats(df, ["key"], "x").first().median == statistics.median(
        values
    )


def test_clustered_values_are_ranked_across_partitions(spark):
    clustered_df = spark.range(4000).select((F.col("id") + 10**9).alias("amount"))
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, conf):
        ranks_df = compute_average_ranks(clustered_df, "amount").withColumn(
            "task", F.spark_partition_id()
        )
        rows = ranks_df.collect()
    assert {row.amount: row.rank for row in rows} == {
        10**9 + i: i + 1 for i in range(4000)
    }
    assert max(Counter(row.task for row in rows).values()) < 1000


@pytest.mark.parametrize("crowd", [0, 6, 1000])
@pytest.mark.parametrize("at_least", [2, 3, 5])
def test_shared_items(spark, at_least, crowd):
    sets = generate_random_sets(at_least, items=150, largest=40)
    expected = [
        (a, b, item, len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        for item in sets[a] & sets[b]
    ]
    with configured(spark, {FREQUENT_ITEM_THRESHOLD.key: crowd}):
        pairs_df = overlaps.find_shared_items(
            create_owner_item_df(spark, sets), at_least
        )
    actual = to_sorted_rows(
        pairs_df.selectExpr("a.owner a", "b.owner b", "item", "a.size m", "b.size n")
    )
    assert_same_rows(
        filter_pairs_by_min_count(actual, at_least),
        filter_pairs_by_min_count(expected, at_least),
    )


@pytest.mark.parametrize("owners, crowd", [(5, 256), (40, 256), (40, 0)])
def test_shared_items_between_two_dataframes(spark, owners, crowd):
    left = generate_random_sets(1, owners)
    right = generate_random_sets(2)
    expected = [
        (a, b, item) for a, b in product(left, right) for item in left[a] & right[b]
    ]
    with configured(spark, {FREQUENT_ITEM_THRESHOLD.key: crowd}):
        result_df = overlaps.find_shared_items_between(
            create_owner_item_df(spark, left), create_owner_item_df(spark, right), 2
        )
    assert_same_rows(
        filter_pairs_by_min_count(to_sorted_rows(result_df), 2),
        filter_pairs_by_min_count(expected, 2),
    )


def test_item_shared_by_all_owners_adds_no_pairs(spark):
    df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, id DIV 2)) AS item"
    )
    assert overlaps.find_shared_items(df, 2).count() == 200_000


@pytest.mark.parametrize("small, packed", [(16, 2048), (3, 7)])
@pytest.mark.parametrize(
    "threshold, min_shared, min_size", [(0.5, 3, 2), (0.3, 2, 5), (1.0, 2, 2)]
)
def test_similar_sets(
    spark, monkeypatch, small, packed, threshold, min_shared, min_size
):
    monkeypatch.setattr(similarity, "_SMALL_SET", small)
    monkeypatch.setattr(similarity, "_PACKED_SET", packed)
    sets = generate_random_sets(3, owners=150, largest=30)
    sets |= {owner + 1000: sets[owner] for owner in range(20)}
    sets |= {owner + 2000: sets[owner] | {owner + 2000} for owner in range(20)}
    expected = [
        (a, b, n_shared, n_shared / len(sets[a] | sets[b]))
        for a, b in combinations(
            [owner for owner in sets if len(sets[owner]) >= min_size], 2
        )
        if (n_shared := len(sets[a] & sets[b])) >= min_shared
        and n_shared / len(sets[a] | sets[b]) >= threshold
    ]
    result_df = similarity.find_similar_sets(
        create_owner_item_df(spark, sets), threshold, min_shared, min_size
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("min_support, min_members", [(3, 3), (2, 2)])
def test_closed_groups(spark, min_support, min_members):
    sets = generate_random_sets(min_support, owners=25, items=14)
    result_df = find_closed_groups(
        create_owner_item_df(spark, sets), min_support, min_members
    )
    assert_same_rows(
        result_df, brute_force_closed_groups(sets, min_support, min_members)
    )


def test_large_closed_group_is_not_split_into_subsets(spark, as_if_large):
    sets = {owner: {1, 2, 3} for owner in range(80)} | {
        80: {1, 2, 3, 4},
        81: {1, 2, 3, 4, 5},
    }
    sets |= {82: set(range(40)), 83: {3, 4, 5}}
    assert_same_rows(
        find_closed_groups(create_owner_item_df(spark, sets), 3, 3),
        brute_force_closed_groups(sets, 3, 3),
    )


def test_large_group_with_shared_items_avoids_pairwise_expansion(spark):
    items_expr = "explode(array(-1, -2, -3, int(id))) AS item"
    result_df = find_closed_groups(
        spark.range(20_000).selectExpr("int(id) AS owner", items_expr), 3, 3
    )
    assert to_sorted_rows(result_df) == [(list(range(20_000)), 3)]
