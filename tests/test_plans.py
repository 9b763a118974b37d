"""Test query plan properties that affect cluster performance but are not visible in results."""

import re

import pytest

from cinelake.analytics.genres import top_rated_per_genre
from cinelake.analytics.releases import release_revenue
from cinelake.operators import loop as loop_module
from cinelake.operators import sizing
from cinelake.operators.loop import IterationCheckpointer
from cinelake.plans import duckdb_sql
from cinelake.plans.normalise import build_silver_rows
from cinelake.plans.upserts import upsert_crew
from cinelake.schema import LISTS
from cinelake.settings import BROADCAST_KEYS, SHUFFLE_PARTITIONS
from cinelake.sources.catalogue import Catalogue
from tests.support import assert_matches_sql, configured


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


@pytest.mark.parametrize("spec", LISTS, ids=lambda spec: spec.name)
def test_list_plan_prunes_columns_with_one_parse_and_one_shuffle(
    spark, hostile, plan, spec
):
    plan_text = plan(
        build_silver_rows(Catalogue(spark, hostile).bronze(spec.feed), spec)
    )
    assert get_scanned_columns(plan_text) <= set(spec.bronze_columns)
    assert (plan_text.count("from_json"), count_plan_nodes(plan_text, "Exchange")) == (
        1,
        1,
    )


def test_report_prunes_columns_and_pushes_down_filters(spark, hostile, plan):
    plan_text = plan(release_revenue(spark, hostile))
    assert get_scanned_columns(plan_text) == {"movie_id", "release_date", "revenue"}
    assert "IsNotNull(release_date)" in plan_text


def test_top_n_applies_partial_limit_before_shuffle(spark, hostile, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(top_rated_per_genre(spark, hostile))
    )


def test_unmatched_rows_are_split_without_shuffle(spark, as_if_large, plan):
    candidate_df, unmatched_df = sizing.split_by_candidate_keys(
        spark.range(100), spark.range(95, 105)
    )
    assert (candidate_df.count(), unmatched_df.count()) == (5, 95)
    assert count_plan_nodes(plan(unmatched_df), "Exchange") == 0


def test_keys_over_limit_are_not_broadcast(spark, hostile, as_if_large, plan):
    with configured(spark, {BROADCAST_KEYS.key: 9}):
        candidate_df, unmatched_df = sizing.split_by_candidate_keys(
            spark.range(100), spark.range(95, 105)
        )
        assert (candidate_df.count(), unmatched_df.count()) == (100, 0)
        assert "Broadcast" not in plan(candidate_df)
        assert_matches_sql(upsert_crew(spark, hostile), hostile, duckdb_sql.UPSERT_CREW)


def test_only_small_input_is_repartitioned(spark, hostile, monkeypatch):
    exports_df = Catalogue(spark, hostile).exports()
    assert sizing.repartition_for_parallelism(exports_df) is not exports_df
    monkeypatch.setattr(sizing, "_ROW_GROUP_BYTES", 1)
    assert sizing.repartition_for_parallelism(exports_df) is exports_df


def test_checkpointer_tunes_shuffle_partitions_without_changing_caller_conf(
    spark, monkeypatch
):
    monkeypatch.setattr(loop_module, "_MOST_TASK_ROWS", 10)
    original_conf = spark.conf.getAll
    checkpointer = IterationCheckpointer(spark)
    partition_counts = []
    for n_rows in (500, 30, 0):
        checkpointer.advance(spark.range(n_rows))
        partition_counts.append(SHUFFLE_PARTITIONS.get(checkpointer.spark))
    assert partition_counts == [50, 3, 2]
    checkpointer.finish()
    assert SHUFFLE_PARTITIONS.get(checkpointer.spark) == 50
    assert checkpointer.result(checkpointer.spark.range(1)).sparkSession is spark
    assert spark.conf.getAll == original_conf
