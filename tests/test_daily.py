"""Test that daily runs and incremental loads recover from failures without loss or duplicates."""

from datetime import date

import pytest

from cinelake.plans import duckdb_sql
from cinelake.plans.daily import (
    DailyRunError,
    compute_lake_totals,
    run_daily,
    bootstrap_bronze,
)
from cinelake.plans.incremental import JOB, load_new_deliveries
from cinelake.schema import CAST, MOVIES, MOVIES_FEED, TABLES
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake
from tests.support import assert_matches_sql, assert_same_rows, snapshot_file_mtimes

DAY = date(2025, 3, 16)
KEYED_MOVIES = f"FROM ({duckdb_sql.SILVER_MOVIES}) WHERE movie_id IS NOT NULL"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def run_daily_pipeline(lake, input_dir, run_date=DAY):
    catalogue = Catalogue(lake.spark, input_dir)
    bootstrap_bronze(lake, catalogue)
    run_daily(lake, catalogue.exports(), day=run_date, pause=0)


@pytest.fixture(scope="module")
def undisturbed(spark, hostile, tmp_path_factory):
    baseline_lake = Lake(spark, tmp_path_factory.mktemp("undisturbed"))
    run_daily_pipeline(baseline_lake, hostile)
    return baseline_lake


def assert_same_tables(actual_lake, expected_lake):
    assert_same_rows(
        compute_lake_totals(actual_lake), compute_lake_totals(expected_lake)
    )
    for spec in TABLES:
        assert_same_rows(
            actual_lake.silver(spec).read(), expected_lake.silver(spec).read()
        )


def test_daily_run_populates_bronze_and_silver(undisturbed, hostile):
    assert_matches_sql(
        compute_lake_totals(undisturbed),
        hostile,
        duckdb_sql.LAKE_TOTALS_AFTER_DAILY_RUN,
    )


def test_daily_run_is_idempotent(undisturbed, hostile):
    mtimes_before = snapshot_file_mtimes(undisturbed.root.path)
    run_daily_pipeline(undisturbed, hostile)
    assert snapshot_file_mtimes(undisturbed.root.path) == mtimes_before


def test_each_task_is_retried_once(lake, undisturbed, hostile, fail_publishing):
    fail_publishing("bronze/movies/batch-000000000002")
    fail_publishing("genres/_versions/000000000001")
    fail_publishing("keywords/_versions/000000000002")
    fail_publishing("crew/_versions/000000000002")
    run_daily_pipeline(lake, hostile)
    assert_same_tables(lake, undisturbed)


def test_failed_retry_stops_only_affected_feed(
    lake, undisturbed, hostile, fail_publishing
):
    fail_publishing("genres/_versions/000000000002", times=2)
    with pytest.raises(DailyRunError) as exc_info:
        run_daily_pipeline(lake, hostile)
    assert list(exc_info.value.failures) == ["movies"]
    assert_same_rows(lake.silver(CAST).read(), undisturbed.silver(CAST).read())
    run_daily_pipeline(lake, hostile)
    assert_same_tables(lake, undisturbed)


def test_later_run_rebuilds_instead_of_appending(lake, undisturbed, hostile):
    run_daily_pipeline(lake, hostile)
    run_daily_pipeline(lake, hostile, date(2025, 3, 20))
    assert lake.silver(MOVIES).version().number == 4
    assert_same_tables(lake, undisturbed)


def test_first_run_without_exports_creates_empty_tables(spark, lake, empty):
    run_daily(lake, Catalogue(spark, empty).exports(), pause=0)
    assert compute_lake_totals(lake).isEmpty()


def test_incremental_load_matches_full_rebuild(spark, lake, hostile, fail_publishing):
    bronze_df = (
        Catalogue(spark, hostile).bronze(MOVIES_FEED).selectExpr("*", "0L AS file_id")
    )
    bronze_table = lake.bronze(MOVIES_FEED)
    is_early = "landed_on < '2025-03-04' OR record_no < 80"
    bronze_location = bronze_table.location
    bronze_table.append(bronze_df.filter(is_early))
    load_new_deliveries(lake, bronze_location, through=date(2025, 3, 2))
    load_new_deliveries(lake, bronze_location)
    bronze_table.append(bronze_df.filter(f"NOT ({is_early})"))
    fail_publishing("silver/movies")
    with pytest.raises(OSError):
        load_new_deliveries(lake, bronze_location)
    load_new_deliveries(lake, bronze_location)
    assert_matches_sql(lake.silver(MOVIES).read(), hostile, KEYED_MOVIES)
    null_key_sql = "SELECT DISTINCT * FROM bronze_movies WHERE id IS NULL"
    assert_matches_sql(lake.quarantine(JOB, MOVIES_FEED).read(), hostile, null_key_sql)

    mtimes_before = snapshot_file_mtimes(lake.root.path)
    assert load_new_deliveries(lake, bronze_location).isEmpty()
    assert snapshot_file_mtimes(lake.root.path) == mtimes_before
