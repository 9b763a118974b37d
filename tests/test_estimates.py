"""Test that approximate aggregations stay within their documented error bounds."""

import pytest

from cinelake.analytics import duckdb_sql, estimates
from tests.support import to_sorted_rows, run_duckdb


def test_approx_people_per_genre_year_within_tolerance(spark, folder):
    exact = to_sorted_rows(run_duckdb(folder, duckdb_sql.EXACT_PEOPLE_PER_GENRE_YEAR))
    approx = to_sorted_rows(estimates.approx_people_per_genre_year(spark, folder))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert [row[2] for row in approx] == pytest.approx(
        [row[2] for row in exact], rel=0.03, abs=1
    )


def test_approx_revenue_quantiles_within_rank_error_bound(spark, folder):
    exact = to_sorted_rows(
        run_duckdb(folder, duckdb_sql.SORTED_REVENUES_PER_GENRE_DECADE)
    )
    groups = {(genre, decade): revenues for genre, decade, revenues in exact}
    approx = to_sorted_rows(estimates.approx_revenue_quantiles(spark, folder))
    expected_keys = to_sorted_rows(
        (*group, pct) for group in groups for pct in estimates.PERCENTS
    )
    assert [row[:3] for row in approx] == expected_keys
    for genre, decade, pct, n_films, revenue in approx:
        revenues = groups[genre, decade]
        ranks = [
            rank for rank, value in enumerate(revenues, start=1) if value == revenue
        ]
        assert n_films == len(revenues)
        assert (
            min(abs(rank - n_films * pct / 100) for rank in ranks) <= n_films / 1000 + 1
        )
