"""Test the main reports against hand-computed results on a small synthetic catalogue."""

from datetime import date

import pytest

from cinelake.analytics.careers import crew_career, top_movie_per_actor
from cinelake.analytics.directors import director_actor_pairs, director_crew_overlap
from cinelake.analytics.genres import genre_revenue
from cinelake.analytics.releases import release_revenue, release_revenue_correlation
from tests.support import assert_same_rows, write_extract

JANUARY, MAY = date(2000, 1, 10), date(2001, 5, 1)
MOVIES = [
    ("1", "One", 100.0, JANUARY),
    ("2", "Two", 400.0, JANUARY),
    ("3", "Three", 400.0, MAY),
    ("4", "Four", 0.0, date(2002, 12, 31)),
    ("5", "Five", 200.0, None),
]
GENRES = [
    ("1", 7, "Drama"),
    ("1", 7, "Drama"),
    ("2", 7, None),
    ("3", 7, None),
    ("5", 7, None),
]
GENRES += [
    ("1", 8, "Crime"),
    ("4", 8, None),
    ("4", 9, "War"),
    ("2", -9999, None),
    ("6", 9, "War"),
]
CAST = [
    ("1", 1, "Ann"),
    ("2", 1, "Ann"),
    ("2", 1, "Ann"),
    ("3", 1, "Ann"),
    ("4", 2, "Bo"),
]
CAST += [("1", 3, "Ann"), ("4", 3, "Ann"), (None, 4, "Cy")]
# Maps movie ID to (director IDs, other crew IDs).
CREWS = {
    "1": ([10], [20, 21]),
    "2": ([10], [20, 21]),
    "3": ([10, 11], [20]),
    "4": ([11], []),
}


def rows(columns, values, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in values]


def make_crew_rows(crews):
    credits = [
        (movie_id, person_id, job)
        for movie_id, crew in crews.items()
        for job, person_ids in zip(["Director", "Mixer"], crew)
        for person_id in person_ids
    ]
    return rows("movie_id id job", credits, credit_id="c")


def write_test_extract(directory, movies=MOVIES, crews=CREWS, cast=CAST):
    return write_extract(
        directory,
        stored_movies=rows("movie_id title revenue release_date", movies),
        stored_genres=rows("movie_id id name", GENRES),
        stored_cast=rows("movie_id id name", cast, credit_id="c"),
        stored_crew=make_crew_rows(crews),
    )


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_test_extract(tmp_path_factory.mktemp("by_hand"))


def test_top_movie_keeps_ties_and_separates_actors_with_same_name(spark, small):
    assert_same_rows(
        top_movie_per_actor(spark, small),
        [
            (1, "Ann", "2", "Two", 400.0, 3),
            (1, "Ann", "3", "Three", 400.0, 3),
            (3, "Ann", "1", "One", 100.0, 1),
        ],
    )


def test_genre_median_interpolates_between_middle_values(spark, small):
    assert_same_rows(
        genre_revenue(spark, small),
        [
            (7, "Drama", 4, 4, 1100.0, 275.0, 300.0, 11 / 12),
            (8, "Crime", 2, 1, 100.0, 100.0, 100.0, 1 / 12),
            (9, "War", 1, 0, None, None, None, None),
        ],
    )


def test_monthly_revenue_excludes_null_release_dates(spark, small):
    assert_same_rows(
        release_revenue(spark, small),
        [
            (2000, 1, 1, 2, 2, 500.0, 250.0, 250.0),
            (2001, 5, 2, 1, 1, 400.0, 400.0, 400.0),
            (2002, 12, 4, 1, 0, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "days, revenues, expected",
    [
        ([1, 2, 3], [1.0, 1.0, 4.0], (3, 0.75**0.5, 0.75**0.5, 0.75**0.5, 547.875)),
        ([1, 2, 3], [5.0, 5.0, 5.0], (3, None, None, None, 0.0)),
        ([7, 7, 7], [1.0, 2.0, 3.0], (3, None, None, None, None)),
    ],
    ids=["tied_ranks", "constant_revenue", "constant_date"],
)
def test_correlations(spark, tmp_path, days, revenues, expected):
    movies = [
        (str(n), "t", revenues[n], date(2000, 1, day)) for n, day in enumerate(days)
    ]
    assert_same_rows(
        release_revenue_correlation(spark, write_test_extract(tmp_path, movies)),
        [expected],
    )


def test_crew_overlap_counts_co_directors_as_crew(spark, small):
    assert_same_rows(
        director_crew_overlap(spark, small),
        [(10, None, 3, 1.5, 2 / 3, False), (11, None, 2, 0.0, 0.0, False)],
    )


def test_empty_crews_are_not_treated_as_identical(spark, tmp_path):
    crews = {"1": ([10], []), "2": ([10], []), "3": ([11], [20]), "4": ([11], [20])}
    assert_same_rows(
        director_crew_overlap(spark, write_test_extract(tmp_path, crews=crews)),
        [(10, None, 2, 0.0, None, False), (11, None, 2, 1.0, 1.0, True)],
    )


def test_crew_career_orders_by_date_then_id_with_unknown_movies_last(spark, tmp_path):
    crews = {"9": ([], [20]), "3": ([20], [20]), "2": ([], [20]), "1": ([], [20])}
    careers_df = crew_career(spark, write_test_extract(tmp_path, crews=crews))
    assert_same_rows(
        careers_df.select("film_no", "movie_id", "title", "release_date", "job"),
        [
            (1, "1", "One", JANUARY, "Mixer"),
            (2, "2", "Two", JANUARY, "Mixer"),
            (3, "3", "Three", MAY, "Director"),
            (3, "3", "Three", MAY, "Mixer"),
            (4, "9", None, None, "Mixer"),
        ],
    )


def test_large_pair_revenue_causes_no_precision_loss_for_other_movies(spark, tmp_path):
    movies = [("1", "t", 1e18, None), ("2", "t", 1e18, None), ("3", "t", 100.0, None)]
    crews = dict.fromkeys("123", ([10], []))
    cast = [("1", 1, "Ann"), ("2", 1, "Ann")]
    pairs_df = director_actor_pairs(
        spark, write_test_extract(tmp_path, movies, crews, cast)
    )
    assert_same_rows(pairs_df, [(10, 1, 2, 3, 1e18, 100.0)])
