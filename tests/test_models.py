"""Test the models against exact solutions and against simple baselines on held-out movies."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from cinelake.analytics.duckdb_sql import WITH_VIEWS
from cinelake.models.genres import genre_suggestions
from cinelake.models.hiring import crew_recommendations
from cinelake.models.revenue import revenue_drivers_regression, revenue_forecast
from cinelake.models.segments import film_segments
from cinelake.models.split import CUTOFF
from cinelake.settings import LOCAL_MATRIX_CELLS
from tests.hostile import generate_adversarial_tables
from tests.support import (
    assert_same_rows,
    configured,
    to_sorted_rows,
    run_duckdb,
    write_extract,
)


def load_films(input_dir):
    genres_expr = (
        "array(SELECT genre_id FROM genres WHERE movie_id = f.movie_id) AS genres"
    )
    return run_duckdb(
        input_dir, f"{WITH_VIEWS} SELECT *, {genres_expr} FROM films f"
    ).to_pylist()


def has_positive_finite_values(film, *columns):
    return all(
        film[column] is not None and 0 < film[column] < math.inf for column in columns
    )


def is_before_cutoff(film):
    return film["release_date"] is not None and film["release_date"] < CUTOFF


def reference_ridge_solution(input_dir):
    films = [
        f
        for f in load_films(input_dir)
        if f["release_date"] and has_positive_finite_values(f, "budget", "revenue")
    ]
    feature_rows = [
        {
            "intercept": 1,
            "log_budget": math.log(film["budget"]),
            "decades": (film["release_year"] - 2000) / 10,
            f"month_{film['release_date'].month}": 1,
            **{f"genre_{genre}": 1 for genre in film["genres"]},
        }
        for film in films
    ]
    term_counts = Counter(
        term for row in feature_rows for term, value in row.items() if value
    )
    x = np.array([[row.get(term, 0) for term in term_counts] for row in feature_rows])
    x = x.reshape(len(feature_rows), len(term_counts))
    penalty = np.diag([float(term != "intercept") for term in term_counts])
    coefficients = np.linalg.solve(
        x.T @ x + penalty, x.T @ np.log([f["revenue"] for f in films])
    )
    return zip(term_counts, coefficients.tolist(), term_counts.values())


def test_regression_matches_closed_form_ridge_solution(spark, folder):
    assert_same_rows(
        revenue_drivers_regression(spark, folder), reference_ridge_solution(folder)
    )


@pytest.mark.parametrize(
    "n_genres, options", [(1100, {}), (3, {LOCAL_MATRIX_CELLS.key: 0})]
)
def test_regression_supports_any_number_of_features(spark, tmp_path, n_genres, options):
    release_dates = [
        date(1900 + n % 97, 1 + n // n_genres, 1) for n in range(2 * n_genres)
    ]
    films = [
        {
            "movie_id": str(n),
            "budget": 5.0 + n % 7,
            "revenue": 9.0 + n,
            "release_date": day,
        }
        for n, day in enumerate(release_dates)
    ]
    genres = [
        {"movie_id": str(n // 2), "id": n % n_genres} for n in range(4 * n_genres)
    ]
    input_dir = write_extract(tmp_path, stored_movies=films, stored_genres=genres)
    with configured(spark, options):
        assert_same_rows(
            revenue_drivers_regression(spark, input_dir),
            reference_ridge_solution(input_dir),
        )


def test_forecast_covers_every_holdout_film(spark, folder):
    forecasts = to_sorted_rows(revenue_forecast(spark, folder))
    holdout_ids = [
        f["movie_id"]
        for f in load_films(folder)
        if f["release_date"] and not is_before_cutoff(f)
    ]
    assert sorted(movie_id for movie_id, _ in forecasts) == sorted(holdout_ids)
    assert all(0 < revenue < math.inf for _, revenue in forecasts)


def test_forecast_outperforms_budget_only_baseline(spark, sample):
    films = [
        f
        for f in load_films(sample)
        if f["release_date"] and has_positive_finite_values(f, "revenue")
    ]
    train = [f for f in films if is_before_cutoff(f)]
    holdout = [f for f in films if not is_before_cutoff(f)]
    points = np.log(
        [
            (f["budget"], f["revenue"])
            for f in train
            if has_positive_finite_values(f, "budget")
        ]
    )
    linear_fit = np.poly1d(np.polyfit(*points.T, 1))
    mean = np.log([f["revenue"] for f in train]).mean()
    baseline = [
        (
            linear_fit(math.log(f["budget"]))
            if has_positive_finite_values(f, "budget")
            else mean
        )
        for f in holdout
    ]
    forecasts = dict(to_sorted_rows(revenue_forecast(spark, sample)))
    actual, predicted = np.log(
        [(f["revenue"], forecasts[f["movie_id"]]) for f in holdout]
    ).T
    assert np.linalg.norm(predicted - actual) < 0.9 * np.linalg.norm(baseline - actual)


def test_every_unlabelled_film_gets_a_known_genre(spark, folder):
    films = load_films(folder)
    suggestions = to_sorted_rows(genre_suggestions(spark, folder))
    unlabelled_ids = [
        f["movie_id"] for f in films if not (is_before_cutoff(f) and f["genres"])
    ]
    assert sorted(movie_id for movie_id, _ in suggestions) == sorted(unlabelled_ids)
    train_genres = {
        genre for film in films if is_before_cutoff(film) for genre in film["genres"]
    }
    assert {genre for _, genre in suggestions} <= train_genres


def test_genre_suggestions_exceed_accuracy_threshold(spark, sample):
    labels = {film["movie_id"]: film["genres"] for film in load_films(sample)}
    suggestions = to_sorted_rows(genre_suggestions(spark, sample))
    assert (
        np.mean([genre in labels[film] for film, genre in suggestions if labels[film]])
        > 0.75
    )


def test_models_have_no_target_leakage(spark, hostile, tmp_path):
    tables = generate_adversarial_tables(seed=1)
    holdout_ids = {
        f["movie_id"] for f in tables["stored_movies"] if not is_before_cutoff(f)
    }

    def write_perturbed_extract(table, **overrides):
        rows = [
            row | overrides if row["movie_id"] in holdout_ids else row
            for row in tables[table]
        ]
        return write_extract(tmp_path / table, **tables | {table: rows})

    outcomes_dir = write_perturbed_extract(
        "stored_movies", revenue=1.0, popularity=0.0, vote_average=1.0, vote_count=1
    )
    assert_same_rows(
        revenue_forecast(spark, outcomes_dir), revenue_forecast(spark, hostile)
    )
    labels_dir = write_perturbed_extract("stored_genres", id=77)
    assert_same_rows(
        genre_suggestions(spark, labels_dir), genre_suggestions(spark, hostile)
    )


@pytest.mark.parametrize("job", [revenue_forecast, genre_suggestions])
def test_predictions_are_null_without_training_data(spark, hostile, job):
    assert {
        value for _, value in to_sorted_rows(job(spark, hostile, date(1900, 1, 1)))
    } == {None}


def load_segmentable_films(input_dir):
    feature_cols = ["budget", "revenue", "vote_count", "vote_average"]
    return [
        f for f in load_films(input_dir) if has_positive_finite_values(f, *feature_cols)
    ]


def test_every_film_with_valid_features_gets_a_segment(spark, folder):
    segments = to_sorted_rows(film_segments(spark, folder))
    expected_ids = [film["movie_id"] for film in load_segmentable_films(folder)]
    assert sorted(movie_id for movie_id, _ in segments) == sorted(expected_ids)
    assert {segment for _, segment in segments} <= set(range(8))


def test_segments_have_lower_inertia_than_revenue_bands(spark, sample):
    films = sorted(load_segmentable_films(sample), key=lambda film: film["revenue"])
    segment_by_film = dict(to_sorted_rows(film_segments(spark, sample)))
    segments = np.array([segment_by_film[film["movie_id"]] for film in films])
    points = np.array(
        [
            [*np.log([f["budget"], f["revenue"], f["vote_count"]]), f["vote_average"]]
            for f in films
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(points, 8)
    )
    assert np.mean(squared_distances.argmin(axis=1) == segments) > 0.97
    assert ((points - centroids[segments]) ** 2).sum() < 0.7 * baseline_inertia


def load_hires(input_dir, comparison_op):
    hires = defaultdict(set)
    query = f"""{WITH_VIEWS}
        SELECT director_id, id FROM directed JOIN crews USING (movie_id) JOIN films USING (movie_id)
        WHERE id != director_id AND release_date {comparison_op} '{CUTOFF}'"""
    for director, person in to_sorted_rows(run_duckdb(input_dir, query)):
        hires[director].add(person)
    return hires


def get_validated_recommendations(spark, input_dir):
    """Return recommendations by director after asserting that they are complete and eligible."""
    hires = load_hires(input_dir, "<")
    recommendations = defaultdict(list)
    candidates = set().union(*hires.values())
    for director, rank, person in sorted(
        to_sorted_rows(crew_recommendations(spark, input_dir))
    ):
        recommendations[director].append(person)
        assert rank == len(recommendations[director])
    assert recommendations.keys() <= hires.keys()
    for director, hired in hires.items():
        eligible = candidates - hired - {director}
        recommended = recommendations[director]
        assert (
            len(set(recommended) & eligible)
            == len(recommended)
            == min(10, len(eligible))
        )
    return recommendations


def test_recommendations_are_complete_and_exclude_past_hires(spark, folder):
    get_validated_recommendations(spark, folder)


def write_crews(output_dir, crews):
    """Write an extract with one pre-cutoff film per (directors, other crew) pair."""
    crew_rows = [
        {"movie_id": str(movie_id), "id": person, "credit_id": "c", "job": job}
        for movie_id, crew in enumerate(crews)
        for job, people in zip(["Director", "Runner"], crew)
        for person in people
    ]
    films = [
        {"movie_id": str(n), "release_date": date(2000, 1, 1)}
        for n in range(len(crews))
    ]
    return write_extract(output_dir, stored_crew=crew_rows, stored_movies=films)


def test_recommendations_for_co_directors_exclude_past_collaborators(spark, tmp_path):
    crews = [(range(30), range(100, 300)), ([1], [400]), ([40], range(400, 407))]
    crews += [([50 + n], range(100, 300)) for n in range(3)] + [([60], range(500, 512))]
    get_validated_recommendations(spark, write_crews(tmp_path, crews))


@pytest.mark.parametrize("n_directors", [17, 5000])
def test_film_with_many_directors_is_included_in_training(spark, tmp_path, n_directors):
    directors = range(1000, 1000 + n_directors)
    neighbours = range(10, 20)
    popular = range(20, 30)
    crews = [(directors, [5]), ([1], [5, *neighbours]), *[([2], popular)] * 3]
    recommendations_df = crew_recommendations(
        spark, write_crews(tmp_path, crews)
    ).filter("director_id >= 1000")
    assert_same_rows(
        recommendations_df.groupBy("person_id").count(),
        [(n, n_directors) for n in neighbours],
    )


def test_recommendations_outperform_popularity_baseline(spark, sample):
    train_hires = load_hires(sample, "<")
    holdout_hires = load_hires(sample, ">=")
    director_counts = Counter(
        person for hired in train_hires.values() for person in hired
    )
    popular = sorted(
        director_counts, key=lambda person: (-director_counts[person], person)
    )
    model_hits = baseline_hits = 0
    for director, recommended in get_validated_recommendations(spark, sample).items():
        baseline = [
            person
            for person in popular
            if person not in train_hires[director] | {director}
        ]
        baseline_hits += len(holdout_hires[director] & set(baseline[:10]))
        model_hits += len(holdout_hires[director] & set(recommended))
    assert model_hits > 3 * baseline_hits
