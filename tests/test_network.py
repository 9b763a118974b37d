"""Test the graph jobs against pure Python reference implementations on the same credits."""

from collections import Counter, defaultdict
from itertools import count

import pytest

from cinelake.network import partners, reach
from cinelake.operators.loop import IterationCheckpointer
from tests.support import (
    assert_same_rows,
    brute_force_closed_groups,
    run_duckdb,
    write_extract,
)


def read_credit_mappings(input_dir, *tables):
    """Return the person-to-films and film-to-people mappings, skipping rows with null IDs."""
    films_by_person = defaultdict(set)
    people_by_film = defaultdict(set)
    for table in tables:
        for row in run_duckdb(
            input_dir, f"SELECT id, movie_id FROM stored_{table}"
        ).to_pylist():
            if None not in row.values():
                films_by_person[row["id"]].add(row["movie_id"])
                people_by_film[row["movie_id"]].add(row["id"])
    return films_by_person, people_by_film


def search(source, films_by_person, people_by_film):
    """Map each reachable person to (distance, smallest predecessor) using breadth-first search."""
    visited, frontier = {source: (0, None)}, [source]
    while frontier:
        next_frontier = {}
        for person in sorted(frontier):
            for neighbour in set().union(
                *(people_by_film[f] for f in films_by_person[person])
            ):
                if neighbour not in visited:
                    next_frontier.setdefault(
                        neighbour, (visited[person][0] + 1, person)
                    )
        visited |= next_frontier
        frontier = next_frontier
    return visited


def make_credit_rows(crews):
    return [
        {"movie_id": str(movie_id), "id": person, "credit_id": "c"}
        for movie_id, crew in enumerate(crews)
        for person in crew
    ]


@pytest.fixture(params=["sample", "hostile", "empty", "lopsided"])
def folder(request, tmp_path):
    """Provide the standard test datasets plus a skewed one.

    In the skewed dataset, one person and one film each account for a third of the credits,
    and some film IDs differ only by a leading zero.
    """
    if request.param in ("hostile", "lopsided"):
        request.getfixturevalue("as_if_large")
    if request.param != "lopsided":
        return request.getfixturevalue(request.param)
    rows = make_credit_rows(
        [range(100, 160), *[[1, 130 + n] if n < 40 else [1] for n in range(60)]]
    )
    rows += [
        row | {"movie_id": "0" + row["movie_id"]}
        for row in make_credit_rows([[7, 8], [8, 9]])
    ]
    return write_extract(tmp_path, stored_cast=rows, stored_crew=rows)


def test_connected_components_match_bfs(spark, folder):
    films_by_person, people_by_film = read_credit_mappings(folder, "cast", "crew")
    expected = {}
    for source in sorted(films_by_person):
        if source not in expected:
            component = search(source, films_by_person, people_by_film)
            n_films = len(
                set().union(*(films_by_person[person] for person in component))
            )
            expected |= {
                person: (person, source, len(component), n_films)
                for person in component
            }
    assert_same_rows(reach.collaboration_components(spark, folder), expected.values())


def test_long_path_graph_is_one_component(spark, tmp_path):
    input_dir = write_extract(
        tmp_path, stored_cast=make_credit_rows((n, n + 1) for n in range(1000))
    )
    expected = [(person, 0, 1001, 1000) for person in range(1001)]
    assert_same_rows(reach.collaboration_components(spark, input_dir), expected)


def test_actor_separation_matches_bfs(spark, folder):
    films_by_person, people_by_film = read_credit_mappings(folder, "cast")
    ranked_actors = sorted(films_by_person, key=lambda p: (-len(films_by_person[p]), p))
    visited = (
        search(ranked_actors[0], films_by_person, people_by_film)
        if ranked_actors
        else {}
    )
    expected = [
        (person, *visited.get(person, (None, None))) for person in films_by_person
    ]
    assert_same_rows(reach.actor_separation(spark, folder), expected)


def test_actor_separation_has_no_depth_limit(spark, tmp_path):
    input_dir = write_extract(
        tmp_path, stored_cast=make_credit_rows((n, n + 1) for n in range(40))
    )
    expected = [(0, 1, 1), (1, 0, None), *[(n, n - 1, n - 1) for n in range(2, 41)]]
    assert_same_rows(reach.actor_separation(spark, input_dir), expected)


def test_influence_rank_matches_reference_pagerank(spark, folder):
    films_by_person, people_by_film = read_credit_mappings(folder, "cast", "crew")
    scores = {person: 1 / len(films_by_person) for person in films_by_person}
    for _ in range(20):
        person_contribs = {
            p: scores[p] / len(films_by_person[p]) for p in films_by_person
        }
        film_contribs = {
            f: sum(map(person_contribs.get, team)) / len(team)
            for f, team in people_by_film.items()
        }
        scores = {
            p: 0.15 / len(films_by_person)
            + 0.85 * sum(map(film_contribs.get, films_by_person[p]))
            for p in films_by_person
        }
    expected = [
        (person, len(films_by_person[person]), score)
        for person, score in scores.items()
    ]
    assert_same_rows(reach.person_influence_rank(spark, folder), expected)


def test_recurring_teams_match_brute_force(spark, folder):
    films_by_person, _ = read_credit_mappings(folder, "crew")
    frequent_crew = {
        person: films for person, films in films_by_person.items() if len(films) >= 3
    }
    teams = brute_force_closed_groups(frequent_crew, 3, 3)
    expected = [
        (",".join(map(str, team)), len(team), n_films) for team, n_films in teams
    ]
    assert_same_rows(partners.recurring_crew_teams(spark, folder), expected)


def test_each_person_belongs_to_exactly_one_community(spark, folder):
    films_by_person, _ = read_credit_mappings(folder, "crew")
    rows = reach.crew_communities(spark, folder).collect()
    assert sorted(row.person_id for row in rows) == sorted(films_by_person)
    community_sizes = Counter(row.community_id for row in rows)
    assert all(row.n_people == community_sizes[row.community_id] for row in rows)
    assert all(row.community_id <= row.person_id for row in rows)


def test_communities_have_high_modularity(spark, sample):
    _, people_by_film = read_credit_mappings(sample, "crew")
    membership = {
        row[0]: row[1] for row in reach.crew_communities(spark, sample).collect()
    }
    internal_weight, volume = 0, Counter()
    for crew in (crew for crew in people_by_film.values() if len(crew) > 1):
        community_counts = Counter(map(membership.get, crew))
        internal_weight += sum(n * (n - 1) for n in community_counts.values()) / (
            len(crew) - 1
        )
        volume.update(community_counts)
    expected_fraction = sum((n / volume.total()) ** 2 for n in volume.values())
    assert internal_weight / volume.total() - expected_fraction > 0.75


@pytest.mark.parametrize(
    "job", [reach.collaboration_components, reach.crew_communities]
)
def test_long_path_graph_converges_in_few_iterations(spark, tmp_path, monkeypatch, job):
    original_advance = IterationCheckpointer.advance
    iterations = count(1)

    def advance_with_limit(checkpointer, df, **kwargs):
        assert next(iterations) <= 15
        return original_advance(checkpointer, df, **kwargs)

    monkeypatch.setattr(IterationCheckpointer, "advance", advance_with_limit)
    input_dir = write_extract(
        tmp_path, stored_crew=make_credit_rows((n, n + 1) for n in range(1000))
    )
    assert job(spark, input_dir).count() == 1001


def test_hub_node_does_not_merge_communities(spark, tmp_path):
    studios = [range(start, start + 8) for start in range(100, 700, 100)]
    crews = [
        [1, *(p for p in studio if (p + n) % 8 < 5)]
        for studio in studios
        for n in range(24)
    ]
    input_dir = write_extract(tmp_path, stored_crew=make_credit_rows(crews))
    members = defaultdict(set)
    for row in (
        reach.crew_communities(spark, input_dir).filter("person_id != 1").collect()
    ):
        members[row.community_id].add(row.person_id)
    assert sorted(members.values(), key=min) == [set(studio) for studio in studios]
