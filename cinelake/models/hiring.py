"""Crew recommendations for directors.

A film's crew is hired by its team: the set of its directors, usually just one. Crew are linked to
teams and teams to their directors, so the cost is linear in credits even with many co-directors.

Each crew member has a main employer, the team that hired them most often. Two teams are peers if
one hires someone whose main employer is the other, giving at most two edges per hire. Each team
has a roster of its hires, ranked by `standing`, a recency-weighted experience score. A person's
score for a team is the maximum over its peers of `closeness * standing`, and each team's scores
are split equally among its directors. A global roster with near-zero closeness provides fallback
candidates for directors with few peers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.models.split import CUTOFF
from cinelake.operators.sequences import explode_range, add_sequence_columns
from cinelake.operators.skew import HotKeys, salted_lookup_join
from cinelake.schema import CREW
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize, materialize_and_count

LIST_LENGTH = 10

# Half-life of a person's `standing`, measured from their most recent film.
_HALF_LIFE_YEARS = 10
# Initial roster search depth; increased only for directors with too few recommendations.
_FIRST_DEPTH = 64
_DEEPENING = 8
# Sentinel team id for the global roster. Real team ids are non-negative.
_EVERYONE = -1
_PAIR = ["director_id", "person_id"]


def crew_recommendations(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend to each director ten people they had not hired before `cutoff`, ranked by score."""
    credits = _get_past_credits(Catalogue(spark, folder), cutoff)
    director_credits = credits.filter("directs").selectExpr(
        "team", "person_id AS director_id", "directors"
    )
    members = materialize(director_credits.distinct())
    hires = _aggregate_hires(credits)
    rosters, n_people = materialize_and_count(
        _build_rosters(hires), where=F.col("peer") == _EVERYONE
    )
    peers = materialize(_find_peers(hires, rosters))

    results = []
    pending = members
    depth = _FIRST_DEPTH
    while True:
        candidates = materialize(
            _generate_candidates(pending, peers, rosters, hires, depth)
        )
        eligible = candidates.join(
            _find_already_hired(candidates, members, hires), _PAIR, "left_anti"
        )
        top_n = materialize(_top_n_per_group(eligible, "director_id", LIST_LENGTH))
        completed = top_n.filter(F.col("position") == LIST_LENGTH).select("director_id")
        pending, n_pending = materialize_and_count(
            pending.join(completed, "director_id", "left_anti")
        )
        if not n_pending or depth >= n_people:
            return union_all([*results, top_n]).select(
                "director_id", "position", "person_id"
            )
        results.append(top_n.join(completed, "director_id", "left_semi"))
        depth *= _DEEPENING


def _get_past_credits(catalogue: Catalogue, cutoff: date) -> DataFrame:
    """Return one row per person and pre-cutoff film with a director and at least two people."""
    age = cutoff.year - F.year("release_date")
    past_films = views.read_films(catalogue).filter(F.col("release_date") < cutoff)
    past_films = past_films.select(
        "movie_id", (0.5 ** (age / _HALF_LIFE_YEARS)).alias("freshness")
    )
    crew = views.Credits(catalogue, CREW)
    credits = crew.film_wise.groupBy("movie_id", "person_id").agg(
        F.bool_or(F.col("job").eqNullSafe(views.DIRECTOR)).alias("directs")
    )
    team_id = F.expr(
        "shiftrightunsigned(bit_xor(xxhash64(person_id)) FILTER (WHERE directs), 1)"
    )
    films = (
        credits.groupBy("movie_id")
        .agg(
            team_id.alias("team"),
            F.count_if("directs").alias("directors"),
            F.count("*").alias("n"),
        )
        .filter("directors > 0 AND n > 1")
        .join(past_films, "movie_id")
    )
    return materialize(crew.by_film.join(credits, films.drop("n")))


def _aggregate_hires(credits: DataFrame) -> DataFrame:
    """Count `films` per team and person, adding the person's `employers` and `main_employer`.

    Co-directors count as hired by their own team, that is, by each other.
    """
    hires = materialize(
        credits.filter("directors > int(directs)")
        .groupBy("team", "person_id")
        .agg(F.count("*").alias("films"), F.max("freshness").alias("freshness"))
    )
    sort_key = F.struct("films", F.xxhash64("team", "person_id"))
    person_stats = hires.groupBy("person_id").agg(
        F.count("*").alias("employers"),
        F.max_by("team", sort_key).alias("main_employer"),
        F.max("freshness").alias("freshness"),
    )
    return materialize(
        salted_lookup_join(hires.drop("freshness"), person_stats, "person_id")
    )


def _build_rosters(hires: DataFrame) -> DataFrame:
    """Rank hires per team and globally, as rows (peer, position, person_id, standing, length)."""
    standing = "sqrt(films * employers) * freshness AS standing"
    team_rosters = hires.selectExpr("team AS peer", "person_id", standing)
    global_roster = (
        hires.groupBy("person_id")
        .agg(F.expr("sqrt(sum(films)) * max(freshness) AS standing"))
        .withColumn("peer", F.lit(_EVERYONE))
    )
    entries = team_rosters.unionByName(global_roster)
    ranked = add_sequence_columns(
        entries, HotKeys.find(entries, "peer"), [F.desc("standing"), "person_id"]
    )
    return ranked.selectExpr(*entries.columns, "position", "group_size AS length")


def _find_peers(hires: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return weighted edges from teams to their peers, as rows (team, peer, closeness, length)."""
    edges = (
        hires.filter("team != main_employer")
        .selectExpr(
            "employers",
            "stack(2, team, main_employer, main_employer, team) (own, peer)",
        )
        .groupBy(F.col("own").alias("team"), "peer")
        .agg(F.sum(1 / F.col("employers")).alias("weight"))
    )
    lengths = rosters.filter("position = 1").select("peer", "length")
    fallback = lengths.filter(F.col("peer") != _EVERYONE).select(
        F.col("peer").alias("team")
    )
    fallback = fallback.withColumns({"peer": F.lit(_EVERYONE), "weight": F.lit(1e-30)})
    with_lengths = salted_lookup_join(edges.unionByName(fallback), lengths, "peer")
    return with_lengths.selectExpr(
        "team", "peer", "weight / length AS closeness", "length"
    )


def _generate_candidates(
    pending: DataFrame,
    peers: DataFrame,
    rosters: DataFrame,
    hires: DataFrame,
    depth: int,
) -> DataFrame:
    """Return the top `depth` people per pending director, among those new to one of their teams."""
    pending_peers = peers.join(pending.select("team").distinct(), "team", "left_semi")
    positions = explode_range(
        pending_peers, F.least(F.lit(depth), "length"), "position"
    )
    team_scores = (
        salted_lookup_join(positions, rosters.drop("length"), "peer", "position")
        .groupBy("team", "person_id")
        .agg(F.max(F.col("closeness") * F.col("standing")).alias("score"))
        .join(hires, ["team", "person_id"], "left_anti")
    )
    director_scores = (
        salted_lookup_join(
            pending, _top_n_per_group(team_scores, "team", depth), "team"
        )
        .groupBy(*_PAIR)
        .agg(F.max(F.col("score") / F.col("directors")).alias("score"))
        .filter("director_id != person_id")
    )
    return _top_n_per_group(director_scores, "director_id", depth)


def _top_n_per_group(scored: DataFrame, owner: str, n: int) -> DataFrame:
    # Spark pushes the rank filter down to each task before shuffling by the partition key.
    window = Window.partitionBy(owner).orderBy(F.desc("score"), "person_id")
    ranked = scored.withColumn("position", F.row_number().over(window))
    return ranked.filter(F.col("position") <= n)


def _find_already_hired(
    candidates: DataFrame, members: DataFrame, hires: DataFrame
) -> DataFrame:
    """Find candidates hired by a director's other teams, joining from the side with fewer teams."""
    team_counts = members.groupBy("director_id").agg(F.count("*").alias("teams"))
    employer_counts = hires.filter("team = main_employer").select(
        "person_id", "employers"
    )
    pairs = salted_lookup_join(candidates, employer_counts, "person_id").join(
        team_counts, "director_id"
    )
    via_director = (
        pairs.filter("teams <= employers").select(*_PAIR).join(members, "director_id")
    )
    via_person = (
        pairs.filter("teams > employers").select(*_PAIR).join(hires, "person_id")
    )
    matches = [
        via_director.join(hires, ["team", "person_id"], "left_semi"),
        via_person.join(members, ["team", "director_id"], "left_semi"),
    ]
    return union_all(df.select(*_PAIR) for df in matches)
