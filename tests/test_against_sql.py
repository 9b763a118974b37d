"""Tests that every job expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cinelake.analytics import (
    careers,
    directors,
    estimates,
    genres,
    keywords,
    previews,
    producers,
    releases,
    sql,
    star,
)
from cinelake.analytics import duckdb_sql as analytics_sql
from cinelake.network import duckdb_sql as network_sql
from cinelake.network import lookalikes, partners
from cinelake.plans import (
    daily,
    incremental,
    landing,
    loading,
    rebuilding,
    strict,
    upserts,
)
from cinelake.plans import duckdb_sql as plans_sql
from cinelake.quality import deliveries, exports, list_cells, merge_effects, stored
from cinelake.quality import duckdb_sql as quality_sql
from cinelake.repairs import compaction, pruning, retraction
from cinelake.repairs import duckdb_sql as repairs_sql
from cinelake.streaming import duckdb_sql as streaming_sql
from cinelake.streaming import monitors, relay, silver
from tests.support import LARGE_INPUT_OPTIONS, assert_matches_sql, configured

REFERENCE_QUERIES = {
    daily.daily_movies_chain: plans_sql.DAILY_MOVIES_CHAIN,
    daily.daily_credits_chain: plans_sql.DAILY_CREDITS_CHAIN,
    incremental.incremental_daily_load: plans_sql.INCREMENTAL_DAILY_LOAD,
    landing.ingest_movies_csv: plans_sql.INGEST_MOVIES_CSV,
    landing.ingest_credits_csv: plans_sql.INGEST_CREDITS_CSV,
    loading.load_movie_tables: plans_sql.LOAD_MOVIE_TABLES,
    loading.load_credit_tables: plans_sql.LOAD_CREDIT_TABLES,
    strict.strict_feed_load: plans_sql.STRICT_FEED_LOAD,
    retraction.retract_landing_day: repairs_sql.RETRACT_LANDING_DAY,
    compaction.compact_bronze: repairs_sql.COMPACT_BRONZE,
    star.publish_star_schema: analytics_sql.STAR_SCHEMA_ALLOCATIONS,
    rebuilding.silver_movies: plans_sql.SILVER_MOVIES,
    rebuilding.silver_genres: plans_sql.SILVER_GENRES,
    rebuilding.silver_keywords: plans_sql.SILVER_KEYWORDS,
    rebuilding.silver_production_companies: plans_sql.SILVER_PRODUCTION_COMPANIES,
    rebuilding.silver_production_countries: plans_sql.SILVER_PRODUCTION_COUNTRIES,
    rebuilding.silver_spoken_languages: plans_sql.SILVER_SPOKEN_LANGUAGES,
    rebuilding.silver_cast: plans_sql.SILVER_CAST,
    rebuilding.silver_crew: plans_sql.SILVER_CREW,
    upserts.upsert_movies: plans_sql.UPSERT_MOVIES,
    upserts.upsert_genres: plans_sql.UPSERT_GENRES,
    upserts.upsert_keywords: plans_sql.UPSERT_KEYWORDS,
    upserts.upsert_production_companies: plans_sql.UPSERT_PRODUCTION_COMPANIES,
    upserts.upsert_production_countries: plans_sql.UPSERT_PRODUCTION_COUNTRIES,
    upserts.upsert_spoken_languages: plans_sql.UPSERT_SPOKEN_LANGUAGES,
    upserts.upsert_cast: plans_sql.UPSERT_CAST,
    upserts.upsert_crew: plans_sql.UPSERT_CREW,
    monitors.stream_export_windows: streaming_sql.STREAM_EXPORT_WINDOWS,
    monitors.stream_feed_match: streaming_sql.STREAM_FEED_MATCH,
    monitors.stream_genre_revenue: streaming_sql.STREAM_GENRE_REVENUE,
    relay.stream_drop_redeliveries: streaming_sql.STREAM_DROP_REDELIVERIES,
    silver.stream_upsert_movies: streaming_sql.STREAM_UPSERT_MOVIES,
    silver.stream_upsert_movie_lists: streaming_sql.STREAM_UPSERT_MOVIE_LISTS,
    silver.stream_upsert_credits: streaming_sql.STREAM_UPSERT_CREDITS,
    exports.export_file_audit: quality_sql.EXPORT_FILE_AUDIT,
    deliveries.conversion_failures: quality_sql.CONVERSION_FAILURES,
    deliveries.bronze_column_profile: quality_sql.BRONZE_COLUMN_PROFILE,
    deliveries.delivery_audit: quality_sql.DELIVERY_AUDIT,
    deliveries.movie_change_history: quality_sql.MOVIE_CHANGE_HISTORY,
    list_cells.quarantine_json: quality_sql.QUARANTINE_JSON,
    list_cells.json_field_drift: quality_sql.JSON_FIELD_DRIFT,
    list_cells.placeholder_causes: quality_sql.PLACEHOLDER_CAUSES,
    merge_effects.merge_conflicts: quality_sql.MERGE_CONFLICTS,
    merge_effects.merge_column_impact: quality_sql.MERGE_COLUMN_IMPACT,
    merge_effects.stale_list_rows: quality_sql.STALE_LIST_ROWS,
    stored.silver_integrity_check: quality_sql.SILVER_INTEGRITY_CHECK,
    stored.id_name_variants: quality_sql.ID_NAME_VARIANTS,
    stored.duplicate_film_entries: quality_sql.DUPLICATE_FILM_ENTRIES,
    pruning.prune_stale_rows: repairs_sql.PRUNE_STALE_ROWS,
    careers.cast_track_record: analytics_sql.CAST_TRACK_RECORD,
    careers.top_movie_per_actor: analytics_sql.TOP_MOVIE_PER_ACTOR,
    careers.crew_career: analytics_sql.CREW_CAREER,
    careers.person_career_summary: analytics_sql.PERSON_CAREER_SUMMARY,
    careers.crew_gender_share: analytics_sql.CREW_GENDER_SHARE,
    careers.crew_job_moves: analytics_sql.CREW_JOB_MOVES,
    directors.director_crew_overlap: analytics_sql.DIRECTOR_CREW_OVERLAP,
    directors.director_regular_crew: analytics_sql.DIRECTOR_REGULAR_CREW,
    directors.director_actor_pairs: analytics_sql.DIRECTOR_ACTOR_PAIRS,
    estimates.approx_busiest_people: analytics_sql.BUSIEST_PEOPLE,
    genres.genre_revenue: analytics_sql.GENRE_REVENUE,
    genres.genre_year_trend: analytics_sql.GENRE_YEAR_TREND,
    genres.genre_pair_revenue: analytics_sql.GENRE_PAIR_REVENUE,
    genres.revenue_cube: analytics_sql.REVENUE_CUBE,
    genres.top_rated_per_genre: analytics_sql.TOP_RATED_PER_GENRE,
    keywords.keyword_revenue_lift: analytics_sql.KEYWORD_REVENUE_LIFT,
    previews.genre_revenue_from_bronze: analytics_sql.GENRE_REVENUE_FROM_BRONZE,
    previews.top_movie_after_merge: analytics_sql.TOP_MOVIE_AFTER_MERGE,
    producers.company_returns: analytics_sql.COMPANY_RETURNS,
    producers.company_market_share: analytics_sql.COMPANY_MARKET_SHARE,
    producers.country_coproductions: analytics_sql.COUNTRY_COPRODUCTIONS,
    producers.language_reach: analytics_sql.LANGUAGE_REACH,
    releases.release_revenue: analytics_sql.RELEASE_REVENUE,
    releases.release_revenue_correlation: analytics_sql.RELEASE_REVENUE_CORRELATION,
    releases.release_season_revenue: analytics_sql.RELEASE_SEASON_REVENUE,
    sql.sql_film_sheet: analytics_sql.SQL_FILM_SHEET,
    lookalikes.similar_films_by_keywords: network_sql.SIMILAR_FILMS_BY_KEYWORDS,
    lookalikes.approx_similar_crews: network_sql.SIMILAR_CREWS,
    partners.costar_pairs: network_sql.COSTAR_PAIRS,
}

NON_DEFAULT_SESSION_OPTIONS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}

# Each case is a (dataset fixture name, Spark session options) pair.
CASES = {
    "sample": ("sample", {}),
    "hostile": ("hostile", {}),
    "hot_keys_in_a_foreign_session": (
        "hostile",
        LARGE_INPUT_OPTIONS | NON_DEFAULT_SESSION_OPTIONS,
    ),
    "empty": ("empty", {}),
}


@pytest.fixture(scope="module", params=CASES)
def outcomes(request, spark):
    """Return the case's data folder and a result future for each selected job.

    Jobs run concurrently because a single job on such small inputs leaves most cores idle.
    """
    fixture_name, options = CASES[request.param]
    folder = request.getfixturevalue(fixture_name)
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run_job(job):
        return job(spark, folder).toArrow()

    with configured(spark, options), ThreadPoolExecutor(max_workers=6) as pool:
        return folder, {job: pool.submit(run_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(outcomes, job):
    folder, futures = outcomes
    assert_matches_sql(futures[job].result(), folder, REFERENCE_QUERIES[job])
