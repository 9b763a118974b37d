"""DuckDB reference queries for the expected final state of each streaming job, used in tests."""

from cinelake.plans.duckdb_sql import (
    CREDIT_LISTS,
    FILM_LISTS,
    NEWEST_FIRST,
    SILVER_MOVIES,
    latest_elements_sql,
    union_all_sql,
    explode_list_sql,
)

STREAM_UPSERT_MOVIES = f"""
WITH delivered AS (FROM ({SILVER_MOVIES}) WHERE movie_id IS NOT NULL)
FROM delivered UNION ALL FROM stored_movies ANTI JOIN delivered USING (movie_id)
"""

STREAM_UPSERT_MOVIE_LISTS = union_all_sql(
    f"""SELECT '{table}' AS table_name, movie_id, {spec.key}::VARCHAR AS entry_key, name
        FROM ({latest_elements_sql(table, f"movie_id, {spec.key}")}) WHERE movie_id IS NOT NULL"""
    for table, spec in FILM_LISTS.items()
)

_CREDITS = union_all_sql(
    f"SELECT '{table}' AS table_name, * FROM ({latest_elements_sql(table, 'movie_id, credit_id')})"
    for table in CREDIT_LISTS
)
STREAM_UPSERT_CREDITS = f"""
SELECT table_name, movie_id, credit_id, title, id, name, gender, cast_id, character, department, job
FROM ({_CREDITS}) WHERE movie_id IS NOT NULL
"""

STREAM_DROP_REDELIVERIES = "SELECT DISTINCT * FROM bronze_credits"

BOTH_FEEDS = """(
    SELECT 'movies' AS feed, record_no, exported_at, landed_on, id AS film, title FROM bronze_movies
    UNION ALL
    SELECT 'credits', record_no, exported_at, landed_on, movie_id, title FROM bronze_credits
)"""

STREAM_EXPORT_WINDOWS = f"""
SELECT feed, date_trunc('hour', exported_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (film IS NULL) AS n_keyless,
       count(*) FILTER (landed_on > exported_at::DATE) AS n_late,
       max(landed_on) AS last_landed_on
FROM {BOTH_FEEDS} GROUP BY ALL
"""

STREAM_FEED_MATCH = f"""
WITH earliest AS (
    SELECT feed, film::VARCHAR AS movie_id, exported_at::DATE AS export_date, exported_at, title
    FROM {BOTH_FEEDS} WHERE film IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, film, exported_at::DATE ORDER BY exported_at, record_no) = 1
)
SELECT movie_id, export_date, m.exported_at AS movies_at, c.exported_at AS credits_at,
       CASE WHEN c.feed IS NULL THEN 'movies_only' WHEN m.feed IS NULL THEN 'credits_only'
            ELSE 'both' END AS match_status,
       IF(match_status = 'both', m.title IS NOT DISTINCT FROM c.title, NULL) AS same_title
FROM (FROM earliest WHERE feed = 'movies') m
FULL JOIN (FROM earliest WHERE feed = 'credits') c USING (movie_id, export_date)
"""

STREAM_GENRE_REVENUE = f"""
WITH newest AS (
    FROM bronze_movies QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
),
genres AS (SELECT DISTINCT movie_id, id FROM ({explode_list_sql("genres", "newest")}) WHERE id != -9999),
films AS (
    SELECT movie_id, IF(isfinite(revenue) AND revenue > 0, revenue, NULL) AS earned
    FROM ({SILVER_MOVIES})
)
SELECT id AS genre_id, count(*) AS n_films, count(earned) AS n_reported,
       sum(earned) AS total_revenue
FROM genres JOIN films USING (movie_id) GROUP BY ALL
"""
