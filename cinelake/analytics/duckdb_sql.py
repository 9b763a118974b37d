"""Reference DuckDB queries that give the expected result of each report in tests.

Where a report may return any name recorded for an ID, both it and its query use the minimum.
"""

from cinelake.plans.duckdb_sql import (
    LISTS,
    SILVER_GENRES,
    SILVER_MOVIES,
    UPSERT_CAST,
    UPSERT_MOVIES,
    union_all_sql,
)

_REPORTED_REVENUE = "IF(isfinite(revenue) AND revenue > 0, revenue, NULL) AS earned"
_REVENUE_AGGREGATES = """count(*) AS n_films, count(earned) AS n_reported, sum(earned) AS total_revenue,
       avg(earned) AS mean_revenue, median(earned) AS median_revenue"""

WITH_VIEWS = f"""
WITH RECURSIVE films AS (
    SELECT *, {_REPORTED_REVENUE}, year(release_date)::INT AS release_year,
           (year(release_date) // 10 * 10)::INT AS decade
    FROM stored_movies WHERE movie_id IS NOT NULL
),
genres AS (SELECT DISTINCT movie_id, id AS genre_id FROM stored_genres WHERE id != -9999),
keywords AS (SELECT DISTINCT movie_id, id FROM stored_keywords WHERE id != -9999),
companies AS (
    SELECT DISTINCT movie_id, id AS company_id FROM stored_production_companies WHERE id != -9999
),
countries AS (
    SELECT DISTINCT movie_id, iso_3166_1 AS code FROM stored_production_countries WHERE code != 'XX'
),
languages AS (
    SELECT DISTINCT movie_id, iso_639_1 AS code FROM stored_spoken_languages WHERE code != 'XX'
),
cast_rows AS (FROM stored_cast WHERE movie_id IS NOT NULL AND id IS NOT NULL),
crew_rows AS (FROM stored_crew WHERE movie_id IS NOT NULL AND id IS NOT NULL),
actors AS (SELECT DISTINCT movie_id, id FROM cast_rows),
crews AS (SELECT DISTINCT movie_id, id FROM crew_rows),
directed AS (SELECT DISTINCT movie_id, id AS director_id FROM crew_rows WHERE job = 'Director')"""

SQL_FILM_SHEET = f"""{WITH_VIEWS}
SELECT movie_id, title, release_date, revenue,
       array(SELECT genre_id FROM genres WHERE movie_id = f.movie_id ORDER BY 1) AS genre_ids,
       array(SELECT code FROM countries WHERE movie_id = f.movie_id ORDER BY 1) AS country_codes,
       array(SELECT code FROM languages WHERE movie_id = f.movie_id ORDER BY 1) AS language_codes,
       array(SELECT director_id FROM directed WHERE movie_id = f.movie_id ORDER BY 1)
           AS director_ids,
       (SELECT count(*) FROM keywords WHERE movie_id = f.movie_id) AS n_keywords,
       (SELECT count(*) FROM companies WHERE movie_id = f.movie_id) AS n_companies,
       (SELECT count(*) FROM actors WHERE movie_id = f.movie_id) AS n_actors,
       (SELECT count(*) FROM crews WHERE movie_id = f.movie_id) AS n_crew
FROM films f
"""

TOP_MOVIE_PER_ACTOR = f"""{WITH_VIEWS}
SELECT id AS person_id, (SELECT min(name) FROM stored_cast WHERE id = a.id) AS name,
       movie_id, title, revenue, count(*) OVER (PARTITION BY id) AS n_films
FROM actors a JOIN films USING (movie_id)
WHERE earned IS NOT NULL
QUALIFY revenue = max(revenue) OVER (PARTITION BY id)
"""

GENRE_REVENUE = f"""{WITH_VIEWS}
SELECT genre_id, (SELECT min(name) FROM stored_genres WHERE id = genre_id) AS genre_name,
       {_REVENUE_AGGREGATES}, sum(earned) / sum(sum(earned)) OVER () AS revenue_share
FROM genres JOIN films USING (movie_id) GROUP BY genre_id
"""

GENRE_REVENUE_FROM_BRONZE = f"""
WITH delivered AS (FROM ({SILVER_GENRES}) WHERE id != -9999 AND movie_id IS NOT NULL)
SELECT genre_id, min(name) AS genre_name, {_REVENUE_AGGREGATES}
FROM (SELECT movie_id, id AS genre_id, min(name) AS name FROM delivered GROUP BY ALL)
JOIN (SELECT movie_id, {_REPORTED_REVENUE} FROM ({SILVER_MOVIES})) USING (movie_id)
GROUP BY genre_id
"""

RELEASE_REVENUE = f"""{WITH_VIEWS}
SELECT release_year, month(release_date)::INT AS release_month,
       quarter(release_date)::INT AS release_quarter, {_REVENUE_AGGREGATES}
FROM films WHERE release_date IS NOT NULL GROUP BY ALL
"""

RELEASE_REVENUE_CORRELATION = f"""{WITH_VIEWS},
points AS (
    SELECT release_date - DATE '1970-01-01' AS x, earned AS y,
           rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM films WHERE release_date IS NOT NULL AND earned IS NOT NULL
)
SELECT count(*) AS n_films, nullif(corr(x, y), 'NaN') AS pearson,
       nullif(corr(x, ln(y)), 'NaN') AS pearson_log,
       nullif(corr(x_rank, y_rank), 'NaN') AS spearman,
       nullif(regr_slope(y, x), 'NaN') * 365.25 AS slope_per_year
FROM points
"""

RELEASE_SEASON_REVENUE = f"""{WITH_VIEWS},
indexed AS (
    SELECT month(release_date) AS m, isodow(release_date) AS d, earned,
           earned / avg(earned) OVER (PARTITION BY release_year) AS relative
    FROM films WHERE release_date IS NOT NULL AND earned IS NOT NULL
)
SELECT coalesce(m, 0)::INT AS release_month, coalesce(d, 0)::INT AS release_weekday,
       count(*) AS n_films, avg(earned) AS mean_revenue, median(earned) AS median_revenue,
       avg(relative) AS mean_index
FROM indexed GROUP BY CUBE (m, d) HAVING count(*) > 0
"""

DIRECTOR_CREW_OVERLAP = f"""{WITH_VIEWS},
teams AS (
    SELECT director_id, release_date, movie_id,
           coalesce(list(id) FILTER (id != director_id), []) AS team
    FROM directed JOIN films USING (movie_id) JOIN crews USING (movie_id)
    WHERE release_date IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, lag(team) OVER (PARTITION BY director_id ORDER BY release_date, movie_id) AS earlier
    FROM teams QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT director_id, len(list_intersect(team, earlier)) AS shared,
           len(list_distinct(team || earlier)) AS either
    FROM steps
)
SELECT director_id, (SELECT min(name) FROM stored_crew WHERE id = director_id) AS name,
       count(*) + 1 AS n_films, avg(shared) AS mean_shared,
       avg(shared / nullif(either, 0)) AS mean_jaccard,
       bool_and(shared = either AND either > 0) AS always_same
FROM compared GROUP BY director_id
"""

DIRECTOR_REGULAR_CREW = f"""{WITH_VIEWS},
totals AS (SELECT director_id, count(*) AS director_films FROM directed GROUP BY ALL)
SELECT director_id, id AS person_id, (SELECT min(name) FROM crew_rows WHERE id = c.id) AS name,
       count(DISTINCT movie_id) AS films_together, director_films,
       films_together / director_films AS share, list_sort(list_distinct(list(job))) AS jobs
FROM directed JOIN crew_rows c USING (movie_id) JOIN totals USING (director_id)
WHERE id != director_id
GROUP BY director_id, id, director_films HAVING films_together >= 2
"""

DIRECTOR_ACTOR_PAIRS = f"""{WITH_VIEWS},
pairs AS (
    SELECT director_id, id FROM directed JOIN actors USING (movie_id)
    WHERE id != director_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT director_id, p.id AS actor_id, count(a.id) AS films_together, count(*) AS director_films,
       avg(earned) FILTER (a.id IS NOT NULL) AS mean_revenue_with,
       avg(earned) FILTER (a.id IS NULL) AS mean_revenue_without
FROM pairs p JOIN directed d USING (director_id) LEFT JOIN films f ON f.movie_id = d.movie_id
LEFT JOIN actors a ON a.movie_id = d.movie_id AND a.id = p.id
GROUP BY ALL
"""

CREW_CAREER = f"""{WITH_VIEWS}
SELECT DISTINCT id AS person_id, min(name) OVER (PARTITION BY id) AS name,
       (dense_rank() OVER (PARTITION BY id ORDER BY release_date NULLS LAST, movie_id))::INT
           AS film_no,
       movie_id, f.title, release_date, department, job
FROM crew_rows LEFT JOIN films f USING (movie_id)
"""

_TOP_FILM = """
    SELECT id, movie_id, revenue FROM ({cast}) JOIN ({movies}) USING (movie_id)
    WHERE id IS NOT NULL AND isfinite(revenue) AND revenue > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revenue DESC, movie_id) = 1"""
TOP_MOVIE_AFTER_MERGE = f"""
SELECT id AS person_id, a.movie_id AS old_movie_id, a.revenue AS old_revenue,
       b.movie_id AS new_movie_id, b.revenue AS new_revenue
FROM ({_TOP_FILM.format(cast="FROM stored_cast", movies="FROM stored_movies")}) a
FULL JOIN ({_TOP_FILM.format(cast=UPSERT_CAST, movies=UPSERT_MOVIES)}) b USING (id)
WHERE a.movie_id IS DISTINCT FROM b.movie_id
"""

GENRE_YEAR_TREND = f"""{WITH_VIEWS},
taken AS (FROM films WHERE release_date IS NOT NULL AND earned IS NOT NULL),
cells AS (
    SELECT genre_id, release_year, count(*) AS n_films, sum(earned) AS total_revenue
    FROM genres JOIN taken USING (movie_id) GROUP BY ALL
)
SELECT *,
       total_revenue / (SELECT sum(earned) FROM taken WHERE release_year = c.release_year)
           AS share_of_year,
       total_revenue / (SELECT total_revenue FROM cells
                        WHERE genre_id = c.genre_id AND release_year = c.release_year - 1)
           AS growth,
       (SELECT sum(total_revenue) / sum(n_films) FROM cells
        WHERE genre_id = c.genre_id AND c.release_year - release_year BETWEEN 0 AND 4)
           AS mean_revenue_5y
FROM cells c
"""

GENRE_PAIR_REVENUE = f"""{WITH_VIEWS},
taken AS (
    SELECT movie_id, genre_id, earned, count(*) OVER (PARTITION BY genre_id) AS size
    FROM genres JOIN films USING (movie_id)
)
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS n_films,
       count(*) * (SELECT count(DISTINCT movie_id) FROM taken) / max(a.size * b.size) AS lift,
       count(a.earned) AS n_reported, avg(a.earned) AS mean_revenue
FROM taken a JOIN taken b ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id GROUP BY 1, 2
"""

REVENUE_CUBE = f"""{WITH_VIEWS},
placed AS (
    SELECT movie_id, earned, coalesce(genre_id, -9999) AS genre_id,
           coalesce(code, 'XX') AS country_code, decade
    FROM films LEFT JOIN genres USING (movie_id) LEFT JOIN countries USING (movie_id)
    WHERE release_date IS NOT NULL
)
SELECT genre_id, country_code, decade, count(*) AS n_films, count(earned) AS n_reported,
       sum(earned) AS total_revenue
FROM (FROM placed GROUP BY movie_id, earned, CUBE (genre_id, country_code, decade))
GROUP BY ALL
"""

COMPANY_RETURNS = f"""{WITH_VIEWS}
SELECT company_id,
       (SELECT min(name) FROM stored_production_companies WHERE id = company_id) AS company_name,
       count(*) AS n_films, sum(budget) AS total_budget, sum(earned) AS total_revenue,
       sum(earned) / sum(budget) AS return_ratio, median(earned / budget) AS median_ratio,
       count(*) FILTER (earned > budget) AS n_profitable
FROM companies JOIN films USING (movie_id)
WHERE earned IS NOT NULL AND isfinite(budget) AND budget > 0 GROUP BY company_id
"""

COMPANY_MARKET_SHARE = f"""{WITH_VIEWS},
portions AS (
    SELECT release_year, company_id, earned / count(*) OVER (PARTITION BY movie_id) AS portion
    FROM companies JOIN films USING (movie_id) WHERE release_date IS NOT NULL AND earned IS NOT NULL
),
shares AS (
    SELECT release_year, company_id, count(*) AS n_films, sum(portion) AS attributed_revenue,
           sum(portion) / sum(sum(portion)) OVER (PARTITION BY release_year) AS market_share
    FROM portions GROUP BY 1, 2
)
SELECT *, sum(market_share ** 2) OVER (PARTITION BY release_year) AS concentration FROM shares
"""

COUNTRY_COPRODUCTIONS = f"""{WITH_VIEWS},
taken AS (
    SELECT movie_id, code, earned, release_date, count(*) OVER (PARTITION BY code) AS size
    FROM countries JOIN films USING (movie_id)
)
SELECT a.code AS country_a, b.code AS country_b, count(*) AS n_films,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard,
       min(a.release_date) AS first_release, max(a.release_date) AS last_release,
       sum(a.earned) AS total_revenue
FROM taken a JOIN taken b ON a.movie_id = b.movie_id AND a.code < b.code GROUP BY 1, 2
"""

LANGUAGE_REACH = f"""{WITH_VIEWS}
SELECT original_language, coalesce(code, 'XX') AS spoken_language, count(*) AS n_films,
       count(*) / max(size) AS share, count(earned) AS n_reported, avg(earned) AS mean_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY original_language) AS size FROM films)
LEFT JOIN languages USING (movie_id) GROUP BY 1, 2
"""

KEYWORD_REVENUE_LIFT = f"""{WITH_VIEWS},
taken AS (
    SELECT movie_id, ln(earned) AS logged, sum(ln(earned)) OVER () AS total,
           count(*) OVER () AS size
    FROM films WHERE earned IS NOT NULL
)
SELECT id AS keyword_id, (SELECT min(name) FROM stored_keywords WHERE id = k.id) AS keyword,
       count(*) AS n_films, exp(avg(logged)) AS typical_revenue,
       exp((max(total) - sum(logged)) / nullif(max(size) - count(*), 0)) AS typical_without,
       typical_revenue / typical_without AS lift
FROM keywords k JOIN taken USING (movie_id) GROUP BY id HAVING count(*) >= 5
"""

TOP_RATED_PER_GENRE = f"""{WITH_VIEWS},
scored AS (
    SELECT movie_id, title, vote_count,
           (vote_count * vote_average::DOUBLE + 100 * avg(vote_average::DOUBLE) OVER ())
               / (vote_count::DOUBLE + 100) AS score
    FROM films WHERE vote_count > 0 AND isfinite(vote_average)
)
SELECT genre_id,
       (row_number() OVER (PARTITION BY genre_id ORDER BY score DESC, movie_id))::INT AS position,
       movie_id, title, vote_count, score
FROM genres JOIN scored USING (movie_id) QUALIFY position <= 10
"""

PERSON_CAREER_SUMMARY = f"""{WITH_VIEWS},
engagements AS (
    SELECT id, movie_id, bool_or(is_cast) AS acted, bool_or(NOT is_cast) AS crewed,
           min(name) AS name
    FROM (SELECT id, movie_id, name, true AS is_cast FROM cast_rows
          UNION ALL SELECT id, movie_id, name, false FROM crew_rows)
    GROUP BY ALL
),
dated AS (
    SELECT *, release_date - lag(release_date) OVER (PARTITION BY id ORDER BY release_date) AS gap
    FROM engagements LEFT JOIN films USING (movie_id)
)
SELECT id AS person_id, min(name) AS name, count(*) AS n_films, count(*) FILTER (acted) AS n_acted,
       count(*) FILTER (crewed) AS n_crewed, count(*) FILTER (acted AND crewed) AS n_both,
       (SELECT job FROM crew_rows WHERE id = d.id AND job IS NOT NULL
        GROUP BY job ORDER BY count(DISTINCT movie_id) DESC, job LIMIT 1) AS main_job,
       min(release_date) AS first_release, max(release_date) AS last_release,
       max(gap)::INT AS longest_gap_days, sum(earned) AS total_revenue
FROM dated d GROUP BY id
"""

CAST_TRACK_RECORD = f"""{WITH_VIEWS},
roles AS (FROM actors JOIN films USING (movie_id) WHERE release_date IS NOT NULL),
records AS (
    SELECT movie_id, release_date, count(*) OVER earlier = 0 AS is_debut,
           avg(earned) OVER earlier AS record
    FROM roles
    WINDOW earlier AS (PARTITION BY id ORDER BY release_date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT movie_id, release_date, count(*) AS n_actors, count(*) FILTER (is_debut) AS n_debuts,
       avg(record) AS mean_record, max(record) AS best_record
FROM records GROUP BY ALL
"""

CREW_GENDER_SHARE = f"""{WITH_VIEWS},
engagements AS (
    SELECT movie_id, id, decade, department,
           coalesce(list(DISTINCT gender) FILTER (gender IN (1, 2)), []) AS codes
    FROM crew_rows JOIN films USING (movie_id) WHERE release_date IS NOT NULL GROUP BY ALL
)
SELECT decade, department, count(*) FILTER (codes = [1]) AS n_code_1,
       count(*) FILTER (codes = [2]) AS n_code_2, count(*) FILTER (len(codes) != 1) AS n_unknown,
       n_code_1 / nullif(n_code_1 + n_code_2, 0) AS share_code_1
FROM engagements GROUP BY decade, department
"""

CREW_JOB_MOVES = f"""{WITH_VIEWS},
jobs AS (
    SELECT DISTINCT id, job, release_date,
           dense_rank() OVER (PARTITION BY id ORDER BY release_date, movie_id) AS film_no
    FROM crew_rows JOIN films USING (movie_id) WHERE job IS NOT NULL AND release_date IS NOT NULL
)
SELECT a.job AS from_job, b.job AS to_job, count(*) AS n_moves, count(DISTINCT a.id) AS n_people,
       count(*) / sum(count(*)) OVER (PARTITION BY a.job) AS share,
       avg(b.release_date - a.release_date) AS mean_gap_days
FROM jobs a JOIN jobs b ON a.id = b.id AND b.film_no = a.film_no + 1 GROUP BY a.job, b.job
"""

BUSIEST_PEOPLE = """
SELECT id AS person_id, count(*) AS n_credits, (sum(count(*)) OVER ())::BIGINT AS total_credits
FROM (SELECT id FROM stored_cast UNION ALL SELECT id FROM stored_crew)
WHERE id IS NOT NULL GROUP BY id QUALIFY n_credits * 5000 >= total_credits
"""

EXACT_PEOPLE_PER_GENRE_YEAR = f"""{WITH_VIEWS}
SELECT genre_id, release_year, count(DISTINCT id) AS n_people
FROM (FROM actors UNION FROM crews) JOIN genres USING (movie_id) JOIN films USING (movie_id)
WHERE release_date IS NOT NULL GROUP BY genre_id, ROLLUP (release_year)
"""

SORTED_REVENUES_PER_GENRE_DECADE = f"""{WITH_VIEWS}
SELECT genre_id, decade, list(earned ORDER BY earned) AS revenues
FROM genres JOIN films USING (movie_id)
WHERE release_date IS NOT NULL AND earned IS NOT NULL GROUP BY ALL
"""


def _build_allocation_sql(table: str) -> str:
    is_credit = LISTS[table].key == "credit_id"
    member_expr = (
        "id" if is_credit else f"nullif({LISTS[table].key}, {LISTS[table].placeholder})"
    )
    credits_sql = "(FROM stored_cast UNION ALL BY NAME FROM stored_crew)"
    name_source = credits_sql if is_credit else f"stored_{table}"
    return f"""
    SELECT '{table}' AS table_name, member::VARCHAR AS entry_key, name, count(*) AS n_films,
           sum(weight) AS film_weight, sum(weight * earned) AS allocated_revenue
    FROM (SELECT *, 1 / count(*) OVER (PARTITION BY movie_id) AS weight
          FROM (SELECT DISTINCT movie_id, {member_expr} AS member FROM stored_{table})
          WHERE member IS NOT NULL)
    JOIN films USING (movie_id)
    JOIN (SELECT {member_expr} AS member, min(name) AS name FROM {name_source} GROUP BY 1) USING (member)
    GROUP BY member, name"""


STAR_SCHEMA_ALLOCATIONS = (
    f"{WITH_VIEWS} FROM ({union_all_sql(map(_build_allocation_sql, LISTS))})"
)
