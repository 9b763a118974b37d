"""DuckDB reference queries that give the expected result of each quality check in tests."""

from cinelake.plans.duckdb_sql import (
    CREDIT_LISTS,
    INTEGER_FIELDS,
    LISTS,
    MOVIE_COLUMNS,
    NEWEST_FIRST,
    SOURCE_FIELDS,
    SOURCE_NUMBERS,
    csv_records_sql,
    element_field_sql,
    parse_json_array_sql,
    silver,
    union_all_sql,
    typed_movies_sql,
    explode_list_sql,
)
from cinelake.streaming.duckdb_sql import BOTH_FEEDS


def _list_cells_sql(table: str) -> str:
    spec = LISTS[table]
    return rf"""
    SELECT '{spec.bronze.removeprefix("bronze_")}' AS feed, record_no, '{table}' AS column_name,
           {spec.film}::VARCHAR AS movie_id, exported_at, "{table}" AS raw_text, landed_on,
           {parse_json_array_sql(table)} AS items,
           regexp_full_match(coalesce("{table}", ''), '\s*(null)?\s*') AS absent
    FROM (SELECT DISTINCT * FROM {spec.bronze})"""


def _placeholder_causes_sql(table: str) -> str:
    return f"""
    SELECT column_name, movie_id, unnest(CASE
        WHEN absent THEN ['absent'] WHEN items IS NULL THEN ['unreadable']
        WHEN len(items) = 0 THEN ['empty']
        ELSE [CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'null_element'
                   WHEN {element_field_sql(LISTS[table].key)} IS NULL THEN 'no_key' ELSE 'ok' END
              FOR element IN items] END) AS cause
    FROM ({_list_cells_sql(table)})"""


def _field_drift_sql(table: str) -> str:
    declared_fields = tuple(
        set(LISTS[table].columns.split(", ")) - {"movie_id", "title"}
    )
    return f"""
    SELECT column_name, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind LIKE '%BIGINT' AND TRY_CAST(text AS INT) IS NOT NULL THEN 'int'
                WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind)
                ELSE 'number' END AS json_type,
           count(*) AS n_elements, count(DISTINCT record_no) AS n_records,
           min(landed_on) AS first_landed_on,
           CASE WHEN field_name IN {sorted(declared_fields)}
                THEN IF(field_name IN {INTEGER_FIELDS}, 'int', 'string') END AS declared_type
    FROM (SELECT *, json_type(element, '/' || field_name) AS kind,
                 element ->> ('/' || field_name) AS text
          FROM (SELECT *, unnest(json_keys(element)) AS field_name
                FROM (SELECT column_name, record_no, landed_on, unnest(items) AS element
                      FROM ({_list_cells_sql(table)}))))
    GROUP BY ALL"""


def _column_profile_sql(feed: str, name: str) -> str:
    data_type = SOURCE_NUMBERS.get(name, "string")
    text, number = (
        ("NULL", f'"{name}"') if name in SOURCE_NUMBERS else (f'"{name}"', "NULL")
    )
    return f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
           count(*) - count("{name}") AS n_null, count(*) FILTER (trim(text, ' ') = '') AS n_blank,
           count(DISTINCT "{name}") AS n_distinct, max(length(text))::INT AS max_length,
           min(number) FILTER (isfinite(number)) AS min_value,
           max(number) FILTER (isfinite(number)) AS max_value
    FROM (SELECT "{name}", {text}::VARCHAR AS text, {number}::DOUBLE AS number
          FROM bronze_{feed})"""


def _merge_conflicts_sql(table: str) -> str:
    key = LISTS[table].key
    return f"""
    SELECT '{table}' AS table_name, movie_id, {key}::VARCHAR AS entry_key, s.n AS source_rows,
           coalesce(t.n, 0) AS target_rows, t.n IS NOT NULL AS blocks_merge
    FROM (SELECT movie_id, {key}, count(*) AS n FROM ({silver(table)}) GROUP BY ALL) s
    LEFT JOIN (SELECT movie_id, {key}, count(*) AS n FROM stored_{table} GROUP BY ALL) t
         USING (movie_id, {key})
    WHERE s.n > 1 AND movie_id IS NOT NULL"""


def _stale_rows_sql(table: str) -> str:
    spec = LISTS[table]
    return f"""
    WITH newest AS (
        FROM {spec.bronze}
        QUALIFY row_number() OVER (PARTITION BY {spec.film} ORDER BY {NEWEST_FIRST}) = 1),
    listed AS (FROM ({explode_list_sql(table, "newest")}) WHERE readable)
    SELECT '{table}' AS table_name, movie_id, {spec.key}::VARCHAR AS entry_key,
           count(*) AS stored_rows, {spec.key} = {spec.placeholder} AS is_placeholder
    FROM stored_{table} ANTI JOIN listed USING (movie_id, {spec.key})
    WHERE movie_id IN (SELECT movie_id FROM listed)
    GROUP BY ALL"""


def _integrity_check_sql(table: str) -> str:
    spec = LISTS[table]
    mismatches = "count(m.movie_id) FILTER (t.title IS DISTINCT FROM m.title)"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(t.movie_id) AS n_keyless,
           count(t.movie_id) - count(m.movie_id) AS n_orphans,
           count(*) FILTER ({spec.key} = {spec.placeholder}) AS n_placeholders,
           (SELECT count(movie_id) FROM stored_movies ANTI JOIN stored_{table} USING (movie_id))
               AS n_films_missing,
           (SELECT count(movie_id) FROM (
               SELECT movie_id FROM stored_{table}
               GROUP BY movie_id, {spec.key} HAVING count(*) > 1))
               AS n_repeated_keys,
           {mismatches if table in CREDIT_LISTS else "NULL::BIGINT"} AS n_title_mismatches
    FROM stored_{table} t LEFT JOIN stored_movies m ON t.movie_id = m.movie_id"""


def _file_audit_sql(feed: str, id_field: str) -> str:
    fields = SOURCE_FIELDS[feed]
    return rf"""
    SELECT file_id, dataset, f.exported_at,
           count(*) FILTER (place = 1 AND cells = {fields}) > 0 AS header_matches,
           count(*) FILTER (place > 1) AS n_records,
           count(*) FILTER (place > 1 AND len(cells) != {len(fields)}) AS n_rejected,
           count(*) FILTER (place > 1 AND len(cells) = {len(fields)}
               AND TRY_CAST(cells[{fields.index(id_field) + 1}] AS BIGINT) IS NULL) AS n_keyless,
           nullif(original, file_id) AS copy_of
    FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records,
                 min(file_id) OVER (PARTITION BY records) AS original
          FROM csv_exports WHERE dataset = '{feed}') f
    LEFT JOIN ({csv_records_sql(feed)}) USING (file_id)
    GROUP BY file_id, dataset, f.exported_at, original"""


def _column_impact_sql(name: str) -> str:
    old, new = f"kept.{name}", f"delivered.{name}"
    return f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({old} IS NOT DISTINCT FROM {new}) AS n_kept,
           count(*) FILTER ({old} != {new}) AS n_changed,
           count({new}) FILTER ({old} IS NULL) AS n_filled,
           count({old}) FILTER ({new} IS NULL) AS n_erased
    FROM stored_movies kept JOIN delivered USING (movie_id) HAVING count(*) > 0"""


EXPORT_FILE_AUDIT = union_all_sql(
    [_file_audit_sql("movies", "id"), _file_audit_sql("credits", "movie_id")]
)
MERGE_COLUMN_IMPACT = f"""
WITH delivered AS ({silver("movies")})
{union_all_sql(map(_column_impact_sql, MOVIE_COLUMNS.split(", ")[1:]))}
"""
MERGE_CONFLICTS = union_all_sql(
    map(
        _merge_conflicts_sql,
        ["genres", "keywords", "production_companies", "cast", "crew"],
    )
)
STALE_LIST_ROWS = union_all_sql(map(_stale_rows_sql, LISTS))
JSON_FIELD_DRIFT = union_all_sql(map(_field_drift_sql, LISTS))
SILVER_INTEGRITY_CHECK = union_all_sql(map(_integrity_check_sql, LISTS))
BRONZE_COLUMN_PROFILE = union_all_sql(
    _column_profile_sql(feed, name)
    for feed, names in SOURCE_FIELDS.items()
    for name in names
)

QUARANTINE_JSON = f"""
SELECT feed, record_no, column_name, movie_id, exported_at, raw_text
FROM ({union_all_sql(map(_list_cells_sql, LISTS))}) WHERE items IS NULL AND NOT absent
"""

PLACEHOLDER_CAUSES = f"""
SELECT column_name, cause, count(*) AS n_rows, count(DISTINCT movie_id) AS n_films,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ({union_all_sql(map(_placeholder_causes_sql, LISTS))}) GROUP BY column_name, cause
"""

_FAILED_CONVERSIONS_SQL = union_all_sql(
    f"""SELECT record_no, '{name}' AS column_name, movie_id, raw.{name}::VARCHAR AS raw_value,
               is_current
        FROM records WHERE {name} IS NULL AND trim(raw.{name}::VARCHAR, ' ') != ''"""
    for name in ("budget", "revenue", "runtime", "release_date", "vote_count")
)
CONVERSION_FAILURES = f"""
WITH records AS (
    SELECT *, rank() OVER (PARTITION BY movie_id ORDER BY {NEWEST_FIRST}) = 1 AS is_current
    FROM ({typed_movies_sql()})
)
SELECT DISTINCT * FROM ({_FAILED_CONVERSIONS_SQL})
"""

DELIVERY_AUDIT = f"""
WITH records AS (
    SELECT feed, record_no, landed_on, film, landed_on - exported_at::DATE AS delay,
           count(*) AS copies
    FROM {BOTH_FEEDS} GROUP BY ALL
),
seen AS (
    SELECT *, min(landed_on) OVER (PARTITION BY feed, film) AS first_day,
           count(film) OVER (PARTITION BY feed, film, landed_on) AS that_day
    FROM records
)
SELECT feed, landed_on, sum(copies)::BIGINT AS n_rows, count(*) AS n_records,
       count(*) - count(film) AS n_keyless, count(*) FILTER (delay > 0) AS n_late,
       max(delay)::INT AS max_delay_days, count(DISTINCT film) AS n_films,
       count(DISTINCT film) FILTER (landed_on = first_day) AS n_new_films,
       max(that_day) AS top_film_records
FROM seen GROUP BY ALL
"""

MOVIE_CHANGE_HISTORY = f"""
WITH records AS (
    SELECT DISTINCT movie_id, exported_at, record_no,
           struct_pack(title, status, release_date, budget, revenue) AS tracked
    FROM ({typed_movies_sql()}) WHERE movie_id IS NOT NULL
),
flagged AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER history AS is_change FROM records
    WINDOW history AS (PARTITION BY movie_id ORDER BY exported_at, record_no)
),
numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY movie_id ORDER BY exported_at, record_no) AS n
    FROM flagged
),
versions AS (
    SELECT movie_id, n, tracked, min(exported_at) AS valid_from, count(*) AS n_records
    FROM numbered GROUP BY ALL
)
SELECT movie_id, n::INT AS version, tracked.*, valid_from,
       lead(valid_from) OVER (PARTITION BY movie_id ORDER BY n) AS valid_to, n_records
FROM versions
"""

ID_NAME_VARIANTS = """
WITH named(kind, entry_key, name) AS (
    SELECT 'genre', id::VARCHAR, name FROM stored_genres WHERE id != -9999
    UNION ALL SELECT 'keyword', id::VARCHAR, name FROM stored_keywords WHERE id != -9999
    UNION ALL SELECT 'company', id::VARCHAR, name FROM stored_production_companies WHERE id != -9999
    UNION ALL SELECT 'country', nullif(iso_3166_1, 'XX'), name FROM stored_production_countries
    UNION ALL SELECT 'language', nullif(iso_639_1, 'XX'), name FROM stored_spoken_languages
    UNION ALL SELECT 'person', id::VARCHAR, name FROM stored_cast
    UNION ALL SELECT 'person', id::VARCHAR, name FROM stored_crew
),
counted AS (
    SELECT *, count(*) AS n FROM named WHERE entry_key IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT kind, entry_key, count(*) AS n_names, sum(n)::BIGINT AS n_rows,
       first(name ORDER BY n DESC, name) AS preferred_name, max(n) AS preferred_rows
FROM counted GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_FILM_ENTRIES = """
SELECT movie_id, title, release_date, min(movie_id) OVER same AS group_id,
       count(*) OVER same AS group_size
FROM stored_movies
WHERE movie_id IS NOT NULL AND release_date IS NOT NULL AND trim(title, ' ') != ''
WINDOW same AS (PARTITION BY regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g'), release_date)
QUALIFY group_size > 1
"""
