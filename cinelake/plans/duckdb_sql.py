"""DuckDB SQL reference implementations of the batch jobs, run against a flat extract.

Tests compare each job with its reference query, so this module shares no code with the jobs.
DuckDB parses only strict JSON, so lists with single quotes or trailing text are tested separately.
"""

from __future__ import annotations

from typing import NamedTuple


class ListTableSpec(NamedTuple):
    """Definition of a table exploded from a JSON list. Column lists are SQL fragments."""

    bronze: str
    film: str
    columns: str
    identity: str
    key: str
    placeholder: str


def _id_list_spec() -> ListTableSpec:
    columns = "movie_id, id, name"
    return ListTableSpec("bronze_movies", "id", columns, columns, "id", "-9999")


def _code_list_spec(code_column: str) -> ListTableSpec:
    columns = f"movie_id, {code_column}, name"
    identity = f"movie_id, {code_column}"
    return ListTableSpec("bronze_movies", "id", columns, identity, code_column, "'XX'")


def _credit_list_spec(columns: str, identity: str) -> ListTableSpec:
    return ListTableSpec(
        "bronze_credits", "movie_id", columns, identity, "credit_id", "'0000000000'"
    )


FILM_LISTS = {
    "genres": _id_list_spec(),
    "keywords": _id_list_spec(),
    "production_companies": _id_list_spec(),
    "production_countries": _code_list_spec("iso_3166_1"),
    "spoken_languages": _code_list_spec("iso_639_1"),
}
CREDIT_LISTS = {
    "cast": _credit_list_spec(
        "movie_id, title, cast_id, character, credit_id, gender, id, name",
        "movie_id, title, cast_id, character, credit_id, id, name",
    ),
    "crew": _credit_list_spec(
        "movie_id, title, credit_id, department, gender, id, job, name",
        "movie_id, id, credit_id",
    ),
}
LISTS = {**FILM_LISTS, **CREDIT_LISTS}
INTEGER_FIELDS = ("id", "cast_id", "gender")
NEWEST_FIRST = "exported_at DESC, record_no DESC"
MOVIE_COLUMNS = (
    "movie_id, title, budget, homepage, original_language, original_title, overview, popularity, "
    "release_date, revenue, runtime, status, tagline, vote_average, vote_count"
)
SOURCE_FIELDS = {
    "movies": (
        "budget genres homepage id keywords original_language original_title overview popularity "
        "production_companies production_countries release_date revenue runtime spoken_languages "
        "status tagline title vote_average vote_count"
    ).split(),
    "credits": ["movie_id", "title", "cast", "crew"],
}
SOURCE_NUMBERS = {
    "id": "bigint",
    "movie_id": "bigint",
    "vote_count": "bigint",
    "popularity": "double",
    "vote_average": "double",
}


def union_all_sql(queries) -> str:
    """Combine queries with UNION ALL BY NAME."""
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def parse_json_array_sql(column: str) -> str:
    """Build SQL to parse a list column as an array of JSON values, or NULL if missing or malformed."""
    json_expr = f'TRY_CAST("{column}" AS JSON)'
    return f"""CASE
        WHEN json_type({json_expr}) = 'OBJECT' THEN [{json_expr}]
        WHEN json_type({json_expr}) = 'ARRAY'
             AND list_has_all(['OBJECT', 'NULL'], json_type({json_expr}, '$[*]'))
        THEN json_extract({json_expr}, '$[*]') END"""


def element_field_sql(name: str) -> str:
    """Build SQL to extract a declared field from the JSON value `element`."""
    text_expr = f"(element ->> '{name}')"
    if name not in INTEGER_FIELDS:
        return text_expr
    return f"IF(json_type(element, '{name}') LIKE '%BIGINT', TRY_CAST({text_expr} AS INT), NULL)"


def explode_list_sql(table: str, bronze_table: str | None = None) -> str:
    """Build SQL to explode a list into one row per element, with its source record and position."""
    spec = LISTS[table]
    column_exprs = {name: element_field_sql(name) for name in spec.columns.split(", ")}
    column_exprs["movie_id"] = f"b.{spec.film}::VARCHAR"
    column_exprs[spec.key] = f"coalesce({column_exprs[spec.key]}, {spec.placeholder})"
    if "title" in column_exprs:
        column_exprs["title"] = "title"
    return f"""
    SELECT {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())},
           exported_at, record_no, place, items IS NOT NULL AS readable
    FROM (SELECT *, unnest(padded) AS element, generate_subscripts(padded, 1) AS place
          FROM (SELECT *, IF(len(items) > 0, items, [NULL::JSON]) AS padded
                FROM (SELECT {spec.film}, title, exported_at, record_no, {parse_json_array_sql(table)} AS items
                      FROM {bronze_table or spec.bronze}))) b"""


def latest_elements_sql(table: str, keys: str, bronze_table: str | None = None) -> str:
    """Build SQL to deduplicate list elements by key, keeping the first from the latest record."""
    return f"""
    SELECT {LISTS[table].columns} FROM ({explode_list_sql(table, bronze_table)})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST}, place) = 1"""


def typed_movies_sql(bronze_table: str = "bronze_movies") -> str:
    """Build SQL to cast movie records to the silver types, keeping the bronze record in `raw`."""
    number_pattern = (
        r"'(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*'"
    )
    date_pattern = r"'(?s)\s*\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?\s*'"
    date_part = r"regexp_extract(release_date, '\d{4}(-\d\d?){0,2}')"
    return rf"""
    SELECT id::VARCHAR AS movie_id, b AS raw, * REPLACE (
        IF(regexp_full_match(budget, {number_pattern}), TRY_CAST(budget AS DOUBLE), NULL) AS budget,
        IF(regexp_full_match(revenue, {number_pattern}), TRY_CAST(revenue AS DOUBLE), NULL) AS revenue,
        TRY_CAST(regexp_extract(runtime, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS runtime,
        IF(regexp_full_match(release_date, {date_pattern}),
           TRY_CAST(array_to_string(split({date_part} || '-1-1', '-')[:3], '-') AS DATE),
           NULL) AS release_date,
        popularity::FLOAT AS popularity,
        vote_average::FLOAT AS vote_average,
        TRY_CAST(vote_count AS INT) AS vote_count)
    FROM {bronze_table} b"""


def silver(table: str, bronze_table: str | None = None) -> str:
    """Build SQL for a full refresh of a silver table from bronze."""
    if table in LISTS:
        return latest_elements_sql(table, LISTS[table].identity, bronze_table)
    return f"""
    SELECT {MOVIE_COLUMNS} FROM ({typed_movies_sql(bronze_table or "bronze_movies")})
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY {NEWEST_FIRST}) = 1"""


def _merge_ctes(table: str) -> str:
    merge_keys = f"movie_id, {LISTS[table].key}" if table in LISTS else "movie_id"
    return f"""
    WITH source AS ({silver(table)}),
    winners AS ({latest_elements_sql(table, merge_keys) if table in LISTS else "FROM source"}),
    kept AS (FROM stored_{table} ANTI JOIN winners USING ({merge_keys})),
    matched AS (SELECT w.*, w IS DISTINCT FROM t AS changed
                FROM winners w JOIN stored_{table} t USING ({merge_keys})),
    inserted AS (FROM source ANTI JOIN stored_{table} USING ({merge_keys}))"""


def _upsert_sql(table: str) -> str:
    return f"""{_merge_ctes(table)}
    FROM kept UNION ALL SELECT * EXCLUDE (changed) FROM matched UNION ALL FROM inserted"""


def _load_report_sql(table: str) -> str:
    return f"""{_merge_ctes(table)}
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM stored_{table}) AS rows_before,
           (SELECT count(*) FROM source) AS source_rows,
           (SELECT count(*) FROM matched) AS rows_matched,
           (SELECT count(*) FROM matched WHERE changed) AS rows_changed,
           (SELECT count(*) FROM inserted) AS rows_inserted,
           (SELECT count(*) FROM stored_{table}) + (SELECT count(*) FROM inserted) AS rows_after"""


def csv_records_sql(feed: str) -> str:
    """Build SQL to split a feed's CSV records into `cells`, numbered by `place` (the header is 1)."""
    return rf"""
    SELECT file_id, exported_at, place,
           [nullif(IF(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM (SELECT file_id, exported_at, unnest(records) AS record,
                 generate_subscripts(records, 1) AS place
          FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records
                FROM csv_exports WHERE dataset = '{feed}'))"""


def _ingest_sql(feed: str) -> str:
    select_list = ", ".join(
        f'TRY_CAST(cells[{position}] AS {SOURCE_NUMBERS.get(name, "varchar")}) AS "{name}"'
        for position, name in enumerate(SOURCE_FIELDS[feed], start=1)
    )
    return f"""
    SELECT file_id, exported_at, {select_list} FROM ({csv_records_sql(feed)})
    WHERE place > 1 AND len(cells) = {len(SOURCE_FIELDS[feed])}"""


def _landed_cte(feed: str) -> str:
    return (
        f"landed_{feed} AS (FROM bronze_{feed} UNION ALL BY NAME ({_ingest_sql(feed)}))"
    )


def _rebuild_tables_sql(feed: str, tables) -> str:
    def labelled_rows_sql(table: str) -> str:
        is_placeholder = (
            f"{LISTS[table].key} = {LISTS[table].placeholder}"
            if table in LISTS
            else "false"
        )
        return f"""SELECT '{table}' AS table_name, {is_placeholder} AS is_placeholder, *
                   FROM ({silver(table, f"landed_{feed}")})"""

    return union_all_sql(map(labelled_rows_sql, tables))


INGEST_MOVIES_CSV = _ingest_sql("movies")
INGEST_CREDITS_CSV = _ingest_sql("credits")

SILVER_MOVIES = silver("movies")
SILVER_GENRES = silver("genres")
SILVER_KEYWORDS = silver("keywords")
SILVER_PRODUCTION_COMPANIES = silver("production_companies")
SILVER_PRODUCTION_COUNTRIES = silver("production_countries")
SILVER_SPOKEN_LANGUAGES = silver("spoken_languages")
SILVER_CAST = silver("cast")
SILVER_CREW = silver("crew")

UPSERT_MOVIES = _upsert_sql("movies")
UPSERT_GENRES = _upsert_sql("genres")
UPSERT_KEYWORDS = _upsert_sql("keywords")
UPSERT_PRODUCTION_COMPANIES = _upsert_sql("production_companies")
UPSERT_PRODUCTION_COUNTRIES = _upsert_sql("production_countries")
UPSERT_SPOKEN_LANGUAGES = _upsert_sql("spoken_languages")
UPSERT_CAST = _upsert_sql("cast")
UPSERT_CREW = _upsert_sql("crew")

LOAD_MOVIE_TABLES = union_all_sql(map(_load_report_sql, ["movies", *FILM_LISTS]))
LOAD_CREDIT_TABLES = union_all_sql(map(_load_report_sql, CREDIT_LISTS))

DAILY_MOVIES_CHAIN = f"""
WITH {_landed_cte("movies")}
SELECT table_name, movie_id, count(*) AS n_rows, count(*) FILTER (is_placeholder) AS n_placeholders
FROM ({_rebuild_tables_sql("movies", ["movies", *FILM_LISTS])})
GROUP BY ALL
"""

DAILY_CREDITS_CHAIN = f"""
WITH {_landed_cte("credits")}
SELECT table_name, movie_id, count(*) AS n_rows, count(*) FILTER (is_placeholder) AS n_placeholders,
       count(DISTINCT id) AS n_people
FROM ({_rebuild_tables_sql("credits", CREDIT_LISTS)})
GROUP BY ALL
"""

LAKE_TOTALS_AFTER_DAILY_RUN = f"""
WITH {_landed_cte("movies")}, {_landed_cte("credits")}
SELECT table_name, count(*) AS n_rows, count(DISTINCT movie_id) AS n_films,
       count(*) - count(movie_id) AS n_keyless
FROM (SELECT 'bronze_movies' AS table_name, id::VARCHAR AS movie_id FROM landed_movies
      UNION ALL SELECT 'bronze_credits', movie_id::VARCHAR FROM landed_credits
      UNION ALL SELECT table_name, movie_id FROM ({_rebuild_tables_sql("movies", ["movies", *FILM_LISTS])})
      UNION ALL SELECT table_name, movie_id FROM ({_rebuild_tables_sql("credits", CREDIT_LISTS)}))
GROUP BY ALL
"""

_DIFFERING = ", ".join(
    f"IF(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in sorted(MOVIE_COLUMNS.split(", ")[1:])
)
INCREMENTAL_DAILY_LOAD = f"""
WITH newest AS (
    SELECT *, landed_on = (SELECT max(landed_on) FROM bronze_movies) AS is_today
    FROM ({typed_movies_sql()})
),
states AS (
    FROM newest
    QUALIFY row_number() OVER (PARTITION BY movie_id, is_today ORDER BY {NEWEST_FIRST}) = 1
),
compared AS (
    SELECT b.movie_id, b.record_no, a.movie_id IS NULL AS is_new,
           (a.exported_at, a.record_no) > (b.exported_at, b.record_no) AS is_late,
           [name FOR name IN [{_DIFFERING}] IF name IS NOT NULL] AS differing
    FROM states b LEFT JOIN states a ON a.movie_id = b.movie_id AND NOT a.is_today
    WHERE b.is_today AND b.movie_id IS NOT NULL
)
SELECT movie_id, record_no,
       CASE WHEN is_new THEN 'inserted' WHEN is_late THEN 'late'
            WHEN len(differing) > 0 THEN 'updated' ELSE 'unchanged' END AS action,
       IF(action = 'updated', differing, []) AS changed_columns
FROM compared
"""


def _strict_load_sql(feed: str, load_order: int, table: str) -> str:
    merge_keys = f"movie_id, {LISTS[table].key}" if table in LISTS else "movie_id"
    duplicate_keys_sql = (
        f"SELECT {merge_keys} FROM ({silver(table)}) GROUP BY ALL HAVING count(*) > 1"
    )
    return f"""
    SELECT *, '{feed}' AS feed, {load_order} AS turn,
           (SELECT count(*) FROM ({duplicate_keys_sql}) SEMI JOIN stored_{table} USING ({merge_keys}))
               AS ambiguous_keys
    FROM ({_load_report_sql(table)})"""


_TURNS = union_all_sql(
    _strict_load_sql(feed, load_order, table)
    for feed, tables in {
        "movies": ["movies", *FILM_LISTS],
        "credits": CREDIT_LISTS,
    }.items()
    for load_order, table in enumerate(tables)
)
STRICT_FEED_LOAD = f"""
SELECT table_name,
       IF(turn = stop, 'failed', IF(turn > stop, 'skipped', 'merged')) AS status,
       ambiguous_keys, rows_before, IF(turn >= stop, 0, rows_changed) AS rows_changed,
       IF(turn >= stop, rows_before, rows_after) AS rows_after
FROM (SELECT *, min(turn) FILTER (ambiguous_keys > 0) OVER (PARTITION BY feed) AS stop
      FROM ({_TURNS}))
"""
