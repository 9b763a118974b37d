"""DuckDB reference queries that give the tests the expected result of each repair job."""

from cinelake.plans.duckdb_sql import (
    LISTS,
    NEWEST_FIRST,
    SOURCE_FIELDS,
    parse_json_array_sql,
    silver,
    union_all_sql,
)


def _prune_sql(table: str) -> str:
    spec = LISTS[table]
    keys = f"movie_id, {spec.key}"
    return f"""
    WITH newest AS (
        FROM {spec.bronze} WHERE {spec.film} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {spec.film} ORDER BY {NEWEST_FIRST}) = 1),
    emptied AS (SELECT {spec.film}::VARCHAR FROM newest WHERE len({parse_json_array_sql(table)}) = 0),
    listed AS (
        FROM ({silver(table, "newest")})
        QUALIFY bool_and({spec.key} != {spec.placeholder}) OVER (PARTITION BY movie_id)
                OR movie_id IN (FROM emptied)),
    deleted AS (FROM stored_{table} SEMI JOIN listed a USING (movie_id)
                ANTI JOIN listed b USING ({keys})),
    added AS (FROM listed SEMI JOIN deleted USING (movie_id)
              ANTI JOIN stored_{table} USING ({keys}))
    SELECT *, rows_before - rows_deleted + rows_added AS rows_after
    FROM (SELECT '{table}' AS table_name, (SELECT count(*) FROM stored_{table}) AS rows_before,
                 (SELECT count(*) FROM deleted) AS rows_deleted,
                 (SELECT count(*) FROM added) AS rows_added)"""


def retraction_sql(day: str) -> str:
    """Build a query for the movies whose rows change when a landing day is retracted."""

    def build_diff_sql(table: str) -> str:
        bronze = LISTS[table].bronze if table in LISTS else "bronze_movies"
        return f"""
        WITH remaining AS (FROM {bronze} WHERE landed_on != '{day}'),
        earlier AS ({silver(table)}), later AS ({silver(table, "remaining")})
        SELECT '{table}' AS table_name, movie_id,
               count(*) FILTER (side = 'removed') AS rows_removed,
               count(*) FILTER (side = 'restored') AS rows_restored,
               count(*) FILTER (side = 'after') AS rows_after
        FROM (SELECT movie_id, 'removed' AS side FROM (FROM earlier EXCEPT FROM later)
              UNION ALL SELECT movie_id, 'restored' FROM (FROM later EXCEPT FROM earlier)
              UNION ALL SELECT movie_id, 'after' FROM later)
        GROUP BY movie_id HAVING rows_removed + rows_restored > 0"""

    return union_all_sql(map(build_diff_sql, ["movies", *LISTS]))


def _compaction_sql(feed: str, id_column: str) -> str:
    content_columns = ", ".join(f'"{name}"' for name in SOURCE_FIELDS[feed])
    return f"""
    SELECT '{feed}' AS feed, record_no, exported_at, landed_on, {id_column}::VARCHAR AS movie_id,
           count(*) OVER alike AS n_rows, min(exported_at) OVER alike AS first_exported_at
    FROM bronze_{feed} WINDOW alike AS (PARTITION BY {content_columns})
    QUALIFY row_number() OVER (alike ORDER BY {NEWEST_FIRST}) = 1"""


PRUNE_STALE_ROWS = union_all_sql(map(_prune_sql, LISTS))
RETRACT_LANDING_DAY = retraction_sql("2025-03-07")
COMPACT_BRONZE = union_all_sql(
    [_compaction_sql("movies", "id"), _compaction_sql("credits", "movie_id")]
)
