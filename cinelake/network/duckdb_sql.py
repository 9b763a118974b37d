"""Brute-force DuckDB SQL versions of the pair reports, used as references in tests."""

from cinelake.analytics.duckdb_sql import WITH_VIEWS

COSTAR_PAIRS = f"""{WITH_VIEWS},
roles AS (
    SELECT movie_id, id, earned, count(*) OVER (PARTITION BY id) AS size
    FROM actors LEFT JOIN films USING (movie_id)
)
SELECT a.id AS person_a, b.id AS person_b, count(*) AS n_films,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard, sum(a.earned) AS total_revenue
FROM roles a JOIN roles b ON a.movie_id = b.movie_id AND a.id < b.id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def _build_similar_films_sql(table: str, min_shared: int, min_size: int) -> str:
    return f"""{WITH_VIEWS},
    sets AS (
        SELECT movie_id, id, count(*) OVER (PARTITION BY movie_id) AS size
        FROM {table} QUALIFY size >= {min_size}
    )
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_shared,
           count(*) / (max(a.size + b.size) - count(*)) AS jaccard
    FROM sets a JOIN sets b ON a.id = b.id AND a.movie_id < b.movie_id
    GROUP BY 1, 2 HAVING n_shared >= {min_shared} AND jaccard >= 0.5
    """


SIMILAR_FILMS_BY_KEYWORDS = _build_similar_films_sql(
    "keywords", min_shared=3, min_size=1
)
SIMILAR_CREWS = _build_similar_films_sql("crews", min_shared=1, min_size=5)
