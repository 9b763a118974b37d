"""Spark SQL access to the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.schema import MISSING_CODE, MISSING_ID, TABLES
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.views import DIRECTOR

# Union the list tables and aggregate them per film before joining, to avoid join fan-out.
FILM_SHEET = f"""
WITH listed AS (
    SELECT movie_id, id AS genre, NULL AS country, NULL AS language, NULL AS director
    FROM genres WHERE id != {MISSING_ID}
    UNION ALL
    SELECT movie_id, NULL, iso_3166_1, NULL, NULL
    FROM production_countries WHERE iso_3166_1 != '{MISSING_CODE}'
    UNION ALL
    SELECT movie_id, NULL, NULL, iso_639_1, NULL
    FROM spoken_languages WHERE iso_639_1 != '{MISSING_CODE}'
    UNION ALL
    SELECT movie_id, NULL, NULL, NULL, id FROM crew WHERE job = '{DIRECTOR}'
),
lists AS (
    SELECT movie_id,
           sort_array(collect_set(genre)) AS genre_ids,
           sort_array(collect_set(country)) AS country_codes,
           sort_array(collect_set(language)) AS language_codes,
           sort_array(collect_set(director)) AS director_ids
    FROM listed
    GROUP BY movie_id
),
counted AS (
    SELECT movie_id, 'keyword' AS kind, id FROM keywords WHERE id != {MISSING_ID}
    UNION SELECT movie_id, 'company', id FROM production_companies WHERE id != {MISSING_ID}
    UNION SELECT movie_id, 'actor', id FROM `cast` WHERE id IS NOT NULL
    UNION SELECT movie_id, 'crew', id FROM crew WHERE id IS NOT NULL
),
counts AS (
    SELECT movie_id,
           count_if(kind = 'keyword') AS n_keywords,
           count_if(kind = 'company') AS n_companies,
           count_if(kind = 'actor') AS n_actors,
           count_if(kind = 'crew') AS n_crew
    FROM counted
    GROUP BY movie_id
)
SELECT movie_id, title, release_date, revenue,
       coalesce(genre_ids, array()) AS genre_ids,
       coalesce(country_codes, array()) AS country_codes,
       coalesce(language_codes, array()) AS language_codes,
       coalesce(director_ids, array()) AS director_ids,
       coalesce(n_keywords, 0) AS n_keywords,
       coalesce(n_companies, 0) AS n_companies,
       coalesce(n_actors, 0) AS n_actors,
       coalesce(n_crew, 0) AS n_crew
FROM movies
LEFT JOIN lists USING (movie_id)
LEFT JOIN counts USING (movie_id)
WHERE movie_id IS NOT NULL
"""


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the current snapshot of each silver table as a temp view of the same name."""
    catalogue = Catalogue(spark, folder)
    for spec in TABLES:
        catalogue.table(spec).createOrReplaceTempView(spec.name)


def run_sql(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the eight silver tables."""
    register_views(spark, folder)
    return spark.sql(text)


def sql_film_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize all eight silver tables into one row per film using Spark SQL."""
    return run_sql(spark, folder, FILM_SHEET)
