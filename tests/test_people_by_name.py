"""Test that filtering by name returns the matching people's rows from the full report."""

import pytest

from cinelake.analytics import duckdb_sql
from cinelake.analytics.careers import crew_career, top_movie_per_actor
from tests.hostile import generate_adversarial_tables
from tests.support import assert_matches_sql, write_extract

REPORTS = {
    top_movie_per_actor: ("stored_cast", duckdb_sql.TOP_MOVIE_PER_ACTOR),
    crew_career: ("stored_crew", duckdb_sql.CREW_CAREER),
}


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_name_filter_separates_people_by_id_and_includes_name_variants(
    spark, tmp_path, job
):
    table_name, sql = REPORTS[job]
    tables = generate_adversarial_tables(seed=1)
    credit = {"movie_id": "7", "credit_id": "z", "name": "O'Neil"}
    tables[table_name] += [credit | {"id": 1}, credit | {"id": 2}]
    input_dir = write_extract(tmp_path, **tables)
    result_df = job(spark, input_dir, name="O'Neil")
    assert result_df.select("person_id").distinct().count() == 2
    assert_matches_sql(result_df, input_dir, f"FROM ({sql}) WHERE person_id IN (1, 2)")
    assert job(spark, input_dir, name="Nobody").isEmpty()
