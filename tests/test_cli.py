"""End-to-end CLI tests, from inbox CSV files to query results, using synthetic movie data."""

import json

import pytest

from cinelake import jobs
from cinelake.cli import main
from cinelake.schema import CREDITS_FEED, MOVIES_FEED
from tests.support import assert_same_rows, to_csv_text

DRAMA = json.dumps([{"id": 18, "name": "Drama"}])
CAST = json.dumps(
    [{"credit_id": "a", "id": 7, "name": "Ann"}, {"credit_id": "b", "id": 8}]
)


def write_export_file(inbox, feed, filename, *records):
    path = inbox / feed.name / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [[record.get(field) for field in feed.fields] for record in records]
    path.write_text(to_csv_text([list(feed.fields), *rows]))


def run_cli(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Return the path of a lake after two daily runs; the second corrects one movie's revenue."""
    lake_dir = tmp_path_factory.mktemp("lake")
    inbox = lake_dir / "inbox"
    movies = [
        {"id": n, "title": f"Film {n}", "revenue": 100 * n, "genres": DRAMA}
        for n in (1, 2)
    ]
    write_export_file(inbox, MOVIES_FEED, "1.csv", *movies)
    write_export_file(
        inbox, CREDITS_FEED, "1.csv", *[{"movie_id": n, "cast": CAST} for n in (1, 2)]
    )
    assert run_cli("daily", lake_dir, "--day", "2025-03-01") == 0
    write_export_file(inbox, MOVIES_FEED, "2.csv", movies[0] | {"revenue": 900})
    assert run_cli("daily", lake_dir, "--day", "2025-03-02") == 0
    return lake_dir


def test_sql_returns_latest_records(spark, lake, tmp_path):
    query = "SELECT title, revenue, name FROM movies JOIN genres USING (movie_id)"
    assert run_cli("sql", lake, query, "--save", tmp_path / "answer") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answer")),
        [("Film 1", 900.0, "Drama"), ("Film 2", 200.0, "Drama")],
    )


def test_run_accepts_job_options_and_prints_result(lake, capsys):
    assert run_cli("run", "top_movie_per_actor", lake, "--name", "Ann") == 0
    assert capsys.readouterr().out.count("Film 1") == 1


def test_audit_lists_only_pending_inbox_files(spark, lake, tmp_path):
    (lake / "inbox/movies/1.csv").touch()
    write_export_file(
        lake / "inbox",
        CREDITS_FEED,
        "later/2.csv",
        *[{"movie_id": n} for n in (1, 2, 3)],
    )
    assert run_cli("run", "export_file_audit", lake, "--save", tmp_path / "audit") == 0
    audit_df = spark.read.parquet(str(tmp_path / "audit")).select(
        "dataset", "n_records"
    )
    assert_same_rows(audit_df, [("credits", 3)])


def test_invalid_sql_exits_with_error(lake, caplog):
    assert run_cli("sql", lake, "SELECT no_such_column FROM movies") == 1
    assert "no_such_column" in caplog.text


def test_superseded_files_are_listed_but_not_deleted(lake, capsys):
    assert run_cli("superseded", lake) == 0
    listed_paths = {
        line.removeprefix("file:") for line in capsys.readouterr().out.splitlines()
    }
    assert listed_paths and listed_paths < {
        str(path) for path in lake.rglob("*.parquet")
    }


def test_failed_feed_exits_with_error(spark, tmp_path, fail_publishing):
    write_export_file(tmp_path / "inbox", CREDITS_FEED, "1.csv", {"movie_id": 1})
    fail_publishing("bronze/credits", times=2)
    assert (
        run_cli("daily", tmp_path / "lake", "--inbox", tmp_path / "inbox", "--pause", 0)
        == 1
    )


def test_empty_inbox_exits_successfully(spark, tmp_path):
    assert run_cli("daily", tmp_path / "lake", "--inbox", tmp_path, "--pause", 0) == 0


def test_missing_table_exits_with_error(spark, tmp_path):
    assert run_cli("run", "genre_revenue", tmp_path) == 1


def test_every_job_is_listed_with_full_sentence_summary(capsys):
    assert run_cli("jobs") == 0
    lines = capsys.readouterr().out.splitlines()
    summaries = dict(line.split(maxsplit=1) for line in lines if line.startswith(" "))
    assert summaries.keys() == jobs.JOBS.keys()
    assert all(summary.endswith(".") for summary in summaries.values())


def test_bronze_and_silver_can_use_separate_lakes(spark, tmp_path, capsys):
    bronze_root = tmp_path / "raw"
    silver_root = tmp_path / "refined"
    write_export_file(
        bronze_root / "inbox", CREDITS_FEED, "1.csv", {"movie_id": 1, "cast": CAST}
    )
    assert (
        run_cli("daily", bronze_root, "--silver", silver_root, "--day", "2025-03-01")
        == 0
    )
    assert sorted(path.name for path in bronze_root.iterdir()) == ["bronze", "inbox"]
    assert [path.name for path in silver_root.iterdir()] == ["silver"]
    assert run_cli("sql", silver_root, "SELECT name FROM `cast`") == 0
    assert "Ann" in capsys.readouterr().out

    assert run_cli("retract", bronze_root, "2025-03-01", "--silver", silver_root) == 0
    assert run_cli("sql", silver_root, "SELECT name FROM `cast`") == 0
    assert "Ann" not in capsys.readouterr().out


def test_creates_tables_for_selected_feed_only(spark, tmp_path):
    options = ["--output", tmp_path, "--feed", "credits"]
    assert run_cli("run", "create_silver_tables", tmp_path, *options) == 0
    assert sorted(path.name for path in (tmp_path / "silver").iterdir()) == [
        "cast",
        "crew",
    ]


def test_strict_loads_fail_on_ambiguous_match(spark, hostile, caplog):
    assert run_cli("run", "load_credit_tables", hostile, "--strict") == 1
    assert "source rows match the stored key" in caplog.text
    assert run_cli("run", "strict_feed_load", hostile, "--feed", "credits") == 1
    assert "credits stopped at cast" in caplog.text
