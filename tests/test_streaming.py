"""A stream's result does not depend on batches, arrival order, replays or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from cinelake.plans.landing import land_exports
from cinelake.schema import CREDITS_FEED, FEEDS, MOVIES, MOVIES_FEED
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake
from cinelake.streaming import duckdb_sql, monitors, relay, silver
from cinelake.streaming.arrivals import Pace
from tests.hostile import generate_adversarial_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    snapshot_file_mtimes,
    make_bronze_row,
    write_rows,
)

# Each job with the last thing it writes in a batch.
JOBS = {
    silver.stream_upsert_movies: "silver/movies",
    silver.stream_upsert_movie_lists: "silver/keywords",
    silver.stream_upsert_credits: "silver/crew",
    relay.stream_drop_redeliveries: "clean/credits",
    monitors.stream_export_windows: "derived/export_windows",
    monitors.stream_feed_match: "derived/feed_match",
    monitors.stream_genre_revenue: "derived/genre_totals",
}
QUARANTINE_SOURCES = {
    silver.stream_upsert_movies: ("stream_movies", MOVIES_FEED),
    silver.stream_upsert_movie_lists: ("stream_movie_lists", MOVIES_FEED),
    silver.stream_upsert_credits: ("stream_credits", CREDITS_FEED),
}
N_FILES = 3


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_files_with_a_stop(
    spark, hostile, tmp_path, fail_publishing, as_if_large, job
):
    tables = generate_adversarial_tables(seed=1)
    source = tmp_path / "in"
    output = tmp_path / "lake"
    write_rows(
        source / "stored_movies.parquet", tables["stored_movies"], MOVIES.columns
    )

    def deliver(feed, part):
        name = f"bronze_{feed.name}"
        path = source / f"{name}.parquet" / f"{part}.parquet"
        write_rows(path, tables[name][part::N_FILES], feed.columns)

    def run():
        return job(spark, source, output, Pace(files_per_batch=1))

    def written():
        return {
            k: v
            for k, v in snapshot_file_mtimes(output).items()
            if "checkpoints" not in k.parts
        }

    for feed in FEEDS:
        deliver(feed, 0)
    deliver(MOVIES_FEED, 1)
    run()
    deliver(CREDITS_FEED, 1)
    for feed in FEEDS:
        deliver(feed, 2)
    fail_publishing(JOBS[job])
    with pytest.raises(StreamingQueryException):
        run()
    assert_matches_sql(run(), hostile, getattr(duckdb_sql, job.__name__.upper()))

    if job in QUARANTINE_SOURCES:
        name, feed = QUARANTINE_SOURCES[job]
        keyless = (
            f"SELECT DISTINCT * FROM bronze_{feed.name} WHERE {feed.film_id} IS NULL"
        )
        assert_matches_sql(
            Lake(spark, output).quarantine(name, feed).read(), hostile, keyless
        )

    before = written()
    run()
    assert written() == before


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_reading_everything_again_changes_no_row(
    spark, hostile, tmp_path, monkeypatch, job
):
    job(spark, hostile, tmp_path)
    monkeypatch.setattr(
        Lake, "checkpoint", lambda lake, name: lake.root / "forgetful" / name
    )
    statement = getattr(duckdb_sql, job.__name__.upper())
    assert_matches_sql(job(spark, hostile, tmp_path), hostile, statement)


def test_a_stream_follows_the_batches_that_landing_publishes(spark, hostile, tmp_path):
    lake = Lake(spark, tmp_path)
    exports = Catalogue(spark, hostile).exports()
    assert relay.stream_drop_redeliveries(spark, tmp_path, tmp_path).isEmpty()
    for waiting in (exports.filter("file_id < 13"), exports):
        land_exports(lake, waiting, CREDITS_FEED)
        passed_on = relay.stream_drop_redeliveries(spark, tmp_path, tmp_path)
        assert_same_rows(passed_on, lake.bronze(CREDITS_FEED).read().drop("file_id"))


def test_a_standing_stream_takes_files_that_come_later(spark, tmp_path):
    job = relay.stream_drop_redeliveries
    pace = Pace(every="1 second")
    with ThreadPoolExecutor() as pool:
        running = pool.submit(job, spark, tmp_path, tmp_path, pace)
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for number in (1, 2):
                draft = tmp_path / "bronze" / "credits" / "_draft"
                write_rows(
                    draft,
                    [make_bronze_row(number), make_bronze_row(number + 1)],
                    CREDITS_FEED.columns,
                )
                draft.rename(draft.with_name(f"{number}.parquet"))
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(running.result().select("record_no"), [(1,), (2,), (3,)])
