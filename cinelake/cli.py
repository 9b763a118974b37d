"""Command-line entry point for interactive and scheduled runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cinelake import jobs
from cinelake.analytics.sql import run_sql
from cinelake.analytics.star import BrokenStarError
from cinelake.operators.merge import AmbiguousMergeError
from cinelake.plans.daily import RETRY_PAUSE_SECONDS, DailyRunError, run_daily
from cinelake.plans.strict import FAILED, strict_feed_load
from cinelake.repairs.retraction import retract_day
from cinelake.schema import FEEDS, TABLES, SchemaError
from cinelake.session import start_session
from cinelake.sources.export_files import list_export_files
from cinelake.sources.lake import Lake
from cinelake.sources.scratch import cleanup_scratch
from cinelake.sources.table import MissingTableError
from cinelake.streaming.arrivals import Pace

log = logging.getLogger(__name__)

# Errors with self-explanatory messages, logged without a traceback.
_EXPECTED_ERRORS = (
    AmbiguousMergeError,
    BrokenStarError,
    DailyRunError,
    MissingTableError,
    SchemaError,
)

# Maps each optional job parameter to its CLI flag and argparse settings.
_JOB_OPTIONS = {
    "output": (
        "--output",
        {"help": "lake to write to; without it the job is a dry run"},
    ),
    "name": ("--name", {"help": "answer only for the people stored under this name"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail if a match is ambiguous"},
    ),
    "feed": (
        "--feed",
        {"choices": [feed.name for feed in FEEDS], "help": "only this feed"},
    ),
    "day": ("--day", {"type": date.fromisoformat, "help": "the landing day"}),
    "rows_per_file": (
        "--rows-per-file",
        {"type": int, "help": "most rows in a written file"},
    ),
    "cutoff": (
        "--cutoff",
        {"type": date.fromisoformat, "help": "learn from earlier films only"},
    ),
    "pace": (
        "--every",
        {
            "type": lambda interval: Pace(every=interval),
            "metavar": "INTERVAL",
            "help": "keep looking for new files, for example every '5 minutes'",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    if args.command == "jobs":
        _list_jobs()
        return 0
    try:
        return args.action(start_session(), args) or 0
    except (AnalysisException, *_EXPECTED_ERRORS) as error:
        log.error("%s", error)
        return 1
    finally:
        cleanup_scratch()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cinelake", description="A film catalogue on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    daily_parser = subparsers.add_parser(
        "daily", help="land the waiting exports and rebuild silver"
    )
    _add_lake_args(daily_parser)
    daily_parser.add_argument(
        "--inbox", help="folder with <feed>/*.csv; the lake's inbox by default"
    )
    daily_parser.add_argument(
        "--day", type=date.fromisoformat, help="landing day; today by default"
    )
    daily_parser.add_argument(
        "--pause",
        type=float,
        default=RETRY_PAUSE_SECONDS,
        help="seconds to wait before a retry",
    )
    daily_parser.set_defaults(action=_run_daily)

    retract_parser = subparsers.add_parser(
        "retract", help="take a landing day out of bronze and silver"
    )
    _add_lake_args(retract_parser)
    retract_parser.add_argument("day", type=date.fromisoformat, help="the landing day")
    _add_result_args(retract_parser)
    retract_parser.set_defaults(action=_retract)

    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL on the eight silver tables"
    )
    _add_input_and_result_args(sql_parser)
    sql_parser.add_argument("text", help="the statement")
    sql_parser.set_defaults(action=_run_sql)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(action=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        _add_input_and_result_args(job_parser)
        for option in jobs.options(job):
            flag, kwargs = _JOB_OPTIONS[option]
            job_parser.add_argument(
                flag, dest=option, default=argparse.SUPPRESS, **kwargs
            )

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the silver files that are no longer used"
    )
    superseded_parser.add_argument("lake", help="folder that holds bronze and silver")
    superseded_parser.set_defaults(action=_list_superseded)
    return parser


def _add_lake_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lake", help="folder that holds bronze and, by default, silver")
    parser.add_argument(
        "--silver", metavar="LAKE", help="another lake for the silver tables"
    )


def _add_input_and_result_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder", help="lake or flat extract to read")
    _add_result_args(parser)


def _add_result_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--save", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )


def _list_jobs() -> None:
    width = max(map(len, jobs.JOBS))
    for kind, job_list in jobs.JOBS_BY_KIND.items():
        print(kind)
        for job in job_list:
            print(f"  {job.__name__:{width}}  {jobs.get_summary(job)}")


def _run_daily(spark: SparkSession, given: argparse.Namespace) -> None:
    lake = Lake(spark, given.lake, given.silver)
    exports = list_export_files(spark, given.inbox or lake.inbox.path)
    run_daily(lake, exports, day=given.day, pause=given.pause)


def _retract(spark: SparkSession, given: argparse.Namespace) -> None:
    _save_or_show(retract_day(Lake(spark, given.lake, given.silver), given.day), given)


def _run_sql(spark: SparkSession, given: argparse.Namespace) -> None:
    _save_or_show(run_sql(spark, given.folder, given.text), given)


def _run_job(spark: SparkSession, given: argparse.Namespace) -> int:
    options = {
        name: value for name, value in vars(given).items() if name in _JOB_OPTIONS
    }
    job = jobs.JOBS[given.job]
    result = job(spark, given.folder, **options)
    _save_or_show(result, given)
    return int(
        job is strict_feed_load
        and any(row.status == FAILED for row in result.collect())
    )


def _list_superseded(spark: SparkSession, given: argparse.Namespace) -> None:
    for spec in TABLES:
        for uri in Lake(spark, given.lake).silver(spec).superseded_files():
            print(uri)


def _save_or_show(result: DataFrame, given: argparse.Namespace) -> None:
    if given.save:
        result.write.parquet(given.save)
    else:
        result.show(given.show)
