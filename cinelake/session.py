"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def start_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also work in any other session."""
    settings = {**DEFAULTS, **(options or {})}
    return SparkSession.builder.appName("cinelake").config(map=settings).getOrCreate()


def copy_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with config overrides, leaving the caller's session unchanged.

    Unlike `newSession`, this preserves the caller's runtime config, such as storage credentials.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in options.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on all items concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
