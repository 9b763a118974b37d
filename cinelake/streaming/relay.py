"""Streaming deduplication of feed records redelivered by retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.schema import CREDITS_FEED
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake
from cinelake.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    read_bronze_stream,
    run_stream,
)


def stream_drop_redeliveries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated credits records to the lake's clean folder and return its contents.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. Each batch
    is deduplicated against the records already in the folder instead.
    """
    lake = Lake(spark, output)
    sink = lake.clean(CREDITS_FEED)
    stream = read_bronze_stream(Catalogue(spark, folder), CREDITS_FEED, pace)
    run_stream(stream, sink.append_new_records, lake.checkpoint("clean_credits"), pace)
    return sink.read()
