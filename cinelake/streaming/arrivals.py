"""Read bronze directories as Structured Streaming file sources.

Spark's checkpoint tracks the processed files and replays the last micro-batch after an
interruption. All jobs in this package write idempotently, so replays are safe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cinelake.schema import Feed, to_ddl
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.location import Location

# Cap the micro-batch size to limit the work lost if a stream with a large backlog is interrupted.
_BYTES_PER_BATCH = 512 << 30


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes the available files and stops, which suits scheduled runs. Set
    `every` to an interval such as "5 minutes" to keep polling for new files.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def read_bronze_stream(catalogue: Catalogue, feed: Feed, config: Pace) -> DataFrame:
    """Read the feed's bronze data as a streaming DataFrame."""
    reader = catalogue.spark.readStream.schema(to_ddl(feed.columns))
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    # Use a glob so that the path can be a single file or a directory that does not exist yet.
    parent, _, name = catalogue.bronze_location(feed).path.rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint: Location,
    config: Pace,
) -> None:
    """Pass each micro-batch of new or updated rows to `write_batch`, cached for repeated reads."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
