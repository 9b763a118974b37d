"""Tuning options, read from the Spark configuration. They affect query plans, never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer config option with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value for this option, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Row count at which a key is considered hot and is split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.cinelake.hotKeyRows", 20_000)

# Inputs with a total file size below this fit in one task and skip hot key detection.
SMALL_INPUT_BYTES = Setting("spark.cinelake.smallInputBytes", 4 << 20)

# A merge with up to this many movies broadcasts their ids and shuffles only matching target rows.
BROADCAST_KEYS = Setting("spark.cinelake.broadcastKeys", 2_000_000)

# Pair searches avoid generating all pairs for a movie with more than this many people.
FREQUENT_ITEM_THRESHOLD = Setting("spark.cinelake.crowdSize", 256)

# Maximum number of non-zero cells for a regression to collect its normal equations to the driver.
LOCAL_MATRIX_CELLS = Setting("spark.cinelake.localMatrixCells", 2_000_000)

# Each merge also compacts a table's files, up to this total size, so small files do not accumulate.
COMPACTION_BYTES = Setting("spark.cinelake.compactionBytes", 128 << 20)
