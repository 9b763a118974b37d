"""Checkpointing and a dedicated Spark session for iterative jobs that repeat the same joins.

Adaptive query execution (AQE) replans every stage and may repartition it. An iterative job knows
its data size from the previous iteration, so it runs faster with a static plan and a matching
partition count. The caller's session configuration is not modified.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import copy_session
from cinelake.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from cinelake.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_and_count,
    temporary_scratch,
)

# Rows per task: smaller tasks are not worth the overhead, and larger ones might not fit in memory.
_FEWEST_TASK_ROWS = 40_000
_MOST_TASK_ROWS = 4_000_000

_OPTIONS = {
    "spark.sql.adaptive.enabled": "false",
    # Without AQE, broadcast joins would rely on estimates instead of runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Let stages that differ only in their codegen stage ID reuse the same compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}


class IterationCheckpointer:
    """Checkpoints iterations to shared scratch storage, so executor loss costs only one iteration.

    Use as a context manager. On exit, everything it wrote is deleted except the output of `result`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._caller = spark
        self._most_rows = 0
        self._outcome = ScratchFolder(spark, "outcome")
        self._last_step: ScratchFolder | None = None
        self._scope = temporary_scratch()
        self.spark = copy_session(spark, _OPTIONS)

    def __enter__(self) -> IterationCheckpointer:
        self._scope.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scope.__exit__(*exc_info)

    def advance(
        self, rows: DataFrame, replacing: bool = False
    ) -> tuple[DataFrame, int]:
        """Checkpoint and count `rows`, then tune partitioning for the next iterations.

        Set `replacing` to delete the previous checkpoint when it is no longer needed.
        """
        previous_checkpoint, self._last_step = self._last_step, ScratchFolder(
            self.spark, "step"
        )
        rows, n_rows = materialize_and_count(rows, self.spark, folder=self._last_step)
        if replacing:
            previous_checkpoint.discard()
        self._most_rows = max(self._most_rows, n_rows)
        self._fit(n_rows)
        return rows, n_rows

    def finish(self) -> None:
        """Tune partitioning for the largest checkpoint, as the final stages combine all iterations."""
        self._fit(self._most_rows)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize the final result and return it in the caller's session."""
        return materialize(rows, self._caller, self._outcome)

    def _fit(self, n_rows: int) -> None:
        n_cores = self.spark.sparkContext.defaultParallelism
        target_parallelism = min(n_cores, math.ceil(n_rows / _FEWEST_TASK_ROWS))
        n_partitions = max(2, target_parallelism, math.ceil(n_rows / _MOST_TASK_ROWS))
        self.spark.conf.set(SHUFFLE_PARTITIONS.key, n_partitions)
        # Salting adds a shuffle per iteration, so it only pays off once a key fills half a partition.
        hot_key_rows = max(HOT_KEY_ROWS.get(self._caller), n_rows // (2 * n_partitions))
        self.spark.conf.set(HOT_KEY_ROWS.key, hot_key_rows)
