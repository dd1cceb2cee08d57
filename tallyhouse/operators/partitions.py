"""Partition sizing by row count, for steps that hold a whole partition in memory.

Spark sizes scans and shuffles by compressed bytes, but rows can take forty times as much space in a sort. By default
it runs such steps with one task per core until each task holds gigabytes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Target number of rows sorted per task. Can be overridden in the session config.
ROWS_PER_TASK_CONF = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000


def get_min_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of partitions needed for ``row_count`` rows."""
    return math.ceil(
        row_count
        / max(int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))), 1)
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition by key, or round-robin without one, scaling the partition count with the estimated ``row_count``.

    The partition count is rounded up to keep all cores busy. AQE does not coalesce an explicit partition count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(
        math.ceil(get_min_partitions(df.sparkSession, row_count) / cores), 1
    )
    return df.repartition(tasks_per_core * cores, *key)
