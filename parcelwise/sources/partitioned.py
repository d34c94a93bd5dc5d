"""Single-pass writes for tables with a small number of output partitions."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame

MAX_PARTS = 4
# Divide the memory of one default-sized Parquet row group among a task's open files.
ROW_GROUP_BYTES = 128 * 2**20 // MAX_PARTS

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# The setting is session-wide, so writes from different threads must be serialized.
_MAX_WRITERS_LOCK = threading.Lock()


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` as Parquet, partitioned by ``partition_cols``.

    By default Spark sorts each task's rows by the partition columns. Here a task keeps one file open per
    partition, and falls back to sorting only if it sees more than :data:`MAX_PARTS` partitions.
    """
    conf = df.sparkSession.conf
    with _MAX_WRITERS_LOCK:
        previous_limit = conf.get(_MAX_WRITERS_KEY)
        # Add one because Spark falls back to sorting as soon as it reaches the limit.
        conf.set(_MAX_WRITERS_KEY, MAX_PARTS + 1)
        try:
            df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
                *partition_cols
            ).parquet(path)
        finally:
            conf.set(_MAX_WRITERS_KEY, previous_limit)
