"""Persistence for intermediate results that are reused across steps and must tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from parcelwise.sources.files import FileSystem
from parcelwise.sources.partitioned import write_partitioned


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder inside ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_get_checkpoint_root(spark)}/parcelwise-{label}-{uuid.uuid4().hex}"
    FileSystem(spark, folder).create_folder(folder, temporary=True)
    return folder


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared scratch space and read it back.

    This truncates the lineage like a checkpoint. Later reads also benefit from column pruning,
    and the optimizer gets accurate size statistics. Pass low-cardinality columns as
    ``partition_by`` to enable partition pruning too.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    if partition_by:
        write_partitioned(rows, path, partition_by)
    else:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        # Populate the cache eagerly, or concurrent actions would each compute the same partitions.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint. Unlike :func:`materialize`, this preserves partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()
