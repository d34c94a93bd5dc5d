"""Helpers for exactly-once micro-batch writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.sql import aliased_columns
from parcelwise.sources.published import VERSIONS_KEPT_FOR_READERS, OutputFolder, Tables

BatchHandler = Callable[[DataFrame, int], None]

# Tiered log compaction intervals, in batches. At one batch per minute, this leaves 210 tables per year.
LOG_SPANS = (2_500, 50)


def get_output_folder(spark: SparkSession, folder: str) -> OutputFolder:
    """Return the output folder of the streaming job in ``folder``. Versions are numbered by batch id."""
    return OutputFolder(spark, f"{folder}/tables")


def make_idempotent_handler(
    output: OutputFolder, process_batch: BatchHandler
) -> BatchHandler:
    """Make ``process_batch`` idempotent. It must publish its result to ``output`` under the given batch id.

    On restart, Spark replays the last batch unless it was committed to the checkpoint. If that
    batch's version has already been published, the replay is a no-op.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = output.latest()
        if latest is None or latest.number < batch_id:
            process_batch(batch_df, batch_id)
        elif latest.number == batch_id:
            # The rows must still be consumed, or the query's own state would not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(f"{output.folder} is ahead of the query's checkpoint")

    return handle_batch


def _get_log_versions(batch_id: int) -> list[int]:
    """Return the versions that make up the log through ``batch_id``, newest first."""
    versions = []
    while batch_id >= 0:
        versions.append(batch_id)
        batch_id -= next((span for span in LOG_SPANS if (batch_id + 1) % span == 0), 1)
    return versions


def append_to_log(
    output: OutputFolder,
    table_name: str,
    rows: DataFrame,
    batch_id: int,
    extra_tables: Tables,
) -> None:
    """Append a batch's ``rows`` to the log, merging in any earlier versions that are due for compaction."""
    if versions_to_compact := set(_get_log_versions(batch_id - 1)) - set(
        _get_log_versions(batch_id)
    ):
        rows = rows.union(
            output.read_log(table_name, rows.schema.toDDL(), versions_to_compact)
        ).hint("rebalance")
    output.publish({table_name: rows, **extra_tables}, batch_id)
    live_versions = {
        number
        for age in range(VERSIONS_KEPT_FOR_READERS)
        for number in _get_log_versions(batch_id - age)
    }
    output.drop_own_superseded(
        keep=1, unless=lambda version: version.number in live_versions
    )


def read_log(output: OutputFolder, table_name: str, schema: str) -> DataFrame:
    """Read all rows committed by :func:`append_to_log`."""
    latest = output.latest()
    return output.read_log(
        table_name, schema, set(_get_log_versions(latest.number if latest else -1))
    )


def upsert_totals(
    stored_totals: DataFrame, increments: DataFrame, key: str
) -> DataFrame:
    """Upsert by ``key``: insert new keys and add the increments to the totals of existing keys."""
    sums = aliased_columns(
        **{
            column: f"sum({column})"
            for column in stored_totals.columns
            if column != key
        }
    )
    return stored_totals.unionByName(increments).groupBy(key).agg(*sums)
