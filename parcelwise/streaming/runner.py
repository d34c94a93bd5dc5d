"""Helpers for reading tables as streams and starting streaming queries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelwise.sources.schemas import SCHEMAS, to_ddl
from parcelwise.sources.tables import conform_to_schema, read_table, table_path

# Prevents a backlog from becoming one huge micro-batch that must be fully reprocessed after a failure.
FILES_PER_BATCH = 10_000
# By default Spark silently skips files over a week older than the newest, such as backfills and moved files.
_MAX_FILE_AGE = "3650000d"


def _validate_existing_files(
    spark: SparkSession, data_dir: str, table_name: str
) -> None:
    """Raise on a missing table or column, which an explicit schema would hide. An empty directory is allowed."""
    try:
        read_table(spark, data_dir, table_name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and newly added files as a stream, using its declared schema."""
    _validate_existing_files(spark, data_dir, table_name)
    parent_dir, _, basename = table_path(data_dir, table_name).rpartition("/")
    # The file source requires a directory or a glob pattern; this glob matches only the table.
    stream_df = (
        spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(f"{parent_dir}/{{{basename}}}")
    )
    return conform_to_schema(stream_df, table_name)


def start_query(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query from the checkpoint in ``folder``.

    By default the query processes all available data and stops. With a ``trigger_interval`` such as
    '1 minute', it keeps running.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
