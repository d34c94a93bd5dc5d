"""Jobs that ingest CSV sources and raw CSV exports into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators import csv_exports, order_upsert
from parcelwise.operators.profiling import profile_tables
from parcelwise.session import concurrently
from parcelwise.sources.csv_tables import csv_path, read_csv
from parcelwise.sources.keyed import KeyedTable, bucket_count
from parcelwise.sources.published import OutputFolder, publish
from parcelwise.sources.schemas import MARKETPLACE_SCHEMAS
from parcelwise.sources.scratch import cached, materialize, create_scratch_folder
from parcelwise.sources.tables import read_table, build_arrow_table


def load_csv_sources(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the eight marketplace CSV sources, publish them as typed tables and profile the output.

    Each table is read from ``<csv_dir>/<name>.csv`` unless ``file_names`` overrides the name (without
    the extension). The published version uses the input directory layout that all other jobs expect.
    """
    paths = {
        name: csv_path(csv_dir, (file_names or {}).get(name, name))
        for name in MARKETPLACE_SCHEMAS
    }
    source_dfs = concurrently(
        spark, *(partial(read_csv, spark, path, name) for name, path in paths.items())
    )
    published = publish(spark, output_dir, dict(zip(paths, source_dfs)))
    return profile_tables({name: published.read(name) for name in paths})


def _ingest_exports(
    spark: SparkSession, data_dir: str, file_kind: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``accepted`` and ``quarantine`` tables for ``file_kind`` and return the accepted records."""
    with cached(
        csv_exports.classify_records(
            read_table(spark, data_dir, "csv_exports"), file_kind
        )
    ) as classified:
        tables = {
            "accepted": csv_exports.accepted_records(classified),
            "quarantine": csv_exports.quarantined_records(classified),
        }
        published = publish(spark, output_dir, tables)
    return published.read("accepted").selectExpr(
        "file_id", *csv_exports.EXPORT_SCHEMAS[file_kind]
    )


def order_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse order exports of any layout into typed rows and quarantine invalid records."""
    return _ingest_exports(spark, data_dir, "orders", output_dir)


def review_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse review exports into typed rows, preserving free text, and quarantine invalid records."""
    return _ingest_exports(spark, data_dir, "reviews", output_dir)


def csv_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the accepted and rejected records of every export, including rejection reasons."""
    return csv_exports.audit_files(read_table(spark, data_dir, "csv_exports"))


def order_export_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order exports into the order table in ``output_dir`` and return that table.

    The first run initialises the table from ``market_orders``. Each run parses only unprocessed files and
    rewrites only the affected buckets. The buckets and ``applied_files`` are committed atomically as one
    version, so an interrupted run leaves the table unchanged and reruns are idempotent.
    """
    output = OutputFolder(spark, output_dir or create_scratch_folder(spark, "orders"))
    table_args = (output, "market_orders", order_upsert.STORED_SCHEMA, "order_id")
    applied_files = output.read_or_empty("applied_files", "file_id bigint")
    exports = read_table(spark, data_dir, "csv_exports").filter("file_kind = 'orders'")
    new_exports = exports.join(applied_files, "file_id", "left_anti")
    initial_df = (
        None
        if output.latest()
        else order_upsert.build_initial_table(
            read_table(spark, data_dir, "market_orders")
        )
    )

    def open_table() -> KeyedTable:
        return (
            KeyedTable(*table_args)
            if initial_df is None
            else KeyedTable(*table_args, bucket_count(initial_df.count()))
        )

    records = order_upsert.get_latest_records(
        csv_exports.accepted_records(
            csv_exports.classify_records(new_exports, "orders")
        )
    )
    table, updates_df = concurrently(
        spark, open_table, partial(materialize, records, "records")
    )
    if affected_buckets := table.buckets_of(updates_df):
        # On the initial load, merge the exports first so the table is written only once.
        buckets, target_df = (
            (affected_buckets, table.read(affected_buckets))
            if initial_df is None
            else (range(table.n_buckets), initial_df)
        )
        merged_df = order_upsert.merge_records(target_df, updates_df)
        table.replace(
            buckets,
            merged_df,
            applied_files=applied_files.union(new_exports.select("file_id")),
        )
    elif initial_df is not None:
        table.replace(
            range(table.n_buckets),
            initial_df,
            applied_files=build_arrow_table([], "file_id bigint"),
        )
    return table.read().selectExpr(
        *order_upsert.ORDER_COLUMNS, "source.file_id AS source_file_id", "change"
    )
