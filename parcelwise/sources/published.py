"""Versioned job output, published atomically.

Each run writes its tables to a new version folder and then adds a completion marker. Readers use
the latest complete version. An interrupted run therefore leaves the previous output intact, tables
from different runs are never mixed, and output from earlier runs is never deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwise.session import concurrently
from parcelwise.sources.files import FileSystem
from parcelwise.sources.partitioned import write_partitioned
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import table_path

Tables = Mapping[str, DataFrame | pa.Table]

COMPLETE_MARKER = "_COMPLETE"
# Jobs that publish continuously retain this many versions for in-flight reads.
VERSIONS_KEPT_FOR_READERS = 10
_VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]+")
_STAGING = "_parts"
_PART_COLUMN = "published_as"


class PartitionedTables(NamedTuple):
    """Several tables in one DataFrame, where ``column`` assigns each of the ``rows`` to a table in ``names``."""

    rows: DataFrame
    column: str
    names: Collection[str]


@dataclass(frozen=True)
class Version:
    """One complete set of tables. Its ``path`` can serve as another job's input folder."""

    spark: SparkSession
    number: int
    path: str
    known_schemas: Mapping[str, StructType] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self.known_schemas:
            reader = reader.schema(self.known_schemas[name])
        return reader.parquet(table_path(self.path, name))


class OutputFolder:
    """The versioned output of one job. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = FileSystem(spark, self.folder)
        self._written: list[Version] = []

    def versions(self, numbers: Collection[int] | None = None) -> Iterator[Version]:
        """Yield complete versions, newest first, optionally filtered to the given version ``numbers``."""
        for name in sorted(self.files.names_in(self.folder), reverse=True):
            match = _VERSION_NAME.fullmatch(name)
            is_selected = match and (numbers is None or int(match[1]) in numbers)
            if is_selected and self.files.exists(
                f"{self.folder}/{name}/{COMPLETE_MARKER}"
            ):
                yield Version(self.spark, int(match[1]), f"{self.folder}/{name}")

    def latest(self) -> Version | None:
        """Return the latest complete version, skipping the folder listing if this instance has published one."""
        return self._written[-1] if self._written else next(self.versions(), None)

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` from the latest version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return latest.read(name)

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read table ``name`` from the latest version, or return an empty DataFrame if nothing is published."""
        return self._read_versions(filter(None, [self.latest()]), name, schema)

    def read_log(
        self, name: str, schema: str, numbers: Collection[int] | None = None
    ) -> DataFrame:
        """Read append-only table ``name`` across all versions, or only the given version ``numbers``."""
        return self._read_versions(self.versions(numbers), name, schema)

    def publish(
        self, tables: Tables, number: int | None = None, *writers: Callable[[str], None]
    ) -> Version:
        """Write ``tables`` concurrently as the next version, or as version ``number``.

        Additional ``writers`` are called with the version's path and finish before it is marked complete.
        """
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        # The random suffix keeps a retry from colliding with the partial output of an interrupted attempt.
        path = f"{self.folder}/v{number:010d}-{uuid.uuid4().hex[:8]}"
        self.files.create_folder(path)
        write_actions = (
            partial(self._write, table, table_path(path, name))
            for name, table in tables.items()
        )
        concurrently(
            self.spark, *write_actions, *(partial(writer, path) for writer in writers)
        )
        self.files.create(f"{path}/{COMPLETE_MARKER}")
        schemas = {
            name: table.schema
            for name, table in tables.items()
            if isinstance(table, DataFrame)
        }
        self._written.append(Version(self.spark, number, path, schemas))
        return self._written[-1]

    def publish_parts(self, partitioned: PartitionedTables, tables: Tables) -> Version:
        """Publish ``partitioned``, written in a single pass, together with ``tables`` as the next version."""
        version = self.publish(tables, None, partial(self._write_parts, partitioned))
        schemas = {
            **version.known_schemas,
            **dict.fromkeys(partitioned.names, partitioned.rows.schema),
        }
        return replace(version, known_schemas=schemas)

    def drop_own_superseded(
        self,
        keep: int = VERSIONS_KEPT_FOR_READERS,
        unless: Callable[[Version], bool] = lambda _: False,
    ) -> None:
        """Delete versions written by this instance, except the latest ``keep`` and any that match ``unless``."""
        for version in self._written[: -max(keep, 1)]:
            if not unless(version):
                self.files.remove_own_folder(version.path)
                self._written.remove(version)

    def _read_versions(
        self, versions: Iterable[Version], name: str, schema: str
    ) -> DataFrame:
        paths = [table_path(version.path, name) for version in versions]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, table: DataFrame | pa.Table, path: str) -> None:
        if isinstance(table, DataFrame):
            table.write.parquet(path)
        else:
            buffer = pa.BufferOutputStream()
            pq.write_table(table, buffer)
            self.files.create(
                f"{path}/part-00000.parquet", buffer.getvalue().to_pybytes()
            )

    def _write_parts(self, partitioned: PartitionedTables, folder: str) -> None:
        # Spark omits partition columns from the data files, so partition by a copy of the column.
        staging_df = partitioned.rows.withColumn(
            _PART_COLUMN, partitioned.rows[partitioned.column]
        )
        write_partitioned(staging_df, f"{folder}/{_STAGING}", [_PART_COLUMN])
        for name in partitioned.names:
            staging_path = f"{_STAGING}/{_PART_COLUMN}={name}"
            if self.files.exists(f"{folder}/{staging_path}"):
                self.files.rename_own_file(folder, staging_path, f"{name}.parquet")
            else:
                self._write(partitioned.rows.limit(0), table_path(folder, name))
        self.files.remove_own_folder(folder, _STAGING)


def publish(
    spark: SparkSession,
    output_dir: str | None,
    tables: Tables,
    partitioned: PartitionedTables | None = None,
) -> Version:
    """Publish ``tables`` and any ``partitioned`` tables to ``output_dir``, or to scratch space if it is not given."""
    output = OutputFolder(spark, output_dir or create_scratch_folder(spark, "output"))
    return (
        output.publish_parts(partitioned, tables)
        if partitioned
        else output.publish(tables)
    )
