"""Tables hash-bucketed by key, so a small update reads and rewrites only the affected buckets.

Each version contains only the changed buckets, plus an index of every bucket's current path. It is
published atomically, like any other output.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.sources.published import VERSIONS_KEPT_FOR_READERS, OutputFolder
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import bucket_index_path

ROWS_PER_BUCKET = 250_000
MIN_BUCKETS, MAX_BUCKETS = 8, 16_384


def bucket_count(n_rows: int) -> int:
    return min(max(math.ceil(n_rows / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)


class KeyedTable:
    """Bucketed table ``name`` in ``output``. Every version of ``output`` must be written by :meth:`replace`.

    ``n_buckets`` is ignored if a version has already been published.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        key: str,
        n_buckets: int = MIN_BUCKETS,
    ):
        self._output = output
        self._name = name
        self._schema = schema
        self._key = key
        latest = output.latest()
        index = (
            json.loads(output.files.read(bucket_index_path(latest.path, name)))
            if latest
            else [None] * n_buckets
        )
        self._indexes: deque[list[str | None]] = deque([index])

    @classmethod
    def lookup(cls, rows: DataFrame, key: str) -> KeyedTable:
        """Write ``rows`` to scratch space as a lookup table that can be read a few buckets at a time."""
        output = OutputFolder(
            rows.sparkSession, create_scratch_folder(rows.sparkSession, "lookup")
        )
        table = cls(
            output, "rows", rows.schema.toDDL(), key, bucket_count(rows.count())
        )
        table.replace(range(table.n_buckets), rows)
        return table

    @property
    def n_buckets(self) -> int:
        return len(self._indexes[-1])

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the keys in ``rows``."""
        return [
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        ]

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given ``buckets``, or the whole table by default."""
        index = self._indexes[-1]
        bucket_paths = (
            index if buckets is None else (index[bucket] for bucket in buckets)
        )
        full_paths = [f"{self._output.folder}/{path}" for path in bucket_paths if path]
        return self._output.spark.read.schema(self._schema).parquet(*full_paths)

    def replace(
        self,
        buckets: Iterable[int],
        rows: DataFrame,
        number: int | None = None,
        **extra_tables: DataFrame,
    ) -> None:
        """Overwrite ``buckets`` with ``rows``, publishing ``extra_tables`` in the same version."""
        fs = self._output.files
        index = list(self._indexes[-1])

        def write_buckets(version_path: str) -> None:
            folder = f"{version_path}/{self._name}.buckets"
            bucketed_df = rows.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.parquet(folder, partitionBy="bucket")
            written_dirs = set(fs.names_in(folder))
            relative_dir = folder.removeprefix(f"{self._output.folder}/")
            for bucket in buckets:
                index[bucket] = (
                    f"{relative_dir}/bucket={bucket}"
                    if f"bucket={bucket}" in written_dirs
                    else None
                )
            fs.create(
                bucket_index_path(version_path, self._name), json.dumps(index).encode()
            )

        self._output.publish(extra_tables, number, write_buckets)
        self._indexes.append(index)
        if len(self._indexes) > VERSIONS_KEPT_FOR_READERS:
            self._drop_own_unused(self._indexes.popleft())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self.n_buckets))

    def _drop_own_unused(self, expired_index: list[str | None]) -> None:
        """Delete the buckets, then the versions, that this run wrote and no retained index references."""
        folder = self._output.folder
        fs = self._output.files
        live_paths = {path for index in self._indexes for path in index if path}
        for version_name, subpath in (
            path.split("/", 1)
            for path in expired_index
            if path and path not in live_paths
        ):
            if fs.made(f"{folder}/{version_name}"):
                fs.remove_own_folder(f"{folder}/{version_name}", subpath)
        live_version_paths = {f"{folder}/{path.split('/')[0]}" for path in live_paths}
        self._output.drop_own_superseded(
            VERSIONS_KEPT_FOR_READERS,
            lambda version: version.path in live_version_paths,
        )
