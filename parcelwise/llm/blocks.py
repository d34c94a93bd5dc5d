"""Corpus-wide lookups for operators that generate one key per word.

One Spark row per key would make the shuffle many times larger than the text. Instead, documents are
grouped into *blocks* of a few megabytes and the key space is partitioned into *shards*. Each block
deduplicates its keys and sends each shard one *message*, a row of packed arrays; the shard replies
with a message whose entries are in the same order. Block and shard counts scale with the corpus, so
group sizes stay bounded, and a hot key reaches its shard only once per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from parcelwise.llm.arrays import lengths_to_offsets, run_start_mask
from parcelwise.llm.frames import (
    broadcast_if_small,
    max_partition_bytes,
    column,
    shuffle_partitions,
    resolve_column_name,
)
from parcelwise.llm.texts import from_bytes, to_bytes
from parcelwise.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
# Estimated row size excluding text, so that large numbers of empty texts are also spread across blocks.
_ROW_OVERHEAD_BYTES = 64
_NULL_ID_SORT_KEY = 2**63 - 1
# Rows that match on these columns have the same id and text.
_ROW_IDENTITY_COLUMNS = ["order", "spread"]


def id_sort_key(df: DataFrame, id_col: str) -> Column:
    """Build a 64-bit sort key from an id: integers sort by value, other types by hash, and nulls last."""
    id_value = column(id_col)
    is_integer = isinstance(
        df.schema[resolve_column_name(df, id_col)].dataType, IntegralType
    )
    return F.coalesce(
        (
            id_value.cast("long")
            if is_integer
            else F.when(id_value.isNotNull(), F.xxhash64(id_value))
        ),
        F.lit(_NULL_ID_SORT_KEY),
    )


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each hash to a shard by its upper 32 bits, so sorted hashes yield sorted shard ids."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def message_schema(*fields: str) -> str:
    return ", ".join(
        [
            "recipient int",
            "sender int",
            "size int",
            *(f"{name} binary" for name in fields),
        ]
    )


def pack_messages(
    sender: int, recipients: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Pack entries into one message per recipient. Entries must be sorted by recipient.

    ``int64`` fields are varint-encoded; all other fields are serialized as raw bytes.
    """
    bounds = np.append(np.flatnonzero(run_start_mask(recipients)), len(recipients))
    columns = {
        "recipient": pa.array(recipients[bounds[:-1]], pa.int32()),
        "sender": pa.array(np.full(len(bounds) - 1, sender), pa.int32()),
        "size": pa.array(np.diff(bounds), pa.int32()),
    }
    for name, values in fields.items():
        if values.dtype == np.int64:
            data, offsets = _encode_varints(values)
            columns[name] = from_bytes(data, offsets[bounds], pa.binary())
        else:
            columns[name] = from_bytes(values, bounds * values.itemsize, pa.binary())
    return pa.table(columns)


class Inbox:
    """The entries of all messages for one recipient, ordered by sender."""

    def __init__(self, recipient: int, messages: pa.Table):
        self.recipient = recipient
        self._parcels = messages.sort_by("sender")
        self.senders = np.repeat(
            self._parcels["sender"].to_numpy(), self._parcels["size"].to_numpy()
        )

    def read(self, field: str, dtype: type | str = np.int64) -> np.ndarray:
        data, _ = to_bytes(self._parcels[field])
        return _decode_varints(data) if dtype == np.int64 else data.view(dtype)

    def answer(self, **fields: np.ndarray) -> pa.Table:
        """Build reply messages with one value per entry, addressed to each entry's sender."""
        return pack_messages(self.recipient, self.senders, **fields)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    remaining = values.view(np.uint64)
    widths = np.ones(len(remaining), np.int64)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = (
            remaining.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    end_positions = np.flatnonzero(data < 0x80)
    widths = np.diff(end_positions, prepend=-1)
    values = data[end_positions].astype(np.uint64)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - offset] & 0x7F
        )
    return values.view(np.int64)


def _sort_block_rows(rows: pa.Table) -> pa.Table:
    """Sort a block deterministically, since every pass and task retry must see its texts in the same order."""
    return rows.sort_by(
        [(name, "ascending") for name in (*_ROW_IDENTITY_COLUMNS, "copy")]
    )


def _number_duplicate_rows(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Assign distinct ``copy`` numbers to the rows of each skewed key, with one row per key keeping 0.

    Identical rows differ only by input position, which can change on a task retry. The numbers are
    therefore materialized before anything depends on them.
    """
    skewed_keys_df = broadcast_if_small(
        materialize(skewed_keys_df.select(*_ROW_IDENTITY_COLUMNS), "crowds")
    )
    skewed_df = df.join(skewed_keys_df, _ROW_IDENTITY_COLUMNS, "left_semi")
    numbered_df = materialize(
        skewed_df.withColumn("copy", F.monotonically_increasing_id()), "copies"
    )
    min_copy_df = materialize(
        numbered_df.groupBy(*_ROW_IDENTITY_COLUMNS).agg(F.min("copy").alias("first")),
        "crowds",
    )
    salted_df = numbered_df.join(
        broadcast_if_small(min_copy_df), _ROW_IDENTITY_COLUMNS
    ).withColumn("copy", F.col("copy") - F.col("first"))
    return df.join(skewed_keys_df, _ROW_IDENTITY_COLUMNS, "left_anti").unionByName(
        salted_df.drop("first")
    )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks by a single shuffle that all passes of a query reuse.

    Tasks receive a block as a table with the columns ``text``, ``order`` and any ``extra_cols``, sorted
    by ``order``. Ties are broken by a hash of the text; across blocks, hash order matches block id order.

    Rows with the same ``order`` and text share a block unless their key is *skewed*, meaning the
    duplicates would exceed a quarter of a block. In that case one row stays in the block, and the rest
    are salted with a ``copy`` number above 0 and may be assigned to any block.
    """

    rows: DataFrame
    count: int
    mean_bytes: int
    n_tasks: int
    columns: list[str]
    text_col: str

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        text_col: str,
        sort_key: Column,
        block_bytes: int = BLOCK_BYTES,
        **extra_cols: Column,
    ) -> DocumentBlocks:
        text_col = resolve_column_name(docs, text_col)
        passthrough_cols = [
            column(name).alias(f"c{i}")
            for i, name in enumerate(docs.columns)
            if name != text_col
        ]
        df = docs.select(
            column(text_col).cast("string").alias("text"),
            sort_key.alias("order"),
            F.struct(*passthrough_cols or [F.lit(0)]).alias("others"),
            F.lit(0).cast("long").alias("copy"),
            *(value.alias(name) for name, value in extra_cols.items()),
        ).withColumn("spread", F.shiftrightunsigned(F.xxhash64("order", "text"), 1))
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
        key_stats_df = df.groupBy(*_ROW_IDENTITY_COLUMNS).agg(
            F.count("*").alias("n"), F.max(row_bytes).alias("weight")
        )
        is_skewed = (F.col("n") - 1) * F.col("weight") > block_bytes // 4
        n_bytes, n_skewed_keys = key_stats_df.agg(
            F.expr("coalesce(sum(n * weight), 0)"), F.count_if(is_skewed)
        ).first()
        if n_skewed_keys:
            df = _number_duplicate_rows(df, key_stats_df.where(is_skewed))
        # Spread a small corpus across the shuffle partitions too, using blocks as small as 1/64 of the target size.
        min_partitions = max(
            min(shuffle_partitions(docs.sparkSession), n_bytes * 64 // block_bytes), 1
        )
        n_blocks = max(-(-n_bytes // block_bytes), min_partitions)
        blocks_per_task = max(max_partition_bytes(docs.sparkSession) // block_bytes, 1)
        n_tasks = max(-(-n_blocks // blocks_per_task), min_partitions)
        salted_hash = F.expr(
            "if(copy = 0, spread, shiftrightunsigned(xxhash64(spread, copy), 1))"
        )
        block_id = F.shiftright(F.shiftright(salted_hash, 32) * n_blocks, 31).cast(
            "int"
        )
        # Assign blocks round-robin. With so few groups, hash partitioning would heavily skew task sizes.
        shuffled_df = df.withColumn("block", block_id).repartitionById(n_tasks, "block")
        return cls(
            shuffled_df, n_blocks, n_bytes // n_blocks, n_tasks, docs.columns, text_col
        )

    def address(self, sort_keys_df: DataFrame, field: str) -> DataFrame:
        """Build messages giving each block its ``order`` values found in ``sort_keys_df``, as big-endian ``field``.

        This flags documents by id without reshuffling their text or using a broadcast.
        """
        return self.rows.join(
            sort_keys_df.toDF("order"), "order", "left_semi"
        ).selectExpr(
            "block AS recipient",
            "0 AS sender",
            "1 AS size",
            f"unhex(lpad(hex(order), 16, '0')) AS {field}",
        )

    def send(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block_id, documents)`` to every block."""

        def process_block(key, rows):
            return func(key[0].as_py(), _sort_block_rows(rows))

        return self.rows.groupBy("block").applyInArrow(process_block, schema)

    def at_shards(
        self, messages_df: DataFrame, func: Callable[[Inbox], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the inbox of every shard. The shard count equals the block count."""

        def process_shard(key, messages):
            return func(Inbox(key[0].as_py(), messages))

        return self.by_recipient(messages_df).applyInArrow(process_shard, schema)

    def by_recipient(self, messages_df: DataFrame) -> GroupedData:
        return messages_df.repartitionById(self.n_tasks, "recipient").groupBy(
            "recipient"
        )

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, Inbox], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup every block with its messages and apply ``func(documents, inbox)``."""

        def process_cogroup(key, rows, messages):
            return func(_sort_block_rows(rows), Inbox(key[0].as_py(), messages))

        return (
            self.rows.groupBy("block")
            .cogroup(self.by_recipient(messages_df))
            .applyInArrow(process_cogroup, schema)
        )

    def finish(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, Inbox], dict],
        schema: str,
    ) -> DataFrame:
        """Return the documents with the columns computed by ``func``. A ``text`` output replaces the text column."""
        result_schema = StructType.fromDDL(schema)
        passthrough_fields = [
            self.rows.schema[name]
            for name in ("text", "others")
            if name not in result_schema.names
        ]
        # Spark passes timestamps to Arrow in the session time zone but only accepts them back as UTC.
        arrow_types = {
            field.name: to_arrow_type(field.dataType) for field in passthrough_fields
        }

        def apply_with_passthrough(rows: pa.Table, inbox: Inbox) -> pa.Table:
            return pa.table(
                {
                    **func(rows, inbox),
                    **{
                        name: rows[name].cast(arrow_type)
                        for name, arrow_type in arrow_types.items()
                    },
                }
            )

        output_schema = StructType([*result_schema, *passthrough_fields])
        added_cols = [name for name in result_schema.names if name != "text"]
        restored_cols = [
            F.col("text" if name == self.text_col else f"others.c{i}").alias(name)
            for i, name in enumerate(self.columns)
            if name.lower() not in added_cols
        ]
        return self.receive(messages_df, apply_with_passthrough, output_schema).select(
            *restored_cols, *added_cols
        )
