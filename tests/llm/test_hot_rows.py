"""Test skew handling: copies of a heavily duplicated row (id included) must not all land in one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelwise.llm.blocks import DocumentBlocks, id_sort_key
from parcelwise.llm.decontamination import contamination_report
from parcelwise.llm.license_scan import scan_licenses
from parcelwise.llm.lm_scoring import score_by_entropy_difference
from parcelwise.llm.substring_dedup import remove_repeated_windows
from parcelwise.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import documents, generate_text
from tests.support import create_df

SMALL_BLOCK, HUGE_BLOCK = 8_000, 1 << 30
HOT_TEXT = generate_text(0, 30)
# Thresholds scaled down so that an untuned session plans a few thousand rows like a few billion.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
}


@pytest.fixture
def crowded(spark):
    """A skewed corpus: two hot rows and many null rows, among documents that share an id and a passage with them."""
    rows = (
        [(None, HOT_TEXT)] * 200
        + [(7, generate_text(1, 30))] * 200
        + [(None, None)] * 400
    )
    rows += [(None, f"{HOT_TEXT} {generate_text(seed, 5)}") for seed in range(10, 14)]
    rows += [
        (doc_id, f"{generate_text(1, 5 + i)} {generate_text(i + 20, 9)}")
        for i, doc_id in enumerate([6, 7, 7, 7, 7, 7, 8])
    ]
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100, 200)]
    ids, texts = zip(*rows)
    return documents(spark, texts, ids)


def test_duplicate_rows_are_distributed_across_blocks(crowded):
    blocks = DocumentBlocks.of(
        crowded, "text", id_sort_key(crowded, "doc_id"), SMALL_BLOCK
    )
    rows = blocks.rows.collect()
    assert len(rows) == crowded.count()
    assert (
        max(Counter(row.block for row in rows).values()) < 2 * len(rows) / blocks.count
    )


def test_window_deduplication_is_independent_of_block_size(crowded):
    multi_block_rows, single_block_rows = (
        remove_repeated_windows(crowded, 4, block_bytes=size).collect()
        for size in (SMALL_BLOCK, HUGE_BLOCK)
    )
    assert Counter(multi_block_rows) == Counter(single_block_rows)
    assert sum(HOT_TEXT in (row.text or "") for row in multi_block_rows) == 1


def test_byte_deduplication_is_independent_of_block_size(crowded):
    multi_block_rows, single_block_rows = (
        remove_repeated_bytes(crowded, 40, block_bytes=size)
        .selectExpr("doc_id", "text", "hex(kept)")
        .collect()
        for size in (SMALL_BLOCK, HUGE_BLOCK)
    )
    assert Counter(multi_block_rows) == Counter(single_block_rows)


def test_entropy_scores_are_independent_of_block_size(spark, crowded):
    multi_block_rows, single_block_rows = (
        score_by_entropy_difference(crowded, spark.range(7, 150), block_bytes=size)
        .orderBy("doc_id", "text")
        .collect()
        for size in (SMALL_BLOCK, HUGE_BLOCK)
    )
    assert [row.score for row in multi_block_rows] == pytest.approx(
        [row.score for row in single_block_rows]
    )


@pytest.mark.parametrize("operator", ["licenses", "overlaps"])
def test_joining_matches_to_duplicate_rows_uses_skew_join(spark, settings, operator):
    settings(LARGE_SCALE_CONF)
    docs_df = spark.range(0, 2_000, numPartitions=4).select(
        F.lit(1).alias("doc_id"), F.lit(HOT_TEXT).alias("text")
    )
    docs_df = docs_df.union(documents(spark, ["other"]))
    if operator == "licenses":
        flags_df = scan_licenses(docs_df, {"own": [HOT_TEXT]}).selectExpr(
            "labels = 'own'"
        )
    else:
        items_df = create_df(spark, [(1, HOT_TEXT)], "item_id long, text string")
        flags_df = contamination_report(docs_df, items_df).select("contaminated")
    assert Counter(flag for (flag,) in flags_df.collect()) == {True: 2_000, False: 1}
    assert (
        "skew=true) [key#" in flags_df._jdf.queryExecution().executedPlan().toString()
    )
