"""Test benchmark overlap detection against a brute-force reference. All benchmark items are synthetic."""

import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from parcelwise.llm import queries
from parcelwise.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import create_df, read_input_rows

ITEMS_SCHEMA = "item_id long, text string"


def windows(text):
    hashes = np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())], np.int64
    )
    return (
        sliding_window_view(hashes, 13)
        if len(hashes) >= 13
        else np.empty((0, 13), np.int64)
    )


def brute_force_contamination(texts, items):
    windows_by_item = {item_id: windows(text) for item_id, text in items}
    for doc_windows in map(windows, texts):
        covered_positions = set()
        min_distances = []
        item_ids = []
        for item_id, item_windows in windows_by_item.items():
            distances = (doc_windows[:, None] != item_windows).sum(axis=2)
            if (distances <= 2).any():
                covered_positions.update(
                    *(
                        range(start, start + 13)
                        for start in np.nonzero(distances <= 2)[0]
                    )
                )
                min_distances.append(distances.min())
                item_ids.append(item_id)
        yield bool(covered_positions), len(covered_positions), min(
            min_distances, default=None
        ), item_ids


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(8, 0), OverlapRule(20, 4)])
def test_allowed_substitutions_leave_at_least_one_mask_intact(rule):
    for positions in combinations(range(rule.window), rule.max_substitutions):
        assert any(set(mask).isdisjoint(positions) for mask in rule.masks)


def test_report_matches_brute_force_for_all_substitution_positions(spark):
    items = [(1, generate_text(1, 13)), (2, generate_text(2, 40)), (3, None), (4, "")]
    texts = [
        replace_words(items[0][1], positions)
        for count in range(4)
        for positions in combinations(range(13), count)
    ]
    texts += [
        f"{generate_text(5, 50_000)} {replace_words(items[1][1], range(0, 40, 7))}. {items[0][1].upper()}!"
    ]
    texts += [generate_text(2, 12), *EDGE_CASE_TEXTS]
    report_df = contamination_report(
        documents(spark, texts), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert [tuple(row)[1:] for row in collect_sorted_by_id(report_df)] == list(
        brute_force_contamination(texts, items)
    )
    assert not uses_python_udf(report_df)


def test_short_items_require_full_match_and_rows_are_filtered_by_text_not_id(spark):
    items_df = create_df(
        spark,
        [
            (None, generate_text(1, 10)),
            (2, generate_text(2, 7)),
            (None, generate_text(1, 10)),
        ],
        ITEMS_SCHEMA,
    )
    clean_texts = [
        replace_words(generate_text(1, 10), [9]),
        generate_text(1, 9),
        generate_text(2, 30),
        None,
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [*clean_texts, generate_text(1, 10), generate_text(1, 30)],
            [1, 2, 3, None, 1, None],
        )
    )
    clean_df = drop_contaminated(docs_df, with_clashing_columns(items_df))
    assert [
        row.text for row in collect_sorted_by_id(clean_df)
    ] == clean_texts and clean_df.columns == docs_df.columns


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1, 20)]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        contamination_report(
            documents(spark, []),
            create_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_overlaps_match_brute_force_on_sample_documents(spark, tiny_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = list(
        brute_force_contamination(
            texts,
            [tuple(row.values()) for row in read_input_rows(tiny_dir, "benchmark")],
        )
    )
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(queries.benchmark_overlaps(spark, tiny_dir))
    ] == expected
    assert any(contaminated for contaminated, *_ in expected)
