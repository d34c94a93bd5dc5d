"""Test license scanning against hand-labelled texts and brute-force containment of all block-template pairs."""

import random
import re

import pytest

from parcelwise.llm import queries
from parcelwise.llm.license_notices import PHRASES
from parcelwise.llm.license_scan import scan_licenses
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import read_input_rows


def phrase_columns(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_words(max_words):
        return set(
            rng.choices(
                vocabulary,
                [1 / rank for rank in range(1, 31)],
                k=rng.randint(4, max_words),
            )
        )

    templates = {f"label{i}": sample_words(20) for i in range(15)}
    blocks = [[sample_words(25) for _ in range(3)] for _ in range(200)]
    docs = documents(
        spark, [" filler.\n".join(map(" ".join, doc_blocks)) for doc_blocks in blocks]
    )
    rows = collect_sorted_by_id(
        scan_licenses(
            docs,
            {label: [" ".join(words)] for label, words in templates.items()},
            {},
            threshold,
        )
    )
    for row, doc_blocks in zip(rows, blocks, strict=True):
        labels, score = set(), 0
        for block in doc_blocks:
            overlaps = {
                label: (len(block & words) / len(words), len(block & words))
                for label, words in templates.items()
            }
            if (best := max(overlaps.values()))[0] >= threshold:
                labels = labels | {
                    label for label in overlaps if overlaps[label] == best
                }
                score = max(score, best[0])
        assert (row.labels, row.score) == (",".join(sorted(labels)), score)


def test_labels_notices_and_handles_edge_cases(spark):
    wrapped_notice = "Licensed under the GNU Lesser General\nPublic License, version 3.\r\nALL RIGHTS RESERVED"
    expected_labels = {
        None: "",
        "": "",
        "CC-BY-NC, cc by nc\n\ncc by ncé": "cc-by-nc",
        "Found under the.\nMIT license": "mit",
        "under the MİT license": "",
        wrapped_notice: "all-rights-reserved,lgpl-3",
        "This is offered under version 3 of the GNU General Public License": "gpl-3",
        "All of it.\nThe rights\n\nare reserved.": "",
        generate_text(0, 200_000) + " Apache License, Version 2": "apache-2",
    }
    texts = [*expected_labels, "cc by nc", "cc by nc"]
    result_df = scan_licenses(
        with_clashing_columns(
            documents(spark, texts, [*range(len(expected_labels)), None, None])
        )
    )
    rows = collect_sorted_by_id(result_df)
    assert [tuple(row)[1:6] for row in rows] == list(map(phrase_columns, texts))
    assert [row.labels for row in rows] == [
        *expected_labels.values(),
        "cc-by-nc",
        "cc-by-nc",
    ]
    assert [row.score for row in rows[4:8]] == [0, 1, 8 / 9, 0]
    assert not uses_python_udf(result_df)


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), {"none": ["..."]})


def test_license_findings_on_sample_documents(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    rows = collect_sorted_by_id(queries.license_findings(spark, sample_dir))
    assert [tuple(row)[1:6] for row in rows] == list(map(phrase_columns, texts))
    assert ["gpl-3" in row.labels for row in rows] == [
        "General Public License" in text for text in texts
    ]
