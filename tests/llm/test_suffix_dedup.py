"""Test external suffix sorting and byte-level deduplication against in-memory reference implementations."""

import hashlib
import mmap
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from parcelwise.llm import queries
from parcelwise.llm.external import ExternalPriorityQueue, Workspace
from parcelwise.llm.induced_sort import sort_suffixes
from parcelwise.llm.suffix_dedup import remove_repeated_bytes
from parcelwise.llm.suffix_repeats import PADDING_BYTES, find_repeat_starts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_input_rows


def brute_force_byte_dedup(texts, width):
    """Yield the removed spans and retained bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + width])
        for data in encoded
        for i in range(len(data) - width + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[hash(data[i : i + width])] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)], retained


def extract_dedup_results(rows):
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept)) for row in rows
    ]


def test_external_queue_sorts_beyond_open_run_limit(tmp_path):
    keys = np.random.default_rng(0).integers(0, 500, 3_000)
    queue = ExternalPriorityQueue(Workspace(str(tmp_path), batch=8))
    for chunk in np.split(keys, 600):
        queue.push(chunk.astype([("key", np.int64)]))
    assert np.concatenate(
        [records["key"] for records in queue.drain()]
    ).tolist() == sorted(keys)


@pytest.mark.parametrize("batch", [1, 5, 1_000])
@pytest.mark.parametrize("max_lcp", [3, 1_000])
def test_suffix_and_lcp_arrays_match_brute_force(tmp_path, batch, max_lcp):
    rng = np.random.default_rng(batch)
    fibonacci = [[1], [1, 2]]
    while len(fibonacci[-1]) < 100:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        [],
        [1] * 70,
        [2, 1] * 30,
        list(range(1, 50)),
        list(range(50, 0, -1)),
        fibonacci[-1],
        [2**31 - 1, 1] * 3,
    ]
    texts += [
        rng.integers(1, size, 40).tolist() * copies
        for size in (3, 5, 99)
        for copies in (1, 3)
    ]
    for text in ([*symbols, 0] for symbols in texts):
        actual = sort_suffixes(
            np.array(text, np.int32), max_lcp, Workspace(str(tmp_path), batch)
        )
        order = sorted(range(len(text)), key=lambda i: text[i:])
        lcp_lengths = [
            len(os.path.commonprefix([text[i:], text[j:]]))
            for i, j in zip(order, order[1:])
        ]
        assert actual["position"].tolist() == order
        assert actual["lcp"].tolist() == [
            0,
            *(min(length, max_lcp) for length in lcp_lengths),
        ]


def test_sort_peak_memory_is_well_below_suffix_array_size(tmp_path):
    workspace = Workspace(str(tmp_path), batch=2_048)
    text = workspace.array(600_001, np.int32)
    text[:-1] = np.tile(np.random.default_rng(1).integers(1, 5, 300_000), 2)
    tracemalloc.start()
    suffixes = sort_suffixes(text, 50, workspace)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert isinstance(text.base.obj, mmap.mmap) and peak_bytes < suffixes.nbytes / 3
    assert np.array_equal(np.sort(suffixes["position"]), np.arange(len(text)))
    # Sorted suffixes are strictly increasing by (first symbol, rank of the remaining suffix).
    ranks = np.argsort(suffixes["position"])
    starts = suffixes["position"][1:]
    assert (
        np.diff(text[starts].astype(np.int64) * len(text) + ranks[starts + 1]) > 0
    ).all()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("width", [1, 2, 5, 20, 70])
def test_repeats_in_shard_do_not_cross_segment_boundaries(width):
    rng = np.random.default_rng(width)
    for alphabet_size in (1, 2, 256):
        source = rng.integers(0, alphabet_size, 300).astype(np.uint8)
        segments = [
            source[start : start + width + extra_len].copy()
            for start, extra_len in rng.integers(0, 80, (7, 2))
        ]
        for segment in segments:
            segment[rng.integers(len(segment))] = 1
        ends, text = np.cumsum(list(map(len, segments))), np.concatenate(
            [*segments, np.zeros(PADDING_BYTES, np.uint8)]
        )
        starts = [
            i
            for end, segment in zip(ends, segments)
            for i in range(end - len(segment), end - width + 1)
        ]
        counts = Counter(text[i : i + width].tobytes() for i in starts)
        actual = np.concatenate(
            list(find_repeat_starts(text, ends, width, Workspace(None, batch=16)))
        )
        assert sorted(actual) == [
            i for i in starts if counts[text[i : i + width].tobytes()] > 1
        ]


@pytest.mark.parametrize("max_contexts", [10**9, 5, 0])
def test_matches_brute_force_across_shards_regardless_of_anchor_partitioning(
    spark, tmp_path, max_contexts
):
    passage = generate_text(0, 15)
    texts = [
        f"{generate_text(seed, 9)} {passage[seed % 40 :]} {generate_text(seed % 7, 3)}"
        for seed in range(1, 90)
    ]
    texts += (
        EDGE_CASE_TEXTS
        + [passage] * 9
        + [
            "z" * 40,
            "y" * 41,
            "ab" * 3_000,
            generate_text(99, 25_000),
            "é" * 30 + "è" * 30,
        ]
    )
    docs = documents(spark, texts)
    workspace = Workspace(str(tmp_path), batch=256)
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            docs, 40, max_contexts=max_contexts, workspace=workspace, block_bytes=30_000
        )
    )
    assert extract_dedup_results(rows) == list(brute_force_byte_dedup(texts, 40))
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    texts = ["abcdefgh", "abcdefgh", "--cdefg+", "defg", "h..."]
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            with_clashing_columns(documents(spark, texts, [1, 1, 2, 3, None])), 5
        )
    )
    assert extract_dedup_results(rows) == [
        ([(0, 8)], b""),
        ([(0, 8)], b""),
        ([(2, 7)], b"--+"),
        ([], b"defg"),
        ([], b"h..."),
    ]
    assert [row.text for row in rows] == texts and preserves_clashing_columns(rows)


@pytest.mark.parametrize("texts", [[], [None], ["short"]])
def test_handles_empty_null_or_short_input(spark, texts):
    assert extract_dedup_results(
        remove_repeated_bytes(documents(spark, texts)).collect()
    ) == list(brute_force_byte_dedup(texts, 400))


def test_sample_document_digests_match_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for text, (spans, retained) in zip(texts, brute_force_byte_dedup(texts, 400))
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            queries.repeated_byte_strings(spark, sample_dir)
        )
    ] == expected
