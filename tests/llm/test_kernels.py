"""Test the NumPy kernels against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcelwise.llm.arrays import bounded_slices, sliding_minimum, span_mask
from parcelwise.llm.blocks import Inbox, pack_messages
from parcelwise.llm.texts import WordSpans, rolling_hashes

quick_settings = settings(
    max_examples=60,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@quick_settings
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0e\x00abé ", max_size=30), max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    words = WordSpans.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@quick_settings
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 11))
def test_rolling_hash_and_minimum_depend_only_on_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert sliding_minimum(np.array(values), width).tolist() == list(map(min, windows))


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5)), max_size=8))
def test_span_mask_is_the_union_of_the_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {i for start, length in spans for i in range(start, start + length)}
    assert set(np.flatnonzero(span_mask(starts, starts + lengths, 25))) == expected


@quick_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(-(2**63), 2**63 - 1)), max_size=20
    )
)
def test_packed_messages_round_trip_for_each_recipient(entries):
    recipients, values = np.array(sorted(entries), np.int64).reshape(-1, 2).T.copy()
    messages = pack_messages(
        7, recipients, packed=values, plain=values.astype(np.uint16)
    )
    for i, recipient in enumerate(messages["recipient"].to_pylist()):
        inbox = Inbox(recipient, messages[i : i + 1])
        expected = values[recipients == recipient]
        assert inbox.read("packed").tolist() == expected.tolist()
        assert (
            inbox.read("plain", np.uint16).tolist()
            == expected.astype(np.uint16).tolist()
        )
        assert inbox.senders.tolist() == [7] * len(expected)
    assert sum(messages["size"].to_pylist()) == len(entries)


def test_oversized_row_gets_its_own_slice():
    slices = bounded_slices(np.array([2, 2, 9, 0, 0, 0, 1]), max_size=4, max_rows=3)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
