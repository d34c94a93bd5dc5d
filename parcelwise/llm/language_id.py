"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.arrays import find_sorted_indices, concat_ranges
from parcelwise.llm.frames import (
    column,
    limit_arrow_batches,
    text_or_empty,
    with_struct_fields,
)
from parcelwise.llm.texts import bounded_batches, to_code_points, to_strings

UNDETERMINED = "und"
# Profiles are serialized to every task. This limit bounds their size and catches a wrong label column.
MAX_LANGUAGES = 1_000
_BATCH_BYTES = 1 << 20
# A trigram uses up to 54 bits of the sort key, leaving 10 bits for the row index.
_BATCH_ROWS = 1 << 10
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language in descending order of frequency, each packed as three 21-bit code points.

    ``size`` is both the maximum profile length and the penalty for an n-gram missing from a profile.
    """

    grams: Mapping[str, Sequence[int]]
    size: int


def fit_language_profiles(
    docs: DataFrame,
    size: int = 1_000,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per language from labelled texts.

    Rows with no label or no letters are ignored, duplicate rows are counted each time, and ties
    are broken by code point order.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.select(
        text_or_empty(text_col).alias("text"),
        column(lang_col).cast("string").alias("lang"),
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles = (
        labelled.dropna()
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= size)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(dict(sorted(profiles)), size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_size: int = 300,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, using the top ``document_size`` n-grams of each full text.

    The score is 1 minus the out-of-place distance divided by its maximum, so it ranges from 0 to 1.
    Ties go to the language that sorts first. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if ``profiles`` is empty. Does not trigger a shuffle.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = bounded_batches(texts, _BATCH_BYTES, _BATCH_ROWS)
        return pa.concat_arrays(
            [
                _find_nearest_profile(texts[rows], profiles, document_size)
                for rows in batches
            ]
        )

    limit_arrow_batches(docs.sparkSession)
    return with_struct_fields(
        docs, predict_language(text_or_empty(text_col)), ["lang_pred", "score"]
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.4,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at least ``min_score`` for any fitted language.

    Texts with no letters are always dropped. If ``profiles`` is empty, all other rows are kept.
    """
    docs_with_letters = docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    if not profiles.grams:
        return docs_with_letters
    packed = docs_with_letters.select(
        column(text_col).alias("text"), F.struct("*").alias("row")
    )
    return (
        identify_language(packed, profiles)
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )


def _count_ngrams(
    strings: list[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams of lower-cased words per group and return sorted (group, n-gram, count) arrays.

    A word is a run of letters and combining marks, padded with a space on each side.
    """
    code_points, offsets = to_code_points([f" {string.lower()} " for string in strings])
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        point
        for point in distinct_code_points
        if unicodedata.category(chr(point))[0] in "LM"
    ]
    alphabet = np.array([0, ord(" "), *letters])
    bits = len(alphabet).bit_length()
    key_dtype = (
        np.uint32 if 3 * bits + int(group_ids.max()).bit_length() <= 32 else np.uint64
    )
    code_lookup = np.full(distinct_code_points[-1] + 1, _WORD_BOUNDARY, key_dtype)
    code_lookup[letters] = np.arange(2, len(alphabet))

    codes = code_lookup[code_points]
    in_word = codes != _WORD_BOUNDARY
    unigrams = (
        np.repeat(group_ids.astype(key_dtype) << 3 * bits, np.diff(offsets))
        | codes << 2 * bits
    )
    bigrams = unigrams[:-1] | codes[1:] << bits
    trigrams = bigrams[:-1] | codes[2:]
    valid_ngrams = [
        unigrams[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    ]
    keys, counts = np.unique(np.concatenate(valid_ngrams), return_counts=True)
    ngrams = np.zeros(len(keys), np.int64)
    for position in (2, 1, 0):
        ngrams = (
            ngrams << _CODE_POINT_BITS
            | alphabet[keys >> position * bits & (1 << bits) - 1]
        )
    return (keys >> 3 * bits).astype(np.int64), ngrams, counts


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_batches(batch["text"], _BATCH_BYTES, _BATCH_ROWS):
            labels = batch["lang"][rows].dictionary_encode()
            group_ids, ngrams, counts = _count_ngrams(
                to_strings(batch["text"][rows]), labels.indices.to_numpy()
            )
            yield pa.record_batch(
                {"lang": labels.dictionary.take(group_ids), "gram": ngrams, "n": counts}
            )


def _find_nearest_profile(
    texts: pa.Array, profiles: LanguageProfiles, document_size: int
) -> pa.Array:
    strings, n_docs = to_strings(texts), len(texts)
    doc_indices, ngrams, counts = _count_ngrams(strings, np.arange(n_docs))
    frequency_order = np.argsort((doc_indices << 32) - counts, kind="stable")
    ranks = concat_ranges(0, np.bincount(doc_indices, minlength=n_docs))
    in_top_k = ranks < document_size
    doc_indices = doc_indices[in_top_k]
    ranks = ranks[in_top_k]
    encoded = pa.array(ngrams[frequency_order[in_top_k]]).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    ngram_indices = encoded.indices.to_numpy()

    max_distance = (
        np.maximum(np.bincount(doc_indices, minlength=n_docs), 1) * profiles.size
    )
    has_letters = np.array([any(map(str.isalpha, string)) for string in strings])
    best_languages = np.full(n_docs, UNDETERMINED, object)
    best_scores = np.full(n_docs, -1.0)
    for language, profile in sorted(profiles.grams.items()):
        profile_ngrams, profile_ranks = np.unique(profile, return_index=True)
        match_indices = find_sorted_indices(profile_ngrams, ngrams)
        expected_ranks = np.where(
            match_indices < 0, -profiles.size, profile_ranks[match_indices]
        )[ngram_indices]
        distance = np.bincount(
            doc_indices,
            np.minimum(np.abs(ranks - expected_ranks), profiles.size),
            n_docs,
        )
        score = 1 - distance / max_distance
        is_better = has_letters & (score > best_scores)
        best_languages[is_better], best_scores[is_better] = language, score[is_better]
    return pa.StructArray.from_arrays(
        [pa.array(best_languages, pa.string()), pa.array(np.maximum(best_scores, 0))],
        ["lang_pred", "score"],
    )
