"""Benchmark passages in training documents, found by spaced seeds with built-in functions only.

The positions of a window are dealt into ``max_substitutions + 2`` interleaved strands, and every mask
keeps two strands and ignores the rest. The substitutions cannot touch all strands but one, so a window
that matches within the tolerance has the same hash under at least one mask: no match is lost. Hashes of
the corpus pass a Bloom filter of fixed size, join those of the benchmark, and are verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.frames import (
    broadcast_if_small,
    column,
    evaluate_once,
    rekey_for_skew_join,
    row_key,
    text_or_empty,
    temp_column_name,
)
from parcelwise.sources.scratch import materialize

# The Bloom filter has at most 2^20 rows of two longs, whatever the size of the benchmark.
_BLOOM_INDEX_BITS = 20


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` words in a row agree but for ``max_substitutions``.

    A shorter item must occur whole and exactly, and one of under ``min_words`` proves nothing. Words
    are lower-cased runs of letters and digits.
    """

    window: int = 13
    max_substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not (
            0 <= self.max_substitutions <= self.window - 2
            and 1 <= self.min_words <= self.window
        ):
            raise ValueError(f"Not a usable rule: {self}")

    @property
    def masks(self) -> list[list[int]]:
        """For each seed, the positions of the window that it keeps."""
        n_strands = self.max_substitutions + 2
        kept_strands = combinations(range(n_strands), 2)
        return [
            [at for at in range(self.window) if at % n_strands in kept]
            for kept in kept_strands
        ]


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs`` its id and how it overlaps ``benchmark``, a table of ``item_id`` and ``text``.

    The columns are ``contaminated``, ``n_overlap_words`` (under any matching window),
    ``min_substitutions`` (null if clean) and the sorted ``item_ids``. A window that several items
    share is put down to the smallest id. Null and empty texts on either side match nothing, and rows
    with a repeated or null id are each judged by their own text.
    """
    matches = _find_matching_windows(docs, benchmark, rule, id_col, text_col)
    earlier = (
        Window.partitionBy("key")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fresh = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(earlier)), F.lit(0)
    )
    overlaps = (
        matches.distinct()
        .withColumn("fresh", fresh)
        .groupBy("key")
        .agg(
            F.sum("fresh").alias("n_overlap_words"),
            F.min("substitutions").alias("min_substitutions"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        docs.select(row_key(id_col, text_col).alias("key"))
        .join(rekey_for_skew_join(overlaps, "key"), "key", "left")
        .select(
            F.col("key.id").alias(id_col),
            F.col("n_overlap_words").isNotNull().alias("contaminated"),
            F.coalesce("n_overlap_words", F.lit(0)).alias("n_overlap_words"),
            "min_substitutions",
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`contamination_report` finds clean."""
    key = temp_column_name()
    matches = _find_matching_windows(docs, benchmark, rule, id_col, text_col)
    tainted = materialize(
        matches.select(F.col("key").alias(key)).distinct(), "contaminated"
    )
    return docs.join(
        broadcast_if_small(tainted),
        row_key(id_col, text_col) == F.col(key),
        "left_anti",
    )


def _word_hashes(text_col: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(text_or_empty(text_col)), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )
    return evaluate_once(F.transform(words, lambda word: F.xxhash64(word)))


def _seed_hashes(masks: list[list[int]]) -> Column:
    """The hashes, one per mask, of the ``words`` from ``start`` on."""
    kept = ([F.get("words", F.col("start") + at) for at in mask] for mask in masks)
    return F.array(
        *(F.xxhash64(F.lit(number), *words) for number, words in enumerate(kept))
    )


def _bloom_word_index() -> Column:
    return F.shiftrightunsigned("seed", 64 - _BLOOM_INDEX_BITS)


def _bloom_bit_mask() -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))" for n in range(3)
        )
    )


def _benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """The seeds of every distinct window, and of every short item as a whole."""
    items = benchmark.select("item_id", _word_hashes("text").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - rule.window, F.lit(0)))
    windows = (
        items.filter(F.size("words") >= rule.min_words)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start") + 1, rule.window).alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("start", F.lit(0))
    )
    short = F.size("words") < rule.window
    seeds = F.when(short, _seed_hashes([list(range(rule.min_words))])).otherwise(
        _seed_hashes(rule.masks)
    )
    return windows.select(
        F.explode(seeds).alias("seed"),
        F.col("words").alias("wanted"),
        "item_id",
        short.alias("short"),
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, id_col: str, text_col: str
) -> DataFrame:
    """``key``, ``item_id``, ``start``, ``stop`` and ``substitutions``, once for each seed that hit."""
    wanted = materialize(_benchmark_seeds(benchmark, rule), "seeds")
    bloom = wanted.groupBy(_bloom_word_index().alias("cell")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    seeds = _seed_hashes(rule.masks)
    if not wanted.filter("short").isEmpty():
        seeds = F.concat(seeds, _seed_hashes([list(range(rule.min_words))]))

    hits = (
        docs.select(
            row_key(id_col, text_col).alias("key"), column(text_col).alias("text")
        )
        .select("key", _word_hashes("text").alias("words"))
        .filter(F.size("words") >= rule.min_words)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - rule.min_words))
        )
        .withColumn("seed", F.explode(seeds))
        .join(F.broadcast(bloom), _bloom_word_index() == F.col("cell"))
        .filter(F.col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask())
        .select(
            "key",
            "start",
            "seed",
            F.slice("words", F.col("start") + 1, rule.window).alias("found"),
        )
        .join(wanted, "seed")
    )
    differing = F.size(
        F.filter("wanted", lambda word, at: ~word.eqNullSafe(F.get("found", at)))
    )
    tolerance = F.when(F.col("short"), 0).otherwise(rule.max_substitutions)
    return (
        hits.withColumns(
            {"substitutions": differing, "stop": F.col("start") + F.size("wanted")}
        )
        .filter(
            (F.size("found") >= F.size("wanted"))
            & (F.col("substitutions") <= tolerance)
        )
        .select("key", "item_id", "start", "stop", "substitutions")
    )
