"""License notices in documents, found by an exact containment join with built-in functions only.

A block of text matches a template if it contains at least a threshold share of the template's distinct
words. Words are ordered from rare to frequent over the whole corpus, and three filters then discard
pairs without losing a match (Xiao and others, 2008):

- length: the block must hold as many template words as the template needs;
- prefix: the two must share one of the first few words of each;
- position: from that word on, both must have enough words left.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.frames import (
    evaluate_once,
    rekey_for_skew_join,
    row_key,
    text_or_empty,
)
from parcelwise.llm.license_notices import PHRASES, TEMPLATES
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import build_arrow_table

# Templates are broadcast, so together they may hold only this many words.
MAX_TEMPLATE_WORDS = 50_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A line break ends a block after the end of a sentence or before an empty line, so wrapped lines stay joined.
_BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?][ \r]\n)|(?=[ \t\r]*\n))"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs`` its id and the licenses that its whole text mentions.

    Words are runs of anything but ASCII punctuation, space and control characters, with A to Z
    lower-cased. ``n_words`` counts them, ``n_base`` the places where a phrase stands, ``first_word`` and
    ``last_word`` the first and last such place (from 0, else null), and ``base_labels`` names the phrases.
    ``labels`` adds, for each block, the best of the templates that it matches: by containment, then by
    shared words, and all of them if they tie. ``score`` is the highest containment of a match, else 0.

    Labels are distinct, sorted and joined by commas. A null text is empty, and rows with a repeated or
    null id are each judged by their own text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    notices = [
        (label, set(_tokenize(text)))
        for label, texts in templates.items()
        for text in texts
    ]
    if (
        not notices
        or not all(words for _, words in notices)
        or not all(map(_tokenize, phrases))
    ):
        raise ValueError(
            "There must be a template, and every template and phrase needs a word"
        )
    if sum(len(words) for _, words in notices) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"The templates hold more than {MAX_TEMPLATE_WORDS} words")

    vocabulary = sorted(set().union(*(words for _, words in notices)))
    least_needed = min(_min_overlap(len(words), threshold) for _, words in notices)
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    scanned = materialize(
        _scan_documents(keyed, phrases, vocabulary, least_needed), "license-blocks"
    )
    blocks = scanned.select("key", F.posexplode("blocks").alias("block", "words"))
    matches = _containment_join(
        blocks,
        notices,
        _sort_words_by_frequency(blocks, vocabulary),
        threshold,
        least_needed,
    )

    base_labels = F.col("places.label")
    return scanned.join(
        rekey_for_skew_join(_select_best_labels(matches), "key"), "key", "left"
    ).select(
        F.col("key.id").alias(id_col),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(F.concat(base_labels, F.coalesce("matched", F.array()))).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _min_overlap(size: int, threshold: float) -> int:
    """The fewest shared words whose share of ``size`` reaches the threshold."""
    return next(
        shared
        for shared in range(math.floor(size * threshold), size + 1)
        if shared / size >= threshold
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _phrase_positions(phrase: str, label: str) -> Column:
    """Where ``phrase`` starts among ``words``. Most texts are ruled out before any position is tried."""
    wanted = _tokenize(phrase)
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda at: F.slice("words", at + 1, len(wanted)) == F.lit(wanted),
    )
    possible = F.contains(F.col("joined"), F.lit(" ".join(wanted)))
    found = F.when(possible, starts).otherwise(F.array())
    return F.transform(
        found, lambda at: F.struct(at.alias("start"), F.lit(label).alias("label"))
    )


def _scan_documents(
    docs: DataFrame,
    phrases: Mapping[str, str],
    vocabulary: list[str],
    least_needed: int,
) -> DataFrame:
    """The only pass over the text. Of each block it keeps the words that some template has."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    split = F.transform(
        F.split(lowered, _BLOCK_BREAK_PATTERN),
        lambda block: F.regexp_extract_all(block, F.lit(_WORD_PATTERN), 0),
    )
    relevant = F.transform(
        "split",
        lambda words: F.array_distinct(F.filter(words, lambda w: w.isin(vocabulary))),
    )
    no_places = F.array().cast("array<struct<start: int, label: string>>")
    return (
        docs.select("key", evaluate_once(split).alias("split"))
        .withColumn("words", F.flatten("split"))
        .withColumn("joined", F.array_join("words", " "))
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.concat(
                no_places, *(_phrase_positions(*phrase) for phrase in phrases.items())
            ).alias("places"),
            F.filter(relevant, lambda words: F.size(words) >= least_needed).alias(
                "blocks"
            ),
        )
    )


def _sort_words_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """The template words by the number of blocks that hold them."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _containment_join(
    blocks: DataFrame,
    notices: list[tuple[str, set[str]]],
    order: list[str],
    threshold: float,
    least_needed: int,
) -> DataFrame:
    """Every pair of a block and a template that meets the threshold, once."""
    rank_of = {word: rank for rank, word in enumerate(order)}
    templates, prefixes = [], []
    for template, (label, words) in enumerate(notices):
        ranks, needed = sorted(rank_of[word] for word in words), _min_overlap(
            len(words), threshold
        )
        templates.append({"template": template, "label": label, "wanted": ranks})
        prefix = ranks[: len(ranks) - needed + 1]
        prefixes += [
            {"template": template, "rank": rank, "needed": needed} for rank in prefix
        ]

    def broadcast(rows: list[dict], schema: str) -> DataFrame:
        return F.broadcast(
            blocks.sparkSession.createDataFrame(build_arrow_table(rows, schema))
        )

    # Searching from the frequent end finds most words within a few comparisons.
    frequent_first = F.lit(order[::-1])
    ranks = F.transform(
        "words",
        lambda word: (len(order) - F.array_position(frequent_first, word)).cast("int"),
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - least_needed + 1)
    return (
        blocks.select("key", "block", evaluate_once(F.sort_array(ranks)).alias("ranks"))
        .select("*", F.posexplode(prefix).alias("position", "rank"))
        .join(broadcast(prefixes, "template int, rank int, needed int"), "rank")
        .filter(F.size("ranks") - F.col("position") >= F.col("needed"))
        .join(
            broadcast(templates, "template int, label string, wanted array<int>"),
            "template",
        )
        .withColumn("shared", F.array_intersect("ranks", "wanted"))
        .filter(
            (F.size("shared") >= F.col("needed"))
            & (F.array_min("shared") == F.col("rank"))
        )
        .selectExpr(
            "key",
            "block",
            "label",
            "size(shared) / size(wanted) AS score",
            "size(shared) AS n_shared",
        )
    )


def _select_best_labels(matches: DataFrame) -> DataFrame:
    """Per document, the labels of the best templates of its blocks, and the highest score."""
    tied = matches.groupBy("key", "block", "score", "n_shared").agg(
        F.collect_set("label").alias("labels")
    )
    best = tied.groupBy("key", "block").agg(
        F.max(F.struct("score", "n_shared", "labels")).alias("best")
    )
    return best.groupBy("key").agg(
        F.flatten(F.collect_set("best.labels")).alias("matched"),
        F.max("best.score").alias("score"),
    )
