"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Column names that operators use internally or that need quoting.
CLASHING_NAMES = [
    "block",
    "order",
    "others",
    "spread",
    "key",
    "node",
    "root",
    "words",
    "row",
    "id",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1234 !!",
    "\x00\x01",
    "日本語 のテキスト 😀",
    "a b c",
    "İ ſ K",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha vo né dü pi gor el"
) -> str:
    """Generate random words from a vocabulary large enough that repeated 5-grams are unlikely."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Sequence[int], tag: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by new ones."""
    return " ".join(
        f"new{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence | None = None
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` are given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'{name}!' AS `{name}`" for name in CLASHING_NAMES))


def preserves_clashing_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == f"{name}!" for row in rows for name in CLASHING_NAMES
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect all rows in ascending id order, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
