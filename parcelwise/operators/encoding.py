"""Ordinal encoding for categorical string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelwise.feature_spec import CATEGORICAL_SOURCE_COLUMNS
from parcelwise.functions.sql import array_of, text
from parcelwise.operators.running import running_aggregate
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import build_arrow_table

UNSEEN_CODE = -1
# Vocabularies up to this total size are inlined as literals. Larger ones use a distributed ranking and a join.
SMALL_VOCABULARY = 500


@dataclass(frozen=True)
class Vocabulary:
    """A lookup ``table`` of ``feature``, ``value`` and ``code``. If it is small, ``listed`` also holds the values."""

    table: DataFrame
    listed: Mapping[str, Sequence[str]] | None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        source_cols: Mapping[str, str] = CATEGORICAL_SOURCE_COLUMNS,
    ) -> Vocabulary:
        """Assign zero-based codes to each column's distinct non-null values in code-point order.

        ``source_cols`` maps each encoded feature to its source string column.
        """
        stack_args = ", ".join(
            f"'{feature}', {column}" for feature, column in source_cols.items()
        )
        unpivoted = rows.selectExpr(
            f"stack({len(source_cols)}, {stack_args}) AS (feature, value)"
        )
        values = unpivoted.filter("value IS NOT NULL").distinct()
        values_by_feature = _collect_if_small(values)
        if values_by_feature is None:
            ranked = running_aggregate(
                values.selectExpr("*", "1 AS rank"), ["feature"], ["value"], ["rank"]
            )
            codes = ranked.selectExpr("feature", "value", "int(rank - 1) AS code")
            return cls(materialize(codes, "vocabulary"), None)
        entries = (
            {"feature": feature, "value": value, "code": code}
            for feature, categories in values_by_feature.items()
            for code, value in enumerate(categories)
        )
        table = build_arrow_table(entries, "feature string, value string, code int")
        return cls(
            rows.sparkSession.createDataFrame(table).coalesce(1), values_by_feature
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabulary:
        """Restore a fitted vocabulary from its stored ``table``."""
        return cls(table, _collect_if_small(table.select("feature", "value")))

    def encode(
        self,
        rows: DataFrame,
        source_cols: Mapping[str, str] = CATEGORICAL_SOURCE_COLUMNS,
    ) -> DataFrame:
        """Add a column for each encoded feature. Null and unseen values map to :data:`UNSEEN_CODE`."""
        select_exprs = rows.columns
        for feature, column in source_cols.items():
            if self.listed is None:
                lookup = self.table.filter(f"feature = '{feature}'")
                rows = rows.join(
                    lookup.selectExpr(f"value AS {column}", f"code AS {feature}"),
                    column,
                    "left",
                )
                code_expr = feature
            else:
                lookup = array_of(map(text, self.listed.get(feature, ())))
                code_expr = f"int(array_position({lookup}, {column})) - 1"
            select_exprs = [
                *select_exprs,
                f"coalesce({code_expr}, {UNSEEN_CODE}) AS {feature}",
            ]
        return rows.selectExpr(*select_exprs)


def _collect_if_small(values: DataFrame) -> dict[str, list[str]] | None:
    collected_rows = values.take(SMALL_VOCABULARY + 1)
    if len(collected_rows) > SMALL_VOCABULARY:
        return None
    values_by_feature: dict[str, list[str]] = {}
    for feature, value in sorted(collected_rows):
        values_by_feature.setdefault(feature, []).append(value)
    return values_by_feature
