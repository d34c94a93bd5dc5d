"""Validate raw JSON prediction requests against the feature specification."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.feature_spec import FEATURES, FEATURE_CONSTRAINTS
from parcelwise.functions.json_text import with_json_numbers
from parcelwise.functions.numeric import is_finite
from parcelwise.functions.sql import array_of, double, aliased_columns

IS_VALID = "violations IS NULL"

_RULES = array_of(
    f"struct('{name}' AS name, {is_integer} AS whole, {double(low)} AS low, {double(high)} AS high)"
    for name, (is_integer, low, high) in FEATURE_CONSTRAINTS.items()
)
# Loop over the rules, because unrolling them per feature generates code too large for the JIT compiler.
_VIOLATIONS_EXPR = f"""transform({_RULES}, (rule, i) -> CASE
    WHEN features[i] IS NULL THEN rule.name || ':missing'
    WHEN NOT {is_finite('features[i]')} THEN rule.name || ':type'
    WHEN rule.whole AND features[i] != rint(features[i]) THEN rule.name || ':type'
    WHEN features[i] < rule.low OR features[i] > rule.high THEN rule.name || ':range' END)"""


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop duplicate requests. Duplicates are identical rows, so they combine map-side before the shuffle."""
    return requests_df.distinct()


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Validate ``request_body`` in a batch or streaming DataFrame, adding ``violations`` and ``features``.

    ``violations`` is null for a valid request. Otherwise it is 'body:malformed' or a comma-separated
    list of 'NAME:missing', 'NAME:type' or 'NAME:range' for each invalid feature, in feature order.
    ``features`` is the array of values in that order, all null for a rejected request.
    ``request_body`` is retained only for rejected requests.
    """
    parsed_df = with_json_numbers(
        requests_df, "request_body", FEATURES, "features"
    ).select(
        "*",
        *aliased_columns(
            faults=f"if(features IS NULL, 'body:malformed', array_join({_VIOLATIONS_EXPR}, ','))"
        ),
    )
    result_expr = f"""struct(
        if(faults = '', NULL, request_body) AS request_body,
        if(faults = '', NULL, faults) AS violations,
        if(faults = '', features, array_repeat(double(NULL), {len(FEATURES)})) AS features)"""
    passthrough_cols = (
        column for column in requests_df.columns if column != "request_body"
    )
    # The inline() generator blocks predicate pushdown, so filtering on the result does not reparse the JSON.
    return parsed_df.selectExpr(*passthrough_cols, f"inline(array({result_expr}))")


def valid_requests(checked_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation, without their raw body."""
    return checked_df.filter(IS_VALID).drop("request_body", "violations")


def rejected_requests(checked_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw body and violations."""
    return checked_df.filter(f"NOT {IS_VALID}").drop("features")


def validation_summary(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the validation status, violation count and violations for each request."""
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).selectExpr(
        "request_id",
        f"{IS_VALID} AS is_valid",
        f"if({IS_VALID}, 0, size(split(violations, ','))) AS n_violations",
        "violations",
    )


def feature_columns(valid_df: DataFrame) -> DataFrame:
    """Expand the ``features`` array of valid requests into one double column per feature."""
    feature_exprs = (
        f"features[{index}] AS {name}" for index, name in enumerate(FEATURES)
    )
    return valid_df.selectExpr("request_id", *feature_exprs)


def violation_counts(checked_df: DataFrame) -> DataFrame:
    """Count violations by field and reason, with first-seen and last-seen timestamps."""
    return (
        checked_df.selectExpr("received_at", "explode(split(violations, ',')) AS entry")
        .groupBy(
            *aliased_columns(
                field="split_part(entry, ':', 1)", reason="split_part(entry, ':', 2)"
            )
        )
        .agg(
            *aliased_columns(
                n_requests="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
    )
