"""Tests for request validation, using Python's JSON parser as the reference, and for scoring responses."""

from __future__ import annotations

import json
import math
import random
import re

import pytest

from parcelwise.feature_spec import FEATURES, FEATURE_CONSTRAINTS
from parcelwise.operators.requests import check_requests
from parcelwise.plans import scoring
from parcelwise.sources.published import OutputFolder
from tests.small_market import at
from tests.support import (
    run_reference_query,
    create_df,
    read_input_rows,
    to_sorted_tuples,
    write_tables,
)

VALID_BODY = json.dumps(dict.fromkeys(FEATURES, 1))


def with_field(name: str, raw_value: str) -> str:
    return VALID_BODY.replace(f'"{name}": 1', f'"{name}": {raw_value}')


def with_extra_field(raw_field: str) -> str:
    return f"{VALID_BODY[:-1]}, {raw_field}}}"


def validate_bodies(spark, bodies) -> list[tuple]:
    requests_df = create_df(
        spark, enumerate(bodies), "request_id bigint, request_body string"
    )
    results = to_sorted_tuples(
        check_requests(requests_df).select("request_id", "violations", "features")
    )
    return [
        (violations, None if violations else values)
        for _, violations, values in results
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def reference_validate_body(body: str) -> tuple:
    try:
        payload = json.loads(
            body, parse_int=float, parse_constant=_reject_json_constant
        )
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "body:malformed", None
    violations, values = [], []
    for name, (is_integer, low, high) in FEATURE_CONSTRAINTS.items():
        value = payload.get(name)
        numeric_match = isinstance(value, str) and re.fullmatch(
            r"(?a)-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value
        )
        if numeric_match or isinstance(value, bool):
            value = float(value)
        if value is None:
            violations.append(f"{name}:missing")
        elif (
            not isinstance(value, float)
            or not math.isfinite(value)
            or (is_integer and value % 1)
        ):
            violations.append(f"{name}:type")
        elif (low is not None and value < low) or (high is not None and value > high):
            violations.append(f"{name}:range")
        values.append(value)
    return (",".join(violations), None) if violations else (None, values)


def test_reports_each_violation_type(spark):
    # Synthetic requests, most of them intentionally invalid.
    cases = {
        VALID_BODY: None,
        f" \n{VALID_BODY}\t": None,
        with_field("n_items", "2.0"): None,
        with_field("n_items", '"1e2"'): None,
        with_field("n_items", "1e300"): None,
        with_field("same_state", "true"): None,
        with_field("same_state", "\nfalse"): None,
        with_field("total_price", "-0.0"): None,
        with_extra_field('"meta": {"n_items": -1, "a": 1, "a": [true, false]}'): None,
        with_extra_field(r'"note": "\true \false: true"'): None,
        with_extra_field(f'"note": "{"x" * 100_000}"'): None,
        with_extra_field('"_seal": 5'): None,
        with_field("n_items", '0, "n_items": 3'): None,
        with_extra_field('"n_items": null'): "n_items:missing",
        VALID_BODY.replace("n_items", "N_items"): "n_items:missing",
        with_field("n_items", "2.5"): "n_items:type",
        with_field("n_items", "-0.5"): "n_items:type",
        with_field("same_state", '"true"'): "same_state:type",
        with_field("same_state", '" true"'): "same_state:type",
        with_field("total_price", "1e999"): "total_price:type",
        with_field("total_price", '{"a": 1, "a": 2}'): "total_price:type",
        with_field("n_items", "false"): "n_items:range",
        with_field("purchase_weekday", "7"): "purchase_weekday:range",
        with_field("seller_late_rate", "1.0000001"): "seller_late_rate:range",
        with_field("category_encoded", "-1"): "category_encoded:range",
        with_extra_field(
            '"n_sellers": 0, "purchase_hour": []'
        ): "purchase_hour:type,n_sellers:range",
        "{}": ",".join(f"{name}:missing" for name in FEATURES),
    }
    for text in (
        '""',
        '"NaN"',
        '"1d"',
        '" 1"',
        '"1\\n"',
        '"+1"',
        '"01"',
        '"1."',
        '"0x1"',
        '"١"',
        "[1]",
    ):
        cases[with_field("estimated_days", text)] = "estimated_days:type"
    malformed = (
        *(
            None,
            "",
            "null",
            "7",
            '""',
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
            f"\ufeff{VALID_BODY}",
        ),
        *(
            VALID_BODY + suffix
            for suffix in (
                " x",
                "}",
                "]",
                VALID_BODY,
                f",{VALID_BODY}",
                ',{"_seal":"0"}]',
                "\0",
            )
        ),
        *(
            with_field("n_items", text)
            for text in ("NaN", "Infinity", "01", "1,", "True", "true1", "-true")
        ),
        with_extra_field('"note": "raw\ttab"'),
    )
    cases.update(dict.fromkeys(malformed, "body:malformed"))
    assert (
        dict(
            zip(cases, (violations for violations, _ in validate_bodies(spark, cases)))
        )
        == cases
    )


def test_validates_requests_exceeding_json_parser_limits(spark):
    # Synthetic requests.
    nested_body = with_extra_field(
        '"deep": ' + '[{"a": ' * 30_000 + "0" + "}]" * 30_000
    )
    valid = [
        nested_body,
        with_extra_field('"n": ' + "7" * 1_200),
        with_extra_field(f'"{"n" * 60_000}": 0'),
    ]
    valid += [
        with_extra_field('"deep": ' + "[" * 1_100 + "]" * 1_100),
        with_field("total_price", "1." + "0" * 1_200),
    ]
    assert validate_bodies(spark, valid) == [(None, [1] * 17)] * len(valid)
    invalid = [
        nested_body.replace("}]", "]}", 1),
        nested_body[:-1],
        nested_body + "{}",
        with_field("n_items", "9" * 1_200),
    ]
    assert [violations for violations, _ in validate_bodies(spark, invalid)] == [
        "body:malformed"
    ] * 3 + ["n_items:type"]


@pytest.mark.parametrize("long_number", [False, True])
def test_fuzzed_requests_match_reference_validator(spark, long_number):
    # Synthetic requests with JSON fragments inserted at random positions.
    tokens = [
        *'{}[]",:\\ \n.-+e019',
        "true",
        "false",
        "null",
        '"1"',
        "NaN",
        "\\u0031",
        "é",
        "",
    ]
    rng = random.Random(5)
    bodies = []
    for _ in range(6_000):
        body = with_extra_field('"tag": ["a true one", {"b": false}]')
        for _ in range(rng.randint(1, 2)):
            offsets = [match.end() for match in re.finditer(r": |$", body)] + [
                rng.randrange(len(body))
            ] * 9
            offset = rng.choice(offsets)
            fragment = "".join(rng.choices(tokens, k=rng.randint(1, 2)))
            body = body[:offset] + fragment + body[offset + rng.randint(0, 1) :]
        bodies.append(
            body.replace("{", f'{{"n": {"7" * 1_200}, ', 1) if long_number else body
        )
    expected = [reference_validate_body(body) for body in bodies]
    assert len({violations for violations, _ in expected}) > 30
    assert dict(zip(bodies, validate_bodies(spark, bodies))) == dict(
        zip(bodies, expected)
    )


def test_rejected_requests_are_published_with_their_bodies(spark, tiny_dir, tmp_path):
    scoring.validate_requests(spark, tiny_dir, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    bodies = {
        row["request_id"]: row["request_body"]
        for row in read_input_rows(tiny_dir, "scoring_requests")
    }
    rejected = {
        row.request_id: row.request_body
        for row in output.read("rejected_requests").collect()
    }
    assert rejected == {
        request_id: body
        for request_id, body in bodies.items()
        if reference_validate_body(body or "")[0]
    }
    assert output.read("valid_requests").count() == len(bodies) - len(rejected)


def test_extreme_request_is_scored_without_affecting_others(spark, tiny_dir, tmp_path):
    # Synthetic requests: one typical, two valid with huge values (the second overflows), and two invalid.
    extreme_bodies = [with_field("n_sellers", value) for value in ("1e100", "1.7e308")]
    bodies = [VALID_BODY, *extreme_bodies, None, with_field("n_items", "1e999")]

    def get_responses(folder: str, n_requests: int) -> list[dict]:
        rows = [
            (request_id, at("01-01"), body)
            for request_id, body in enumerate(bodies[:n_requests])
        ] * 2
        models = read_input_rows(tiny_dir, "model_runs")
        data_dir = write_tables(
            tmp_path / folder, scoring_requests=rows, model_runs=models
        )
        return [
            json.loads(body)
            for *_, body in to_sorted_tuples(scoring.response_json(spark, data_dir))
        ]

    typical, large, extreme, *rejected = get_responses("together", 5)
    assert [typical] == get_responses("alone", 1)
    assert (
        extreme["prediction_delivery_days"]
        == large["prediction_delivery_days"]
        == 5.962
    )
    assert rejected == [{"detail": ["body:malformed"]}, {"detail": ["n_items:type"]}]


def test_response_bodies_match_reference(spark, sample_dir):
    expected = {
        request_id: {"detail": violations.split(",")}
        for request_id, is_valid, _, violations in to_sorted_tuples(
            run_reference_query("validate_requests", sample_dir)
        )
        if not is_valid
    }
    for request_id, _, days, _, _ in to_sorted_tuples(
        run_reference_query("score_requests", sample_dir)
    ):
        expected[request_id] = {
            "prediction_delivery_days": pytest.approx(days),
            "top_contributing_features": [],
        }
    for request_id, _, feature, contribution in to_sorted_tuples(
        run_reference_query("top_contributions", sample_dir)
    ):
        entry = {"feature": feature, "contribution": pytest.approx(contribution)}
        expected[request_id]["top_contributing_features"].append(entry)

    responses = to_sorted_tuples(scoring.response_json(spark, sample_dir))
    assert [
        (request_id, json.loads(body)) for request_id, _, body in responses
    ] == sorted(expected.items())
    assert all(
        is_valid == ("detail" not in expected[request_id])
        for request_id, is_valid, _ in responses
    )
