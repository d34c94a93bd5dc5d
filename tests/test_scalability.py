"""Tests for physical plan properties that matter only at scale, checked with broadcast joins disabled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from parcelwise.cli import available_jobs
from parcelwise.operators import running
from parcelwise.plans import features, orders, report
from parcelwise.sources.schemas import MARKETPLACE_SCHEMAS
from parcelwise.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    run_reference_query,
    read_input_rows,
    write_tables,
)

JOBS = available_jobs()

# Thresholds scaled down so that a few thousand rows are planned like a few billion.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    """Write skewed sample tables where one order, product, seller and customer key each cover a third of the rows."""
    tables = {name: read_input_rows(sample_dir, name) for name in MARKETPLACE_SCHEMAS}
    items = tables["order_items"]
    hot_order_id = run_reference_query("split_dataset", sample_dir)["order_id"][
        0
    ].as_py()
    for rows, column, hot_key in (
        (items[0::3], "order_id", hot_order_id),
        (items[1::3], "product_id", tables["products"][0]["product_id"]),
        (items[2::3], "seller_id", tables["sellers"][0]["seller_id"]),
        (
            tables["market_orders"][::3],
            "customer_id",
            tables["customers"][0]["customer_id"],
        ),
    ):
        for row in rows:
            row[column] = hot_key
    # Use a distinct seller per row so the order remains a hot key after aggregating by seller.
    for index, row in enumerate(items[0::3]):
        row["seller_id"] = f"supplier{index}"
    return write_tables(tmp_path_factory.mktemp("skewed"), n_files=8, **tables)


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        (
            "order_features",
            {"order_id", "product_id", "customer_id", "primary_seller_id"},
        ),
        ("item_outcomes", {"order_id", "product_id"}),
        ("category_metrics", {"product_id"}),
        ("state_metrics", {"customer_id"}),
        ("revenue_by_category", {"order_id"}),
    ],
)
def test_hot_keys_trigger_skew_join_optimization(
    spark, skewed_dir, settings, plan_of, name, hot_keys
):
    settings(LARGE_SCALE_CONF)
    result_df = JOBS[name](spark, skewed_dir)
    assert_same_rows(result_df, run_reference_query(name, skewed_dir))
    plan = plan_of(result_df)
    assert hot_keys <= set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))
    assert "Broadcast" not in plan


def test_skewed_seller_history_is_partitioned_by_seller_and_slice(
    spark, skewed_dir, settings, plan_of
):
    settings(LARGE_SCALE_CONF)
    history_df = features.seller_history_as_of(spark, skewed_dir)
    assert_same_rows(
        history_df, run_reference_query("seller_history_as_of", skewed_dir)
    )
    assert re.search(
        r"hashpartitioning\(primary_seller_id#\d+, slice#", plan_of(history_df)
    )


def test_filters_and_projections_are_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(orders.review_by_lateness(spark, tiny_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,review_score:int>" in plan
    assert "customer_id" not in plan


def test_order_features_scans_order_items_once(spark, skewed_dir, settings, plan_of):
    settings(LARGE_SCALE_CONF)
    result_df = features.order_features(spark, skewed_dir)
    result_df.collect()
    assert len(re.findall(r"FileScan .*order_items", plan_of(result_df))) == 1


def test_seller_timeline_shuffles_items_by_order_once(
    spark, odd_dir, settings, plan_of, monkeypatch
):
    timelines = []

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        timelines.append(df)
        return materialize(df, label)

    settings(LARGE_SCALE_CONF)
    monkeypatch.setattr(running, "materialize", materialize_spy)
    history_cols = ["order_id", "seller_mean_delivery_days", "seller_late_rate"]
    features_df = features.order_features(spark, odd_dir, "as_of")
    assert_same_rows(
        features_df.select(history_cols),
        run_reference_query("seller_history_as_of", odd_dir).select(history_cols),
    )
    timelines[0].collect()
    plan = plan_of(timelines[0])
    assert not re.search(r"hashpartitioning\(order_id#\d+, seller_id#\d+, \d+\)", plan)
    assert re.search(
        r"ReusedExchange .*n_item_rows.*hashpartitioning\(order_id#\d+, \d+\)", plan
    )
    assert not {"customer_id", "order_id"} & set(
        timelines[0].schema["approved"].dataType.names
    )


def test_report_scans_order_items_once(spark, tiny_dir, plan_of, monkeypatch):
    materialized_plans = []

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        materialized_plans.append(plan_of(df))
        return materialize(df, label)

    monkeypatch.setattr(report, "materialize", materialize_spy)
    monkeypatch.setattr(
        report, "concurrently", lambda _, *actions: [action() for action in actions]
    )
    final_plans = [plan_of(df) for df in report.report_tables(spark, tiny_dir).values()]
    assert (
        len(
            re.findall(
                r"FileScan .*order_items", "".join(materialized_plans + final_plans)
            )
        )
        == 1
    )


def test_only_oversized_unparsed_requests_use_python_udf(spark, tiny_dir, plan_of):
    plan = plan_of(JOBS["request_features"](spark, tiny_dir))
    (python_operator,) = re.findall(r".*(?:Python|InArrow).*", plan)
    assert re.search(
        r"read_oversized\(if \(\(isnull\(features#\d+\) AND \(octet_length",
        python_operator,
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|collect_", plan)


@pytest.mark.parametrize(
    "name", ["order_facts", "order_features", "seller_metrics", "csv_ingest_audit"]
)
def test_row_level_jobs_run_in_parallel_in_the_jvm(spark, tiny_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, tiny_dir))
    assert not re.search(
        "Python|InArrow|SinglePartition|Cartesian|NestedLoop|collect_", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_contributions",
        "feature_attribution",
        "attribution_summary",
        "response_json",
        "model_swap_impact",
    ],
)
def test_requests_are_parsed_and_scored_once(spark, tiny_dir, capsys, name):
    JOBS[name](spark, tiny_dir).explain("cost")
    optimized_plan, physical_plan = capsys.readouterr().out.split("== Physical Plan ==")
    assert sum("from_json" in operator for operator in optimized_plan.splitlines()) == 1
    assert (
        len(re.findall(r"ArrowEvalPython \[\w*network", physical_plan))
        == physical_plan.count("read_oversized")
        == 1
    )
