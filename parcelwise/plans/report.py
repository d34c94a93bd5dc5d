"""Operations report covering margins, sellers, reviews and priority segments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.numeric import weighted_mean
from parcelwise.functions.sql import array_of, aliased_columns
from parcelwise.operators import margins, segments, sellers
from parcelwise.operators import reviews as review_ops
from parcelwise.operators.items import product_catalog, with_product
from parcelwise.operators.orders import order_facts
from parcelwise.session import concurrently
from parcelwise.sources.published import Version, publish
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import read_tables

_INPUTS = (
    "market_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "category_translation",
)


def _seller_tables(items: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    measures = sellers.seller_metrics(items, facts).select(
        "seller_id", *sellers.DESCRIBED_MEASURES
    )
    metrics = materialize(measures, "sellers")
    return {
        "seller_concentration": sellers.concentration(metrics),
        "seller_risk_summary": sellers.risk_summary(sellers.risk_flags(metrics)),
        "seller_describe": sellers.describe_sellers(metrics),
        "seller_order_histogram": sellers.order_histogram(metrics),
    }


def _category_tables(items: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    metrics = materialize(segments.category_metrics(items, facts), "categories")
    focus_categories = segments.focus_categories(metrics)
    return {
        "worst_categories": segments.worst_categories(metrics),
        "focus_categories": focus_categories,
        "focus_category_panel": segments.focus_category_panel(focus_categories),
    }


def report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the report tables by name, computing categorized items, order facts and segment metrics only once."""
    orders, items, payments, reviews, customers, *catalog_tables = read_tables(
        spark, data_dir, *_INPUTS
    )
    item_cols = ("order_id", "seller_id", "category", "price", "freight_value")
    items = materialize(
        with_product(items, product_catalog(*catalog_tables)).select(*item_cols),
        "items",
    )
    facts = materialize(
        order_facts(orders, items, payments, reviews, customers), "facts"
    )
    seller_tables, category_tables, state_metrics = concurrently(
        spark,
        lambda: _seller_tables(items, facts),
        lambda: _category_tables(items, facts),
        lambda: materialize(segments.state_metrics(facts), "states"),
    )
    return {
        "margin_summary": margins.margin_summary(facts),
        "installment_distribution": margins.installment_distribution(payments),
        **seller_tables,
        "review_distribution": review_ops.score_distribution(reviews),
        "review_by_lateness": review_ops.by_lateness(facts),
        **category_tables,
        "focus_states": segments.focus_states(state_metrics),
    }


def _aggregate_headline_rows(
    table: DataFrame, section: str, label: str = "NULL", **aggregates: str
) -> DataFrame:
    """Return one headline row per aggregate over ``table``, which is assumed to be small and may be empty."""
    rows_expr = array_of(
        f"struct('{section}' AS section, '{metric}' AS metric,"
        f" string({label}) AS label, double({agg_expr}) AS value)"
        for metric, agg_expr in aggregates.items()
    )
    return (
        table.coalesce(1)
        .agg(*aliased_columns(rows=rows_expr))
        .selectExpr("inline(rows)")
    )


def headline_figures(report: Version) -> DataFrame:
    """Return the headline metrics, derived from the published tables to keep the two consistent."""

    def select_metrics(section: str, table: str, *metrics: str) -> DataFrame:
        return _aggregate_headline_rows(
            report.read(table), section, **{name: f"max({name})" for name in metrics}
        )

    def select_top_segment(table: str, segment_col: str, metric: str) -> DataFrame:
        top_ranked = report.read(table).filter("rank = 1")
        return _aggregate_headline_rows(
            top_ranked,
            "focus",
            label=f"max({segment_col})",
            **{metric: "max(focus_score)"},
        )

    headline_dfs = (
        select_metrics(
            "margins", "margin_summary", *report.read("margin_summary").columns
        ),
        select_metrics(
            "sellers", "seller_concentration", "n_sellers", "total_orders", "top10_pct"
        ),
        select_metrics(
            "sellers", "seller_risk_summary", "n_late_sellers", "n_low_review_sellers"
        ),
        _aggregate_headline_rows(
            report.read("review_by_lateness"),
            "reviews",
            bad_review_pct=weighted_mean("bad_review_pct", "n_orders"),
            mean_review_late="max(mean_review) FILTER (WHERE is_late)",
            mean_review_on_time="max(mean_review) FILTER (WHERE NOT is_late)",
        ),
        select_top_segment("focus_categories", "category", "top_category"),
        select_top_segment("focus_states", "customer_state", "top_state"),
    )
    return reduce(DataFrame.union, headline_dfs)


def ops_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all report tables as one version, replacing the previous one, and return the headline metrics."""
    return headline_figures(publish(spark, output_dir, report_tables(spark, data_dir)))
