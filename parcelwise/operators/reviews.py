"""Review score distribution and review metrics by delivery delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from parcelwise.functions.numeric import percent
from parcelwise.functions.sql import double, aliased_columns


def score_distribution(reviews_df: DataFrame) -> DataFrame:
    """Return the count and percentage of reviews per score. Null scores count only in the denominator."""
    return (
        reviews_df.filter("review_score IS NOT NULL")
        .groupBy("review_score")
        .agg(*aliased_columns(n_reviews="count(*)"))
        .withColumn(
            "n_all", reviews_df.agg(*aliased_columns(n_all="count(*)")).scalar()
        )
        .select(
            "review_score",
            "n_reviews",
            *aliased_columns(review_pct=percent("n_reviews", "n_all")),
        )
    )


def _review_measures() -> list[Column]:
    return aliased_columns(
        n_orders="count(*)",
        n_reviewed="count(review_score)",
        mean_review="avg(review_score)",
    )


def by_lateness(order_reviews_df: DataFrame) -> DataFrame:
    """Aggregate review metrics by ``is_late``. The bad-review denominator includes unreviewed orders."""
    return order_reviews_df.groupBy("is_late").agg(
        *_review_measures(),
        *aliased_columns(bad_review_pct=percent("count_if(bad_review)", "count(*)")),
    )


def by_delay_bucket(
    order_reviews_df: DataFrame, edges: tuple[float, float, float] = (-7, 0, 7)
) -> DataFrame:
    """Aggregate review metrics by delay bucket. ``edges`` are inclusive upper bounds, in days of delay."""
    very_early_max, on_time_max, late_max = map(double, edges)
    bucket_expr = f"""CASE WHEN delay_days <= {very_early_max} THEN 'very_early'
                      WHEN delay_days <= {on_time_max} THEN 'on_time'
                      WHEN delay_days <= {late_max} THEN 'late'
                      ELSE 'very_late' END"""
    known_delay_df = order_reviews_df.filter("delay_days IS NOT NULL")
    return known_delay_df.groupBy(*aliased_columns(bucket=bucket_expr)).agg(
        *_review_measures()
    )
