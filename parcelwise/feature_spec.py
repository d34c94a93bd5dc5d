"""Specification of the 17 model features: input order, categorical source columns and value constraints."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

DEFAULT_SEED = 42

Target = Literal["delivery_days", "delay_days", "is_late"]
HistoryMode = Literal["all_time", "as_of"]


class DatasetConfig(NamedTuple):
    """Settings needed to reproduce a model's dataset: target, split seed and seller history mode."""

    target: Target = "delivery_days"
    seed: int = DEFAULT_SEED
    history: HistoryMode = "all_time"


class FeatureConstraint(NamedTuple):
    """Valid values for one feature in a prediction request. Bounds are inclusive."""

    whole: bool = False
    low: int | None = None
    high: int | None = None


# Request validation constraints for every feature, in model input order.
FEATURE_CONSTRAINTS = {
    "estimated_days": FeatureConstraint(),
    "approval_delay_hours": FeatureConstraint(),
    "purchase_weekday": FeatureConstraint(whole=True, low=0, high=6),
    "purchase_hour": FeatureConstraint(whole=True, low=0, high=23),
    "purchase_month": FeatureConstraint(whole=True, low=1, high=12),
    "total_price": FeatureConstraint(low=0),
    "total_freight": FeatureConstraint(low=0),
    "n_items": FeatureConstraint(whole=True, low=1),
    "n_sellers": FeatureConstraint(whole=True, low=1),
    "shipping_slack_days": FeatureConstraint(),
    "total_weight_g": FeatureConstraint(low=0),
    "seller_mean_delivery_days": FeatureConstraint(low=0),
    "seller_late_rate": FeatureConstraint(low=0, high=1),
    "same_state": FeatureConstraint(whole=True, low=0, high=1),
    "category_encoded": FeatureConstraint(whole=True, low=0),
    "customer_state_code": FeatureConstraint(whole=True, low=0),
    "seller_state_code": FeatureConstraint(whole=True, low=0),
}

# Maps each encoded feature to its source string column in the feature table.
CATEGORICAL_SOURCE_COLUMNS = {
    "category_encoded": "category_mode",
    "customer_state_code": "customer_state",
    "seller_state_code": "primary_seller_state",
}

FEATURES = tuple(FEATURE_CONSTRAINTS)
NUMERIC_FEATURES = tuple(
    name for name in FEATURES if name not in CATEGORICAL_SOURCE_COLUMNS
)


def validate_features(names: Sequence[str]) -> tuple[str, ...]:
    """Check that ``names`` lists one or more distinct, known features in any order, and return it as a tuple."""
    if not names or len(set(names)) < len(names) or not set(names) <= set(FEATURES):
        raise ValueError(f"Expected distinct names from {FEATURES}, not {names}")
    return tuple(names)


def select_numeric_features(names: Sequence[str]) -> tuple[str, ...]:
    """Return the non-categorical features in ``names``, which are the ones that can have missing values."""
    return tuple(name for name in NUMERIC_FEATURES if name in names)
