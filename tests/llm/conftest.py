"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings) -> None:
    settings({"spark.sql.shuffle.partitions": "3"})
