"""Spark session configuration, and a helper for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16

# These settings affect speed and memory use only, never results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One feature build alone generates about as many classes as the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs several JVM calls for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# The request streams keep every processed ID in state, so use RocksDB to store it off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SQL_DEFAULTS = {
    # Joins on seller, product or customer rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small partitions to be coalesced before they are cached and written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **STATE_STORE_DEFAULTS,
    # The JVM does not JIT-compile longer methods, so wide rows are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or by the launcher override the defaults."""
    builder = SparkSession.builder.appName("parcelwise")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` for the SQL settings that are not already set."""
    current_conf = spark.conf.getAll
    for key, value in defaults.items():
        if key not in current_conf:
            spark.conf.set(key, value)


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
