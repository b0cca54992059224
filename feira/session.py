"""Spark session setup, default configuration and concurrent job execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.feira.maxGroupRows"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Shuffle sizing tiers: (on-disk bytes per partition, max partitions). Small tables get small partitions so that skewed
# keys are detectable. For the largest tables, the overhead of more partitions would exceed the cost of spilling.
PARTITION_SIZES = ((2 * 2**20, 200), (128 * 2**20, 100_000))

_SHUFFLE_CONFIG_LOCK = threading.Lock()

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows that share a key compress very well, so partition sizes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Unlike legacy INT96, this encoding has min/max statistics, which enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Limit Python worker memory: a batch of 10,000 long strings would otherwise be too large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Duplicate keys are valid JSON. Keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Operators that sort or buffer a group split it across tasks when it exceeds this row count.
    MAX_GROUP_ROWS: "1000000",
}


def build_session(
    app_name: str = "feira",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for the CLI and tests. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Streaming plans the same queries for every micro-batch, so keep their generated code cached.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or buffer."""
    return int(spark.conf.get(MAX_GROUP_ROWS, RUNTIME_DEFAULTS[MAX_GROUP_ROWS]))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before AQE coalesces small partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_SHUFFLE_PARTITIONS)
    )


def tune_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Scale initial shuffle partitions to the largest table read, unless ``spark.sql.shuffle.partitions`` is set."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None:
        return
    partition_counts = (
        min(table_bytes // partition_bytes, max_partitions)
        for partition_bytes, max_partitions in PARTITION_SIZES
    )
    target_partitions = max(*partition_counts, spark.sparkContext.defaultParallelism)
    with _SHUFFLE_CONFIG_LOCK:
        if target_partitions > int(spark.conf.get(_INITIAL_PARTITIONS, None) or 0):
            spark.conf.set(_INITIAL_PARTITIONS, target_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that one job's straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group and tags. Waits for all of them before returning or raising.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
