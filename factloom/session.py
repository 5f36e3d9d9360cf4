"""Spark session configuration and parallelism helpers."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# High-degree entities skew joins against dictionaries and vectors. Adaptive execution splits the skewed
# partitions; the first setting lets it do so even when an aggregation on the same key follows.
# The third caps the Arrow batch size so that wide rows do not exhaust off-heap memory.
# With simplified tracebacks enabled, DataFrame UDFs and RDD functions would use separate Python worker pools.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled": "false",
}
# Iterative jobs build thousands of columns, and recording the call site of each would take as long as planning them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings to ``spark`` without overriding explicitly configured values."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. On a cluster, master, memory and checkpoint directory come from ``spark-submit``."""
    return apply_defaults(
        SparkSession.builder.config(
            map={**STARTUP_SETTINGS, **(settings or {})}
        ).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Compute the number of tasks (at least two) to split ``total_size`` across.

    Uses a multiple of the core count to stay within ``max_per_task``, or fewer tasks to meet ``min_per_task``.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        2,
        min(
            total_size // min_per_task,
            cores * math.ceil(total_size / max_per_task / cores),
        ),
    )


def create_non_adaptive_session(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Create a new session with the settings of ``spark``, tuned for a long chain of already balanced shuffles.

    Disables adaptive execution and constraint propagation: replanning and filter inference gain nothing there.
    """
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            # A session can hold context-level settings passed to its builder after startup; these cannot be set.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores before CPU-heavy work, unless ``df`` already has enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
