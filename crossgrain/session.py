"""Helpers to create and inspect the Spark session. The deployment always sets the master."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_ROWS_PER_PARTITION = 2_000_000
# Approximate maximum number of rows for one task to sort or hash.
TASK_ROWS = 1_000_000


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings; no job requires them."""
    return (
        SparkSession.builder.appName("crossgrain")
        # A file's arrival date must not depend on the cluster's local time zone.
        .config("spark.sql.session.timeZone", "UTC")
        # Deliveries contain many small files; the 4 MiB default packs only 32 into a task.
        .config("spark.sql.files.openCostInBytes", "256k").config(
            "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
        )
        # Iterative jobs rerun the same stages, so keep their generated code cached.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Capturing the call site costs about a dozen JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (``defaultParallelism``)."""
    return spark.sparkContext.defaultParallelism


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count for ``rows`` when AQE cannot coalesce small partitions."""
    return min(
        get_shuffle_partitions(spark),
        max(get_core_count(spark), rows // _ROWS_PER_PARTITION),
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count needed to use all cores and stay within ``TASK_ROWS`` per task."""
    return max(get_core_count(spark), math.ceil(rows / TASK_ROWS))


def has_low_parallelism(scan_df: DataFrame) -> bool:
    """Return whether a scan can use at most half of the cores, as is common for compressed text."""
    return scan_df.rdd.getNumPartitions() * 2 <= get_core_count(scan_df.sparkSession)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
