"""Spark session configuration and a helper for running jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Sales data is about 15x larger in memory than in Parquet. With Spark's default partition sizes, a
# single sort or aggregation task would need gigabytes of memory.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Target Parquet input per shuffle partition, equal to about 128 MB of sales data in memory.
PARQUET_BYTES_PER_PARTITION = 8 * 1024 * 1024
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_OWN_PARTITIONS = "spark.thermotill.initialPartitionNum"
_WIDENING = threading.Lock()

SETTINGS = {
    **TASK_SIZES,
    # AQE splits skewed join partitions and sizes shuffle partitions from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An overflowing sum must fail the job rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # Sales text compresses well and is costly to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Most jobs share the same generated staging code, so cache it to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset when running under spark-submit."""
    builder = SparkSession.builder.appName("thermotill")
    builder = builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def apply_task_size_defaults(spark: SparkSession) -> None:
    """Apply any unset `TASK_SIZES` to an externally created session. They are not reverted."""
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Increase the session's initial shuffle partition count to suit a table of the given size.

    AQE coalesces small partitions but doesn't split large ones for aggregations, so with a fixed
    count, task memory and spill grow with the table. The count is never lowered, and a
    user-configured `INITIAL_PARTITIONS` is left unchanged.
    """
    required = parquet_bytes // PARQUET_BYTES_PER_PARTITION
    with _WIDENING:
        current = spark.conf.get(INITIAL_PARTITIONS, None)
        can_update = current in (None, spark.conf.get(_OWN_PARTITIONS, None))
        if can_update and required > int(
            current or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            for key in (INITIAL_PARTITIONS, _OWN_PARTITIONS):
                spark.conf.set(key, required)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps to finish, then raises the first failure in step order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
