"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These only affect performance and housekeeping; job results do not depend on them.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Iterative training runs hundreds of short Spark jobs. Smaller tasks would be mostly overhead,
# and larger ones would produce cached blocks that are slow to recompute after executor loss.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("mailtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised to at least one partition per core."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def tasks_per_pass(
    spark: SparkSession, rows: int, fits: int = 2, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Return the task count per training pass when at least ``fits`` fits run concurrently."""
    cores_per_fit = spark.sparkContext.defaultParallelism // fits
    target_tasks = min(math.ceil(rows / min_rows), cores_per_fit)
    return max(target_tasks, math.ceil(rows / MAX_ROWS_PER_TASK), 2)


def align_tasks_to_cores(
    spark: SparkSession, num_tasks: int, max_coalesce_factor: int
) -> int:
    """Return the smallest task count that keeps every core busy, capped at ``num_tasks``.

    Each resulting task combines at most ``max_coalesce_factor`` of the original tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return min(
        num_tasks, num_cores * math.ceil(num_tasks / max_coalesce_factor / num_cores)
    )


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so their Spark jobs run concurrently.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    After a failure, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently with ``parallel_map`` and return their results."""
    return parallel_map(spark, lambda step: step(), steps)
