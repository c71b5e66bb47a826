"""Helpers for running independent Spark jobs concurrently and choosing task counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

ROWS_PER_TASK_SETTING = "spark.saldo.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Below this row count, a separate task is not worth the overhead, even if a core is idle.
_MIN_ROWS_PER_TASK = 50_000


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the jobs in a thread pool and return their results in submission order.

    Waits for all jobs to finish before raising the first error, if any. Jobs inherit the
    caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_task_count(spark: SparkSession) -> int:
    """Return the task count for partitions that Spark must not coalesce: at least four per core."""
    return max(4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count for sorting or hashing that scales with the number of rows.

    Spark sizes tasks by compressed bytes, but keys and decimals are many times larger in memory.
    The minimum is two, since Spark would otherwise keep downstream steps in a single partition too.
    """
    required_tasks = math.ceil(row_count / get_rows_per_task(spark))
    return max(
        2,
        required_tasks,
        min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK),
    )
