"""Materialization of intermediate results on shared storage that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.session import settings
from saldo.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_checkpoint_dir()


@cache
def _get_local_checkpoint_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="saldo-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_path(spark: SparkSession, purpose: str, parent_dir: str | None = None) -> str:
    """Return a unique path under `parent_dir`, which defaults to the checkpoint directory."""
    return (
        f"{parent_dir or get_checkpoint_dir(spark)}/saldo-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def released_scratch() -> Iterator[None]:
    """Delete the intermediate tables and scratch warehouses created in the block on exit.

    Lazy DataFrames that depend on them must be written or collected inside the block.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(cleanup_fn: Callable[[], None]) -> None:
    """Register `cleanup_fn` to run when the innermost `released_scratch` block exits, if there is one."""
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup_fn)


class Scratch:
    """A unique scratch directory for intermediate tables."""

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        self._spark = spark
        self._folder = new_path(spark, "scratch", parent_dir)
        register_cleanup(self.remove)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as Parquet and read them back to truncate their lineage."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize the rows and compute aggregate metrics in the same pass.

        The metrics are observed in the write stage, where Spark counts a retried task only once.
        """
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        materialized_df = self.keep(rows.observe(observation, *metric_columns))
        return materialized_df, observation.get

    def keep_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        materialized_df, metrics = self.keep_and_measure(rows, size=F.count("*"))
        return materialized_df, metrics["size"]

    def remove(self) -> None:
        filesystem, hadoop_path = files.resolve_path(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)


@contextmanager
def temporary_scratch(
    spark: SparkSession, parent_dir: str | None = None
) -> Iterator[Scratch]:
    """Yield a scratch directory that is deleted on exit, so its tables must not be read afterwards."""
    scratch = Scratch(spark, parent_dir)
    try:
        yield scratch
    finally:
        scratch.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files eagerly so they don't accumulate. Use for steps that each write their result."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows for a lazy DataFrame to read later. Like a checkpoint, the data outlives the call."""
    return Scratch(rows.sparkSession).keep(rows)
