"""Spark session setup for the CLI, tests and notebooks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used.

    Jobs also run on an externally created session, as long as ANSI mode (Spark's default) is
    enabled, so that an amount overflow raises an error instead of returning null.
    """
    builder = SparkSession.builder.appName("saldo").config(
        map={
            "spark.sql.ansi.enabled": "true",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # Recording the Python call site of every column expression slows plan building.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A period close runs more distinct stages than the default codegen cache can hold.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Registering partitions would otherwise launch a job to gather unused file statistics.
            "spark.sql.hive.gatherFastStats": "false",
            # Decimal arithmetic is CPU-intensive, so even small shuffles benefit from all cores.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            **(overrides or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def require_ansi(spark: SparkSession) -> None:
    """Raise if ANSI mode is off, since an overflowing amount would become null and be treated as 0."""
    if spark.conf.get("spark.sql.ansi.enabled").lower() != "true":
        raise RuntimeError(
            "the ledger needs spark.sql.ansi.enabled=true to detect overflowing amounts"
        )
