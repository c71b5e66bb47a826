"""Helpers for running Python in Spark tasks: shipping the package and streaming Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldo.sources import files
from saldo.sources.scratch import new_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5_000_000

_PACKAGE_DIR = Path(__file__).parent.parent
_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and size Arrow batches for long texts, unless a size is already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make the package importable on executors. If loaded from an archive, it is assumed already shipped."""
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(app_id)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]], ddl: str
) -> DataFrame:
    """Stream each partition through `func`, which yields lists of columns in the order of `ddl`."""
    prepare_workers(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=schema)
        # Python workers are reused across tasks, so release unused memory before going idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], list],
    ddl: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func`, which returns a list of columns. Groups must be bounded in size."""
    prepare_workers(left.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda lhs, rhs: pa.table(func(lhs, rhs), schema=schema), ddl
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)
