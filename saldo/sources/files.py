"""Helpers for any file system the Spark session can access: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from saldo.schema import Table
from saldo.session import require_ansi


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`, which PySpark has no API for."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_modified_since(spark: SparkSession, path: str, since: datetime) -> bool:
    """Return whether the path exists and was modified after `since`, interpreted as UTC."""
    filesystem, hadoop_path = resolve_path(spark, path)
    since_ms = 1000 * since.replace(tzinfo=UTC).timestamp()
    return (
        exists(spark, path)
        and filesystem.getFileStatus(hadoop_path).getModificationTime() > since_ms
    )


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def count_entries(spark: SparkSession, folder: str) -> int:
    filesystem, hadoop_path = resolve_path(spark, folder)
    return len(filesystem.listStatus(hadoop_path))


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """List a directory's entry names, a file's own name, or nothing if the path does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else ()
    )
    return (entry.getPath().getName() for entry in entries)


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores entries with this name, such as marker files and staging directories."""
    return name.startswith(("_", "."))


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory's data files and partitions to another directory on the same file system."""
    filesystem, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    filesystem.mkdirs(target_path)
    for path in (entry.getPath() for entry in filesystem.listStatus(source_path)):
        name = path.getName()
        if not is_hidden(name) and not filesystem.rename(
            path, target_path.suffix(f"/{name}")
        ):
            raise OSError(f"could not move {name} into {target}")


def read_extract(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<table>.parquet`, a file or a directory, with the declared schema."""
    require_ansi(spark)
    return (
        spark.read.schema(table.ddl)
        .parquet(f"{folder}/{table.name}.parquet")
        .select(table.columns)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)
