"""Ledger storage: Parquet tables under one location, registered in the Spark catalog."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Collection, Iterable
from datetime import date
from itertools import filterfalse
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldo.concurrency import get_task_count_for_rows
from saldo.functions.columns import is_one_of
from saldo.operators.lookup import should_broadcast_keys
from saldo.operators.rows import collect_distinct_values, latest_per_key, union_all
from saldo.operators.upsert import compute_upsert_changes, upsert
from saldo.period import Period
from saldo.schema import Table
from saldo.session import require_ansi
from saldo.sources import files
from saldo.sources.scratch import Scratch, register_cleanup, temporary_scratch

_STATIC_OVERWRITE_CLAUSE = "WITH (partitionOverwriteMode = 'static')"
_DYNAMIC_OVERWRITE_CLAUSE = "WITH (partitionOverwriteMode = 'dynamic')"


def get_affected_partitions(table: Table, df: DataFrame) -> list:
    """Return the distinct values of the table's first partition column in `df`."""
    return collect_distinct_values(df, F.expr(table.leading_partition))


class Warehouse:
    """Tables stored at `<location>/<layer>/<table>` and created on first use.

    They are exposed to SQL as `<prefix><layer>.<table>`. The default prefix is derived from the
    location, so that several warehouses can share a catalog; pass `prefix=""` for plain `ds`, `dm`
    and `logs`. For a partitioned table, that name refers to a view with the columns in their
    declared order. Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str | None = None):
        require_ansi(spark)
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.prefix = f"saldo_{digest}_" if prefix is None else prefix
        self._entries_seen: dict[Table, int] = {}
        self._registering = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's checkpoint directory, for trial runs."""
        warehouse = cls(spark, Scratch(spark).new_path())
        register_cleanup(warehouse._unregister)
        return warehouse

    def name(self, table: Table) -> str:
        return f"{self.prefix}{table}"

    def stored_name(self, table: Table) -> str:
        """Return the physical table name for inserts. Its partition columns, including hidden ones, come last."""
        return self.name(table) + ("_stored" if table.partitions else "")

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def create(self, table: Table) -> None:
        """Register the table in the catalog, preserving any existing data at its path."""
        with self._registering:
            if table not in self._entries_seen:
                self._register(table)
                self._entries_seen[table] = 0
        # Without a shared metastore, partitions added by another process only show up in the directory listing.
        if self._folder_changed(table):
            self.spark.catalog.recoverPartitions(self.stored_name(table))

    def was_written(self, table: Table) -> bool:
        """Return whether a write to the table has ever completed, even one that left it empty."""
        names = files.list_names(self.spark, self.path(table))
        return any(name == "_SUCCESS" or not files.is_hidden(name) for name in names)

    def has_partition(self, table: Table, partition_values: tuple) -> bool:
        """Return whether a partition was ever written or replaced, even with no rows."""
        return files.exists(self.spark, self._folder_of(table, partition_values))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, with the columns in their declared order."""
        return self._scan(table).selectExpr(*table.columns)

    def read_partitions(self, table: Table, partition_values: Iterable) -> DataFrame:
        """Read the rows whose first partition column is in `partition_values`."""
        partition_filter = is_one_of(table.partitions[0].name, partition_values)
        return self._scan(table).filter(partition_filter).selectExpr(*table.columns)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without deduplicating, matching columns by name."""
        self._insert("INTO", table, self._arranged(table, df))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table, keeping the old data until the new data is fully written.

        The new files are staged once next to the table and moved in after it is truncated, so the
        number of Spark jobs does not depend on how many partitions are dropped.
        """
        self.create(table)
        typed_df = self._arranged(table, df.to(StructType.fromDDL(table.ddl)))
        with temporary_scratch(self.spark, f"{self.location}/{table.layer}") as scratch:
            staging_path = scratch.new_path()
            typed_df.write.partitionBy(
                *(partition.name for partition in table.partitions)
            ).parquet(staging_path)
            old_entries = set(
                filterfalse(
                    files.is_hidden, files.list_names(self.spark, self.path(table))
                )
            )
            try:
                self._insert(
                    "OVERWRITE",
                    table,
                    self._no_rows(typed_df.schema),
                    _STATIC_OVERWRITE_CLAUSE,
                )
            finally:
                # Spark truncates the table before starting the job, so the old rows may be gone even on failure.
                if old_entries.isdisjoint(
                    files.list_names(self.spark, self.path(table))
                ):
                    files.move_contents(self.spark, staging_path, self.path(table))
                    self._entries_seen[table] = 0
                    self._scan(table)

    def overwrite_touched(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

        Spark commits them only after every task has succeeded, so a failed job leaves the table
        intact and `df` may read from the table itself.
        """
        self._insert(
            "OVERWRITE", table, self._arranged(table, df), _DYNAMIC_OVERWRITE_CLAUSE
        )

    def upsert(
        self,
        table: Table,
        incoming_df: DataFrame,
        affected_partitions: Collection | None = None,
        max_rows: int | None = None,
    ) -> None:
        """Insert or update one row per key in a single write, rewriting as little data as possible.

        Unchanged rows are ignored. If the remaining rows all have new keys, they are appended;
        otherwise only the partitions with changes are rewritten. Passing `affected_partitions` and
        `max_rows`, an upper bound on the incoming row count, saves two passes over the input.
        """
        max_rows = max_rows or incoming_df.count()
        partition_col = F.expr(table.leading_partition)
        existing_df = self.read_partitions(
            table, affected_partitions or get_affected_partitions(table, incoming_df)
        )
        with temporary_scratch(self.spark) as scratch:
            changes_df, metrics = scratch.keep_and_measure(
                compute_upsert_changes(existing_df, incoming_df, table.key, max_rows),
                size=F.count("*"),
                overwrites=F.count_if("_overwrites"),
                partitions=F.collect_set(partition_col),
            )
            if metrics["overwrites"]:
                existing_df = self.read_partitions(table, metrics["partitions"])
                changes_df = changes_df.filter(
                    is_one_of(partition_col, metrics["partitions"])
                ).drop("_overwrites")
                self.overwrite_touched(
                    table, upsert(existing_df, changes_df, table.key, metrics["size"])
                )
            else:
                self.append(table, changes_df)

    def put(
        self,
        table: Table,
        df: DataFrame,
        affected_partitions: Collection,
        row_count: int,
    ) -> None:
        """Upsert `row_count` rows that have all the table's columns and fall within `affected_partitions`.

        Small inputs are delegated to `upsert`; larger ones are merged with those partitions in a single
        shuffle. It range-partitions by key, so no further shuffle is needed if the key starts with the
        partition column.
        """
        existing_df = self.read_partitions(table, affected_partitions)
        existing_count = existing_df.count()
        if should_broadcast_keys(self.spark, row_count, existing_count):
            self.upsert(table, df, affected_partitions, row_count)
            return
        union_df = union_all([existing_df, df.withColumn("_is_new", F.lit(True))])
        repartitioned_df = union_df.repartitionByRange(
            get_task_count_for_rows(self.spark, existing_count + row_count), *table.key
        )
        merged_df = latest_per_key(repartitioned_df, table.key, ["_is_new"])
        self._insert(
            "OVERWRITE",
            table,
            self._arranged(table, merged_df, grouped=True),
            _DYNAMIC_OVERWRITE_CLAUSE,
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[tuple]
    ) -> None:
        """Overwrite the given partitions with `df`. A partition with no rows is kept as an empty directory."""
        old_files = {
            partition_values: self._file_in(table, partition_values)
            for partition_values in partitions
        }
        self.overwrite_touched(table, df)
        for partition_values, old_file in old_files.items():
            # File names are unique per write, so an old file remains only if its partition received no rows.
            if old_file and files.exists(self.spark, old_file):
                self._clear(table, partition_values)
            files.make_folder(self.spark, self._folder_of(table, partition_values))
        self._folder_changed(table)

    def replace_days(self, table: Table, df: DataFrame, days: Iterable[date]) -> None:
        self.replace(table, df, [(day,) for day in days])

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Iterable[Period]
    ) -> None:
        self.replace(table, df, [(period.first, period.last) for period in periods])

    def _register_layer(self, layer: str) -> None:
        database = self.prefix + layer
        layer_path = f"{self.location}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
            {"folder": layer_path},
        )
        registered_path = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if files.qualify_path(self.spark, registered_path) != layer_path:
            raise ValueError(
                f"the database {database} belongs to another location: {registered_path}"
            )

    def _register(self, table: Table) -> None:
        if all(other.layer != table.layer for other in self._entries_seen):
            self._register_layer(table.layer)
        files.make_folder(self.spark, self.path(table))
        columns = [
            f"{field.name} {field.type}"
            + (f" DEFAULT {field.default}" if field.default else "")
            for field in table.fields
        ]
        columns += [
            f"{part.name} {part.type}" for part in table.partitions if part.expression
        ]
        partition_names = ", ".join(partition.name for partition in table.partitions)
        partition_clause = (
            f"PARTITIONED BY ({partition_names})" if table.partitions else ""
        )
        # Disable dictionary encoding for a unique column: Parquet would build one per file, only to discard it.
        key = table.key_in_partition
        options = (
            f"OPTIONS ('parquet.enable.dictionary#{key[0]}' = 'false')"
            if len(key) == 1
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.stored_name(table)} ({', '.join(columns)}) "
            f"USING parquet {options} {partition_clause} LOCATION :folder",
            {"folder": self.path(table)},
        )
        if table.partitions:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name(table)} "
                f"AS SELECT {', '.join(table.columns)} FROM {self.stored_name(table)}"
            )

    def _unregister(self) -> None:
        for layer in {table.layer for table in self._entries_seen}:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.prefix}{layer} CASCADE")

    def _folder_changed(self, table: Table) -> bool:
        """Update the cached directory entry count and return whether it changed.

        Unpartitioned tables are skipped, which avoids listing a log's many files.
        """
        if not table.partitions:
            return False
        previous_count = self._entries_seen[table]
        self._entries_seen[table] = files.count_entries(self.spark, self.path(table))
        return self._entries_seen[table] != previous_count

    def _scan(self, table: Table) -> DataFrame:
        self.create(table)
        # Another session, such as a streaming query's, may have written since the file listing was cached.
        self.spark.catalog.refreshTable(self.stored_name(table))
        return self.spark.table(self.stored_name(table))

    @staticmethod
    def _arranged(table: Table, df: DataFrame, grouped: bool = False) -> DataFrame:
        hidden_partition_exprs = [
            f"{p.expression} AS {p.name}" for p in table.partitions if p.expression
        ]
        df = df.selectExpr(*table.columns, *hidden_partition_exprs)
        partition_names = [partition.name for partition in table.partitions]
        # Unlike a repartition, a rebalance splits a partition that is too large for one task.
        return (
            df.hint("rebalance", *partition_names)
            if table.scattered and not grouped
            else df
        )

    def _insert(
        self, mode: str, table: Table, df: DataFrame, overwrite_clause: str = ""
    ) -> None:
        self.create(table)
        statement = f"INSERT {mode} {self.stored_name(table)} {overwrite_clause} BY NAME SELECT * FROM {{rows}}"
        df.sparkSession.catalog.refreshTable(self.stored_name(table))
        df.sparkSession.sql(statement, rows=df)
        self._folder_changed(table)

    def _folder_of(self, table: Table, partition_values: tuple) -> str:
        return "/".join(
            [
                self.path(table),
                *(f"{p.name}={v}" for p, v in zip(table.partitions, partition_values)),
            ]
        )

    def _file_in(self, table: Table, partition_values: tuple) -> str | None:
        """Return the path of any data file in the partition, or None if it has none."""
        partition_path = self._folder_of(table, partition_values)
        names = files.list_names(self.spark, partition_path)
        return next(
            (f"{partition_path}/{name}" for name in names if not files.is_hidden(name)),
            None,
        )

    def _clear(self, table: Table, partition_values: tuple) -> None:
        partition_names = [partition.name for partition in table.partitions]
        partition_spec = ", ".join(
            f"{name} = '{value}'"
            for name, value in zip(partition_names, partition_values)
        )
        empty_df = self._no_rows(StructType.fromDDL(table.ddl)).drop(*partition_names)
        self._insert("OVERWRITE", table, empty_df, f"PARTITION ({partition_spec})")

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return self.spark.range(0).selectExpr(*null_exprs)
