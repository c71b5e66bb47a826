"""Shared helpers for the streaming jobs: sources, checkpoints and batch-partitioned tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from saldo.schema import Field, Partition, Table
from saldo.sources import files
from saldo.sources.scratch import released_scratch
from saldo.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the table's schema."""
    return (
        spark.readStream.schema(table.ddl)
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(folder)
    )


def build_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_handler: BatchHandler,
) -> DataStreamWriter:
    """Build a foreachBatch writer that checkpoints in the warehouse, so it can resume after a restart."""
    checkpoint_path = f"{warehouse.location}/checkpoints/{job_name}"
    if files.exists(
        warehouse.spark, warehouse.path(_define_journal_table(job_name, ()))
    ):
        if not files.exists(warehouse.spark, checkpoint_path):
            raise RuntimeError(
                f"{job_name} has lost its checkpoint and would count its input a second time"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with released_scratch():
            batch_handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


class BatchChanges(NamedTuple):
    """The rows upserted by a micro-batch, their count, and the partitions they may affect."""

    rows: DataFrame
    count: int
    partitions: Sequence


def upsert_idempotently(
    warehouse: Warehouse,
    job_name: str,
    batch_id: int,
    table: Table,
    rows: DataFrame,
    partitions: Sequence,
) -> BatchChanges:
    """Upsert rows derived from the target table itself, without double counting on batch replay.

    The rows first overwrite the job's journal, a write-ahead log that holds only the latest batch.
    A replayed batch reapplies the journaled rows instead of recomputing them from a table it may
    already have modified.
    """
    journal_table = _define_journal_table(job_name, table.fields)
    if warehouse.read(journal_table).filter(F.col("batch_id") == batch_id).isEmpty():
        warehouse.replace(
            journal_table, rows.withColumn("batch_id", F.lit(batch_id)), [(job_name,)]
        )
    journal_df = warehouse.read(journal_table).drop("batch_id")
    if row_count := journal_df.count():
        warehouse.put(table, journal_df, partitions, row_count)
    return BatchChanges(journal_df, row_count, partitions)


def _define_journal_table(job_name: str, fields: Iterable[Field]) -> Table:
    # A single partition lets Spark replace the table's entire contents at once.
    partition = Partition("job", "string", f"'{job_name}'")
    return Table(
        "journal",
        f"{job_name}_last",
        (*fields, Field("batch_id", "bigint")),
        partitions=(partition,),
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the job's last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def define_batch_table(layer: str, name: str, fields: Iterable[Field]) -> Table:
    """Define a table partitioned by `batch_id`."""
    batch_id_field = Field("batch_id", "bigint", required=True)
    return Table(
        layer,
        name,
        (*fields, batch_id_field),
        partitions=(Partition("batch_id", "bigint"),),
    )


def add_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch to a table from `define_batch_table`, overwriting any earlier attempt."""
    if batch_id == 0 and not warehouse.read(table).filter("batch_id > 0").isEmpty():
        raise RuntimeError(
            f"{table} holds batches that the stream's checkpoint does not know"
        )
    warehouse.overwrite_touched(table, rows.withColumn("batch_id", F.lit(batch_id)))
