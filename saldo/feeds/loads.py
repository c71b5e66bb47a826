"""Load delivered files into the detail layer.

Each file is fully validated before any write, so a rejected file leaves its table unchanged.
Loads are idempotent: reloading a file only adds log entries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import run_concurrently
from saldo.feeds.formats import FEEDS, POSTING_FEED, get_feed_path
from saldo.operators.rows import latest_per_key, create_local_df
from saldo.schema import Field, Partition, Table
from saldo.sources import files
from saldo.sources.csv import (
    FILE_ORDER_COLUMNS,
    CsvFormat,
    FileRejectedError,
    accepted_file,
)
from saldo.sources.logs import (
    LOAD_FAILED,
    LOAD_STARTED,
    LOAD_SUCCEEDED,
    LoadLog,
    next_log_id,
)
from saldo.sources.warehouse import Warehouse

LOAD_JOB = "load_feeds"

POSTING_ARCHIVE = Table(
    "ds",
    "ft_posting_archive",
    (Field("delivery_no", "bigint", required=True), *tables.POSTINGS.fields),
    partitions=(Partition("delivery_no", "bigint"),),
)


@dataclass(frozen=True)
class DeliveryResult:
    """The feeds that a run loaded, and the rejection error that stopped it early, if any."""

    loaded: tuple[CsvFormat, ...]
    refusal: FileRejectedError | None = None


def get_task_name(table: Table) -> str:
    """Return the task name under which a table's loads are logged."""
    return f"load_{str(table).upper()}"


def get_delivery_log(warehouse: Warehouse, folder: str) -> LoadLog:
    """Return the load log for one delivery, identified by the folder path in its job name."""
    return LoadLog(
        warehouse, f"{LOAD_JOB} {files.qualify_path(warehouse.spark, folder)}"
    )


def load_feed(
    warehouse: Warehouse, feed: CsvFormat, path: str, log: LoadLog | None = None
) -> int:
    """Load one file and return its line count, or raise `FileRejectedError`.

    A table with a key is upserted: the last line per key is kept, and columns missing from the
    header retain their existing values. A table without a key is overwritten.
    """
    table = feed.table

    def load() -> int:
        with accepted_file(warehouse.spark, path, feed) as file:
            if table.key:
                deduplicated_df = latest_per_key(
                    file.rows, table.key, FILE_ORDER_COLUMNS
                )
                warehouse.upsert(
                    table,
                    deduplicated_df.drop(*FILE_ORDER_COLUMNS),
                    file.partitions,
                    file.line_count,
                )
            else:
                warehouse.overwrite(table, file.as_rows_of(table))
            return file.line_count

    return (log or LoadLog(warehouse, LOAD_JOB)).run_load(get_task_name(table), load)


def archive_postings(warehouse: Warehouse, path: str, delivery_no: int) -> int:
    """Append a posting file to the archive, preserving the history that a full refresh discards."""

    def append() -> int:
        with accepted_file(warehouse.spark, path, POSTING_FEED) as file:
            postings = file.as_rows_of(tables.POSTINGS)
            warehouse.append(
                POSTING_ARCHIVE, postings.withColumn("delivery_no", F.lit(delivery_no))
            )
            return file.line_count

    return LoadLog(warehouse, "archive_postings").run_load(
        get_task_name(POSTING_ARCHIVE), append
    )


def load_valid_files(
    warehouse: Warehouse,
    delivery_folders: Sequence[str],
    feeds: Sequence[CsvFormat] = FEEDS,
) -> list[FileRejectedError]:
    """Load every valid file in the deliveries, oldest first, and return the rejection errors.

    A rejected file does not block other files. Feeds are independent and load concurrently.
    """

    def load_sequentially(feed: CsvFormat) -> list[FileRejectedError]:
        results = [
            load_delivery(warehouse, folder, feeds=[feed])
            for folder in delivery_folders
        ]
        return [result.refusal for result in results if result.refusal]

    errors_per_feed = run_concurrently(
        warehouse.spark, [partial(load_sequentially, feed) for feed in feeds]
    )
    return [error for errors in errors_per_feed for error in errors]


def load_delivery(
    warehouse: Warehouse,
    folder: str,
    log: LoadLog | None = None,
    feeds: Sequence[CsvFormat] = FEEDS,
) -> DeliveryResult:
    """Load a folder's `<table>.csv` files in order, stopping at the first rejected or missing file."""
    log = log or get_delivery_log(warehouse, folder)
    for index, feed in enumerate(feeds):
        try:
            load_feed(warehouse, feed, get_feed_path(folder, feed), log)
        except FileRejectedError as error:
            return DeliveryResult(tuple(feeds[:index]), error)
    return DeliveryResult(tuple(feeds))


def resume_delivery(warehouse: Warehouse, folder: str) -> DeliveryResult:
    """Resume a delivery's last run, skipping the feeds that its log shows as completed."""
    return load_delivery(
        warehouse, folder, feeds=get_unfinished_feeds(warehouse, folder)
    )


def get_unfinished_feeds(warehouse: Warehouse, folder: str) -> Sequence[CsvFormat]:
    """Return the feeds that a delivery's last run did not finish.

    A success counts only if it was logged after the previous feed's; an older entry belongs to an
    earlier run that got further. It is also ignored if the file has been redelivered since.
    """
    entries = get_delivery_log(warehouse, folder).entries()
    latest_entry_by_task = {
        row.task_id: row
        for row in latest_per_key(entries, ["task_id"], ["log_id"]).collect()
    }
    previous_log_id = float("-inf")
    for index, feed in enumerate(FEEDS):
        entry = latest_entry_by_task.get(get_task_name(feed.table))
        succeeded = (
            entry is not None
            and entry.status == LOAD_SUCCEEDED
            and entry.log_id > previous_log_id
        )
        if not succeeded or files.is_modified_since(
            warehouse.spark, get_feed_path(folder, feed), entry.start_time
        ):
            return FEEDS[index:]
        previous_log_id = entry.log_id
    return ()


def get_table_row_counts(
    warehouse: Warehouse, feeds: Sequence[CsvFormat] = FEEDS
) -> dict[Table, int]:
    """Return the row count of each feed's table. Parquet metadata provides it without a column scan."""
    target_tables = [feed.table for feed in feeds]
    counts = run_concurrently(
        warehouse.spark, [warehouse.read(table).count for table in target_tables]
    )
    return dict(zip(target_tables, counts))


def load_deliveries(warehouse: Warehouse, folders: Mapping[int, str]) -> DataFrame:
    """Run `load_delivery` for each numbered folder, oldest first, and return the audit trail.

    The audit trail contains the log rows written, each with its table's row count at that time.
    """
    first_log_id = next_log_id()
    counts_before = get_table_row_counts(warehouse)
    row_counts = []
    for delivery_no, folder in sorted(folders.items()):
        log = LoadLog(warehouse, f"{LOAD_JOB}_{delivery_no}")
        counts_after = counts_before | get_table_row_counts(
            warehouse, load_delivery(warehouse, folder, log).loaded
        )
        row_counts += [
            (delivery_no, log.job, get_task_name(t), counts_before[t], counts_after[t])
            for t in counts_after
        ]
        counts_before = counts_after

    schema = "delivery_no bigint, dag_id string, task_id string, rows_before bigint, rows_after bigint"
    table_rows = F.when(F.col("status") == LOAD_STARTED, F.col("rows_before"))
    return (
        warehouse.read(tables.LOAD_LOG)
        .filter(F.col("log_id") >= first_log_id)
        .join(
            create_local_df(warehouse.spark, row_counts, schema), ["dag_id", "task_id"]
        )
        .select(
            "delivery_no",
            "task_id",
            "status",
            "records_processed",
            table_rows.otherwise(F.col("rows_after")).alias("table_rows"),
            "start_time",
            "end_time",
        )
    )


def get_load_progress(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return a delivery's start, success and failure counts per feed, with each table's row count."""
    row_counts = create_local_df(
        warehouse.spark,
        [
            (table.name, get_task_name(table), count)
            for table, count in get_table_row_counts(warehouse).items()
        ],
        "feed string, task_id string, table_rows bigint",
    )
    status_columns = {
        "starts": LOAD_STARTED,
        "successes": LOAD_SUCCEEDED,
        "failures": LOAD_FAILED,
    }
    status_counts = (
        get_delivery_log(warehouse, folder)
        .entries()
        .groupBy("task_id")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_columns.items()
            )
        )
    )
    return (
        row_counts.join(status_counts, "task_id", "left")
        .fillna(0)
        .select("feed", *status_columns, "table_rows")
    )
