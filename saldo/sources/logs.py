"""Audit logging: the load log for files and the process log for data marts.

Each entry is appended separately, before or after the operation it describes, so the audit trail
is preserved even if that operation fails.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.operators.rows import create_local_df
from saldo.schema import Table
from saldo.sources.warehouse import Warehouse

# Status values for loads, report exports and imports, and mart runs.
LOAD_STARTED = "start"
LOAD_SUCCEEDED = "success"
LOAD_FAILED = "failure"
TRANSFER_SUCCEEDED = "SUCCESS"
TRANSFER_FAILED = "FAILED"
STEP_STARTED, STEP_ENDED = "START", "END"

# Names of the three marts in the process log.
TURNOVER_PROCESS_NAME = "fill_account_turnover_f"
BALANCE_PROCESS_NAME = "fill_account_balance_f"
FORM101_PROCESS_NAME = "fill_f101_round_f"

# Columns that identify a run in the load log.
RUN_KEY = ["dag_id", "task_id", "start_time"]

# Concurrent jobs share a log, but a table supports only one writer at a time.
_append_lock = threading.Lock()


def next_log_id() -> int:
    """Return the current time in nanoseconds, giving new, increasing IDs without reading the log."""
    return time.time_ns()


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _append_log_entries(
    warehouse: Warehouse, log_table: Table, entries: Sequence[tuple]
) -> None:
    with _append_lock:
        rows = [(log_id, *entry) for log_id, entry in enumerate(entries, next_log_id())]
        warehouse.append(
            log_table, create_local_df(warehouse.spark, rows, log_table.ddl).coalesce(1)
        )


class LoadLog:
    """Reads and writes the load log entries of one job."""

    def __init__(self, warehouse: Warehouse, job: str):
        self.warehouse = warehouse
        self.job = job

    def entries(self) -> DataFrame:
        return self.warehouse.read(tables.LOAD_LOG).filter(F.col("dag_id") == self.job)

    def write(
        self, task: str, status: str, start_time: datetime, record_count: int = 0
    ) -> None:
        end_time = None if status == LOAD_STARTED else max(start_time, _utc_now())
        _append_log_entries(
            self.warehouse,
            tables.LOAD_LOG,
            [(self.job, task, start_time, end_time, status, record_count)],
        )

    def run_load(self, task: str, load_fn: Callable[[], int]) -> int:
        """Log the start, run `load_fn`, and log the final status with the record count it returns."""
        start_time = _utc_now()
        self.write(task, LOAD_STARTED, start_time)
        return self._run(task, load_fn, start_time, LOAD_SUCCEEDED, LOAD_FAILED)

    def run_transfer(self, task: str, transfer_fn: Callable[[], int]) -> int:
        """Run an export or import and log only its final status."""
        return self._run(
            task, transfer_fn, _utc_now(), TRANSFER_SUCCEEDED, TRANSFER_FAILED
        )

    def _run(
        self,
        task: str,
        task_fn: Callable[[], int],
        start_time: datetime,
        success_status: str,
        failure_status: str,
    ) -> int:
        try:
            record_count = task_fn()
        except Exception:
            self.write(task, failure_status, start_time)
            raise
        self.write(task, success_status, start_time, record_count)
        return record_count


@contextmanager
def logged_step(
    warehouse: Warehouse, process_name: str, days: Sequence[date]
) -> Iterator[None]:
    """Log START for each business day before the block, and END only if the block succeeds."""

    def log_status(status: str, verb: str) -> None:
        now = _utc_now()
        entries = [
            (process_name, now, status, f"{verb} business day {day}")
            for day in sorted(days)
        ]
        _append_log_entries(warehouse, tables.PROCESS_LOG, entries)

    log_status(STEP_STARTED, "Started")
    yield
    log_status(STEP_ENDED, "Finished")


def run_duration_seconds() -> Column:
    """Compute a run's duration from the logged wall-clock times, regardless of the session time zone."""
    return (
        (F.col("end_time") - F.col("start_time")).cast("decimal(18,6)").cast("double")
    )


def extract_business_day(details_col: str = "details") -> Column:
    """Extract the business day from the end of a process log message, or null if there is none."""
    return F.regexp_extract(details_col, r"[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )
