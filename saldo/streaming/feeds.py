"""Streaming ingestion of feed lines.

A stream cannot tell when a file is complete, so lines are validated individually: valid lines are
applied immediately and invalid ones are quarantined. Lines from other feeds or unknown files are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from saldo import tables
from saldo.concurrency import run_concurrently
from saldo.feeds.formats import ACCOUNT_FEED, POSTING_FEED
from saldo.feeds.inspection import QUARANTINE
from saldo.feeds.landing import FEED_LINES, LandingZone
from saldo.functions.money import sum_money, to_money
from saldo.operators.rows import latest_per_key, union_all
from saldo.operators.upsert import merge_by_key
from saldo.plans.legs import AMOUNT_COLUMNS
from saldo.schema import Field, Table
from saldo.sources.csv import CsvFormat
from saldo.sources.scratch import temporary_scratch
from saldo.sources.warehouse import Warehouse, get_affected_partitions
from saldo.streaming.batches import (
    add_batch,
    define_batch_table,
    build_foreach_batch_writer,
)

_LINEAGE_FIELDS = (Field("delivery_no", "bigint"), Field("line_no", "bigint"))

LIVE_ACCOUNTS = replace(
    tables.ACCOUNTS,
    name="md_account_live",
    fields=(*tables.ACCOUNTS.fields, *_LINEAGE_FIELDS),
)
POSTING_INTAKE = define_batch_table(
    "ds", "ft_posting_intake", (*_LINEAGE_FIELDS, *tables.POSTINGS.fields)
)


def define_quarantine_table(feed: CsvFormat) -> Table:
    return replace(
        define_batch_table("quarantine", f"{feed.table.name}_lines", QUARANTINE.fields),
        scattered=True,
    )


def build_account_upsert_job(
    lines_df: DataFrame,
    landing_zone: LandingZone,
    history_df: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Build a job that upserts account lines into LIVE_ACCOUNTS, which is seeded from `history_df`.

    Each row stores its source delivery and line number and is only replaced by a line sent later,
    so out-of-order arrival and batch replays do not affect the result.
    """
    lineage_columns = [field.name for field in _LINEAGE_FIELDS]
    if not warehouse.was_written(LIVE_ACCOUNTS):
        warehouse.append(
            LIVE_ACCOUNTS,
            history_df.withColumns(dict.fromkeys(lineage_columns, F.lit(None))),
        )

    def upsert_accounts(valid_df: DataFrame, _batch_id: int) -> None:
        updates_df = valid_df.select(*LIVE_ACCOUNTS.columns)
        current_df = warehouse.read_partitions(
            LIVE_ACCOUNTS, get_affected_partitions(LIVE_ACCOUNTS, updates_df)
        )
        deduplicate = partial(
            latest_per_key, key=LIVE_ACCOUNTS.key, order=lineage_columns
        )
        warehouse.overwrite_touched(
            LIVE_ACCOUNTS,
            merge_by_key(current_df, updates_df, LIVE_ACCOUNTS.key, deduplicate),
        )

    return _build_line_ingestion_job(
        lines_df, landing_zone, warehouse, ACCOUNT_FEED, upsert_accounts
    )


def build_posting_intake_job(
    lines_df: DataFrame, landing_zone: LandingZone, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a job that parses posting lines and appends the valid ones to POSTING_INTAKE."""
    append_postings = partial(add_batch, warehouse, POSTING_INTAKE)
    return _build_line_ingestion_job(
        lines_df, landing_zone, warehouse, POSTING_FEED, append_postings
    )


def compute_intake_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals of ingested postings per delivery and day, to reconcile with the sender.

    A delivery's quarantined lines are counted in a separate row with a null date and null amounts.
    """
    line_count = F.count("*").alias("line_count")
    amount_sums = [sum_money(to_money(name)).alias(name) for name in AMOUNT_COLUMNS]
    return union_all(
        [
            warehouse.read(POSTING_INTAKE)
            .groupBy("delivery_no", "oper_date")
            .agg(line_count, *amount_sums),
            warehouse.read(define_quarantine_table(POSTING_FEED))
            .groupBy("delivery_no")
            .agg(line_count),
        ]
    )


def _build_line_ingestion_job(
    lines_df: DataFrame,
    landing_zone: LandingZone,
    warehouse: Warehouse,
    feed: CsvFormat,
    write_valid_rows: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_header_error = F.isnotnull("header.fault")
        parsed_df = feed.parse(
            landing_zone.with_table(FEED_LINES, batch_df).lines(feed)
        ).withColumns(
            {
                "fault": F.when(has_header_error, "header").otherwise(F.col("fault")),
                "column_name": F.when(~has_header_error, F.col("column_name")),
            }
        )
        is_invalid = F.isnotnull("fault")
        raw_line_if_invalid = F.when(is_invalid, F.col("line").cast("binary"))
        with temporary_scratch(warehouse.spark) as scratch:
            checked_df = scratch.keep(
                parsed_df.withColumn("line", raw_line_if_invalid).drop("header")
            )
            write_tasks = [
                partial(write_valid_rows, checked_df.filter(~is_invalid), batch_id),
                partial(
                    add_batch,
                    warehouse,
                    define_quarantine_table(feed),
                    checked_df.filter(is_invalid),
                    batch_id,
                ),
            ]
            run_concurrently(warehouse.spark, write_tasks)

    return build_foreach_batch_writer(
        lines_df, warehouse, f"{feed.table.name}_lines", process_batch
    )
