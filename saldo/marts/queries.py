"""Sandbox runs of the mart jobs on a folder of Parquet extracts.

Each query runs the production job against a new warehouse in the cluster's shared folder and
returns the job's output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo import tables
from saldo.defaults import MONTH, QUARTER, REPORT_DATES
from saldo.feeds.formats import ACCOUNT_FEED, POSTING_FEED, RATE_FEED
from saldo.feeds.landing import LandingZone
from saldo.marts import closing, corrections, fill, parity, report_files, setup
from saldo.operators.constraints import ConstraintError
from saldo.period import Period
from saldo.plans import legacy
from saldo.plans.form101 import build_report_from_detail
from saldo.sources.csv import CsvFormat, read_raw_records
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import new_path
from saldo.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

NOT_STORED_MESSAGE = "%s; they are returned, but not stored"


def create_ledger_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse from the extracts, twice to demonstrate idempotency, and list its tables."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        setup.create_tables(warehouse)
        setup.take_over(warehouse, folder)
    return setup.list_tables(warehouse)


def opening_balance(
    spark: SparkSession, folder: str, day: date = MONTH.eve
) -> DataFrame:
    """Initialize the balance mart with one day's reported balances and their ruble values."""
    ledger, warehouse = _create_sandbox(spark, folder)
    fill.fill_opening_balances(ledger, warehouse, day)
    return warehouse.read(tables.BALANCES)


def account_turnover_day(
    spark: SparkSession, folder: str, day: date = MONTH.last
) -> DataFrame:
    """Run the daily turnover job and return one day's credits and debits per account."""
    return turnover_backfill(spark, folder, Period.of_day(day))


def turnover_backfill(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return each account's daily credits and debits for a period, in its currency and in rubles."""
    ledger, warehouse = _create_sandbox(spark, folder)
    fill.fill_turnovers(ledger, warehouse, period.days)
    return warehouse.read(tables.TURNOVERS)


def account_balance_day(
    spark: SparkSession, folder: str, day: date = MONTH.first
) -> DataFrame:
    """Run the daily balance job, which rolls every open account forward by one day."""
    return balance_backfill(spark, folder, Period.of_day(day))


def balance_backfill(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the closing balance of every open account for each day of a period."""
    ledger, warehouse = _create_sandbox(spark, folder)
    fill.fill_account_marts(ledger, warehouse, period, first=True)
    return warehouse.read(tables.BALANCES).filter(period.contains("on_date"))


def form101(
    spark: SparkSession, folder: str, report_date: date = MONTH.day_after
) -> DataFrame:
    """Build Form 101, the trial balance for the month before `report_date`."""
    return form101_several_periods(spark, folder, [report_date])


def form101_several_periods(
    spark: SparkSession, folder: str, report_dates: Sequence[date] = REPORT_DATES
) -> DataFrame:
    """Build Form 101 for several report dates from one set of marts. The periods may overlap."""
    ledger, warehouse = _create_sandbox(spark, folder)
    periods = [Period.reported_on(day) for day in report_dates]
    fill.fill_account_marts(ledger, warehouse, Period.covering(periods), first=True)
    try:
        fill.fill_form101(ledger, warehouse, report_dates)
    except ConstraintError as error:
        logger.warning(NOT_STORED_MESSAGE, error)
        return fill.build_form101_rows(ledger, warehouse, periods)
    return warehouse.read(tables.FORM101)


def month_close(spark: SparkSession, folder: str, month: Period = MONTH) -> DataFrame:
    """Close a month twice, appending to the existing process log. The rerun adds no mart rows."""
    ledger, warehouse = _create_sandbox(spark, folder)
    setup.take_over(warehouse, folder, [tables.PROCESS_LOG])
    for _ in range(2):
        closing.close_months(ledger, warehouse, [month], first=True)
    return closing.get_close_status(warehouse, month)


def month_close_carried_forward(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Close consecutive months incrementally, then rerun the second to demonstrate idempotency."""
    ledger, warehouse = _create_sandbox(spark, folder)
    closing.close_months(
        ledger, warehouse, period.months + period.months[1:2], first=True
    )
    return warehouse.read(tables.FORM101)


def export_form101_csv(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Write and export a month's Form 101, and return the raw records of the exported CSV."""
    ledger, warehouse = _create_sandbox(spark, folder)
    warehouse.replace_periods(
        tables.FORM101, build_report_from_detail(ledger, month), [month]
    )
    export_folder = new_path(spark, "export")
    report_files.export_report(warehouse, export_folder)
    return read_raw_records(spark, report_files.get_export_path(export_folder))


def posting_refresh_diff(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the postings that the latest valid posting file would add to or remove from a period."""
    return corrections.diff_postings(
        *_load_ledgers_before_and_after(spark, folder, POSTING_FEED), period
    )


def replace_changed_turnover_days(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the turnover mart after an incremental posting refresh, flagging `recomputed` days."""
    old_ledger, new_ledger = _load_ledgers_before_and_after(spark, folder, POSTING_FEED)
    warehouse = Warehouse.scratch(spark)
    fill.fill_turnovers(old_ledger, warehouse, period.days)
    diff_df = corrections.diff_postings(old_ledger, new_ledger, period)
    recomputed_days = corrections.refresh_turnovers(new_ledger, warehouse, diff_df)
    return warehouse.read(tables.TURNOVERS).withColumn(
        "recomputed", F.col("on_date").isin(recomputed_days)
    )


def late_posting_restatement(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return old and new values of daily balances changed by late, cancelled or corrected postings."""
    old_ledger, new_ledger = _load_ledgers_before_and_after(spark, folder, POSTING_FEED)
    warehouse = Warehouse.scratch(spark)
    fill.fill_account_marts(old_ledger, warehouse, period, first=True)
    return corrections.restate_balances(old_ledger, new_ledger, warehouse, period)


def rate_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ruble turnovers that would change if the incoming rate corrections were loaded."""
    return corrections.compute_rate_impact(
        *_load_ledgers_before_and_after(spark, folder, RATE_FEED)
    )


def account_correction_impact(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the filed Form 101 figures that would change if the incoming account versions were loaded."""
    return corrections.compute_report_impact(
        *_load_ledgers_before_and_after(spark, folder, ACCOUNT_FEED), month
    )


def opening_balance_as_written(
    spark: SparkSession, folder: str, day: date = MONTH.eve
) -> DataFrame:
    """Compute opening balances with the legacy rules, flagging accounts with duplicate keys."""
    ledger, warehouse = _create_sandbox(spark, folder)
    try:
        parity.fill_legacy_opening(ledger, warehouse, day)
    except ConstraintError as error:
        logger.warning(NOT_STORED_MESSAGE, error)
    return legacy.compute_opening_balances(ledger, day)


def turnover_as_written(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Compute turnovers with the legacy rules to validate a migration against the legacy mart."""
    ledger, warehouse = _create_sandbox(spark, folder)
    parity.fill_legacy_turnovers(ledger, warehouse, period)
    return warehouse.read(parity.LEGACY_TURNOVERS)


def balance_as_written(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Compute daily balances with the legacy rules to validate a migration against the legacy mart."""
    ledger, warehouse = _create_sandbox(spark, folder)
    parity.fill_legacy_balances(ledger, warehouse, period)
    return parity.flag_key_conflicts(
        warehouse.read(parity.LEGACY_BALANCES), ledger, period
    )


def form101_as_written(
    spark: SparkSession, folder: str, report_date: date = MONTH.day_after
) -> DataFrame:
    """Build Form 101 with the legacy rules to validate a migration against reports already filed."""
    ledger, warehouse = _create_sandbox(spark, folder)
    parity.fill_legacy_form101(ledger, warehouse, report_date)
    return warehouse.read(parity.LEGACY_FORM101)


def form101_legacy_gap(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the difference, legacy minus corrected, for each Form 101 figure."""
    ledger = Ledger.from_extracts(spark, folder)
    return parity.compute_form101_gap(
        build_report_from_detail(ledger, month), legacy.report(ledger, month)
    )


def _create_sandbox(spark: SparkSession, folder: str) -> tuple[Ledger, Warehouse]:
    return Ledger.from_extracts(spark, folder), Warehouse.scratch(spark)


def _load_ledgers_before_and_after(
    spark: SparkSession, folder: str, feed: CsvFormat
) -> tuple[Ledger, Ledger]:
    """Return the extracted ledger before and after applying one feed's accepted files."""
    ledger = Ledger.from_extracts(spark, folder)
    updated_df = LandingZone.from_extracts(spark, folder).after_loading(
        feed, ledger.read(feed.table)
    )
    return ledger, ledger.with_table(feed.table, updated_df)
