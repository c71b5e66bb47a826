"""Month-end close jobs, with progress tracking based on the process log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.feeds.formats import FEEDS
from saldo.feeds.loads import load_valid_files
from saldo.functions.money import WIDE_MONEY, coalesce_zero
from saldo.marts.fill import (
    count_turnovers,
    fill_account_marts,
    fill_balances,
    fill_form101,
    fill_opening_balances,
    fill_turnovers,
    require_computed_days,
)
from saldo.marts.report_files import export_report
from saldo.marts.setup import create_tables
from saldo.marts.shared import MaterializedLedger
from saldo.operators.constraints import ConstraintError
from saldo.operators.rows import create_local_df, union_all
from saldo.period import ONE_DAY, Period
from saldo.sources.csv import CsvFormat, FileRejectedError
from saldo.sources.ledger import Ledger
from saldo.sources.logs import (
    BALANCE_PROCESS_NAME,
    FORM101_PROCESS_NAME,
    STEP_ENDED,
    STEP_STARTED,
    TURNOVER_PROCESS_NAME,
    extract_business_day,
)
from saldo.sources.scratch import materialize, temporary_scratch
from saldo.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def close_month(
    ledger: Ledger, warehouse: Warehouse, month: Period, *, first: bool = False
) -> None:
    """Populate all three marts for a month, starting from the previous month's stored balances.

    Raises `NotComputedError` without changing anything if those balances were never computed. Set
    `first` for the first accounting month, which opens with the reported balances instead.
    """
    if Period.reported_on(month.day_after) != month:
        raise ValueError(f"{month.first} to {month.last} is not a reporting month")
    turnover_bound = fill_account_marts(ledger, warehouse, month, first=first)
    fill_form101(ledger, warehouse, [month.day_after], turnover_bound)


def close_months(
    ledger: Ledger,
    warehouse: Warehouse,
    months: Sequence[Period],
    *,
    first: bool = False,
) -> None:
    """Close the months in order. A rejected report is logged, and that month's balances still carry forward."""
    with temporary_scratch(warehouse.spark) as scratch:
        if len(months) > 1:
            ledger = MaterializedLedger(ledger, months, scratch)
        for index, month in enumerate(months):
            try:
                close_month(ledger, warehouse, month, first=first and index == 0)
            except ConstraintError as error:
                logger.warning(
                    "the report from %s is not stored: %s", month.first, error
                )


def close_month_from_feeds(
    warehouse: Warehouse,
    delivery_folders: Sequence[str],
    month: Period,
    report_folder: str,
    *,
    first: bool = False,
) -> list[FileRejectedError]:
    """Load the deliveries, close the month and export Form 101. Return the errors for rejected files."""
    create_tables(warehouse)
    errors = load_valid_files(warehouse, delivery_folders)
    close_month(Ledger.from_warehouse(warehouse), warehouse, month, first=first)
    export_report(warehouse, report_folder)
    return errors


def restate_from_feeds(
    warehouse: Warehouse,
    delivery_folders: Sequence[str],
    month: Period,
    *,
    first: bool = False,
    feeds: Sequence[CsvFormat] = FEEDS,
) -> tuple[DataFrame, list[FileRejectedError | ConstraintError]]:
    """Restate a closed month from corrected deliveries and propagate the changes to all later months.

    Later turnovers are not recomputed, since a posting refresh may have dropped their postings.
    Returns the result of `find_figures_to_refile` and the errors for rejected files and reports,
    whose existing rows are also left unchanged.
    """
    require_computed_days(warehouse, tables.BALANCES, [month.eve, *month.days])
    closed_months = [month]
    while warehouse.has_partition(
        tables.BALANCES, (Period.of_month(closed_months[-1].day_after).last,)
    ):
        closed_months.append(Period.of_month(closed_months[-1].day_after))
    last_day = closed_months[-1].last
    while warehouse.has_partition(tables.BALANCES, (last_day + ONE_DAY,)):
        last_day += ONE_DAY

    filed_reports = materialize(warehouse.read(tables.FORM101))
    errors: list[FileRejectedError | ConstraintError] = [
        *load_valid_files(warehouse, delivery_folders, feeds)
    ]
    ledger = Ledger.from_warehouse(warehouse)
    if first:
        fill_opening_balances(ledger, warehouse, month.eve)
    later_months = (
        Period(month.day_after, last_day).months if last_day > month.last else []
    )
    turnover_bounds = [
        fill_turnovers(ledger, warehouse, month.days),
        *count_turnovers(warehouse, later_months),
    ]
    fill_balances(
        ledger, warehouse, Period(month.first, last_day), sum(turnover_bounds)
    )
    for closed_month, turnover_bound in zip(closed_months, turnover_bounds):
        try:
            fill_form101(ledger, warehouse, [closed_month.day_after], turnover_bound)
        except ConstraintError as error:
            errors.append(error)
    return find_figures_to_refile(filed_reports, warehouse.read(tables.FORM101)), errors


def find_figures_to_refile(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the Form 101 measures whose value or chapter differs. Both are null on a side missing the line."""
    line_key = ["from_date", "to_date", "ledger_account", "characteristic"]

    def unpivot_measures(report: DataFrame, prefix: str) -> DataFrame:
        measures = report.unpivot(
            [*line_key, "chapter"],
            tables.FORM101_MEASURES,
            "measure",
            f"{prefix}_value",
        )
        join_key = F.struct(*line_key, "measure").alias("figure")
        return measures.select(
            join_key, F.col("chapter").alias(f"{prefix}_chapter"), f"{prefix}_value"
        )

    return (
        unpivot_measures(old, "old")
        .join(unpivot_measures(new, "new"), "figure", "full")
        .filter("NOT (old_chapter <=> new_chapter AND old_value <=> new_value)")
        .select("figure.*", "old_chapter", "new_chapter", "old_value", "new_value")
        .withColumn(
            "difference",
            (coalesce_zero("new_value") - coalesce_zero("old_value")).cast(WIDE_MONEY),
        )
        .drop("to_date")
    )


def get_close_status(warehouse: Warehouse, month: Period) -> DataFrame:
    """Count the logged starts, logged ends and stored mart rows for each process and day of a close."""
    step_key = ["process_name", "on_date"]
    expected_steps = [
        (process, day)
        for process in (TURNOVER_PROCESS_NAME, BALANCE_PROCESS_NAME)
        for day in month.days
    ]
    expected_steps.append((FORM101_PROCESS_NAME, month.day_after))

    log_counts = (
        warehouse.read(tables.PROCESS_LOG)
        .groupBy("process_name", extract_business_day().alias("on_date"))
        .agg(
            F.count_if(F.col("status") == STEP_STARTED).alias("starts"),
            F.count_if(F.col("status") == STEP_ENDED).alias("ends"),
        )
    )
    report = warehouse.read(tables.FORM101).filter(
        (F.col("from_date") == month.first) & (F.col("to_date") == month.last)
    )
    marts = {
        TURNOVER_PROCESS_NAME: warehouse.read(tables.TURNOVERS).filter(
            month.contains("on_date")
        ),
        BALANCE_PROCESS_NAME: warehouse.read(tables.BALANCES).filter(
            month.contains("on_date")
        ),
        FORM101_PROCESS_NAME: report.withColumn("on_date", F.lit(month.day_after)),
    }
    row_counts = (
        union_all(
            df.select(F.lit(process).alias("process_name"), "on_date")
            for process, df in marts.items()
        )
        .groupBy(*step_key)
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        create_local_df(
            warehouse.spark, expected_steps, "process_name string, on_date date"
        )
        .join(log_counts, step_key, "left")
        .join(row_counts, step_key, "left")
        .fillna(0)
    )


def find_first_stale_balance_day(process_log: DataFrame, period: Period) -> date | None:
    """Return the first day in the period with incomplete or stale balances, or None.

    A day is up to date if its latest balance log entry is an END that comes after every entry for
    its two dependencies: that day's turnovers and the previous day's balances. The log is
    aggregated to two entries per day before the comparison.
    """
    latest_entries = (
        process_log.withColumn("day", extract_business_day())
        .filter(F.col("process_name").isin(TURNOVER_PROCESS_NAME, BALANCE_PROCESS_NAME))
        .filter(Period(period.eve, period.last).contains("day"))
        .groupBy("process_name", "day")
        .agg(F.max(F.struct("log_date", "log_id", "status")))
    )
    latest_by_step = {
        (process, day): entry for process, day, entry in latest_entries.collect()
    }

    def is_up_to_date(day: date) -> bool:
        entry = latest_by_step.get((BALANCE_PROCESS_NAME, day))
        if entry is None or entry.status != STEP_ENDED:
            return False
        dependencies = [
            (TURNOVER_PROCESS_NAME, day),
            (BALANCE_PROCESS_NAME, day - ONE_DAY),
        ]
        return all(
            latest_by_step[step] < entry
            for step in dependencies
            if step in latest_by_step
        )

    return next((day for day in period.days if not is_up_to_date(day)), None)


def resume_balances(ledger: Ledger, warehouse: Warehouse, period: Period) -> list[date]:
    """Recompute balances from the first stale day in the process log, and return the recomputed days."""
    first_stale_day = find_first_stale_balance_day(
        warehouse.read(tables.PROCESS_LOG), period
    )
    if first_stale_day is None:
        return []
    stale_period = Period(first_stale_day, period.last)
    fill_balances(ledger, warehouse, stale_period)
    return stale_period.days
