"""Jobs that populate the turnover, balance and report marts.

Each job runs one Spark plan over all its days and overwrites exactly those days, so reruns are
idempotent. Downstream jobs read the output of upstream jobs and fail if a required day is missing.

Downstream jobs derive their task count from the number of turnover rows they read. Passing
`turnover_bound`, an upper bound on that number, skips the count. The bound never affects results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import run_concurrently, get_task_count_for_rows
from saldo.functions.columns import is_one_of
from saldo.operators.constraints import enforce_constraints
from saldo.period import Period
from saldo.plans import balances, form101, turnovers
from saldo.schema import Field, Table, by_day
from saldo.sources.ledger import Ledger
from saldo.sources.logs import (
    BALANCE_PROCESS_NAME,
    FORM101_PROCESS_NAME,
    TURNOVER_PROCESS_NAME,
    logged_step,
)
from saldo.sources.scratch import temporary_scratch
from saldo.sources.warehouse import Warehouse

VERSION_OVERLAPS = Table(
    "quarantine",
    "account_version_overlaps",
    (
        Field("period_first", "date", required=True),
        Field("period_last", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("from_date", "date", required=True),
        Field("to_date", "date", required=True),
    ),
    partitions=by_day("period_first", "period_last"),
    scattered=True,
)


class NotComputedError(Exception):
    """Raised when a job needs mart partitions that were never computed. Nothing is written or logged."""


def require_computed_days(
    warehouse: Warehouse, mart: Table, days: Iterable[date]
) -> None:
    """Raise `NotComputedError` unless the mart has a partition for each day. Empty partitions count."""
    missing_days = [day for day in days if not warehouse.has_partition(mart, (day,))]
    if missing_days:
        raise NotComputedError(
            f"{mart} was never computed for {len(missing_days)} day(s), first {min(missing_days)}"
        )


def fill_opening_balances(ledger: Ledger, warehouse: Warehouse, day: date) -> None:
    """Initialize the balance mart with the balances that the source system reported for `day`."""
    warehouse.replace_days(
        tables.BALANCES, balances.compute_opening_balances(ledger, day), [day]
    )


def fill_turnovers(ledger: Ledger, warehouse: Warehouse, days: Sequence[date]) -> int:
    """Recompute the given days of the turnover mart and return their `turnover_bound`.

    A day with no qualifying posting legs is cleared.
    """
    if not days:
        return 0
    with logged_step(warehouse, TURNOVER_PROCESS_NAME, days):
        return replace_turnovers(ledger, warehouse, days)


def replace_turnovers(
    ledger: Ledger, warehouse: Warehouse, days: Sequence[date]
) -> int:
    """Overwrite the days' turnovers like `fill_turnovers`, but without writing a log entry."""
    date_filter = is_one_of("oper_date", days)
    leg_count = turnovers.count_legs(
        ledger.posting_days.filter(date_filter), "postings"
    )
    aggregated_df = turnovers.aggregate_postings(
        ledger.postings.filter(date_filter), leg_count
    )
    turnovers_df = turnovers.build_turnover_rows(
        aggregated_df, ledger, Period.spanning(days)
    )
    warehouse.replace_days(tables.TURNOVERS, turnovers_df, days)
    # There is at most one turnover row per posting leg, and at most one per account per day.
    return min(leg_count, ledger.accounts.size * len(days))


def count_turnovers(warehouse: Warehouse, periods: Sequence[Period]) -> list[int]:
    """Count the stored turnover rows in each period with a single scan."""
    if not periods:
        return []
    turnovers_df = warehouse.read(tables.TURNOVERS).filter(
        Period.covering(periods).contains("on_date")
    )
    counts_by_day = dict(turnovers_df.groupBy("on_date").count().collect())
    return [sum(counts_by_day.get(day, 0) for day in period.days) for period in periods]


def fill_balances(
    ledger: Ledger,
    warehouse: Warehouse,
    period: Period,
    turnover_bound: int | None = None,
) -> None:
    """Roll the stored balances from the day before the period forward using its stored turnovers.

    Later days are not updated; extend the period to correct them too. If an account has several
    valid versions, the latest one applies and the overlap is recorded in VERSION_OVERLAPS.
    """
    require_computed_days(warehouse, tables.BALANCES, [period.eve])
    require_computed_days(warehouse, tables.TURNOVERS, period.days)
    with logged_step(warehouse, BALANCE_PROCESS_NAME, period.days):
        steps = [
            partial(_replace_balances, ledger, warehouse, period, turnover_bound),
            partial(_report_version_overlaps, ledger, warehouse, period),
        ]
        run_concurrently(warehouse.spark, steps)


def refill_balances(ledger: Ledger, warehouse: Warehouse, period: Period) -> None:
    """Recompute days previously written by `fill_balances`, whose overlaps are already recorded."""
    with logged_step(warehouse, BALANCE_PROCESS_NAME, period.days):
        _replace_balances(ledger, warehouse, period)


def _replace_balances(
    ledger: Ledger,
    warehouse: Warehouse,
    period: Period,
    turnover_bound: int | None = None,
) -> None:
    opening_df = warehouse.read(tables.BALANCES).filter(F.col("on_date") == period.eve)
    turnovers_df = warehouse.read(tables.TURNOVERS).filter(period.contains("on_date"))
    turnover_bound = turnovers_df.count() if turnover_bound is None else turnover_bound
    intervals_df = balances.roll_forward(
        ledger.accounts, opening_df, turnovers_df, period, turnover_bound=turnover_bound
    )
    warehouse.replace_days(
        tables.BALANCES,
        balances.explode_daily_balances(intervals_df, period),
        period.days,
    )


def build_form101_rows(
    ledger: Ledger,
    warehouse: Warehouse,
    periods: Sequence[Period],
    turnover_bound: int | None = None,
) -> DataFrame:
    """Compute Form 101 for the periods from the stored turnovers and balances."""
    mart_dfs = warehouse.read(tables.BALANCES), warehouse.read(tables.TURNOVERS)
    entries_df = form101.build_mart_entries(*mart_dfs, periods)
    if turnover_bound is None:
        estimated_rows = entries_df.count()
    else:
        # Besides its turnovers, each account adds an opening and a closing balance row per period.
        estimated_rows = turnover_bound + 2 * len(periods) * ledger.accounts.size
    # The marts are partitioned by day, so map-side aggregation would hold nearly all accounts per task.
    entries_df = entries_df.repartition(
        get_task_count_for_rows(warehouse.spark, estimated_rows), "account_rk"
    )
    return form101.report(ledger, entries_df, periods)


def fill_form101(
    ledger: Ledger,
    warehouse: Warehouse,
    report_dates: Sequence[date],
    turnover_bound: int | None = None,
) -> None:
    """Build Form 101 from the stored marts and overwrite the period of each report date.

    `chapter` is the only column that is narrower in the report than in its source. A value that is
    too long raises `ConstraintError`, and nothing is written.
    """
    periods = [Period.reported_on(day) for day in report_dates]
    for period in periods:
        require_computed_days(warehouse, tables.BALANCES, [period.eve, *period.days])
        require_computed_days(warehouse, tables.TURNOVERS, period.days)
    with (
        logged_step(warehouse, FORM101_PROCESS_NAME, report_dates),
        temporary_scratch(warehouse.spark) as scratch,
    ):
        report_df = scratch.keep(
            build_form101_rows(ledger, warehouse, periods, turnover_bound)
        )
        enforce_constraints(
            report_df,
            replace(tables.FORM101, fields=(tables.FORM101.field("chapter"),)),
        )
        warehouse.replace_periods(tables.FORM101, report_df, periods)


def fill_account_marts(
    ledger: Ledger, warehouse: Warehouse, period: Period, *, first: bool = False
) -> int:
    """Populate a period's turnovers and balances, starting from the previous day's stored balances.

    Set `first` for the initial period, which starts from the source system's reported balances
    instead. Returns the period's `turnover_bound`.
    """
    steps = [partial(fill_turnovers, ledger, warehouse, period.days)]
    if first:
        steps.append(partial(fill_opening_balances, ledger, warehouse, period.eve))
    else:
        require_computed_days(warehouse, tables.BALANCES, [period.eve])
    turnover_bound, *_ = run_concurrently(warehouse.spark, steps)
    fill_balances(ledger, warehouse, period, turnover_bound)
    return turnover_bound


def _report_version_overlaps(
    ledger: Ledger, warehouse: Warehouse, period: Period
) -> None:
    overlaps_df = ledger.accounts.faults().filter(
        (F.col("fault") == "overlap")
        & (F.col("from_date") <= period.last)
        & (F.col("to_date") >= period.first)
    )
    period_columns = {
        "period_first": F.lit(period.first),
        "period_last": F.lit(period.last),
    }
    warehouse.replace_periods(
        VERSION_OVERLAPS, overlaps_df.withColumns(period_columns), [period]
    )
