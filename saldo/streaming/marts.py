"""Incremental mart updates from a stream of postings. Accounts, rates and opening balances are static.

Each micro-batch is added to the existing mart totals, whether they were written by a stream or by a
period close, so the stream must only contain postings that the marts do not include yet. Sums in
account currency are exact, and ruble turnovers are converted from the updated sums, so an amount is
rounded only once regardless of how it was split across batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from saldo import tables
from saldo.functions.dates import month_start
from saldo.functions.money import MONEY, sum_money
from saldo.marts import fill
from saldo.operators.lookup import should_broadcast_keys
from saldo.operators.rows import collect_distinct_values, union_all
from saldo.period import Period
from saldo.plans.balances import explode_daily_balances, roll_forward
from saldo.plans.form101 import get_latest_versions_per_period, sum_by_currency_class
from saldo.plans.legs import (
    AMOUNT_COLUMNS,
    CREDIT,
    DEBIT,
    convert_legs_to_rubles,
    is_on_side,
    split_legs,
)
from saldo.plans.turnovers import aggregate_legs, build_turnover_rows
from saldo.schema import Field, Table, by_day
from saldo.sources.ledger import Ledger
from saldo.sources.logs import BALANCE_PROCESS_NAME, TURNOVER_PROCESS_NAME, logged_step
from saldo.sources.scratch import Scratch
from saldo.sources.warehouse import Warehouse
from saldo.streaming.batches import (
    BatchChanges,
    upsert_idempotently,
    build_foreach_batch_writer,
)

LEDGER_TURNOVERS = Table(
    "dm",
    "dm_ledger_turnover_f",
    (
        Field("month", "date", required=True),
        Field("ledger_account", "string", required=True),
        Field("characteristic", "string", required=True),
        *(
            Field(name, MONEY)
            for name in tables.FORM101_MEASURES
            if name.startswith("turn_")
        ),
    ),
    key=("month", "ledger_account", "characteristic"),
    partitions=by_day("month"),
)


def build_turnover_mart_job(
    postings: DataFrame, ledger: Ledger, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a job that updates the turnover mart. A backdated posting updates its own business day.

    Changed days are recorded in the process log, which marks their balances as stale.
    """
    job_name = "turnover_mart"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _add_turnovers(job_name, batch_df, batch_id, ledger, warehouse)

    return build_foreach_batch_writer(postings, warehouse, job_name, process_batch)


def balance_mart_job(
    postings: DataFrame,
    ledger: Ledger,
    warehouse: Warehouse,
    period: Period,
    *,
    first: bool = False,
) -> DataStreamWriter:
    """Build a job that updates a period's turnovers and balances; use instead of `build_turnover_mart_job`.

    The period opens with the stored balances, unless `first` marks it as the ledger's first period.
    The first batch computes the whole period for all accounts. Later batches recompute balances
    from their earliest posting date; small batches do so only for the affected accounts.
    """
    job_name = f"balance_mart_{period.first:%Y%m%d}_{period.last:%Y%m%d}"
    if not first:
        fill.require_computed_days(warehouse, tables.BALANCES, [period.eve])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = _add_turnovers(
            job_name,
            batch_df.filter(period.contains("oper_date")),
            batch_id,
            ledger,
            warehouse,
        )
        if batch_id == 0:
            missing_days = [
                day
                for day in period.days
                if not warehouse.has_partition(tables.TURNOVERS, (day,))
            ]
            warehouse.replace_days(
                tables.TURNOVERS,
                warehouse.read(tables.TURNOVERS).limit(0),
                missing_days,
            )
            if first:
                fill.fill_opening_balances(ledger, warehouse, period.eve)
            fill.fill_balances(ledger, warehouse, period)
        elif changes:
            _recompute_balances(
                changes, ledger, warehouse, Period(changes.partitions[0], period.last)
            )

    return build_foreach_batch_writer(postings, warehouse, job_name, process_batch)


def build_ledger_turnover_job(
    postings: DataFrame, ledger: Ledger, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a job that maintains the month-to-date Form 101 turnover columns in LEDGER_TURNOVERS."""
    job_name = "ledger_turnovers"
    table = LEDGER_TURNOVERS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if months := collect_distinct_values(batch_df, month_start("oper_date")):
            increments_df = _compute_ledger_turnovers(
                ledger.with_table(tables.POSTINGS, batch_df), months
            )
            increments_df, row_count = Scratch(
                increments_df.sparkSession
            ).keep_and_count(increments_df)
            stored_df = warehouse.read_partitions(table, months)
            totals_df = _add_stored_totals(
                increments_df, row_count, stored_df, table, table.value_columns
            )
            upsert_idempotently(warehouse, job_name, batch_id, table, totals_df, months)

    return build_foreach_batch_writer(postings, warehouse, job_name, process_batch)


def _add_turnovers(
    job_name: str,
    postings: DataFrame,
    batch_id: int,
    ledger: Ledger,
    warehouse: Warehouse,
) -> BatchChanges | None:
    counts_by_day = dict(postings.groupBy("oper_date").count().collect())
    table = tables.TURNOVERS
    days = sorted(counts_by_day)
    leg_count = 2 * sum(counts_by_day.values())
    if not days:
        return None
    with logged_step(warehouse, TURNOVER_PROCESS_NAME, days):
        stored_df = warehouse.read_partitions(table, days)
        # The source caps the batch size, so aggregate legs in their input partitions to reduce shuffling.
        totals_df = _add_stored_totals(
            aggregate_legs(split_legs(postings)),
            leg_count,
            stored_df,
            table,
            AMOUNT_COLUMNS,
        )
        turnovers_df = build_turnover_rows(totals_df, ledger, Period.spanning(days))
        return upsert_idempotently(
            warehouse, job_name, batch_id, table, turnovers_df, days
        )


def _add_stored_totals(
    increments_df: DataFrame,
    max_keys: int,
    stored_df: DataFrame,
    table: Table,
    amount_columns: Sequence[str],
) -> DataFrame:
    """Add the stored totals to a batch's sums, returning only the batch's keys (at most `max_keys`)."""
    increments_df = increments_df.select(*table.key, *amount_columns)
    stored_count = stored_df.count()
    if not stored_count:
        return increments_df
    if should_broadcast_keys(increments_df.sparkSession, max_keys, stored_count):
        increments_df = Scratch(increments_df.sparkSession).keep(increments_df)
        stored_df = stored_df.join(
            F.broadcast(increments_df.select(*table.key)), list(table.key), "semi"
        )
    return (
        union_all([increments_df.withColumn("in_batch", F.lit(True)), stored_df])
        .groupBy(*table.key)
        .agg(
            F.bool_or("in_batch").alias("in_batch"),
            *(sum_money(name).alias(name) for name in amount_columns),
        )
        .filter("in_batch")
        .drop("in_batch")
    )


def _recompute_balances(
    changes: BatchChanges, ledger: Ledger, warehouse: Warehouse, period: Period
) -> None:
    """Recompute the balances of the accounts whose turnovers changed.

    If many accounts changed, recompute all of them: that shuffles their turnovers, whereas an
    anti-join for the unchanged accounts would shuffle the much larger daily balances.
    """
    keys_df, key_count = Scratch(warehouse.spark).keep_and_count(
        changes.rows.select("account_rk").distinct()
    )
    if should_broadcast_keys(warehouse.spark, key_count, ledger.accounts.size):
        with logged_step(warehouse, BALANCE_PROCESS_NAME, period.days):
            _recompute_selected_balances(
                F.broadcast(keys_df), ledger, warehouse, period
            )
    else:
        fill.refill_balances(ledger, warehouse, period)


def _recompute_selected_balances(
    keys_df: DataFrame, ledger: Ledger, warehouse: Warehouse, period: Period
) -> None:
    """Recompute the balances of the accounts in `keys_df` and copy all others unchanged."""

    def filter_accounts(df: DataFrame) -> DataFrame:
        return df.join(keys_df, "account_rk", "semi")

    runs_df = roll_forward(
        replace(ledger.accounts, versions=filter_accounts(ledger.accounts.versions)),
        filter_accounts(warehouse.read_partitions(tables.BALANCES, [period.eve])),
        filter_accounts(warehouse.read_partitions(tables.TURNOVERS, period.days)),
        period,
    )
    unchanged_df = warehouse.read_partitions(tables.BALANCES, period.days).join(
        keys_df, "account_rk", "anti"
    )
    warehouse.overwrite_touched(
        tables.BALANCES,
        unchanged_df.unionByName(explode_daily_balances(runs_df, period)),
    )


def _compute_ledger_turnovers(ledger: Ledger, months: list[date]) -> DataFrame:
    """Compute monthly turnovers per ledger account.

    As in Form 101, each account is classified by its latest version that overlaps the month.
    """
    measure_sides = {"turn_deb": DEBIT, "turn_cre": CREDIT}
    periods = [Period.of_month(month) for month in months]
    latest_versions_df = get_latest_versions_per_period(ledger.accounts, periods)
    account_totals_df = (
        convert_legs_to_rubles(ledger, Period.covering(periods))
        .groupBy("account_rk", month_start("oper_date").alias("month"))
        .agg(
            *(
                sum_money("amount_rub", is_on_side(side)).alias(name)
                for name, side in measure_sides.items()
            )
        )
        .join(
            latest_versions_df.withColumnRenamed("period_first", "month"),
            ["account_rk", "month"],
        )
        .withColumnRenamed("char_type", "characteristic")
    )
    return sum_by_currency_class(
        account_totals_df, LEDGER_TURNOVERS.key, {name: name for name in measure_sides}
    )
