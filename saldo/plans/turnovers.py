"""Daily credit and debit turnover per account.

Legs are aggregated by account and day before any join. This spreads a hot account's days across
tasks, and downstream steps see at most one row per account and day. Since a single rate applies to
each such row, converting its sum is equivalent to summing the converted legs and rounding once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import get_rows_per_task, get_task_count_for_rows
from saldo.functions.money import to_money_parts, convert_to_rubles, sum_money_parts
from saldo.period import Period
from saldo.plans.legs import AMOUNT_COLUMNS, CREDIT, DEBIT, is_on_side, split_legs
from saldo.plans.rates import with_rate
from saldo.sources.ledger import Ledger


def count_legs(postings: DataFrame, weight_column: str | None = None) -> int:
    """Count two legs per posting. `weight_column`, if given, holds the number of postings per row."""
    count = (
        postings.count()
        if weight_column is None
        else postings.agg(F.sum(weight_column)).first()[0]
    )
    return 2 * (count or 0)


def aggregate_postings(postings: DataFrame, leg_count: int | None = None) -> DataFrame:
    """Split postings into legs and apply `aggregate_legs`. Pass `leg_count` to avoid an extra scan.

    A task keeps all its aggregates in memory, so legs are repartitioned first if they exceed the
    per-task row limit.
    """
    spark = postings.sparkSession
    legs = split_legs(postings)
    leg_count = count_legs(postings) if leg_count is None else leg_count
    if leg_count > get_rows_per_task(spark):
        legs = legs.repartition(
            get_task_count_for_rows(spark, leg_count), "oper_date", "account_rk"
        )
    return aggregate_legs(legs)


def aggregate_legs(legs: DataFrame) -> DataFrame:
    """Count legs and sum credits and debits per `on_date` and account.

    Amounts are in the account currency. Accounts are included whether or not they are open.
    """
    return (
        legs.withColumn("amount", to_money_parts("amount"))
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .agg(
            F.count("*").alias("legs"),
            sum_money_parts("amount", is_on_side(CREDIT)).alias("credit_amount"),
            sum_money_parts("amount", is_on_side(DEBIT)).alias("debet_amount"),
        )
    )


def with_account_rate(
    daily_totals: DataFrame, ledger: Ledger, period: Period | None = None
) -> DataFrame:
    """Keep rows whose account is open on `on_date`, and add its `currency_rk` and `rate`."""
    active_totals = ledger.accounts.attach(
        daily_totals,
        "on_date",
        ["currency_rk"],
        how="inner",
        period=period,
        skewed=False,
    )
    return with_rate(active_totals, ledger.rates, "on_date", period=period)


def build_turnover_rows(
    daily_totals: DataFrame, ledger: Ledger, period: Period | None = None
) -> DataFrame:
    """Build turnover mart rows from daily totals, which must fall within `period` if it is given."""
    return (
        with_account_rate(daily_totals, ledger, period)
        .withColumns(
            {f"{name}_rub": convert_to_rubles(name) for name in AMOUNT_COLUMNS}
        )
        .selectExpr(*tables.TURNOVERS.columns)
    )


def compute_daily_turnovers(ledger: Ledger, period: Period | None = None) -> DataFrame:
    """Compute turnover mart rows for `period`, or for all posting dates if it is omitted."""
    postings = ledger.postings
    if period is not None:
        postings = postings.filter(period.contains("oper_date"))
    return build_turnover_rows(aggregate_postings(postings), ledger, period)
