"""Reports on daily balances, computed from balance runs without exploding them into daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.dates import day_count, explode_months
from saldo.functions.money import MONEY, multiply_by_count
from saldo.operators.intervals import merge_adjacent
from saldo.period import Period
from saldo.plans.balances import (
    compute_balance_runs,
    compute_unconverted_balance_runs,
    drop_opening_runs,
)
from saldo.schema import Field, Table
from saldo.sources.ledger import Ledger

BALANCE_INTERVALS = Table(
    "dm",
    "dm_account_balance_interval_f",
    (
        Field("account_rk", "bigint", required=True),
        Field("from_date", "date", required=True),
        Field("to_date", "date", required=True),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("account_rk", "from_date"),
)


def compute_balance_intervals(ledger: Ledger, period: Period) -> DataFrame:
    """Compress daily balances into one row per account and maximal interval of constant balance."""
    runs = drop_opening_runs(compute_balance_runs(ledger, period), period)
    amount_columns = tables.BALANCES.value_columns
    return merge_adjacent(
        runs, "account_rk", "from_date", "to_date", same=amount_columns
    )


def split_by_month(runs: DataFrame) -> DataFrame:
    """Split runs at month boundaries, and add each segment's `month` and length in `days`."""
    return (
        runs.withColumn("month", explode_months("from_date", "to_date"))
        .withColumns(
            {
                "from_date": F.greatest("from_date", "month"),
                "to_date": F.least("to_date", F.last_day("month")),
            }
        )
        .withColumn("days", day_count("from_date", "to_date"))
    )


def compute_average_daily_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the mean, min and max daily ruble balance per month and account, ignoring nulls."""
    runs = drop_opening_runs(compute_balance_runs(ledger, period), period)
    weighted_balance_sum = F.sum(multiply_by_count("balance_out_rub", "days"))
    highest_then_earliest = F.struct("balance_out_rub", -F.unix_date("from_date"))
    return (
        split_by_month(runs.filter(F.isnotnull("balance_out_rub")))
        .groupBy("month", "account_rk")
        .agg(
            F.sum("days").alias("days"),
            (weighted_balance_sum.cast("double") / F.sum("days")).alias("average_rub"),
            F.min("balance_out_rub").alias("min_rub"),
            F.max("balance_out_rub").alias("max_rub"),
            F.max_by("from_date", highest_then_earliest).alias("max_date"),
        )
    )


def find_negative_balance_intervals(ledger: Ledger, period: Period) -> DataFrame:
    """Find the maximal intervals in which an account's balance is negative in its own currency."""
    negative_runs = drop_opening_runs(
        compute_unconverted_balance_runs(ledger, period), period
    ).filter("balance_out < 0")
    aggregates = [
        F.sum(day_count("run_start", "to_date")).alias("days"),
        F.min("balance_out").alias("lowest_balance"),
    ]
    intervals = merge_adjacent(
        negative_runs.withColumn("run_start", F.col("from_date")),
        "account_rk",
        "from_date",
        "to_date",
        aggregates=aggregates,
    )
    return intervals.withColumn("ongoing", F.col("to_date") == period.last)
