"""Trial balance breakdowns by account, by day and by level of the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.money import WIDE_MONEY, sum_money
from saldo.period import Period
from saldo.plans.balances import (
    compute_balance_runs,
    compute_daily_partial_sums,
    drop_opening_runs,
)
from saldo.plans.form101 import build_account_sheet, build_report_lines
from saldo.sources.ledger import Ledger


def build_period_sheet(ledger: Ledger, period: Period) -> DataFrame:
    """Return the four Form 101 measures per account, in the account currency and in rubles."""
    return build_account_sheet(
        ledger.accounts, compute_balance_runs(ledger, period), [period]
    ).select(
        "account_rk",
        "account_number",
        "char_type",
        "currency_code",
        "turnover_days",
        *tables.FORM101_FIGURES,
        *(f"{measure}_rub" for measure in tables.FORM101_FIGURES),
    )


def compute_hierarchy_totals(ledger: Ledger, period: Period) -> DataFrame:
    """Roll up Form 101 totals per side at each `level`: first-order account, section, chapter, all."""
    hierarchy = ["characteristic", "chapter", "section_number", "ledger1_account"]
    level = (
        F.when(F.grouping("chapter") == 1, "all")
        .when(F.grouping("section_number") == 1, "chapter")
        .when(F.grouping("ledger1_account") == 1, "section")
        .otherwise("ledger1")
    )
    total_columns = [f"{measure}_total" for measure in tables.FORM101_FIGURES]
    return (
        build_report_lines(ledger, compute_balance_runs(ledger, period), [period])
        .groupingSets([hierarchy[:depth] for depth in (4, 3, 2, 1)], *hierarchy)
        .agg(
            level.alias("level"),
            *(F.sum(name).cast(WIDE_MONEY).alias(name) for name in total_columns),
        )
        .select("level", *hierarchy, *total_columns)
    )


def compute_daily_trial_balance(ledger: Ledger, period: Period) -> DataFrame:
    """Compute a daily trial balance in rubles, classifying accounts as of each day.

    Only the first day of a run can have turnovers or different opening and closing balances.
    """
    account_window = Window.partitionBy("account_rk").orderBy("from_date")
    is_contiguous = F.lag("to_date").over(account_window) == F.date_sub("from_date", 1)
    runs = compute_balance_runs(ledger, period, ["ledger_account"]).withColumn(
        "previous_rub",
        F.when(is_contiguous, F.lag("balance_out_rub").over(account_window)),
    )
    amount_columns = (
        "previous_rub",
        "debet_amount_rub",
        "credit_amount_rub",
        "balance_out_rub",
    )
    is_first_day = F.col("on_date") == F.col("from_date")
    opening_balance = F.when(is_first_day, F.col("previous_rub")).otherwise(
        F.col("balance_out_rub")
    )
    return (
        compute_daily_partial_sums(
            drop_opening_runs(runs, period),
            ["ledger_account", "char_type"],
            amount_columns,
        )
        .groupBy(
            "on_date", "ledger_account", F.col("char_type").alias("characteristic")
        )
        .agg(
            F.sum("accounts").alias("accounts"),
            sum_money(opening_balance).alias("balance_in"),
            sum_money("debet_amount_rub", is_first_day).alias("turn_deb"),
            sum_money("credit_amount_rub", is_first_day).alias("turn_cre"),
            sum_money("balance_out_rub").alias("balance_out"),
        )
    )
