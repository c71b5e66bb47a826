"""Reports on the account master data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.intervals import merge_adjacent
from saldo.plans.legs import split_legs
from saldo.sources.ledger import Ledger

ACCOUNT_STATE_COLUMNS = ("account_number", "char_type", "currency_rk", "currency_code")


def get_accounts_on_date(ledger: Ledger, day: date) -> DataFrame:
    """Return accounts open on `day`, with currency and chart of accounts attributes if available."""
    chart_columns = [
        "chapter",
        "section_number",
        "ledger1_account",
        "ledger_account_name",
    ]
    accounts = ledger.accounts.in_force_on(day)
    accounts = ledger.currencies.attach_on(accounts, day, ["code_iso_char"])
    return ledger.chart.attach_on(accounts, day, chart_columns).select(
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "is_ruble",
        "code_iso_char",
        "ledger_account",
        *chart_columns,
    )


def build_account_timeline(ledger: Ledger) -> DataFrame:
    """Build a non-overlapping account history, merging adjacent intervals with the same state."""
    intervals = ledger.accounts.timeline(ACCOUNT_STATE_COLUMNS)
    return merge_adjacent(
        intervals, "account_rk", "valid_from", "valid_to", same=ACCOUNT_STATE_COLUMNS
    )


def dormant_accounts(ledger: Ledger, day: date, quiet_days: int = 60) -> DataFrame:
    """Return accounts open on `day` that have no postings in the last `quiet_days` days."""
    last_postings = (
        split_legs(ledger.postings.filter(F.col("oper_date") <= day))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    accounts = ledger.accounts
    start_if_valid = F.when(accounts.overlaps(day, day), F.col(accounts.start))
    return (
        accounts.versions.groupBy("account_rk")
        .agg(
            F.max_by("account_number", start_if_valid).alias("account_number"),
            F.min(accounts.start).alias("opened_on"),
        )
        .filter(F.isnotnull("account_number"))
        .join(last_postings, "account_rk", "left")
        .withColumn("idle_days", F.datediff(F.lit(day), "last_posting_date"))
        .filter(F.isnull("idle_days") | (F.col("idle_days") >= quiet_days))
    )
