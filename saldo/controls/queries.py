"""Built-in accounting control queries that run on a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo import tables
from saldo.controls import balances, loads, master_data, postings
from saldo.defaults import MONTH, QUARTER
from saldo.period import Period
from saldo.sources.files import read_extract
from saldo.sources.ledger import Ledger


def account_version_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlaps, gaps and inverted date ranges in the account history. A gap resets the balance."""
    return Ledger.from_extracts(spark, folder).accounts.faults()


def account_reference_faults(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Find account versions that are malformed or conflict with the chart of accounts or currency table."""
    return master_data.find_reference_violations(
        Ledger.from_extracts(spark, folder), period
    )


def orphan_posting_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize amounts posted to unknown or closed accounts, which are excluded from all marts."""
    return postings.find_orphan_legs(Ledger.from_extracts(spark, folder))


def rate_fallback_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize foreign-currency amounts treated as rubles because the day's exchange rate is missing."""
    return postings.find_rate_fallbacks(Ledger.from_extracts(spark, folder))


def unbalanced_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings that violate double entry because their debit and credit values differ."""
    return postings.find_unbalanced_postings(Ledger.from_extracts(spark, folder))


def repeated_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible duplicates. Postings have no primary key, so the marts do not deduplicate them."""
    return postings.find_duplicate_postings(
        read_extract(spark, folder, tables.POSTINGS)
    )


def reversed_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings reversed within a week. They net to zero but inflate debit and credit turnover."""
    return postings.find_reversed_postings(read_extract(spark, folder, tables.POSTINGS))


def turnover_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which an account's turnover exceeded ten times its trailing daily average."""
    return postings.find_turnover_spikes(Ledger.from_extracts(spark, folder))


def balance_reconciliation(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Reconcile closing balances computed from postings with those reported by the source system."""
    return balances.reconcile_balances(Ledger.from_extracts(spark, folder), period)


def form101_identity_breaks(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Find accounts that cause a Form 101 line to violate the balance identity."""
    return balances.find_balance_identity_breaks(
        Ledger.from_extracts(spark, folder), period
    )


def form101_continuity_breaks(
    spark: SparkSession, folder: str, months: Period = QUARTER
) -> DataFrame:
    """Find Form 101 lines whose opening balance differs from the previous report's closing balance."""
    return balances.find_continuity_breaks(Ledger.from_extracts(spark, folder), months)


def unposted_balance_changes(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Find balances dropped or moved to another report line solely by a master data change."""
    return balances.find_unposted_changes(Ledger.from_extracts(spark, folder), period)


def accounting_equation(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Compare daily assets and liabilities to show when the books go out of balance."""
    return balances.accounting_equation(Ledger.from_extracts(spark, folder), period)


def load_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the load log as one row per run to identify slow or repeatedly failing loads."""
    return loads.build_run_history(read_extract(spark, folder, tables.LOAD_LOG))
