"""Entry points that run the management reports on a directory of Parquet extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import MONTH, QUARTER
from saldo.period import Period
from saldo.plans.legs import convert_legs_to_rubles
from saldo.reports import (
    accounts,
    balances,
    currencies,
    postings,
    trial_balance,
    turnovers,
)
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse


def accounts_on_date(
    spark: SparkSession, folder: str, day: date = MONTH.last
) -> DataFrame:
    """Return a snapshot of the account register as of `day`."""
    return accounts.get_accounts_on_date(Ledger.from_extracts(spark, folder), day)


def account_history_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account history as non-overlapping intervals, safe for a plain range join."""
    return accounts.build_account_timeline(Ledger.from_extracts(spark, folder))


def dormant_accounts(
    spark: SparkSession, folder: str, day: date = QUARTER.last
) -> DataFrame:
    """Return open accounts with no postings in 60 days, as candidates for closure or monitoring."""
    return accounts.dormant_accounts(Ledger.from_extracts(spark, folder), day)


def posting_legs_in_rubles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active leg with its rate and ruble value. Turnovers aggregate these rows."""
    return convert_legs_to_rubles(Ledger.from_extracts(spark, folder))


def posting_currency_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return both currency codes of each posting, flagging accounts whose lookup is ambiguous."""
    return postings.lookup_posting_currencies(Ledger.from_extracts(spark, folder))


def postings_by_either_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Join each posting to every historical version of either of its accounts."""
    return postings.join_accounts_on_either_leg(Ledger.from_extracts(spark, folder))


def postings_with_active_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings with at least one leg that is included in the marts."""
    return postings.filter_postings_with_active_leg(Ledger.from_extracts(spark, folder))


def account_statement(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return a statement for each account: its numbered legs with a running balance."""
    return postings.build_account_statements(
        Ledger.from_extracts(spark, folder), period
    )


def balance_intervals(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Write and return daily balances as constant-balance intervals, far smaller than the dense mart."""
    warehouse = Warehouse.scratch(spark)
    intervals = balances.compute_balance_intervals(
        Ledger.from_extracts(spark, folder), period
    )
    warehouse.overwrite(balances.BALANCE_INTERVALS, intervals)
    return warehouse.read(balances.BALANCE_INTERVALS)


def average_daily_balance(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's monthly mean, min and max ruble balance, for interest and reserves."""
    return balances.compute_average_daily_balances(
        Ledger.from_extracts(spark, folder), period
    )


def negative_balance_spells(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return each overdraft with its start date, end date and lowest balance."""
    return balances.find_negative_balance_intervals(
        Ledger.from_extracts(spark, folder), period
    )


def daily_rate_calendar(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return each currency's effective daily rate for the period and the day before it starts."""
    ledger = Ledger.from_extracts(spark, folder)
    return currencies.build_rate_calendar(ledger, Period(period.eve, period.last))


def currency_position(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the bank's daily exposure to each foreign currency."""
    return currencies.compute_open_positions(
        Ledger.from_extracts(spark, folder), period
    )


def currency_revaluation(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return unrealised exchange gains and losses per account at the end of the period."""
    return currencies.compute_revaluation(Ledger.from_extracts(spark, folder), period)


def correspondence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly turnover for each pair of debit and credit ledger accounts."""
    return turnovers.build_correspondence_matrix(Ledger.from_extracts(spark, folder))


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by turnover per ledger account and month, to show concentration."""
    return turnovers.rank_top_accounts(Ledger.from_extracts(spark, folder))


def account_period_sheet(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return Form 101 drilled down to individual accounts."""
    return trial_balance.build_period_sheet(Ledger.from_extracts(spark, folder), period)


def form101_hierarchy_totals(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return Form 101 rolled up along the chart of accounts."""
    return trial_balance.compute_hierarchy_totals(
        Ledger.from_extracts(spark, folder), period
    )


def daily_trial_balance(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the trial balance for each day, to help trace a discrepancy to its date."""
    return trial_balance.compute_daily_trial_balance(
        Ledger.from_extracts(spark, folder), period
    )
