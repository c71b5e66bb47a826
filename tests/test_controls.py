"""Boundary tests for the data quality controls. All accounts, amounts and log entries are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from saldo import tables
from saldo.controls import postings as controls
from saldo.controls.loads import build_run_history
from saldo.controls.master_data import find_reference_violations
from saldo.operators.rows import create_local_df
from tests.books import (
    DOLLAR,
    JANUARY,
    LONG_AGO,
    RUBLE,
    account,
    jan,
    make_posting,
    make_small_bank,
)
from tests.support import assert_rows_equal


def test_orphan_legs_are_classified_by_reason(spark):
    accounts = [
        account(1),
        account(2, start=jan(5), end=jan(10)),
        account(2, start=jan(20), end=jan(25)),
    ]
    postings = [
        make_posting(jan(day), debit=1, credit=2, amount=day)
        for day in (4, 5, 10, 11, 19, 20, 25, 26)
    ]
    postings.append(make_posting(jan(1), debit=9, credit=1))
    assert_rows_equal(
        controls.find_orphan_legs(
            make_small_bank(spark, accounts=accounts, postings=postings)
        ),
        [
            (2, "not_yet_open", 1, jan(4), jan(4), 4, 0),
            (2, "gap", 2, jan(11), jan(19), 30, 0),
            (2, "closed", 1, jan(26), jan(26), 26, 0),
            (9, "unknown", 1, jan(1), jan(1), 0, 1),
        ],
    )


def test_rate_fallbacks_include_missing_and_null_rates_but_not_zero(spark):
    rates = [
        (jan(2), jan(2), DOLLAR, None, "840"),
        (jan(3), jan(3), DOLLAR, 0.0, "840"),
    ]
    postings = [
        make_posting(jan(day), debit=1, credit=3, amount=amount)
        for day in (1, 2, 3)
        for amount in (5, -2)
    ]
    assert_rows_equal(
        controls.find_rate_fallbacks(
            make_small_bank(spark, rates=rates, postings=postings)
        ),
        [(jan(1), DOLLAR, "no_rate", 2, 1, 7), (jan(2), DOLLAR, "null_rate", 2, 1, 7)],
    )


def test_one_ruble_tolerance_applies_only_to_cross_currency_postings(spark):
    cases = [
        (2, 1.0, 1.01),
        (2, None, 1.0),
        (3, 1.0, 61.0),
        (3, 1.0, 61.01),
        (99, 1.0, 500.0),
    ]
    postings = [
        (jan(10), credit_account, 1, credit, debit)
        for credit_account, credit, debit in cases
    ]
    assert_rows_equal(
        controls.find_unbalanced_postings(
            make_small_bank(spark, postings=postings)
        ).select("difference_rub", "fault"),
        [
            (Decimal("0.01"), "same_currency"),
            (None, "missing_amount"),
            (Decimal("1.01"), "cross_currency"),
        ],
    )


def test_duplicate_postings_are_matched_on_rounded_amounts(spark):
    postings = [
        make_posting(jan(9), debit=1, credit=2, amount=amount)
        for amount in (5, 5, 5.000000001, 5.00000001)
    ]
    duplicates_df = controls.find_duplicate_postings(
        make_small_bank(spark, postings=postings).postings
    )
    assert_rows_equal(duplicates_df, [(jan(9), 2, 1, 5, 5, 3, 10, 10)])


def test_reversals_are_matched_within_seven_days_inclusive(spark):
    postings = [make_posting(jan(1), debit=1, credit=2, amount=n) for n in (7, 8)]
    postings += [
        make_posting(jan(1 + n), debit=2, credit=1, amount=n) for n in (7, 7, 8)
    ]
    reversals_df = controls.find_reversed_postings(
        make_small_bank(spark, postings=postings).postings
    )
    assert_rows_equal(reversals_df, [(jan(1), 2, 1, 7, 7, jan(8), 2)])


def test_spike_requires_five_days_of_history_and_over_ten_times_the_mean(spark):
    postings = []
    for key, (history_days, peak) in {1: (5, 11), 2: (5, 10), 3: (4, 99)}.items():
        postings += [
            make_posting(jan(1 + day), debit=key, credit=99)
            for day in range(history_days)
        ]
        postings.append(make_posting(jan(31), debit=key, credit=99, amount=peak))
    ledger = make_small_bank(
        spark, accounts=[account(key) for key in (1, 2, 3)], postings=postings
    )
    assert_rows_equal(
        controls.find_turnover_spikes(ledger), [(jan(31), 1, 11, 5, 5, 11.0)]
    )


def test_adjacent_versions_are_not_flagged(spark):
    day_ranges = [(1, 5), (6, 10), (10, 12), (14, 20), (25, 22)]
    ledger = make_small_bank(
        spark,
        accounts=[
            account(1, start=jan(first), end=jan(last)) for first, last in day_ranges
        ],
    )
    assert_rows_equal(
        ledger.accounts.faults().select("fault", "from_date", "to_date"),
        [
            ("overlap", jan(10), jan(10)),
            ("gap", jan(13), jan(13)),
            ("inverted", jan(25), jan(22)),
        ],
    )


def test_account_version_is_reported_once_per_reference_violation(spark):
    accounts = [
        account(1),
        account(2, 999, side="A"),
        account(3, currency=DOLLAR),
        account(4, currency=7),
    ]
    accounts.append(account(5, 999, end=JANUARY.eve))
    currency_rows = [
        (RUBLE, LONG_AGO, None, "", "RUB"),
        (DOLLAR, LONG_AGO, None, "978", "EUR"),
    ]
    currencies_df = create_local_df(spark, currency_rows, tables.CURRENCIES.ddl)
    ledger = make_small_bank(spark, accounts=accounts).with_table(
        tables.CURRENCIES, currencies_df
    )
    assert_rows_equal(
        find_reference_violations(ledger, JANUARY).select("account_rk", "fault"),
        [
            (2, "bad_number"),
            (2, "unknown_side"),
            (2, "no_chart_row"),
            (3, "code_mismatch"),
            (4, "no_currency_row"),
        ],
    )


def test_run_history_uses_latest_status_and_counts_failures_since_last_success(spark):
    entries = [
        (1, "start"),
        (1, "failure"),
        (2, "start"),
        (3, "failure"),
        (3, "success"),
        (4, "SUCCESS"),
    ]
    rows = []
    for log_id, (hour, status) in enumerate(entries):
        start_time = datetime(2018, 1, 9, hour)
        end_time = start_time + timedelta(seconds=log_id)
        rows.append((log_id, "job", "task", start_time, end_time, status, 10 * log_id))
    assert_rows_equal(
        build_run_history(create_local_df(spark, rows, tables.LOAD_LOG.ddl)).drop(
            "dag_id", "task_id", "start_time"
        ),
        [
            ("failure", 10, 1.0, 0),
            ("unfinished", None, None, 1),
            ("success", 40, 4.0, 2),
            ("success", 50, 5.0, 0),
        ],
    )
