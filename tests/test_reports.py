"""Test reports against hand-calculated values. All accounts and amounts are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from saldo import Period
from saldo.functions.accounts import ASSET, LIABILITY
from saldo.reports import accounts, balances, currencies, trial_balance, turnovers
from tests.books import (
    DOLLAR,
    FAR_OFF,
    JANUARY,
    LONG_AGO,
    RUBLE,
    SMALL_BANK,
    account,
    jan,
    make_posting,
    make_small_bank,
)
from tests.support import assert_rows_equal


def test_account_validity_range_is_inclusive(spark):
    versions = [
        account(1, end=jan(14)),
        account(2, end=jan(15)),
        account(3, 99999, start=jan(15)),
    ]
    result_df = accounts.get_accounts_on_date(
        make_small_bank(spark, accounts=versions), jan(15)
    )
    assert_rows_equal(
        result_df.select("account_rk", "ledger_account", "chapter"),
        [(2, "40702", "А"), (3, "99999", None)],
    )


def test_timeline_merges_identical_versions_and_resumes_interrupted_version(spark):
    versions = [
        account(1),
        account(1, start=jan(3)),
        account(1, side=ASSET, start=jan(10), end=jan(12)),
    ]
    result_df = accounts.build_account_timeline(
        make_small_bank(spark, accounts=versions)
    )
    assert_rows_equal(
        result_df.select("valid_from", "valid_to", "char_type"),
        [
            (LONG_AGO, jan(9), LIABILITY),
            (jan(10), jan(12), ASSET),
            (jan(13), FAR_OFF, LIABILITY),
        ],
    )


def test_dormancy_threshold_is_inclusive(spark):
    result_df = accounts.dormant_accounts(
        make_small_bank(spark), jan(20), quiet_days=10
    )
    assert_rows_equal(
        result_df.select("account_rk", "last_posting_date", "idle_days"),
        [(3, jan(10), 10), (4, None, None)],
    )


def test_offsetting_postings_do_not_split_balance_interval(spark):
    offsetting_postings = [
        make_posting(jan(5), debit=1, credit=2),
        make_posting(jan(5), debit=2, credit=1),
    ]
    ledger = make_small_bank(
        spark, postings=[*offsetting_postings, make_posting(jan(31), debit=1, credit=2)]
    )
    result_df = balances.compute_balance_intervals(ledger, JANUARY).filter(
        "account_rk = 2"
    )
    assert_rows_equal(
        result_df, [(2, jan(1), jan(30), 500, 500), (2, jan(31), jan(31), 501, 501)]
    )


def test_average_balance_weights_open_days_equally(spark):
    result_df = balances.compute_average_daily_balances(
        make_small_bank(spark), JANUARY
    ).filter("account_rk IN (1, 4)")
    average = (8 * 1000 + 1100 + 1190 + 21 * 1195) / 31
    assert_rows_equal(
        result_df,
        [
            (jan(1), 1, 31, average, 1000, 1195, jan(11)),
            (jan(1), 4, 17, 0, 0, 0, jan(15)),
        ],
    )


def test_zero_balance_ends_negative_balance_interval(spark):
    withdrawals = [
        make_posting(jan(day), debit=2, credit=1, amount=n)
        for day, n in [(5, 600), (6, 50), (30, 1)]
    ]
    ledger = make_small_bank(
        spark,
        postings=[*withdrawals, make_posting(jan(8), debit=1, credit=2, amount=150)],
    )
    assert_rows_equal(
        balances.find_negative_balance_intervals(ledger, JANUARY),
        [(2, jan(5), jan(7), 3, -150, False), (2, jan(30), jan(31), 2, -1, True)],
    )


def test_rate_calendar_flags_days_without_quote(spark):
    assert_rows_equal(
        currencies.build_rate_calendar(make_small_bank(spark), Period(jan(9), jan(10))),
        [
            (RUBLE, jan(9), 1, None, True),
            (RUBLE, jan(10), 1, None, True),
            (DOLLAR, jan(9), 50, date(2017, 12, 1), False),
            (DOLLAR, jan(10), 60, jan(10), False),
        ],
    )


def test_open_position_is_valued_at_daily_rate(spark):
    result_df = currencies.compute_open_positions(
        make_small_bank(spark), JANUARY
    ).filter("day(on_date) IN (9, 10)")
    assert_rows_equal(
        result_df,
        [
            (jan(9), DOLLAR, None, 0, 10, -10, -500),
            (jan(10), DOLLAR, None, 0, 12, -12, -720),
        ],
    )


def test_rate_increase_causes_revaluation_loss_on_deposit(spark):
    assert_rows_equal(
        currencies.compute_revaluation(make_small_bank(spark), JANUARY),
        [(3, DOLLAR, LIABILITY, 12, 620, 60, 720, -100)],
    )


def test_period_sheet_reports_account_currency_and_ruble_amounts(spark):
    result_df = trial_balance.build_period_sheet(
        make_small_bank(spark), JANUARY
    ).filter("account_rk IN (1, 3)")
    assert_rows_equal(
        result_df.drop("account_number", "char_type", "currency_code"),
        [
            (1, 3, 1000, 225, 30, 1195, 1000, 225, 30, 1195),
            (3, 1, 10, 0, 2, 12, 500, 0, 120, 620),
        ],
    )


def test_hierarchy_totals_match_at_every_level(spark):
    result_df = trial_balance.compute_hierarchy_totals(make_small_bank(spark), JANUARY)
    unmapped_rows = [
        (level, ASSET, 0, 0, 0, 0) for level in ("ledger1", "section", "chapter")
    ]
    side_totals = [(ASSET, 1000, 225, 30, 1195), (LIABILITY, 1000, 30, 225, 1195)]
    mapped_rows = [
        (level, *totals)
        for level in ("ledger1", "section", "chapter", "all")
        for totals in side_totals
    ]
    assert_rows_equal(
        result_df.drop("chapter", "section_number", "ledger1_account"),
        mapped_rows + unmapped_rows,
    )


def test_daily_trial_balance_opens_with_previous_closing_balance(spark):
    result_df = trial_balance.compute_daily_trial_balance(
        make_small_bank(spark), JANUARY
    ).filter("day(on_date) IN (10, 12)")
    assert_rows_equal(
        result_df,
        [
            (jan(10), "20202", ASSET, 1, 1100, 120, 30, 1190),
            (jan(10), "40702", LIABILITY, 2, 1100, 30, 120, 1190),
            (jan(12), "20202", ASSET, 1, 1195, 0, 0, 1195),
            (jan(12), "40702", LIABILITY, 2, 1195, 0, 0, 1195),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_unmatched_leg_has_null_ledger_account_in_correspondence_matrix(
    request, session
):
    postings = [
        *SMALL_BANK["postings"],
        make_posting(jan(12), debit=1, credit=99, amount=7),
    ]
    assert_rows_equal(
        turnovers.build_correspondence_matrix(
            make_small_bank(request.getfixturevalue(session), postings=postings)
        ),
        [
            (jan(1), "20202", "40702", 3, 225, 225),
            (jan(1), "40702", "20202", 1, 30, 30),
            (jan(1), "20202", None, 1, 7, 0),
        ],
    )


def test_ranking_breaks_ties_by_lowest_key_and_shares_include_unranked_accounts(spark):
    postings = [
        make_posting(jan(10), debit=1, credit=2, amount=120),
        (jan(10), 3, 1, 2.0, 120.0),
    ]
    assert_rows_equal(
        turnovers.rank_top_accounts(
            make_small_bank(spark, postings=postings), places=1
        ),
        [(jan(1), "20202", 1, 1, 240, 1.0), (jan(1), "40702", 1, 2, 120, 0.5)],
    )
