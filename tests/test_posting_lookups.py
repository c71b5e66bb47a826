"""Test debit and credit account lookups against hand-computed results. All accounts and amounts are synthetic."""

from __future__ import annotations

import pytest

from saldo import Ledger
from saldo.plans.legs import CREDIT, DEBIT
from saldo.reports import postings
from tests.books import DOLLAR, LONG_AGO, account, jan, make_ledger, make_posting
from tests.support import assert_rows_equal

PLAIN = 1
CONVERTED = 2
CLOSED = 3
UNKNOWN = 8
ALSO_UNKNOWN = 9
ACCOUNT_KEY_COLUMNS = ["debet_account_rk", "credit_account_rk"]


@pytest.fixture(params=["spark", "shuffling_spark"])
def ledger(request: pytest.FixtureRequest) -> Ledger:
    return make_ledger(
        request.getfixturevalue(request.param),
        accounts=[
            account(PLAIN),
            account(CONVERTED, end=jan(9)),
            account(CONVERTED, currency=DOLLAR, start=jan(10)),
            account(CLOSED, end=jan(10)),
        ],
        postings=[
            *[make_posting(jan(10), debit=PLAIN, credit=CONVERTED)] * 2,
            make_posting(jan(10), debit=CLOSED, credit=UNKNOWN),
            make_posting(jan(11), debit=CLOSED, credit=CLOSED),
            make_posting(jan(11), debit=UNKNOWN, credit=ALSO_UNKNOWN),
        ],
    )


def test_currency_is_null_for_account_with_multiple_versions(ledger):
    result_df = postings.lookup_posting_currencies(ledger)
    assert_rows_equal(
        result_df.select(
            *ACCOUNT_KEY_COLUMNS,
            "debet_currency_code",
            "credit_currency_code",
            "ambiguous",
        ),
        [
            *[(PLAIN, CONVERTED, "810", None, True)] * 2,
            (CLOSED, UNKNOWN, "810", None, False),
            (CLOSED, CLOSED, "810", "810", False),
            (UNKNOWN, ALSO_UNKNOWN, None, None, False),
        ],
    )


def test_either_leg_join_matches_each_version_once_and_keeps_unmatched_postings(ledger):
    both_legs_matched = [
        (PLAIN, CONVERTED, *match)
        for match in [("810", DEBIT), ("810", CREDIT), ("840", CREDIT)]
    ]
    assert_rows_equal(
        postings.join_accounts_on_either_leg(ledger).select(
            *ACCOUNT_KEY_COLUMNS, "currency_code", "matched_leg"
        ),
        [
            *both_legs_matched * 2,
            (CLOSED, UNKNOWN, "810", DEBIT),
            (CLOSED, CLOSED, "810", "both"),
            (UNKNOWN, ALSO_UNKNOWN, None, None),
        ],
    )


def test_active_leg_filter_needs_one_active_account_with_inclusive_end_date(ledger):
    assert_rows_equal(
        postings.filter_postings_with_active_leg(ledger).select(*ACCOUNT_KEY_COLUMNS),
        [*[(PLAIN, CONVERTED)] * 2, (CLOSED, UNKNOWN)],
    )
