"""Test registered queries against hand-computed results. All accounts and amounts are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from saldo import tables
from saldo.catalog import get_registered_queries
from saldo.functions.accounts import ASSET, LIABILITY
from saldo.functions.money import MONEY, convert_to_rubles
from saldo.operators.rows import create_local_df
from saldo.session import settings
from tests.books import (
    DOLLAR,
    JANUARY,
    RUBLE,
    SMALL_BANK,
    account,
    jan,
    make_posting,
    make_small_bank,
)
from tests.odd_books import write_extracts
from tests.support import assert_rows_equal

EVE, MARCH_END = JANUARY.eve, date(2018, 3, 31)
TABLES = {
    "accounts": tables.ACCOUNTS,
    "postings": tables.POSTINGS,
    "balances": tables.REPORTED_BALANCES,
    "rates": tables.RATES,
    "chart": tables.CHART,
}


@pytest.fixture
def query(spark, tmp_path_factory):
    """Return a function that runs a registered query on the small bank dataset, with optional table overrides."""

    def run_query(name: str, **overrides: list[tuple]):
        rows_by_table = {
            TABLES[key]: value for key, value in (SMALL_BANK | overrides).items()
        }
        empty_tables = dict.fromkeys((tables.CURRENCIES, *tables.LOG_TABLES), [])
        folder = write_extracts(
            tmp_path_factory.mktemp("bank"), empty_tables | rows_by_table
        )
        return get_registered_queries()[name](spark, folder)

    return run_query


def test_unposted_balance_changes_include_first_day_and_report_cause(query):
    accounts = [
        account(1),
        account(1, 40817, start=jan(1)),
        account(2),
        account(2, side=ASSET, start=jan(5)),
    ]
    accounts += [account(3, end=EVE), account(5, start=jan(1))]
    balances = [(EVE, key, RUBLE, float(key)) for key in range(1, 6)]
    assert_rows_equal(
        query(
            "unposted_balance_changes",
            accounts=accounts,
            balances=balances,
            postings=[],
        ),
        [
            (jan(1), 1, "reclassified", 1, "40702", "40817", LIABILITY, LIABILITY),
            (jan(5), 2, "reclassified", 2, "40702", "40702", LIABILITY, ASSET),
            (jan(1), 3, "dropped", 3, "40702", None, LIABILITY, None),
            (jan(1), 4, "not_open", 4, None, None, None, None),
        ],
    )


def test_daily_queries_include_last_day_of_quarter(query):
    postings = [
        *SMALL_BANK["postings"],
        make_posting(MARCH_END, debit=1, credit=99, amount=5),
    ]
    for name, expected in {
        "accounting_equation": (1200, 1195, 5),
        "balances_after_turnover": (1, 1200, 1200),
        "legacy_day_rates": (1, DOLLAR, 60),
    }.items():
        assert_rows_equal(
            query(name, postings=postings).filter("on_date = '2018-03-31'"),
            [(MARCH_END, *expected)],
        )


def test_previous_balances_are_read_from_mart(query):
    result_df = query("accounts_with_previous_balance").filter("on_date = '2018-01-15'")
    assert_rows_equal(
        result_df.select("account_rk", "balance_out_rub"),
        [(1, 1195), (2, 575), (3, 620), (4, None)],
    )


def test_legacy_balances_accumulate_inflated_turnovers(query):
    accounts = [*SMALL_BANK["accounts"], account(4, 99999, ASSET, start=jan(31))]
    result_df = query("balance_as_written", accounts=accounts)
    assert result_df.count() == 3 + 3 * 31 + 17
    assert_rows_equal(
        result_df.filter("on_date = '2018-01-31' OR key_clash").drop("on_date"),
        [
            (1, 1000, 1000, False),
            (2, 500, 500, False),
            (3, -226, -6698, False),
            (4, 0, 0, True),
        ],
    )


def test_data_quality_checks_count_violations(query):
    null_field_row = (*account(2)[:3], None, *account(2)[4:])
    accounts = [
        account(1),
        account(1),
        account(1),
        null_field_row,
        account(3, side="АП"),
    ]
    for name in ("missing_values", "key_clashes", "overlong_values"):
        (violation,) = (
            row for row in query(name, accounts=accounts).collect() if row[-1]
        )
        assert "md_account_d" in violation[0] and violation[-1] == 1


def test_control_totals_include_run_timestamp(query):
    start_time = datetime.now(UTC)
    (taken_at,) = {row.taken_at for row in query("dated_control_totals").collect()}
    assert start_time <= taken_at.replace(tzinfo=UTC) <= datetime.now(UTC)


def test_conversion_accepts_large_rate_when_product_does_not_overflow(spark):
    factors = [(Decimal("0.5"), Decimal("999999999999999.99999999"))]
    df = create_local_df(spark, factors, f"amount {MONEY}, rate {MONEY}")
    assert_rows_equal(
        df.select(convert_to_rubles("amount")), [(Decimal("500000000000000"),)]
    )


def test_read_raises_when_ansi_mode_is_disabled(spark):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        RuntimeError, match="ansi"
    ):
        make_small_bank(spark).read(tables.POSTINGS)
