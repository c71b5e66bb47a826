"""Small handwritten test ledgers. All accounts and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from saldo import Ledger, Period, tables
from saldo.feeds.formats import FEEDS
from saldo.functions.accounts import ASSET, LIABILITY
from saldo.operators.rows import create_local_df
from saldo.sources.csv import CsvFormat

JANUARY = Period.of_month(date(2018, 1, 1))
LONG_AGO = date(2017, 1, 1)
FAR_OFF = date(2050, 12, 31)
RUBLE, DOLLAR = 1, 2


def jan(day: int) -> date:
    return date(2018, 1, day)


def account(
    key: int,
    ledger_account: int = 40702,
    side: str = LIABILITY,
    currency: int = RUBLE,
    start: date = LONG_AGO,
    end: date = FAR_OFF,
) -> tuple:
    currency_code = "810" if currency == RUBLE else "840"
    return (
        start,
        end,
        key,
        f"{ledger_account}{currency_code}{key:012}",
        side,
        currency,
        currency_code,
    )


def make_posting(day: date, *, debit: int, credit: int, amount: float = 1.0) -> tuple:
    return (day, credit, debit, float(amount), float(amount))


def make_chart_row(ledger_account: int, chapter: str = "А") -> tuple:
    values_by_column = {
        "chapter": chapter,
        "ledger_account": ledger_account,
        "start_date": LONG_AGO,
    }
    return tuple(map(values_by_column.get, tables.CHART.columns))


def make_ledger(
    spark: SparkSession,
    *,
    accounts: Sequence[tuple] = (),
    postings: Sequence[tuple] = (),
    balances: Sequence[tuple] = (),
    rates: Sequence[tuple] = (),
    chart: Sequence[tuple] = (),
) -> Ledger:
    rows_by_table = {
        tables.ACCOUNTS: accounts,
        tables.POSTINGS: postings,
        tables.REPORTED_BALANCES: balances,
        tables.RATES: rates,
        tables.CHART: chart,
    }
    return Ledger(
        lambda table: create_local_df(spark, rows_by_table.get(table, ()), table.ddl)
    )


# A cash account, a ruble deposit, a dollar deposit, and an inactive account not in the chart of accounts.
SMALL_BANK = {
    "accounts": [
        account(1, 20202, ASSET),
        account(2),
        account(3, currency=DOLLAR),
        account(4, 99999, ASSET, start=jan(15)),
    ],
    "postings": [
        make_posting(jan(9), debit=1, credit=2, amount=100),
        (jan(10), 3, 1, 2.0, 120.0),
        make_posting(jan(10), debit=2, credit=1, amount=30),
        make_posting(jan(11), debit=1, credit=2, amount=5),
    ],
    "balances": [
        (JANUARY.eve, 1, RUBLE, 1000.0),
        (JANUARY.eve, 2, RUBLE, 500.0),
        (JANUARY.eve, 3, DOLLAR, 10.0),
    ],
    "rates": [
        (date(2017, 12, 1), jan(9), DOLLAR, 50.0, "840"),
        (jan(10), None, DOLLAR, 60.0, "840"),
    ],
    "chart": [make_chart_row(20202), make_chart_row(40702), make_chart_row(40817)],
}


def make_small_bank(spark: SparkSession, **overrides: Sequence[tuple]) -> Ledger:
    return make_ledger(spark, **(SMALL_BANK | overrides))


DELIVERY = {
    "ft_balance_f": [
        "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
        "31.12.2017;1;1;500",
        "31.12.2017;2;2;10",
    ],
    "ft_posting_f": [
        "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT",
        "09-01-2018;2;1;2;100",
        "05-02-2018;2;1;1;50",
    ],
    "md_account_d": [
        ";".join(tables.ACCOUNTS.columns),
        "2017-01-01;2050-12-31;1;20202810000000000001;А;1;810",
        "2017-01-01;2050-12-31;2;40702840000000000002;П;2;840",
    ],
    "md_currency_d": ["CURRENCY_RK;DATA_ACTUAL_DATE;CODE_ISO_CHAR", "2;2017-01-01;USD"],
    "md_exchange_rate_d": [
        "DATA_ACTUAL_DATE;CURRENCY_RK;REDUCED_COURCE",
        "2017-01-01;2;50",
    ],
    "md_ledger_account_s": ["LEDGER_ACCOUNT;START_DATE;CHAPTER", "20202;2017-01-01;А"],
}


def write_delivery(folder: Path, without: CsvFormat | None = None) -> str:
    """Write the CSV feed files for a bank with a cash account and a dollar deposit."""
    folder.mkdir(exist_ok=True)
    for feed in FEEDS:
        if feed != without:
            text = "\n".join(DELIVERY[feed.table.name])
            (folder / f"{feed.table.name}.csv").write_text(text, encoding=feed.encoding)
    return str(folder)
