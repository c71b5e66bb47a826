"""CSV format definitions for each feed. Files are semicolon-delimited and named after their target table."""

from saldo import tables
from saldo.functions.text import WINDOWS_1252
from saldo.sources.csv import CsvFormat

BALANCE_FEED = CsvFormat(tables.REPORTED_BALANCES, date_layout="d.m.y")
POSTING_FEED = CsvFormat(tables.POSTINGS, date_layout="d-m-y")
ACCOUNT_FEED = CsvFormat(tables.ACCOUNTS)
CURRENCY_FEED = CsvFormat(
    tables.CURRENCIES, encoding=WINDOWS_1252, clipped=("currency_code", "code_iso_char")
)
RATE_FEED = CsvFormat(tables.RATES)
CHART_FEED = CsvFormat(tables.CHART)

# Load order of the feeds within a delivery.
FEEDS = (BALANCE_FEED, POSTING_FEED, ACCOUNT_FEED, CURRENCY_FEED, RATE_FEED, CHART_FEED)


def get_feed_path(delivery_folder: str, feed: CsvFormat) -> str:
    return f"{delivery_folder}/{feed.table.name}.csv"
