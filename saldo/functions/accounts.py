"""Column expressions for account numbers, balance sheet sides and currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.columns import ColumnOrName, as_column

# The two sides of the balance sheet. Both letters are Cyrillic: U+0410 and U+041F.
ASSET = "А"
LIABILITY = "П"

# The numeric currency codes of the ruble.
RUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT_LENGTH = 5


def get_ledger_account(account_number: ColumnOrName) -> Column:
    """Return the chart of accounts code under which an account is reported."""
    return F.substring(account_number, 1, LEDGER_ACCOUNT_LENGTH)


def first_character(value: ColumnOrName) -> Column:
    """Return the first character of the value cast to a string."""
    return F.substring(as_column(value).cast("string"), 1, 1)


def is_ruble(currency_code: ColumnOrName) -> Column:
    """Return true for a ruble code, false for any other code and null for a null code."""
    return as_column(currency_code).isin(*RUBLE_CODES)


def is_known_side(side: ColumnOrName) -> Column:
    """Check for an asset or liability code. Look-alikes such as Latin `A` or lowercase do not match."""
    return as_column(side).isin(ASSET, LIABILITY)


def apply_side_sign(side: ColumnOrName, net_debit: Column) -> Column:
    """Return the signed balance change: debits increase an asset and decrease a liability.

    The result is null for an unknown side.
    """
    side = as_column(side)
    return F.when(side == ASSET, net_debit).when(side == LIABILITY, -net_debit)


def signed_movement(
    side: ColumnOrName, debit: ColumnOrName, credit: ColumnOrName
) -> Column:
    return apply_side_sign(side, as_column(debit) - as_column(credit))
