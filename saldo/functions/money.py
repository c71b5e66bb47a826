"""Exact money arithmetic.

Feeds represent decimal amounts and rates as doubles. These are cast to decimals before any
arithmetic, so results do not depend on the order in which partitions are aggregated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.columns import ColumnOrName, as_column

MONEY = "decimal(23,8)"
WIDE_MONEY = "decimal(38,8)"
ONE_KOPECK = Decimal("0.01")

# Fields of the struct returned by `to_money_parts`.
MONEY_PART_FIELDS = ("kopecks", "rest")


def to_money(value: ColumnOrName) -> Column:
    """Cast to `MONEY`, rounding half away from zero to eight decimal places. Overflow raises an error.

    Doubles are converted via their shortest decimal representation. NaN and infinities become null.
    """
    return as_column(value).cast(MONEY)


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_money(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum over rows matching `where`. Nulls and an empty sum are treated as 0."""
    filtered_value = value if where is None else F.when(where, as_column(value))
    return to_money(coalesce_zero(F.sum(filtered_value)))


def as_rounded_double(amount: ColumnOrName) -> Column:
    """Normalize a feed amount to the canonical double for its decimal value.

    These doubles have the same equality and ordering as the decimals but are far cheaper to group and sort.
    """
    value = as_column(amount)
    return F.when(_is_whole_kopecks(value), value).otherwise(
        to_money(value).cast("double")
    )


def to_money_parts(amount: ColumnOrName) -> Column:
    """Split a feed amount losslessly into `kopecks` and a remainder (`rest`) in units of 1e-8.

    Summing longs is several times faster than summing high-precision decimals. Nearly all amounts
    are whole kopecks and skip the decimal conversion entirely.
    """
    value = as_column(amount)
    decimal_value = to_money(amount)
    is_whole = _is_whole_kopecks(value)
    kopecks = F.when(is_whole, F.rint(value * 100).cast("bigint")).otherwise(
        (decimal_value * 100).cast("bigint")
    )
    remainder = F.when(is_whole, 0).otherwise(
        (decimal_value % ONE_KOPECK * 10**8).cast("bigint")
    )
    return F.struct(kopecks.alias("kopecks"), remainder.alias("rest"))


def from_money_parts(kopecks: Column, remainder: Column) -> Column:
    return to_money(kopecks * ONE_KOPECK + remainder * Decimal("0.00000001"))


def sum_money_parts(parts_column: str, where: Column | None = None) -> Column:
    """Compute the equivalent of `sum_money` for a struct column created by `to_money_parts`."""

    def sum_field(field_name: str) -> Column:
        value = F.col(parts_column)[field_name]
        return coalesce_zero(F.sum(value if where is None else F.when(where, value)))

    return from_money_parts(*map(sum_field, MONEY_PART_FIELDS))


def _is_whole_kopecks(value: Column) -> Column:
    # Decimals with up to 15 significant digits round-trip through a double unambiguously.
    return (F.rint(value * 100) / 100 == value) & (F.abs(value) < 1e13)


def multiply_exact(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by a rate, preserving all sixteen decimal places.

    Spark would reduce the scale of a plain product of two money values to 7 to fit precision 38.
    The integer and fractional parts of a factor below 1e14 can each be multiplied without precision
    loss. If neither factor is that small, the product overflows `MONEY` anyway.
    """

    def multiply_by_parts(multiplicand: Column, multiplier: Column) -> Column:
        integer_part = multiplier.cast("bigint").cast("decimal(14,0)")
        return to_money(multiplicand * integer_part) + multiplicand * (
            multiplier - integer_part
        ).cast("decimal(8,8)")

    amount, rate = as_column(amount), as_column(rate)
    return F.when(F.abs(rate) < 10**14, multiply_by_parts(amount, rate)).otherwise(
        multiply_by_parts(rate, amount)
    )


def convert_to_rubles(amount: ColumnOrName, rate: ColumnOrName = "rate") -> Column:
    """Convert an amount at `rate`, rounding once. Most rates are 1 and skip the multiplication."""
    amount, rate = as_column(amount), as_column(rate)
    return F.when(rate == 1, amount).otherwise(to_money(multiply_exact(amount, rate)))


def multiply_by_count(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply an amount by an integer, as `WIDE_MONEY`. A plain bigint factor would lose two decimal places."""
    return as_column(amount) * as_column(count).cast("decimal(14,0)")
