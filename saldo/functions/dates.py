"""Column expressions for dates. All ranges are inclusive at both ends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.columns import ColumnOrName, as_column


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month, which serves as the month key."""
    return F.trunc(day, "month")


def day_count(first: ColumnOrName, last: ColumnOrName) -> Column:
    return F.datediff(last, first) + 1


def explode_days(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Generate one row per day in the range, or no rows if `last` is before `first`."""
    first, last = as_column(first), as_column(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def explode_months(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Generate one row per month, from the month of `first` to the month of `last`."""
    first = month_start(first)
    last = month_start(last)
    return F.explode(
        F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    )
