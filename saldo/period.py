"""Ranges of business dates."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.columns import literal

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot run from {self.first} back to {self.last}"
            )

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def of_month(cls, day: date) -> Period:
        """Return the calendar month containing `day`."""
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the reporting period, from one month before `report_date` to the day before it.

        The start is clamped to the end of a shorter month, so for 31 March it is 28 February.
        """
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        start_date = previous_month_end.replace(
            day=min(report_date.day, previous_month_end.day)
        )
        return cls(start_date, report_date - ONE_DAY)

    @classmethod
    def spanning(cls, days: Iterable[date]) -> Period:
        """Return the shortest period containing all of `days`."""
        sorted_days = sorted(days)
        return cls(sorted_days[0], sorted_days[-1])

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        return cls.spanning(
            day for period in periods for day in (period.first, period.last)
        )

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def day_after(self) -> date:
        return self.last + ONE_DAY

    @property
    def days(self) -> list[date]:
        return [
            self.first + offset * ONE_DAY
            for offset in range((self.last - self.first).days + 1)
        ]

    @property
    def months(self) -> list[Period]:
        """The calendar months that overlap the period."""
        return sorted({Period.of_month(day) for day in self.days})

    def contains(self, date_col: str) -> Column:
        """Return a date range predicate that supports pushdown and partition pruning."""
        return F.col(date_col).between(literal(self.first), literal(self.last))
