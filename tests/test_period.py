from datetime import date

import pytest

from saldo import Period


@pytest.mark.parametrize(
    ("report_date", "first", "last"),
    [
        ("2018-02-01", "2018-01-01", "2018-01-31"),
        ("2018-01-01", "2017-12-01", "2017-12-31"),
        ("2018-03-31", "2018-02-28", "2018-03-30"),
        ("2020-03-30", "2020-02-29", "2020-03-29"),
    ],
)
def test_reporting_period_covers_month_before_report_date(report_date, first, last):
    period = Period.reported_on(date.fromisoformat(report_date))
    assert (str(period.first), str(period.last)) == (first, last)


def test_month_period_has_expected_days_and_adjacent_dates():
    february = Period.of_month(date(2020, 2, 17))
    assert len(february.days) == 29
    assert (february.eve, february.day_after) == (date(2020, 1, 31), date(2020, 3, 1))
    assert Period.spanning(reversed(february.days)) == february


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2018, 1, 2), date(2018, 1, 1))
