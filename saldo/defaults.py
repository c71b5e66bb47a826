"""Default reporting periods and dates for the built-in queries."""

from datetime import date

from saldo.period import Period

MONTH = Period.of_month(date(2018, 1, 1))
QUARTER = Period(MONTH.first, date(2018, 3, 31))

# Report dates for the quarter's three month-end closes, plus one off-cycle report.
REPORT_DATES = (date(2018, 2, 1), date(2018, 3, 1), date(2018, 3, 31), date(2018, 4, 1))
