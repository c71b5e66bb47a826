"""Daily exchange rates, in rubles per unit of currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.history import History
from saldo.period import Period


def rate_or_default(rate_column: str = "quoted_rate") -> Column:
    """Return the quoted rate, or 1 if no version is in effect or its rate is null.

    Ruble accounts rely on this fallback. `rate_fallback_exposure` reports where it affects
    other currencies.
    """
    return F.coalesce(rate_column, F.lit(1))


def with_rate(
    facts: DataFrame,
    rates: History,
    day: str,
    *,
    prefix: str = "",
    period: Period | None = None,
) -> DataFrame:
    """Add the `rate` for each row's `currency_rk` as of `day`.

    `prefix` applies to both the `currency_rk` and `rate` column names.
    """
    quoted_rate_column = f"{prefix}quoted_rate"
    return (
        rates.attach(facts, day, ["quoted_rate"], prefix=prefix, period=period)
        .withColumn(f"{prefix}rate", rate_or_default(quoted_rate_column))
        .drop(quoted_rate_column)
    )
