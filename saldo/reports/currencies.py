"""Reports on exchange rates and foreign-currency accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import ASSET, LIABILITY, signed_movement
from saldo.functions.dates import explode_days
from saldo.functions.money import convert_to_rubles, sum_money, to_money
from saldo.operators.rows import union_all
from saldo.period import Period
from saldo.plans.balances import (
    compute_balance_runs,
    covers_day,
    compute_daily_partial_sums,
)
from saldo.plans.rates import rate_or_default, with_rate
from saldo.sources.ledger import Ledger


def build_rate_calendar(ledger: Ledger, period: Period) -> DataFrame:
    """Return one rate per day for each currency in the rate or account history.

    Missing rates default to 1 and are flagged with `is_fallback`.
    """
    currency_dfs = [
        history.versions.select("currency_rk")
        for history in (ledger.rates, ledger.accounts)
    ]
    days = explode_days(F.lit(period.first), F.lit(period.last))
    calendar = union_all(currency_dfs).distinct().withColumn("on_date", days)
    return ledger.rates.attach(
        calendar, "on_date", ["quoted_rate", "rate_start"], period=period, skewed=False
    ).select(
        "currency_rk",
        "on_date",
        rate_or_default().alias("rate"),
        "rate_start",
        F.isnull("quoted_rate").alias("is_fallback"),
    )


def _compute_foreign_currency_runs(ledger: Ledger, period: Period) -> DataFrame:
    runs = compute_balance_runs(ledger, period, ["currency_rk", "is_ruble"])
    return runs.filter("NOT is_ruble AND balance_out IS NOT NULL")


def compute_open_positions(ledger: Ledger, period: Period) -> DataFrame:
    """Compute each foreign currency's daily net position (assets minus liabilities) and ruble value."""
    side = F.col("char_type")
    positions = (
        compute_daily_partial_sums(
            _compute_foreign_currency_runs(ledger, period),
            ["currency_rk", "char_type"],
            ["balance_out"],
        )
        .groupBy("on_date", "currency_rk")
        .agg(
            sum_money("balance_out", side == ASSET).alias("assets"),
            sum_money("balance_out", side == LIABILITY).alias("liabilities"),
        )
        .withColumn("net_position", to_money(F.col("assets") - F.col("liabilities")))
    )
    positions_with_iso_code = ledger.currencies.attach(
        positions, "on_date", ["code_iso_char"], period=period, skewed=False
    )
    return with_rate(
        positions_with_iso_code, ledger.rates, "on_date", period=period
    ).select(
        "on_date",
        "currency_rk",
        "code_iso_char",
        "assets",
        "liabilities",
        "net_position",
        convert_to_rubles("net_position").alias("net_position_rub"),
    )


def compute_revaluation(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the gain from revaluing each foreign-currency closing balance at the period-end rate."""
    closing_balances = (
        _compute_foreign_currency_runs(ledger, period)
        .filter(covers_day(period.last))
        .withColumn("on_date", F.lit(period.last))
    )
    return (
        with_rate(
            closing_balances, ledger.rates, "on_date", period=Period.of_day(period.last)
        )
        .select(
            "account_rk",
            "currency_rk",
            "char_type",
            "balance_out",
            F.col("balance_out_rub").alias("carried_rub"),
            "rate",
            convert_to_rubles("balance_out").alias("revalued_rub"),
        )
        .withColumn(
            "gain_rub",
            to_money(signed_movement("char_type", "revalued_rub", "carried_rub")),
        )
    )
