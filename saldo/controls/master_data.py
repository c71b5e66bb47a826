"""Validity and referential integrity checks on the account history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.accounts import is_known_side
from saldo.operators.lookup import lookup_join
from saldo.period import Period
from saldo.sources.ledger import Ledger

ACCOUNT_NUMBER_PATTERN = r"\A[0-9]{20}\z"


def find_reference_violations(ledger: Ledger, period: Period) -> DataFrame:
    """Return one row per violated rule for each account version that overlaps the period."""
    chart = ledger.chart.latest_in(period).select(
        "ledger_account", "characteristic", F.lit(True).alias("in_chart")
    )
    currencies = ledger.currencies.latest_in(period).select(
        "currency_rk", F.coalesce("currency_code", F.lit("")).alias("listed_code")
    )
    versions = ledger.accounts.overlapping(period)
    versions = lookup_join(
        versions, chart, "ledger_account", dimension_rows=ledger.chart.size
    )
    versions = lookup_join(
        versions, currencies, "currency_rk", dimension_rows=ledger.currencies.size
    )

    side, chart_side, listed_code = map(
        F.col, ("char_type", "characteristic", "listed_code")
    )
    violation_conditions = {
        "bad_number": ~F.col("account_number").rlike(ACCOUNT_NUMBER_PATTERN),
        "unknown_side": ~is_known_side(side),
        "no_chart_row": F.isnull("in_chart"),
        "side_mismatch": is_known_side(side)
        & is_known_side(chart_side)
        & (side != chart_side),
        "no_currency_row": listed_code.isNull(),
        "code_mismatch": (listed_code != "") & (listed_code != F.col("currency_code")),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in violation_conditions.items())
    )
    return versions.select(
        "account_rk", "data_actual_date", F.explode(violations).alias("fault")
    ).filter(F.isnotnull("fault"))
