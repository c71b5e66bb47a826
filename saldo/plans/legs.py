"""Posting legs. A posting moves money from its debit account to its credit account.

Splitting it into two rows turns every "credit or debit account" condition into an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import as_rounded_double, convert_to_rubles, to_money
from saldo.period import Period
from saldo.plans.rates import with_rate
from saldo.sources.ledger import Ledger

CREDIT, DEBIT = "credit", "debit"
BOTH_SIDES = (CREDIT, DEBIT)

# Column name prefixes for the two legs of a posting.
LEG_PREFIXES = ("credit_", "debet_")
AMOUNT_COLUMNS = ("credit_amount", "debet_amount")


def is_on_side(side: str) -> Column:
    return F.col("side") == side


def with_decimal_amounts(postings: DataFrame) -> DataFrame:
    """Cast both amount columns to decimals."""
    return postings.withColumns({name: to_money(name) for name in AMOUNT_COLUMNS})


def with_normalized_amounts(postings: DataFrame) -> DataFrame:
    """Round both amount columns so they compare equal whenever their decimal values do."""
    return postings.withColumns(
        {name: as_rounded_double(name) for name in AMOUNT_COLUMNS}
    )


def split_legs(postings: DataFrame, sides: Sequence[str] = BOTH_SIDES) -> DataFrame:
    """Return one row per leg: `oper_date`, `side`, `account_rk`, `other_account_rk` and `amount`.

    The amount remains a double, as in the source data, which is cheaper to shuffle than a decimal.
    """
    is_credit = is_on_side(CREDIT)

    def select_by_side(credit_column: str, debit_column: str) -> Column:
        return F.when(is_credit, F.col(credit_column)).otherwise(F.col(debit_column))

    return postings.withColumn("side", F.explode(F.lit(list(sides)))).select(
        "oper_date",
        "side",
        select_by_side("credit_account_rk", "debet_account_rk").alias("account_rk"),
        select_by_side("debet_account_rk", "credit_account_rk").alias(
            "other_account_rk"
        ),
        select_by_side("credit_amount", "debet_amount").alias("amount"),
    )


def convert_legs_to_rubles(
    ledger: Ledger, period: Period | None = None, sides: Sequence[str] = BOTH_SIDES
) -> DataFrame:
    """Convert each active leg to rubles at its account currency's rate on the posting date.

    A leg is active if its account has a valid version on that date, regardless of the other leg.
    Inactive legs are dropped.
    """
    postings, leg_sample = ledger.postings, None
    if period is None:
        period, posting_sample = ledger.posting_survey
        leg_sample = split_legs(
            posting_sample.withColumns(dict.fromkeys(AMOUNT_COLUMNS, F.lit(None))),
            sides,
        )
    else:
        postings = postings.filter(period.contains("oper_date"))
    legs = ledger.accounts.attach(
        split_legs(postings, sides),
        "oper_date",
        ["ledger_account", "currency_rk"],
        how="inner",
        period=period,
        sample=leg_sample,
    ).withColumn("amount", to_money("amount"))
    return with_rate(legs, ledger.rates, "oper_date", period=period).select(
        "oper_date",
        "side",
        "account_rk",
        "other_account_rk",
        "ledger_account",
        "currency_rk",
        "amount",
        "rate",
        convert_to_rubles("amount").alias("amount_rub"),
    )


def with_both_accounts(ledger: Ledger, columns: Sequence[str]) -> DataFrame:
    """Add `columns` from both accounts as of each posting's date, prefixed with LEG_PREFIXES."""
    postings, (period, sample) = ledger.postings, ledger.posting_survey
    for prefix in LEG_PREFIXES:
        postings = ledger.accounts.attach(
            postings, "oper_date", columns, prefix=prefix, period=period, sample=sample
        )
    return postings


def convert_postings_to_rubles(ledger: Ledger) -> DataFrame:
    """Add the `ledger_account`, `currency_rk` and ruble value (`rub`) of both legs to each posting.

    These columns are prefixed with `credit_` or `debet_`, and are null for an inactive leg.
    """
    postings = with_decimal_amounts(
        with_both_accounts(ledger, ["ledger_account", "currency_rk"])
    )
    period, _ = ledger.posting_survey
    for prefix in LEG_PREFIXES:
        is_active = F.isnotnull(f"{prefix}currency_rk")
        postings = with_rate(
            postings, ledger.rates, "oper_date", prefix=prefix, period=period
        )
        postings = postings.withColumn(
            f"{prefix}rub",
            F.when(is_active, convert_to_rubles(f"{prefix}amount", f"{prefix}rate")),
        )
    return postings
