"""Reports at the level of individual postings and legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.accounts import apply_side_sign
from saldo.functions.money import (
    MONEY_PART_FIELDS,
    as_rounded_double,
    to_money_parts,
    from_money_parts,
    coalesce_zero,
    to_money,
)
from saldo.operators.lookup import sample_for_hot_keys, lookup_join
from saldo.operators.running import RunningSum, assign_ordered_blocks, add_running_sums
from saldo.period import Period
from saldo.plans.balances import build_balance_spans
from saldo.plans.legacy import with_accounts_by_key
from saldo.plans.legs import CREDIT, DEBIT, is_on_side, split_legs, with_both_accounts
from saldo.sources.ledger import Ledger


def lookup_posting_currencies(ledger: Ledger) -> DataFrame:
    """Add both accounts' currency codes to each posting, where a lookup by key is unambiguous."""
    return with_accounts_by_key(ledger.postings, ledger.accounts).drop(
        "has_open_account"
    )


def join_accounts_on_either_leg(ledger: Ledger) -> DataFrame:
    """Left-join postings to every version of their credit account or their debit account.

    Spark would run the OR condition as a nested loop join. Instead, each posting is exploded into
    one row per account to look up, which allows an equi-join.
    """
    accounts = ledger.accounts
    debit_accounts = accounts.versions.groupBy(
        F.col("account_rk").alias("debet_account_rk")
    ).agg(F.lit(True).alias("debit_is_known"))
    postings = lookup_join(
        ledger.postings,
        debit_accounts,
        "debet_account_rk",
        dimension_rows=accounts.size,
    )

    credit_key = F.col("credit_account_rk")
    debit_key = F.col("debet_account_rk")
    leg = F.col("leg")
    legs_to_join = (
        F.when(credit_key == debit_key, F.lit(["both"]))
        .when(F.col("debit_is_known"), F.lit([CREDIT, DEBIT]))
        .otherwise(F.lit([CREDIT]))
    )
    legs = postings.withColumn("leg", F.explode(legs_to_join)).withColumn(
        "account_rk", F.when(leg == DEBIT, debit_key).otherwise(credit_key)
    )
    versions = accounts.versions.select(
        "account_rk", "data_actual_date", "currency_code"
    )
    all_legs = split_legs(ledger.postings)
    is_matched = F.isnotnull("data_actual_date")
    return (
        lookup_join(
            legs,
            versions,
            "account_rk",
            dimension_rows=accounts.size,
            sample=sample_for_hot_keys(all_legs),
        )
        .filter(is_matched | F.isnull("debit_is_known"))
        .select(
            *tables.POSTINGS.columns,
            F.when(is_matched, F.col("account_rk")).alias("account_rk"),
            "data_actual_date",
            "currency_code",
            F.when(is_matched, leg).alias("matched_leg"),
        )
    )


def filter_postings_with_active_leg(ledger: Ledger) -> DataFrame:
    """Keep postings with at least one account open on the posting date, without duplicating rows."""
    postings = with_both_accounts(ledger, ["currency_rk"])
    has_open_account = F.isnotnull(
        F.coalesce("credit_currency_rk", "debet_currency_rk")
    )
    return postings.filter(has_open_account).select(*tables.POSTINGS.columns)


def build_account_statements(ledger: Ledger, period: Period) -> DataFrame:
    """Return each account's legs for the period, with an entry number and a running balance.

    The data is heavily skewed toward the bank's own accounts, so entry numbers and running
    balances are computed in blocks and no account has to fit in a single task.
    """
    opening_balances = ledger.reported_balances.filter(
        F.col("on_date") == period.eve
    ).select(
        "account_rk",
        F.lit(period.first).alias("since"),
        F.col("balance_out").alias("brought_in"),
    )
    spans = build_balance_spans(ledger.accounts, period).join(
        opening_balances, ["account_rk", "since"], "left"
    )
    legs = lookup_join(
        split_legs(ledger.postings.filter(period.contains("oper_date"))),
        spans,
        "account_rk",
        dimension_rows=ledger.accounts.span_bound,
        condition=F.col("oper_date").between(F.col("valid_from"), F.col("valid_to")),
        how="inner",
    )
    direction = apply_side_sign("char_type", F.when(is_on_side(DEBIT), 1).otherwise(-1))
    legs = legs.withColumns(
        {"amount": as_rounded_double("amount"), "direction": direction}
    )

    sort_columns = [
        "account_rk",
        "since",
        "oper_date",
        "side",
        "other_account_rk",
        "amount",
    ]
    movement_parts = to_money_parts(F.col("direction") * F.col("amount"))
    entries = add_running_sums(
        assign_ordered_blocks(
            legs.select(*sort_columns, "direction", "brought_in"), sort_columns
        ),
        sort_columns,
        entry_no=RunningSum(F.lit(1), within=["account_rk"]),
        **{
            part: RunningSum(movement_parts[part], within=["account_rk", "since"])
            for part in MONEY_PART_FIELDS
        },
    )
    opening_parts = to_money_parts("brought_in")
    balance = from_money_parts(
        *(
            coalesce_zero(opening_parts[part]) + F.col(part)
            for part in MONEY_PART_FIELDS
        )
    )
    return entries.select(
        "account_rk",
        "entry_no",
        "oper_date",
        "side",
        "other_account_rk",
        to_money("amount").alias("amount"),
        F.when(F.isnotnull("direction"), balance).alias("balance_after"),
    )
