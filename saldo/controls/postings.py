"""Controls on postings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.money import (
    to_money_parts,
    sum_money,
    coalesce_zero,
    multiply_by_count,
    to_money,
    sum_money_parts,
)
from saldo.operators.lookup import lookup_join
from saldo.operators.rows import repeat_rows
from saldo.plans.legs import (
    AMOUNT_COLUMNS,
    convert_postings_to_rubles,
    split_legs,
    with_normalized_amounts,
    with_decimal_amounts,
)
from saldo.plans.turnovers import compute_daily_turnovers, aggregate_postings
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import Scratch


def find_orphan_legs(ledger: Ledger) -> DataFrame:
    """Per account and reason: the legs that the marts drop because the account is not open."""
    accounts = ledger.accounts
    lifetimes = accounts.versions.groupBy("account_rk").agg(
        F.min(accounts.start).alias("opened"), F.max(accounts.end).alias("closed")
    )
    reason = (
        F.when(F.isnull("opened"), "unknown")
        .when(F.col("on_date") < F.col("opened"), "not_yet_open")
        .when(F.col("on_date") > F.col("closed"), "closed")
        .otherwise("gap")
    )
    return (
        accounts.attach(
            aggregate_postings(ledger.postings),
            "on_date",
            ["currency_rk"],
            skewed=False,
        )
        .filter(F.isnull("currency_rk"))
        .join(lifetimes, "account_rk", "left")
        .groupBy("account_rk", reason.alias("reason"))
        .agg(
            F.sum("legs").alias("legs"),
            F.min("on_date").alias("first_date"),
            F.max("on_date").alias("last_date"),
            sum_money("credit_amount").alias("credit_amount"),
            sum_money("debet_amount").alias("debet_amount"),
        )
    )


def find_rate_fallbacks(ledger: Ledger) -> DataFrame:
    """Per day and foreign currency without a usable rate: the legs that were converted at 1."""
    account_days = (
        split_legs(ledger.postings)
        .withColumn("amount", to_money_parts(F.abs("amount")))
        .groupBy("oper_date", "account_rk")
        .agg(F.count("*").alias("legs"), sum_money_parts("amount").alias("amount"))
    )
    foreign = (
        ledger.accounts.attach(
            account_days,
            "oper_date",
            ["currency_rk", "is_ruble"],
            how="inner",
            skewed=False,
        )
        .filter("NOT is_ruble")
        .groupBy("oper_date", "currency_rk")
        .agg(
            F.sum("legs").alias("legs"),
            F.count("*").alias("accounts"),
            sum_money("amount").alias("amount"),
        )
    )
    reason = F.when(F.isnull("rate_start"), "no_rate").otherwise("null_rate")
    return (
        ledger.rates.attach(
            foreign, "oper_date", ["quoted_rate", "rate_start"], skewed=False
        )
        .filter(F.isnull("quoted_rate"))
        .select(
            "oper_date",
            "currency_rk",
            reason.alias("reason"),
            "legs",
            "accounts",
            "amount",
        )
    )


def find_unbalanced_postings(ledger: Ledger, tolerance_rub: int = 1) -> DataFrame:
    """Postings between open accounts whose legs are not worth the same.

    Within one currency the amounts must be equal. Across two, the ruble values may differ by the
    tolerance, since each amount is rounded in its own currency.
    """
    credit = F.col("credit_amount")
    debit = F.col("debet_amount")
    same_currency = F.col("credit_currency_rk") == F.col("debet_currency_rk")
    fault = (
        F.when(credit.isNull() | debit.isNull(), "missing_amount")
        .when(same_currency, F.when(credit != debit, "same_currency"))
        .when(F.abs("difference_rub") > tolerance_rub, "cross_currency")
    )
    return (
        convert_postings_to_rubles(ledger)
        .filter("credit_currency_rk IS NOT NULL AND debet_currency_rk IS NOT NULL")
        .withColumn(
            "difference_rub", to_money(F.col("debet_rub") - F.col("credit_rub"))
        )
        .select(
            "oper_date",
            "credit_account_rk",
            "debet_account_rk",
            "credit_rub",
            "debet_rub",
            "difference_rub",
            fault.alias("fault"),
        )
        .filter(F.isnotnull("fault"))
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """The postings that occur more than once, and the amounts that the extra copies add."""
    extra_copies = F.col("copies") - 1
    excess = {
        f"excess_{side}": to_money(multiply_by_count(f"{side}_amount", extra_copies))
        for side in ("credit", "debet")
    }
    repeated = _count_posting_copies(with_normalized_amounts(postings)).filter(
        "copies > 1"
    )
    return with_decimal_amounts(repeated).withColumns(excess)


def find_reversed_postings(postings: DataFrame, within_days: int = 7) -> DataFrame:
    """The postings followed, on the same day or within `within_days`, by one with swapped legs.

    Ordering a posting's legs by account gives it and its mirrors one key. A first pass over hashes
    of that key discards the many that occur in one direction only. With equal postings counted, a
    key has at most two rows per day, and a window finds the mirrors without pairing any postings.
    """
    credit = F.col("credit_account_rk")
    debit = F.col("debet_account_rk")
    upward = credit > debit

    def by_direction(if_upward: Column, if_downward: Column) -> Column:
        return F.when(upward, if_upward).otherwise(if_downward)

    credited, debited = map(F.col, AMOUNT_COLUMNS)
    key = [
        F.least(credit, debit),
        F.greatest(credit, debit),
        by_direction(debited, credited),
        by_direction(credited, debited),
    ]
    eligible = (
        with_normalized_amounts(postings)
        .filter((credit != debit) & (credited > 0) & (debited > 0))
        .withColumn("key_hash", F.xxhash64(*key))
    )
    two_way, two_way_count = Scratch(postings.sparkSession).keep_and_count(
        eligible.groupBy("key_hash")
        .agg((F.bool_or(upward) & F.bool_or(~upward)).alias("goes_both_ways"))
        .filter("goes_both_ways")
    )
    candidates = lookup_join(
        eligible, two_way, "key_hash", dimension_rows=two_way_count, how="semi"
    )

    soon_after = (
        Window.partitionBy(*key)
        .orderBy(F.unix_date("oper_date"))
        .rangeBetween(0, within_days)
    )

    def of_mirrors(aggregate: Callable[[Column], Column], column: str) -> Column:
        return by_direction(
            aggregate(F.when(~upward, F.col(column))).over(soon_after),
            aggregate(F.when(upward, F.col(column))).over(soon_after),
        )

    mirrors = {
        "reversal_date": of_mirrors(F.min, "oper_date"),
        "mirrors": of_mirrors(F.sum, "copies"),
    }
    reversed_rows = (
        _count_posting_copies(candidates).withColumns(mirrors).filter("mirrors > 0")
    )
    return repeat_rows(with_decimal_amounts(reversed_rows), "copies").drop(
        "copies", "copy_no"
    )


def _count_posting_copies(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*tables.POSTINGS.columns).agg(F.count("*").alias("copies"))


def find_turnover_spikes(
    ledger: Ledger, window_days: int = 30, min_history_days: int = 5, factor: int = 10
) -> DataFrame:
    """Account-days whose ruble turnover exceeds `factor` times the mean of recent active days."""
    by_day = Window.partitionBy("account_rk").orderBy(F.unix_date("on_date"))

    def recent(total: Column) -> Column:
        # Two running totals cost one addition per row, where a sliding frame is summed anew.
        until_yesterday = total.over(by_day.rangeBetween(Window.unboundedPreceding, -1))
        too_old = total.over(
            by_day.rangeBetween(Window.unboundedPreceding, -window_days - 1)
        )
        return coalesce_zero(until_yesterday) - coalesce_zero(too_old)

    scaled = multiply_by_count("turnover_rub", "history_days")
    history = F.col("history_rub")
    return (
        compute_daily_turnovers(ledger)
        .select(
            "on_date",
            "account_rk",
            to_money(F.col("credit_amount_rub") + F.col("debet_amount_rub")).alias(
                "turnover_rub"
            ),
        )
        .withColumns(
            {
                "history_days": recent(F.count("*")),
                "history_rub": to_money(recent(F.sum("turnover_rub"))),
            }
        )
        .filter((F.col("history_days") >= min_history_days) & (history > 0))
        .filter(scaled > history * factor)
        .withColumn("ratio", scaled.cast("double") / history.cast("double"))
    )
