"""Propagate posting and rate corrections to the marts incrementally, recomputing only what changed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.columns import any_of, differs
from saldo.functions.money import convert_to_rubles, sum_money, to_money
from saldo.marts.fill import fill_balances, fill_turnovers
from saldo.operators.rows import collect_distinct_values, union_all
from saldo.period import Period
from saldo.plans.form101 import (
    LINE_KEY,
    unpivot_figure_totals,
    build_report_from_detail,
)
from saldo.plans.legs import split_legs, with_normalized_amounts, with_decimal_amounts
from saldo.plans.rates import with_rate
from saldo.plans.turnovers import aggregate_postings, with_account_rate
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import materialize
from saldo.sources.warehouse import Warehouse


def diff_postings(old: Ledger, new: Ledger, period: Period) -> DataFrame:
    """Return the period's distinct postings whose row counts differ between two ledgers.

    Postings have no primary key, so they are compared as multisets in a single aggregation. This
    avoids a join, which would fan out on duplicate rows.
    """
    is_new = F.col("is_new")
    all_postings = union_all(
        ledger.postings.filter(period.contains("oper_date")).withColumn(
            "is_new", F.lit(flag)
        )
        for ledger, flag in ((old, False), (new, True))
    )
    return with_decimal_amounts(
        with_normalized_amounts(all_postings)
        .groupBy(*tables.POSTINGS.columns)
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter("old_copies <> new_copies")
    )


def refresh_turnovers(
    new: Ledger, warehouse: Warehouse, posting_diff: DataFrame
) -> list[date]:
    """Recompute turnovers for the days in a `diff_postings` result, and return those days in order."""
    days = collect_distinct_values(posting_diff, "oper_date")
    fill_turnovers(new, warehouse, days)
    return days


def restate_balances(
    old: Ledger, new: Ledger, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Update marts built from the `old` postings to match the `new` ones, and return the restated balances.

    Turnovers are overwritten for the changed days, and balances from the first changed day onward.
    """
    amount_cols = tables.BALANCES.value_columns
    posting_diff = materialize(diff_postings(old, new, period))
    changed_days = refresh_turnovers(new, warehouse, posting_diff)
    first_day = min(changed_days, default=period.day_after)

    def read_balances(prefix: str) -> DataFrame:
        balances = warehouse.read(tables.BALANCES).filter(
            F.col("on_date").between(first_day, period.last)
        )
        return balances.withColumnsRenamed(
            {name: prefix + name for name in amount_cols}
        )

    # Only accounts with changed postings can be restated, so snapshot just those for the comparison.
    affected_accounts = split_legs(posting_diff).select("account_rk").distinct()
    old_balances = materialize(
        read_balances("old_").join(affected_accounts, "account_rk", "left_semi")
    )
    if changed_days:
        fill_balances(new, warehouse, Period(first_day, period.last))
    return (
        old_balances.join(read_balances("new_"), list(tables.BALANCES.key))
        .filter(any_of(differs(f"old_{name}", f"new_{name}") for name in amount_cols))
        .select(
            *tables.BALANCES.key,
            *(
                f"{version}_{name}"
                for name in amount_cols
                for version in ("old", "new")
            ),
        )
    )


def compute_rate_impact(old: Ledger, new: Ledger) -> DataFrame:
    """Return the account-days whose ruble turnovers would change under the `new` ledger's rates."""
    turnovers_at_old_rate = with_account_rate(aggregate_postings(old.postings), old)
    delta_cols = [
        to_money(
            convert_to_rubles(f"{side}_amount", "new_rate")
            - convert_to_rubles(f"{side}_amount", "old_rate")
        ).alias(f"{side}_change_rub")
        for side in ("credit", "debet")
    ]
    return (
        with_rate(
            turnovers_at_old_rate.withColumnRenamed("rate", "old_rate"),
            new.rates,
            "on_date",
        )
        .withColumnRenamed("rate", "new_rate")
        .filter("old_rate <> new_rate")
        .select(
            "on_date", "account_rk", "currency_rk", "old_rate", "new_rate", *delta_cols
        )
        .filter("credit_change_rub <> 0 OR debet_change_rub <> 0")
    )


def compute_report_impact(old: Ledger, new: Ledger, period: Period) -> DataFrame:
    """Return the Form 101 totals that differ between two ledgers, treating a missing line as 0."""
    totals = union_all(
        unpivot_figure_totals(build_report_from_detail(ledger, period), name)
        for ledger, name in ((old, "old_total"), (new, "new_total"))
    )
    return (
        totals.groupBy(*LINE_KEY, "measure")
        .agg(
            sum_money("old_total").alias("old_total"),
            sum_money("new_total").alias("new_total"),
        )
        .filter("old_total <> new_total")
    )
