"""The legacy rules, kept so that a migration can be reconciled against old reports.

They differ from the ledger rules in ways that inflate the figures:

- The opening balance includes the reported rows of all dates and ignores open-ended rates.
- A turnover books both legs to the credit account, once per known account of the posting, and
  converts at one rate per day regardless of currency.
- Form 101 counts an account once per version and once per chart row that shares its first digit,
  and also counts its balances once per day with a turnover.

This overcounting comes from join fan-out. Here the duplicates are counted and applied as weights,
which gives the same sums without generating the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.accounts import first_character
from saldo.functions.columns import any_of, literal
from saldo.functions.money import (
    MONEY_PART_FIELDS,
    WIDE_MONEY,
    to_money_parts,
    multiply_exact,
    from_money_parts,
    convert_to_rubles,
    coalesce_zero,
    multiply_by_count,
    to_money,
)
from saldo.operators.history import History
from saldo.operators.lookup import sample_for_hot_keys, lookup_join
from saldo.operators.rows import latest_per_key
from saldo.period import Period
from saldo.plans.balances import covers_day, reported_on, roll_forward
from saldo.plans.form101 import compute_account_totals, build_mart_entries
from saldo.plans.legs import AMOUNT_COLUMNS, LEG_PREFIXES
from saldo.plans.rates import rate_or_default, with_rate
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import materialize


def compute_opening_balances(ledger: Ledger, day: date) -> DataFrame:
    """Return all reported balances with `on_date` set to `day`; `key_clash` flags duplicate accounts."""
    balances_df = ledger.reported_balances.select(
        F.lit(day).alias("on_date"),
        "account_rk",
        F.col("on_date").alias("source_date"),
        "currency_rk",
        to_money("balance_out").alias("balance_out"),
    )
    is_duplicate_key = F.count("*").over(Window.partitionBy("account_rk")) > 1
    return _with_ruble_balance(balances_df, ledger, day).withColumn(
        "key_clash", is_duplicate_key
    )


def get_reported_opening_balances(ledger: Ledger, day: date) -> DataFrame:
    """Like `compute_opening_balances`, but only for balances reported on `day`, so keys are unique."""
    return _with_ruble_balance(reported_on(ledger, day), ledger, day)


def with_accounts_by_key(postings_df: DataFrame, accounts: History) -> DataFrame:
    """Look up both legs' accounts by key only, ignoring validity dates.

    Each leg gets its account's `currency_code`, which is null unless the account has exactly one
    version. `ambiguous` flags postings where a lookup matches multiple versions, and
    `has_open_account` flags those with an unambiguous account that is valid on the posting date.
    """
    has_single_version = F.count("*") == 1
    account_lookup_df = accounts.versions.groupBy("account_rk").agg(
        F.count("*").alias("versions"),
        F.when(has_single_version, F.max("currency_code")).alias("currency_code"),
        F.when(has_single_version, F.max(accounts.start)).alias("start"),
        F.when(has_single_version, F.max(accounts.end)).alias("end"),
    )
    enriched_df = postings_df
    for prefix in LEG_PREFIXES:
        leg_lookup_df = account_lookup_df.toDF(
            *(prefix + name for name in account_lookup_df.columns)
        )
        enriched_df = lookup_join(
            enriched_df,
            leg_lookup_df,
            f"{prefix}account_rk",
            dimension_rows=accounts.size,
            sample=sample_for_hot_keys(postings_df),
        )
    is_ambiguous = F.greatest("credit_versions", "debet_versions", F.lit(1)) > 1
    is_open = (
        F.col("oper_date").between(F.col(f"{leg}start"), F.col(f"{leg}end"))
        for leg in LEG_PREFIXES
    )
    return enriched_df.select(
        *postings_df.columns,
        *(f"{leg}currency_code" for leg in LEG_PREFIXES),
        is_ambiguous.alias("ambiguous"),
        any_of(is_open).alias("has_open_account"),
    )


def select_one_rate_per_day(rates: History, days: Sequence[date]) -> DataFrame:
    """Select the latest-starting valid rate per `on_date` in `days`, breaking ties by lowest `currency_rk`."""
    valid_days = F.filter(
        F.array(*map(literal, days)).cast("array<date>"), lambda d: rates.overlaps(d, d)
    )
    candidates_df = rates.versions.select(
        "*",
        F.explode(valid_days).alias("on_date"),
        F.bitwise_not("currency_rk").alias("_preference"),
    )
    return latest_per_key(
        candidates_df, ["on_date"], [rates.start, "_preference"]
    ).drop("_preference")


def turnovers(enriched_df: DataFrame, rates: History, period: Period) -> DataFrame:
    """Compute legacy turnovers from a period's postings, as returned by `with_accounts_by_key`.

    Ambiguous postings are excluded. The rest are included if either account is open.
    """
    postings_df = enriched_df.filter("has_open_account AND NOT ambiguous").withColumns(
        {name: to_money_parts(name) for name in AMOUNT_COLUMNS}
    )

    # A posting is counted once per known account. In each copy, a leg is converted only if its own
    # account has the same currency code as the account that produced the copy.
    has_distinct_accounts = F.col("credit_account_rk") != F.col("debet_account_rk")
    is_same_currency = F.col("credit_currency_code") == F.col("debet_currency_code")
    posting_weight = F.when(
        has_distinct_accounts & is_same_currency.isNotNull(), 2
    ).otherwise(1)

    def compute_converted_weight(leg: str) -> Column:
        return F.when(has_distinct_accounts & is_same_currency, 2).otherwise(
            F.isnotnull(f"{leg}currency_code").cast("int")
        )

    def weighted_sum(leg: str, weight: Column) -> Column:
        return from_money_parts(
            *(
                F.sum(F.col(f"{leg}amount.{part}") * weight)
                for part in MONEY_PART_FIELDS
            )
        )

    group_cols = [
        F.col("oper_date").alias("on_date"),
        F.col("credit_account_rk").alias("account_rk"),
    ]
    totals_df = postings_df.groupBy(*group_cols).agg(
        *(
            weighted_sum(leg, posting_weight).alias(f"{leg}amount")
            for leg in LEG_PREFIXES
        ),
        *(
            weighted_sum(leg, compute_converted_weight(leg)).alias(f"{leg}converted")
            for leg in LEG_PREFIXES
        ),
    )

    def compute_ruble_amount(leg: str) -> Column:
        converted = F.col(f"{leg}converted")
        unconverted = F.col(f"{leg}amount") - converted
        return to_money(multiply_exact(converted, rate_or_default()) + unconverted)

    daily_rates_df = select_one_rate_per_day(rates, period.days).select(
        "on_date", "quoted_rate"
    )
    return (
        lookup_join(
            totals_df, daily_rates_df, "on_date", dimension_rows=len(period.days)
        )
        .withColumns(
            {f"{leg}amount_rub": compute_ruble_amount(leg) for leg in LEG_PREFIXES}
        )
        .selectExpr(*tables.TURNOVERS.columns)
    )


def report(ledger: Ledger, period: Period) -> DataFrame:
    """Build the legacy Form 101 for a period with reported opening balances."""
    postings_df = ledger.postings.filter(period.contains("oper_date"))
    enriched_df = with_accounts_by_key(postings_df, ledger.accounts)
    turnovers_df = materialize(turnovers(enriched_df, ledger.rates, period))
    opening_df = get_reported_opening_balances(ledger, period.eve)
    closing_df = (
        roll_forward(ledger.accounts, opening_df, turnovers_df, period)
        .filter(covers_day(period.last))
        .withColumn("on_date", F.lit(period.last))
        .selectExpr(*tables.BALANCES.columns)
    )
    entries_df = build_mart_entries(
        opening_df.unionByName(closing_df), turnovers_df, [period]
    )
    versions_df = ledger.accounts.overlapping(period).join(
        compute_account_totals(entries_df, [period]), "account_rk", "left"
    )

    balance_weight = F.greatest("turnover_days", F.lit(1))
    figures = {
        "balance_in": multiply_by_count("balance_in_rub", balance_weight),
        "turn_deb": coalesce_zero("turn_deb_rub"),
        "turn_cre": coalesce_zero("turn_cre_rub"),
        "balance_out": multiply_by_count("balance_out_rub", balance_weight),
    }
    currency_filters = {
        "rub": F.col("is_ruble"),
        "val": ~F.col("is_ruble"),
        "total": F.lit(True),
    }
    lines_df = versions_df.groupBy(
        "ledger_account", F.col("char_type").alias("characteristic")
    ).agg(
        *(
            F.sum(F.when(condition, amount).otherwise(0)).alias(
                f"{figure}_{currency_class}"
            )
            for figure, amount in figures.items()
            for currency_class, condition in currency_filters.items()
        )
    )

    first_digit = first_character("ledger_account").alias("digit")
    chart_counts_df = ledger.chart.versions.groupBy(first_digit, "chapter").count()
    chart_weight = F.coalesce("count", F.lit(1))

    def apply_chart_weight(name: str) -> Column:
        # Only a sum preserves all 38 digits, so multiply the integer and fractional parts in separate rows.
        integer_part = F.when(F.col(name) < 0, F.ceil(name)).otherwise(F.floor(name))
        products = [
            (part * chart_weight).cast(WIDE_MONEY)
            for part in (integer_part, F.col(name) % 1)
        ]
        return F.sum(F.array(*products)[F.col("part")]).alias(name)

    return (
        lines_df.select("*", first_digit, F.explode(F.lit([0, 1])).alias("part"))
        .join(chart_counts_df, "digit", "left")
        .groupBy("chapter", "ledger_account", "characteristic")
        .agg(*map(apply_chart_weight, tables.FORM101_MEASURES))
        .select(
            F.lit(period.first).alias("from_date"),
            F.lit(period.last).alias("to_date"),
            "*",
        )
    )


def _with_ruble_balance(balances_df: DataFrame, ledger: Ledger, day: date) -> DataFrame:
    return (
        with_rate(
            balances_df,
            ledger.rates.without_open_ends(),
            "on_date",
            period=Period.of_day(day),
        )
        .withColumn("balance_out_rub", convert_to_rubles("balance_out"))
        .drop("currency_rk", "rate")
    )
