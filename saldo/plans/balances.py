"""Closing balances per account and day.

An open account's daily balance is the previous day's balance (0 if missing or null) plus the day's
net turnover, signed by the account's side; an unknown side gives null. Account-currency and ruble
balances are rolled forward separately, so the ruble balance stays at historical rates.

This recurrence is a running sum that resets after a gap or a null balance. It is computed once per
period and only over days with events, producing *runs*: date ranges with a constant balance.
Reports use the runs directly; they are exploded into daily rows only for the stored mart.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import get_task_count_for_rows
from saldo.functions.accounts import is_known_side, apply_side_sign
from saldo.functions.dates import explode_days
from saldo.functions.money import convert_to_rubles, coalesce_zero, to_money
from saldo.operators.history import History
from saldo.operators.rows import union_all
from saldo.period import Period
from saldo.plans.legs import AMOUNT_COLUMNS
from saldo.plans.rates import with_rate
from saldo.plans.turnovers import count_legs, aggregate_postings
from saldo.sources.ledger import Ledger

# Account event types, in the order they are applied within a day.
_OPENING, _NEW_SPAN, _TURNOVER = range(3)

# Number of daily mart rows that use about as much memory as one event.
_DAYS_PER_EVENT = 3


def reported_on(ledger: Ledger, day: date) -> DataFrame:
    """Return the balances reported by the source system for `day`, cast to decimals."""
    reported_df = ledger.reported_balances.filter(F.col("on_date") == day)
    return reported_df.withColumn("balance_out", to_money("balance_out"))


def compute_opening_balances(ledger: Ledger, day: date) -> DataFrame:
    """Return the reported balances for `day` as mart rows, each converted at its own currency's rate."""
    return (
        with_rate(
            reported_on(ledger, day), ledger.rates, "on_date", period=Period.of_day(day)
        )
        .withColumn("balance_out_rub", convert_to_rubles("balance_out"))
        .selectExpr(*tables.BALANCES.columns)
    )


def build_balance_spans(
    accounts: History, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the account timeline with `since`, the date on which each span's running sum starts."""
    account_window = Window.partitionBy("account_rk").orderBy("valid_from")
    previous_valid_to = F.lag(
        F.when(is_known_side("char_type"), F.col("valid_to"))
    ).over(account_window)
    is_reset = ~F.equal_null(previous_valid_to, F.date_sub("valid_from", 1))
    return (
        accounts.timeline(["char_type", *attributes], period)
        .withColumn("since", F.when(is_reset, F.col("valid_from")))
        .withColumn("since", F.max("since").over(account_window))
    )


def roll_forward(
    accounts: History,
    opening_df: DataFrame,
    turnovers_df: DataFrame,
    period: Period,
    attributes: Sequence[str] = (),
    turnover_bound: int = 0,
    rates: History | None = None,
) -> DataFrame:
    """Compute a period's balance runs from its opening balances and daily turnovers.

    A run has `account_rk`, `from_date`, `to_date`, the balances, and the `char_type` and
    `attributes` of the effective account version. If its first day has a turnover, `turnover_days`
    is 1 and the turnover amounts are included. Each opening row becomes a run on `period.eve`. Ruble
    columns are rolled forward only if `opening_df` has them. Turnovers without them require `rates`
    and are converted after being matched to their account version, avoiding a join with all accounts.

    The result is partitioned by account. The partition count scales with the period's account-days
    or with `turnover_bound`, a counted upper bound on the turnovers. Downstream per-account steps
    reuse this partitioning.
    """
    suffixes = [
        suffix
        for suffix in ("", "_rub")
        if f"balance_out{suffix}" in opening_df.columns
    ]
    output_attributes = ["char_type", *attributes]
    span_attributes = (
        attributes
        if rates is None or "currency_rk" in attributes
        else [*attributes, "currency_rk"]
    )
    events_df = _build_events(
        opening_df,
        build_balance_spans(accounts, period, span_attributes),
        turnovers_df,
        suffixes,
    )
    account_days = accounts.size * len(period.days)
    estimated_rows = accounts.span_bound + max(
        account_days // _DAYS_PER_EVENT, min(account_days, turnover_bound)
    )
    events_df = events_df.repartition(
        get_task_count_for_rows(events_df.sparkSession, estimated_rows), "account_rk"
    )

    kind = F.col("kind")
    event_window = Window.orderBy("on_date", "kind")
    cumulative_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    current_span = F.last("span", ignorenulls=True).over(
        cumulative_window.partitionBy("account_rk")
    )
    span_events_df = (
        events_df.withColumn("span", current_span)
        .filter((kind == _OPENING) | (F.col("on_date") <= F.col("span.valid_to")))
        .withColumn("since", F.coalesce("span.since", F.lit(period.first)))
    )
    if rates is not None:
        span_events_df = _with_ruble_amounts(span_events_df, rates, period)

    def compute_balance(suffix: str) -> Column:
        amount = F.col(f"amount{suffix}")
        delta = F.when(kind == _OPENING, amount).otherwise(
            apply_side_sign("span.char_type", coalesce_zero(amount))
        )
        running_total = F.sum(delta).over(
            cumulative_window.partitionBy("account_rk", "since")
        )
        return F.when(
            (kind == _OPENING) | is_known_side("span.char_type"), running_total
        )

    next_event_date = F.lead("on_date").over(
        event_window.partitionBy("account_rk", "since")
    )
    run_end_date = F.least(
        F.date_sub(next_event_date, 1), F.coalesce("span.valid_to", "on_date")
    )
    runs_df = span_events_df.select(
        "account_rk",
        F.col("on_date").alias("from_date"),
        run_end_date.alias("to_date"),
        *(
            to_money(compute_balance(suffix)).alias(f"balance_out{suffix}")
            for suffix in suffixes
        ),
        (kind == _TURNOVER).cast("int").alias("turnover_days"),
        "turnover.*",
        *(f"span.{name}" for name in output_attributes),
    )
    # If a day has several events, keep only the last one, which holds the end-of-day balance.
    return runs_df.filter("to_date >= from_date")


def _build_events(
    opening_df: DataFrame,
    spans_df: DataFrame,
    turnovers_df: DataFrame,
    suffixes: Sequence[str],
) -> DataFrame:
    """Union the three inputs into one event table, so a single shuffle co-locates each account's rows.

    `amount` is the balance for an opening event, and debits minus credits for a turnover event.
    """

    def to_events(
        df: DataFrame, kind: int, date_col: str, *columns: Column
    ) -> DataFrame:
        return df.select(
            "account_rk",
            F.col(date_col).alias("on_date"),
            F.lit(kind).alias("kind"),
            *columns,
        )

    def compute_net_debit(suffix: str) -> Column:
        return coalesce_zero(f"debet_amount{suffix}") - coalesce_zero(
            f"credit_amount{suffix}"
        )

    opening_amounts = [
        F.col(f"balance_out{suffix}").alias(f"amount{suffix}") for suffix in suffixes
    ]
    turnover_suffixes = [
        suffix for suffix in suffixes if f"debet_amount{suffix}" in turnovers_df.columns
    ]
    net_debits = [
        compute_net_debit(suffix).alias(f"amount{suffix}")
        for suffix in turnover_suffixes
    ]
    turnover = F.struct(
        *(name + suffix for suffix in turnover_suffixes for name in AMOUNT_COLUMNS)
    )
    span = F.struct(*spans_df.drop("account_rk", "valid_from").columns)
    return union_all(
        [
            to_events(opening_df, _OPENING, "on_date", *opening_amounts),
            to_events(spans_df, _NEW_SPAN, "valid_from", span.alias("span")),
            to_events(
                turnovers_df,
                _TURNOVER,
                "on_date",
                *net_debits,
                turnover.alias("turnover"),
            ),
        ]
    )


def _with_ruble_amounts(
    events_df: DataFrame, rates: History, period: Period
) -> DataFrame:
    """Add ruble amounts to each turnover, using that day's rate for its span's currency."""
    ruble_amounts = [
        convert_to_rubles(f"turnover.{name}").alias(f"{name}_rub")
        for name in AMOUNT_COLUMNS
    ]
    net_debit = coalesce_zero("turnover.debet_amount_rub") - coalesce_zero(
        "turnover.credit_amount_rub"
    )
    with_currency_df = events_df.withColumn("currency_rk", F.col("span.currency_rk"))
    return (
        with_rate(with_currency_df, rates, "on_date", period=period)
        .withColumn("turnover", F.struct("turnover.*", *ruble_amounts))
        .withColumn(
            "amount_rub",
            F.when(F.col("kind") == _OPENING, F.col("amount_rub")).otherwise(net_debit),
        )
    )


def compute_balance_runs(
    ledger: Ledger, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute a period's balance runs from the detail tables, starting from the reported balances."""
    opening_df = compute_opening_balances(ledger, period.eve)
    posting_totals_df, leg_count = _aggregate_period_postings(ledger, period)
    turnovers_df = posting_totals_df.filter(F.isnotnull("account_rk"))
    return roll_forward(
        ledger.accounts,
        opening_df,
        turnovers_df,
        period,
        attributes,
        leg_count,
        ledger.rates,
    )


def compute_unconverted_balance_runs(ledger: Ledger, period: Period) -> DataFrame:
    """Like `compute_balance_runs`, but in account currency only, so no rates or joins are needed."""
    posting_totals_df, leg_count = _aggregate_period_postings(ledger, period)
    opening_df = reported_on(ledger, period.eve)
    return roll_forward(
        ledger.accounts, opening_df, posting_totals_df, period, turnover_bound=leg_count
    )


def _aggregate_period_postings(ledger: Ledger, period: Period) -> tuple[DataFrame, int]:
    """Return the period's aggregated posting amounts and the number of posting legs."""
    postings_df = ledger.postings.filter(period.contains("oper_date"))
    leg_count = count_legs(postings_df)
    return aggregate_postings(postings_df, leg_count), leg_count


def drop_opening_runs(runs_df: DataFrame, period: Period) -> DataFrame:
    return runs_df.filter(F.col("from_date") >= period.first)


def covers_day(day: Column | date) -> Column:
    """Return a predicate matching runs whose date range includes `day`."""
    return (F.col("from_date") <= day) & (F.col("to_date") >= day)


def explode_daily_balances(runs_df: DataFrame, period: Period) -> DataFrame:
    """Explode the period's runs into balance mart rows, one per account and day."""
    return (
        drop_opening_runs(runs_df, period)
        .withColumn("on_date", explode_days("from_date", "to_date"))
        .selectExpr(*tables.BALANCES.columns)
    )


def compute_daily_partial_sums(
    runs_df: DataFrame, group_cols: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return partial sums of `amount_cols` and an `accounts` count, to be aggregated by `on_date`.

    Runs with the same group and date range are pre-aggregated before being exploded into days, so
    the row count scales with the number of dates rather than the number of accounts.
    """
    return (
        runs_df.groupBy(*group_cols, "from_date", "to_date")
        .agg(
            F.count("*").alias("accounts"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
        .withColumn("on_date", explode_days("from_date", "to_date"))
    )
