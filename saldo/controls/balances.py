"""Controls on computed balances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import ASSET, LIABILITY, is_known_side, signed_movement
from saldo.functions.columns import differs
from saldo.functions.dates import day_count
from saldo.functions.money import ONE_KOPECK, sum_money, to_money
from saldo.period import Period
from saldo.plans.balances import (
    compute_balance_runs,
    covers_day,
    reported_on,
    compute_daily_partial_sums,
    compute_unconverted_balance_runs,
    drop_opening_runs,
)
from saldo.plans.form101 import LINE_KEY, build_account_sheet, report
from saldo.sources.ledger import Ledger


def reconcile_balances(
    ledger: Ledger, period: Period, tolerance: Decimal = ONE_KOPECK
) -> DataFrame:
    """Compare the period's computed and reported closing balances, in account currency."""

    def select_balance(balances: DataFrame, source: str) -> DataFrame:
        return balances.select(
            "account_rk",
            F.col("balance_out").alias(source),
            F.lit(True).alias(f"is_{source}"),
        )

    computed = select_balance(
        compute_unconverted_balance_runs(ledger, period).filter(
            covers_day(period.last)
        ),
        "computed",
    )
    reported = select_balance(reported_on(ledger, period.last), "reported")
    status = (
        F.when(F.isnull("is_reported"), "not_reported")
        .when(F.isnull("is_computed"), "not_computed")
        .when(F.isnull("difference"), "unknown")
        .when(F.abs("difference") < tolerance, "match")
        .otherwise("differs")
    )
    return (
        computed.join(reported, "account_rk", "full")
        .withColumn("difference", to_money(F.col("computed") - F.col("reported")))
        .select(
            "account_rk", "computed", "reported", "difference", status.alias("status")
        )
    )


def find_balance_identity_breaks(ledger: Ledger, period: Period) -> DataFrame:
    """Return accounts whose closing balance differs from opening plus net turnover, with the cause."""
    open_days = (
        ledger.accounts.timeline([], period)
        .groupBy("account_rk")
        .agg(
            F.min("valid_from").alias("first_open"),
            F.max("valid_to").alias("last_open"),
            F.sum(day_count("valid_from", "valid_to")).alias("days_open"),
        )
    )
    cause = (
        F.when(differs("last_open", F.lit(period.last)), "closed")
        .when(F.col("first_open") > period.first, "opened_late")
        .when(F.col("days_open") < len(period.days), "gap")
        .otherwise("side_changed")
    )
    movement = signed_movement("char_type", "turn_deb_rub", "turn_cre_rub")
    return (
        build_account_sheet(
            ledger.accounts, compute_balance_runs(ledger, period), [period]
        )
        .withColumn("expected_rub", to_money(F.col("balance_in_rub") + movement))
        .filter("balance_out_rub <> expected_rub")
        .join(open_days, "account_rk", "left")
        .select(
            "account_rk",
            "ledger_account",
            "char_type",
            "expected_rub",
            "balance_out_rub",
            to_money(F.col("balance_out_rub") - F.col("expected_rub")).alias(
                "difference_rub"
            ),
            cause.alias("cause"),
        )
    )


def find_unposted_changes(ledger: Ledger, period: Period) -> DataFrame:
    """Return balances that leave their report line from one day to the next without a posting.

    `on_date` is the first day without the balance. `change` is 'dropped' if the account is closed or
    has an unknown side on that day, and 'reclassified' if it moved to another line. An account that
    was not open the day before the period has no line; losing its opening balance gives 'not_open'.
    """
    account_window = Window.partitionBy("account_rk").orderBy("from_date")
    line = F.struct("ledger_account", "char_type")
    is_contiguous = F.lead("from_date").over(account_window) == F.date_add("to_date", 1)
    next_line = F.when(
        is_contiguous,
        F.lead(F.when(is_known_side("char_type"), line)).over(account_window),
    )
    opening_lines = ledger.accounts.in_force_on(period.eve).select(
        "account_rk", line.alias("line_of_eve")
    )
    current_line = F.when(
        F.col("to_date") == period.eve, F.col("line_of_eve")
    ).otherwise(line)
    change = F.when(
        F.isnull("next_line"), F.nvl2("line", F.lit("dropped"), F.lit("not_open"))
    ).when(F.col("next_line") != F.col("line"), "reclassified")
    return (
        compute_balance_runs(ledger, period, ["ledger_account"])
        .withColumn("next_line", next_line)
        .filter((F.col("to_date") < period.last) & (F.col("balance_out_rub") != 0))
        .join(opening_lines, "account_rk", "left")
        .withColumn("line", current_line)
        .select(
            F.date_add("to_date", 1).alias("on_date"),
            "account_rk",
            change.alias("change"),
            "balance_out_rub",
            F.col("line.ledger_account").alias("old_ledger_account"),
            F.col("next_line.ledger_account").alias("new_ledger_account"),
            F.col("line.char_type").alias("old_side"),
            F.col("next_line.char_type").alias("new_side"),
        )
        .filter(F.isnotnull("change"))
    )


def find_continuity_breaks(ledger: Ledger, months: Period) -> DataFrame:
    """Return Form 101 lines whose opening total differs from the previous month's closing total."""
    periods = months.months
    # Unpivot each line into two rows: the opening total keyed by its own month,
    # and the closing total keyed by the next month.
    unpivot_expr = """stack(2, from_date, NULL, balance_in_total, to_date + 1, balance_out_total, NULL)
        AS (month, closed_with, opened_with)"""
    return (
        report(ledger, compute_balance_runs(ledger, months), periods)
        .selectExpr(*LINE_KEY, unpivot_expr)
        .filter(F.col("month").isin([period.first for period in periods[1:]]))
        .groupBy("month", *LINE_KEY)
        .agg(
            sum_money("closed_with").alias("closed_with"),
            sum_money("opened_with").alias("opened_with"),
        )
        .filter("closed_with <> opened_with")
    )


def accounting_equation(ledger: Ledger, period: Period) -> DataFrame:
    """Return daily ruble assets, liabilities and their difference, which should be zero under double entry."""
    side = F.col("char_type")
    runs = drop_opening_runs(compute_balance_runs(ledger, period), period)
    return (
        compute_daily_partial_sums(runs, ["char_type"], ["balance_out_rub"])
        .groupBy("on_date")
        .agg(
            sum_money("balance_out_rub", side == ASSET).alias("assets_rub"),
            sum_money("balance_out_rub", side == LIABILITY).alias("liabilities_rub"),
        )
        .withColumn("gap_rub", to_money(F.col("assets_rub") - F.col("liabilities_rub")))
    )
