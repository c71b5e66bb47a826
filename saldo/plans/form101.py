"""Form 101: the trial balance of a period by five-digit ledger account and side.

It reports the opening balance, debit and credit turnovers and closing balance in rubles, each split
into ruble accounts (`_rub`), foreign-currency accounts (`_val`) and both (`_total`).

The input is *entries*, rows with the balance run schema. They are aggregated per account before the
join with the account history to avoid fan-out. Multiple periods are computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.columns import ColumnOrName, any_of, is_one_of, literal
from saldo.functions.money import sum_money, coalesce_zero, to_money
from saldo.operators.history import History
from saldo.operators.rows import latest_per_key, union_all
from saldo.period import Period
from saldo.plans.balances import compute_balance_runs, covers_day
from saldo.sources.ledger import Ledger

PERIOD_COLUMNS = ["period_first", "period_last"]
LINE_KEY = ["ledger_account", "characteristic"]


def build_mart_entries(
    balances_df: DataFrame, turnovers_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Build entries from the stored marts, reading only two days per period from the dense balance mart."""
    balance_days = sorted(
        {day for period in periods for day in (period.eve, period.last)}
    )
    turnovers_df = turnovers_df.filter(
        any_of(period.contains("on_date") for period in periods)
    )
    return union_all(
        [
            balances_df.filter(is_one_of("on_date", balance_days)),
            turnovers_df.withColumn("turnover_days", F.lit(1)),
        ]
    ).withColumns({"from_date": F.col("on_date"), "to_date": F.col("on_date")})


def compute_account_totals(
    entries_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Aggregate `turnover_days` and the four figures, with their `_rub` variants, per period and account.

    A figure with no matching entries is null.
    """
    period_start, period_end = map(F.col, PERIOD_COLUMNS)
    is_opening = covers_day(F.date_sub(period_start, 1))
    is_closing = covers_day(period_end)
    starts_in_period = F.col("from_date").between(period_start, period_end)
    figure_sources = {
        "balance_in": (is_opening, "balance_out"),
        "turn_deb": (starts_in_period, "debet_amount"),
        "turn_cre": (starts_in_period, "credit_amount"),
        "balance_out": (is_closing, "balance_out"),
    }
    return (
        _explode_periods(entries_df, periods)
        .filter(is_opening | starts_in_period)
        .groupBy("account_rk", *PERIOD_COLUMNS)
        .agg(
            F.sum(F.when(starts_in_period, F.col("turnover_days"))).alias(
                "turnover_days"
            ),
            *(
                to_money(F.sum(F.when(condition, F.col(source_col + suffix)))).alias(
                    figure + suffix
                )
                for suffix in ("", "_rub")
                for figure, (condition, source_col) in figure_sources.items()
            ),
        )
    )


def build_account_sheet(
    accounts: History, entries_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """For each period, join each account's latest overlapping version to its totals."""
    totals_df = compute_account_totals(entries_df, periods)
    join_key = ["account_rk", *PERIOD_COLUMNS]
    return (
        get_latest_versions_per_period(accounts, periods)
        .join(totals_df, join_key, "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in totals_df.columns
                if name not in join_key
            }
        )
    )


def sum_by_currency_class(
    df: DataFrame, key: Sequence[ColumnOrName], figures: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Sum each figure by `key` into `_rub`, `_val` and `_total` columns, based on `is_ruble`."""
    is_ruble = F.col("is_ruble")
    subtotals_df = df.groupBy(*key).agg(
        *(
            sum_money(amount, condition).alias(f"{figure}_{currency_class}")
            for figure, amount in figures.items()
            for currency_class, condition in (("rub", is_ruble), ("val", ~is_ruble))
        )
    )
    measures = [
        measure
        for figure in figures
        for measure in (
            f"{figure}_rub",
            f"{figure}_val",
            to_money(F.col(f"{figure}_rub") + F.col(f"{figure}_val")).alias(
                f"{figure}_total"
            ),
        )
    ]
    return subtotals_df.select(*subtotals_df.columns[: len(key)], *measures)


def build_report_lines(
    ledger: Ledger, entries_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Build the report lines, enriched from each period's latest version of the chart of accounts."""
    lines_df = sum_by_currency_class(
        build_account_sheet(ledger.accounts, entries_df, periods),
        [*PERIOD_COLUMNS, "ledger_account", F.col("char_type").alias("characteristic")],
        {figure: f"{figure}_rub" for figure in tables.FORM101_FIGURES},
    )
    join_key = ["ledger_account", *PERIOD_COLUMNS]
    chart_df = get_latest_versions_per_period(ledger.chart, periods).select(
        *join_key, "chapter", "section_number", "ledger1_account"
    )
    return lines_df.join(chart_df, join_key, "left").withColumnsRenamed(
        dict(zip(PERIOD_COLUMNS, ("from_date", "to_date")))
    )


def report(
    ledger: Ledger, entries_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return the Form 101 table rows for the given periods."""
    return build_report_lines(ledger, entries_df, periods).selectExpr(
        *tables.FORM101.columns
    )


def build_report_from_detail(ledger: Ledger, period: Period) -> DataFrame:
    """Build the report for a period with reported opening balances, bypassing the marts."""
    return report(ledger, compute_balance_runs(ledger, period), [period])


def unpivot_figure_totals(report_df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot a single-period report to one row per `LINE_KEY` and `measure`, with totals in `value_col`."""
    total_cols = [
        F.col(f"{figure}_total").alias(figure) for figure in tables.FORM101_FIGURES
    ]
    return report_df.unpivot(LINE_KEY, total_cols, "measure", value_col)


def get_latest_versions_per_period(
    history: History, periods: Sequence[Period]
) -> DataFrame:
    """Compute `History.latest_in` for multiple periods in one pass, adding `PERIOD_COLUMNS`."""
    overlapping_df = _explode_periods(history.versions, periods).filter(
        history.overlaps(*map(F.col, PERIOD_COLUMNS))
    )
    return latest_per_key(
        overlapping_df, [history.key, *PERIOD_COLUMNS], [history.start]
    )


def _explode_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    bounds = [
        F.struct(literal(period.first), literal(period.last))
        for period in sorted(set(periods))
    ]
    return df.select("*", F.inline(F.array(*bounds)).alias(*PERIOD_COLUMNS))
