"""Build marts with the legacy rules in a separate layer and reconcile them with the corrected marts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import run_concurrently
from saldo.functions.dates import explode_days
from saldo.functions.money import WIDE_MONEY, coalesce_zero
from saldo.operators.constraints import enforce_constraints
from saldo.operators.rows import union_all
from saldo.period import Period
from saldo.plans import legacy
from saldo.plans.balances import explode_daily_balances, roll_forward
from saldo.plans.form101 import LINE_KEY, unpivot_figure_totals
from saldo.schema import Field
from saldo.sources.ledger import Ledger
from saldo.sources.logs import (
    BALANCE_PROCESS_NAME,
    FORM101_PROCESS_NAME,
    TURNOVER_PROCESS_NAME,
    logged_step,
)
from saldo.sources.scratch import temporary_scratch
from saldo.sources.warehouse import Warehouse

LEGACY_BALANCES = replace(tables.BALANCES, layer="legacy")
LEGACY_TURNOVERS = replace(tables.TURNOVERS, layer="legacy")
LEGACY_FORM101 = replace(
    tables.FORM101,
    layer="legacy",
    fields=tuple(
        Field(
            field.name,
            WIDE_MONEY if field.name in tables.FORM101_MEASURES else field.type,
        )
        for field in tables.FORM101.fields
    ),
)
AMBIGUOUS_POSTINGS = replace(
    tables.POSTINGS, layer="quarantine", name="ambiguous_postings"
)


def fill_legacy_opening(ledger: Ledger, warehouse: Warehouse, day: date) -> None:
    """Write the legacy opening balances. A duplicate key raises `ConstraintError`."""
    opening_df = legacy.compute_opening_balances(ledger, day)
    enforce_constraints(opening_df, LEGACY_BALANCES)
    warehouse.replace_days(LEGACY_BALANCES, opening_df, [day])


def fill_legacy_turnovers(ledger: Ledger, warehouse: Warehouse, period: Period) -> None:
    """Write the legacy turnovers and quarantine the postings on which the legacy rules would fail."""
    with (
        logged_step(warehouse, f"legacy_{TURNOVER_PROCESS_NAME}", period.days),
        temporary_scratch(warehouse.spark) as scratch,
    ):
        postings_df = ledger.postings.filter(period.contains("oper_date"))
        enriched_df = scratch.keep(
            legacy.with_accounts_by_key(postings_df, ledger.accounts)
        )
        outputs = {
            AMBIGUOUS_POSTINGS: enriched_df.filter("ambiguous"),
            LEGACY_TURNOVERS: legacy.turnovers(enriched_df, ledger.rates, period),
        }
        run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.replace_days, *output, period.days)
                for output in outputs.items()
            ],
        )


def fill_legacy_balances(ledger: Ledger, warehouse: Warehouse, period: Period) -> None:
    """Write a period's legacy opening balances and turnovers, then derive its daily balances."""
    warehouse.replace_days(
        LEGACY_BALANCES,
        legacy.get_reported_opening_balances(ledger, period.eve),
        [period.eve],
    )
    fill_legacy_turnovers(ledger, warehouse, period)
    with logged_step(warehouse, f"legacy_{BALANCE_PROCESS_NAME}", period.days):
        opening_df = warehouse.read_partitions(LEGACY_BALANCES, [period.eve])
        turnovers_df = warehouse.read_partitions(LEGACY_TURNOVERS, period.days)
        intervals_df = roll_forward(ledger.accounts, opening_df, turnovers_df, period)
        warehouse.replace_days(
            LEGACY_BALANCES, explode_daily_balances(intervals_df, period), period.days
        )


def flag_key_conflicts(
    balances_df: DataFrame, ledger: Ledger, period: Period
) -> DataFrame:
    """Add `key_clash`, true where overlapping versions would make the legacy job write duplicate keys."""
    days = explode_days(
        F.greatest("from_date", F.lit(period.first)),
        F.least("to_date", F.lit(period.last)),
    )
    conflicts_df = (
        ledger.accounts.faults()
        .filter(F.col("fault") == "overlap")
        .filter(
            (F.col("from_date") <= period.last) & (F.col("to_date") >= period.first)
        )
        .select(days.alias("on_date"), "account_rk", F.lit(True).alias("key_clash"))
        .distinct()
    )
    return balances_df.join(conflicts_df, list(LEGACY_BALANCES.key), "left").fillna(
        {"key_clash": False}
    )


def fill_legacy_form101(
    ledger: Ledger, warehouse: Warehouse, report_date: date
) -> None:
    """Write the legacy Form 101 for a report date, computed from the detail tables."""
    period = Period.reported_on(report_date)
    with logged_step(warehouse, f"legacy_{FORM101_PROCESS_NAME}", [report_date]):
        warehouse.replace_periods(
            LEGACY_FORM101, legacy.report(ledger, period), [period]
        )


def compute_form101_gap(corrected_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Return both reports' totals and legacy minus corrected, per ledger account, side and measure."""
    # Summing signed amounts preserves all eight decimals of WIDE_MONEY; subtraction would lose scale.
    signed_amount = F.coalesce("legacy", -F.col("corrected"))
    legacy_totals_df = unpivot_figure_totals(legacy_df, "legacy").withColumn(
        "is_legacy", F.lit(True)
    )
    return (
        union_all([unpivot_figure_totals(corrected_df, "corrected"), legacy_totals_df])
        .groupBy(*LINE_KEY, "measure")
        .agg(
            F.sum("corrected").cast(WIDE_MONEY).alias("corrected"),
            F.sum("legacy").alias("legacy"),
            F.count("is_legacy").alias("legacy_rows"),
            coalesce_zero(F.sum(signed_amount)).alias("gap"),
        )
    )
