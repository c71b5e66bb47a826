"""Tests that a month-end close avoids redundant scans and recomputation. All data is synthetic."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from saldo import Ledger, Period, Warehouse, tables
from saldo.feeds import loads
from saldo.marts import closing, fill
from saldo.marts.shared import MaterializedLedger
from saldo.operators.history import History
from saldo.sources.scratch import temporary_scratch
from tests.books import (
    DOLLAR,
    JANUARY,
    SMALL_BANK,
    account,
    jan,
    make_ledger,
    make_posting,
    make_small_bank,
    write_delivery,
)
from tests.support import (
    assert_rows_equal,
    assert_multisets_equal,
    to_multiset,
    get_query_plan,
)

FEBRUARY, MARCH = (Period.of_month(date(2018, month, 1)) for month in (2, 3))

# Null keys and amounts, duplicate rows, two versions with the same start date, and a month without postings.
EDGE_CASE_LEDGER = {
    "accounts": [
        *SMALL_BANK["accounts"] * 2,
        account(2, side="?", currency=DOLLAR),
        account(1, start=jan(20), end=date(2018, 2, 10)),
        (jan(1), None, None, None, None, None, None),
    ],
    "postings": [
        *SMALL_BANK["postings"] * 2,
        (jan(9), None, 1, None, 3.0),
        (None, 1, 2, 1.0, 1.0),
    ],
    "balances": [*SMALL_BANK["balances"], (JANUARY.eve, None, None, None)],
}


@pytest.fixture
def passes(spark, monkeypatch) -> list[str]:
    """Record the optimized plan of every `count` and `collect` action."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_recording(action):
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df)

        return wrapper

    for name in ("count", "collect"):
        monkeypatch.setattr(
            df_class, name, with_plan_recording(getattr(df_class, name))
        )
    return plans


def test_job_only_counts_turnovers_it_did_not_write(warehouse, tmp_path, passes):
    loads.load_valid_files(warehouse, [write_delivery(tmp_path / "filed")])
    ledger = Ledger.from_warehouse(warehouse)
    closing.close_months(ledger, warehouse, [JANUARY, FEBRUARY], first=True)
    fill.fill_account_marts(ledger, warehouse, Period.of_day(MARCH.first))
    assert not any("dm_account_" in plan for plan in passes)

    diff_df, _ = closing.restate_from_feeds(warehouse, [], JANUARY)
    assert sum("dm_account_" in plan for plan in passes) == 1
    assert_rows_equal(diff_df, [])
    assert fill.count_turnovers(warehouse, [FEBRUARY, MARCH]) == [2, 0]


def test_turnover_bound_yields_no_fewer_report_partitions_than_exact_count(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.saldo.rowsPerTask", 10)
    ledger = make_ledger(
        session,
        accounts=[account(key) for key in range(20)],
        postings=[make_posting(jan(1), debit=0, credit=key) for key in range(20)] * 5,
    )
    warehouse = Warehouse(session, str(tmp_path))
    period = Period.of_day(jan(1))
    assert fill.fill_account_marts(ledger, warehouse, period, first=True) == 20
    plans = [
        get_query_plan(fill.build_form101_rows(ledger, warehouse, [period], bound))
        for bound in (None, 20)
    ]
    assert [re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1] for plan in plans] == [
        "4",
        "6",
    ]


def test_multi_month_close_reuses_timelines_faults_and_posting_counts(
    spark, warehouse, passes
):
    with (
        patch.object(
            History, "timeline", autospec=True, side_effect=History.timeline
        ) as timeline_spy,
        patch.object(
            History, "faults", autospec=True, side_effect=History.faults
        ) as faults_spy,
    ):
        closing.close_months(
            make_small_bank(spark), warehouse, [JANUARY, FEBRUARY], first=True
        )
    assert (
        sum(call.args[0].key == "account_rk" for call in timeline_spy.call_args_list)
        == 2
    )
    assert faults_spy.call_count == 1
    detail_table_scans = [plan for plan in passes if "LocalRelation" in plan]
    assert (
        len(detail_table_scans) == 2
    ), "only the sizes of the accounts and of the rates"
    cash_df = warehouse.read(tables.FORM101).filter("ledger_account = '20202'")
    assert_rows_equal(
        cash_df.select("balance_in_total", "balance_out_total"),
        [(1000, 1195), (1195, 1195)],
    )


@pytest.mark.parametrize("accounts", [EDGE_CASE_LEDGER["accounts"], []])
def test_materialized_timeline_matches_per_period_timeline(spark, accounts):
    ledger = make_small_bank(spark, accounts=accounts)
    with temporary_scratch(spark) as scratch:
        materialized = MaterializedLedger(ledger, [JANUARY, FEBRUARY], scratch)
        for period in (JANUARY, FEBRUARY, Period.of_day(jan(20)), MARCH, None):
            assert_multisets_equal(
                *(
                    to_multiset(source.accounts.timeline(["char_type"], period))
                    for source in (materialized, ledger)
                )
            )


def test_close_matches_individual_steps_on_edge_case_data(spark, warehouse, tmp_path):
    ledger = make_small_bank(spark, **EDGE_CASE_LEDGER)
    stepwise_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    closing.close_months(ledger, warehouse, [JANUARY, FEBRUARY], first=True)
    fill.fill_opening_balances(ledger, stepwise_warehouse, JANUARY.eve)
    for month in (JANUARY, FEBRUARY):
        fill.fill_turnovers(ledger, stepwise_warehouse, month.days)
        fill.fill_balances(ledger, stepwise_warehouse, month)
        fill.fill_form101(ledger, stepwise_warehouse, [month.day_after])
    for table in (*tables.MART_TABLES, fill.VERSION_OVERLAPS):
        assert_multisets_equal(
            to_multiset(warehouse.read(table)),
            to_multiset(stepwise_warehouse.read(table)),
        )
