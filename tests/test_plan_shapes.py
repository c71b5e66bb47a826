"""Test the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from saldo import Ledger, tables
from saldo.catalog import discover_queries
from saldo.plans import balances, form101, turnovers
from saldo.reports.turnovers import build_correspondence_matrix, rank_top_accounts
from saldo.session import settings
from tests.books import JANUARY, SMALL_BANK, make_small_bank
from tests.support import get_query_plan, get_sample_folder

REPORTS = discover_queries("saldo.reports.queries") | discover_queries(
    "saldo.controls.queries"
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def ledger(spark) -> Ledger:
    return Ledger.from_extracts(spark, get_sample_folder("sf0.001"))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(spark, name):
    plan = get_query_plan(REPORTS[name](spark, get_sample_folder("sf0.001")))
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_turnovers_push_down_date_filter_and_aggregate_before_joins(ledger):
    plan = get_query_plan(turnovers.compute_daily_turnovers(ledger, JANUARY))
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in plan
    below_first_aggregate = plan[plan.index("partial_sum") : plan.index("ft_posting_f")]
    assert not re.search("Join|Exchange", below_first_aggregate)


def test_daily_balances_are_exploded_after_last_shuffle(ledger):
    plan = get_query_plan(
        balances.explode_daily_balances(
            balances.compute_balance_runs(ledger, JANUARY), JANUARY
        )
    )
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_balance_roll_forward_uses_no_join(ledger):
    assert "Join" not in get_query_plan(
        balances.compute_unconverted_balance_runs(ledger, JANUARY)
    )


def test_ranking_applies_partial_window_group_limit(ledger):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", get_query_plan(rank_top_accounts(ledger))
    )


def test_shuffle_lookups_of_both_legs_scan_postings_twice(spark):
    bank = make_small_bank(spark)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    bank = bank.with_table(tables.POSTINGS, bank.postings.where(count_rows_udf()))
    with settings(
        spark,
        {
            "spark.saldo.broadcastRows": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        single_rate_df = bank.read(tables.RATES).where("data_actual_end_date IS NULL")
        assert (
            len(
                build_correspondence_matrix(
                    bank.with_table(tables.RATES, single_rate_df)
                ).collect()
            )
            == 2
        )
    assert rows_read.value == 2 * len(SMALL_BANK["postings"])


def test_shuffle_lookups_handle_empty_postings(shuffling_spark):
    assert (
        build_correspondence_matrix(
            make_small_bank(shuffling_spark, postings=[])
        ).collect()
        == []
    )


def test_form101_prunes_balance_mart_to_two_partitions(spark, warehouse):
    marts = [warehouse.read(table) for table in (tables.BALANCES, tables.TURNOVERS)]
    plan = get_query_plan(
        form101.report(
            make_small_bank(spark),
            form101.build_mart_entries(*marts, [JANUARY]),
            [JANUARY],
        )
    )
    scan = next(line for line in plan.splitlines() if "dm_account_balance_f" in line)
    assert re.search(r"PartitionFilters: \[[^]]*IN \(2017-12-31,2018-01-31\)", scan)
    assert "ReadSchema: struct<account_rk:bigint,balance_out_rub:decimal(23,8)>" in scan
