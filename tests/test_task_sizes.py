"""Test that partition count, not partition size, grows with the ledger. All accounts and amounts are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo import Ledger, Period, Warehouse, tables
from saldo.controls.balances import find_unposted_changes
from saldo.learning.overdrafts import read_daily_balances
from saldo.learning.segments import account_usage
from saldo.marts import fill
from saldo.plans.turnovers import aggregate_postings
from saldo.reports.balances import (
    compute_average_daily_balances,
    compute_balance_intervals,
)
from saldo.worksheets.queries import accounts_with_previous_balance
from tests.books import DOLLAR, account, jan, make_ledger, make_posting
from tests.support import assert_rows_equal, list_data_files, get_query_plan

PERIOD = Period(jan(1), jan(4))
ACCOUNTS, ROWS_PER_TASK = 200, 100


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session in which any shuffle without an explicit partition count produces one partition."""
    session = spark.newSession()
    session.conf.set("spark.saldo.rowsPerTask", ROWS_PER_TASK)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def ledger(session) -> Ledger:
    """Return a ledger in which each account is credited 5 rubles on day 2 and closed after day 3."""
    return make_ledger(
        session,
        accounts=[account(key, end=jan(3)) for key in range(ACCOUNTS)],
        postings=[
            make_posting(jan(2), debit=-1, credit=key, amount=5)
            for key in range(ACCOUNTS)
        ],
    )


@pytest.fixture(scope="module")
def filled(session, ledger, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("marts")))
    fill.fill_account_marts(ledger, warehouse, PERIOD, first=True)
    return warehouse


def assert_balanced_partitions(df: DataFrame, expected_count: int) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < 1.5 * ROWS_PER_TASK


def test_balance_intervals_are_merged_in_small_partitions(ledger):
    assert_balanced_partitions(compute_balance_intervals(ledger, PERIOD), 2 * ACCOUNTS)


def test_daily_balances_are_joined_to_turnovers_in_small_partitions(ledger, filled):
    balances_df = read_daily_balances(ledger, filled, PERIOD)
    assert_balanced_partitions(balances_df, 3 * ACCOUNTS)
    expected = [(jan(1), 0, None), (jan(2), 5, 5), (jan(3), 5, None)]
    assert_rows_equal(
        balances_df.select("on_date", "balance_out", "credit_amount"),
        expected * ACCOUNTS,
    )


def test_report_marts_are_written_and_aggregated_in_small_partitions(ledger, filled):
    balance_files = list_data_files(filled, tables.BALANCES, f"on_date={jan(2)}")
    assert (
        max(pq.read_metadata(file).num_rows for file in balance_files) < ROWS_PER_TASK
    )
    report_df = fill.build_form101_rows(
        ledger, filled, [PERIOD, Period(jan(1), jan(2))]
    )
    assert re.search(
        r"hashpartitioning\(account_rk#\d+L, 4\), REPARTITION_BY_NUM",
        get_query_plan(report_df),
    )
    expected = [(jan(2), 5 * ACCOUNTS, 5 * ACCOUNTS), (jan(4), 5 * ACCOUNTS, 0)]
    assert_rows_equal(
        report_df.select("to_date", "turn_cre_total", "balance_out_total"), expected
    )


def test_previous_balances_are_joined_in_small_partitions(session, ledger, tmp_path):
    for table in tables.DETAIL_TABLES:
        ledger.read(table).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    assert_balanced_partitions(
        accounts_with_previous_balance(session, str(tmp_path), PERIOD), 3 * ACCOUNTS
    )


def test_unposted_changes_are_detected_in_small_partitions(ledger):
    assert_balanced_partitions(find_unposted_changes(ledger, PERIOD), ACCOUNTS)


def test_legs_are_aggregated_by_day_in_small_partitions_with_one_shuffle(ledger):
    daily_totals_df = aggregate_postings(ledger.postings)
    assert get_query_plan(daily_totals_df).count("Exchange") == 1
    assert_balanced_partitions(daily_totals_df, ACCOUNTS + 1)
    credit_rows = [(jan(2), key, 1, 5, 0) for key in range(ACCOUNTS)]
    assert_rows_equal(
        daily_totals_df, [(jan(2), -1, ACCOUNTS, 0, 5 * ACCOUNTS), *credit_rows]
    )


def test_average_balances_are_computed_in_small_partitions(ledger):
    assert_balanced_partitions(compute_average_daily_balances(ledger, PERIOD), ACCOUNTS)


def test_average_balances_convert_turnovers_without_joining_all_accounts(session):
    """The account holds dollars on the first two days, rubles on the third, and is then closed."""
    ledger = make_ledger(
        session,
        accounts=[
            account(1, currency=DOLLAR, end=jan(2)),
            account(1, start=jan(3), end=jan(3)),
        ],
        postings=[
            make_posting(day, debit=-1, credit=1, amount=3) for day in PERIOD.days
        ],
        rates=[
            (jan(1), jan(1), DOLLAR, 50.0, "840"),
            (jan(2), None, DOLLAR, 60.0, "840"),
        ],
    )
    averages_df = compute_average_daily_balances(ledger, PERIOD)
    assert not re.search(r"Join \[account_rk", get_query_plan(averages_df))
    assert_rows_equal(averages_df, [(jan(1), 1, 3, 271.0, 150, 333, jan(3))])


def test_legs_are_repartitioned_before_aggregation_by_account_pair(ledger):
    usage_df = account_usage(ledger)
    aggregation_input_plan = get_query_plan(usage_df).rsplit("partial_sum", 1)[1]
    assert re.search(
        r"hashpartitioning\(account_rk.*, 4\), REPARTITION_BY_NUM",
        aggregation_input_plan,
    )
    assert_rows_equal(usage_df, [(key, 1, 0, 5, 0, 1) for key in range(ACCOUNTS)])
