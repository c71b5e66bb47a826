"""Test the stored data marts against hand-computed results for the small bank dataset."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from saldo import Period, tables
from saldo.functions.accounts import ASSET, LIABILITY
from saldo.marts import closing, corrections, fill, parity
from saldo.operators.constraints import ConstraintError
from saldo.operators.rows import create_local_df
from saldo.plans.balances import compute_balance_runs, explode_daily_balances
from saldo.sources.logs import (
    BALANCE_PROCESS_NAME,
    FORM101_PROCESS_NAME,
    TURNOVER_PROCESS_NAME,
)
from tests.books import (
    JANUARY,
    RUBLE,
    SMALL_BANK,
    account,
    make_chart_row,
    jan,
    make_ledger,
    make_posting,
    make_small_bank,
)
from tests.support import assert_rows_equal, to_multiset, list_data_files


def line(
    chapter: str | None, ledger_account: str, side: str, *measure_groups: tuple
) -> tuple:
    measures = [measure for group in measure_groups for measure in group]
    return (jan(1), jan(31), chapter, ledger_account, side, *measures)


def test_close_month_writes_expected_marts_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        closing.close_month(make_small_bank(spark), warehouse, JANUARY, first=True)
    assert_rows_equal(
        warehouse.read(tables.TURNOVERS),
        [
            (jan(9), 1, 0, 0, 100, 100),
            (jan(9), 2, 100, 100, 0, 0),
            (jan(10), 1, 30, 30, 120, 120),
            (jan(10), 2, 0, 0, 30, 30),
            (jan(10), 3, 2, 120, 0, 0),
            (jan(11), 1, 0, 0, 5, 5),
            (jan(11), 2, 5, 5, 0, 0),
        ],
    )
    balances_df = warehouse.read(tables.BALANCES)
    assert balances_df.count() == 3 + 3 * 31 + 17
    assert_rows_equal(
        balances_df.filter(F.col("on_date") == jan(31)).drop("on_date"),
        [(1, 1195, 1195), (2, 575, 575), (3, 12, 620), (4, 0, 0)],
    )
    assert_rows_equal(
        warehouse.read(tables.FORM101),
        [
            line(
                "А",
                "20202",
                ASSET,
                (1000, 0, 1000),
                (225, 0, 225),
                (30, 0, 30),
                (1195, 0, 1195),
            ),
            line(
                "А",
                "40702",
                LIABILITY,
                (500, 500, 1000),
                (30, 0, 30),
                (105, 120, 225),
                (575, 620, 1195),
            ),
            line(None, "99999", ASSET, (0,) * 12),
        ],
    )
    assert_rows_equal(
        closing.get_close_status(warehouse, JANUARY).select("starts", "ends"),
        [(2, 2)] * 63,
    )
    assert (
        warehouse.read(tables.PROCESS_LOG).select("log_id").distinct().count() == 4 * 63
    )
    assert closing.resume_balances(make_small_bank(spark), warehouse, JANUARY) == []


def test_legacy_rules_produce_expected_inflated_amounts(spark, warehouse):
    parity.fill_legacy_turnovers(make_small_bank(spark), warehouse, JANUARY)
    parity.fill_legacy_form101(make_small_bank(spark), warehouse, JANUARY.day_after)
    assert_rows_equal(
        warehouse.read(parity.LEGACY_TURNOVERS),
        [
            (jan(9), 2, 200, 10000, 200, 10000),
            (jan(10), 1, 60, 3600, 60, 3600),
            (jan(10), 3, 4, 122, 240, 7320),
            (jan(11), 2, 10, 600, 10, 600),
        ],
    )
    deposit_measures = (
        (2000, 1000, 3000),
        (21200, 14640, 35840),
        (21200, 244, 21444),
        (2000, -13396, -11396),
    )
    assert_rows_equal(
        warehouse.read(parity.LEGACY_FORM101),
        [
            line(
                "А",
                "20202",
                ASSET,
                (1000, 0, 1000),
                (3600, 0, 3600) * 2,
                (1000, 0, 1000),
            ),
            line("А", "40702", LIABILITY, *deposit_measures),
            line(None, "99999", ASSET, (None, 0, None), (0,) * 9),
        ],
    )


def test_legacy_rules_quarantine_postings_on_accounts_with_multiple_versions(
    spark, warehouse
):
    ledger = make_small_bank(
        spark, accounts=[*SMALL_BANK["accounts"], account(3, start=jan(20))]
    )
    parity.fill_legacy_turnovers(ledger, warehouse, JANUARY)
    assert_rows_equal(
        warehouse.read(parity.AMBIGUOUS_POSTINGS), [(jan(10), 3, 1, 2.0, 120.0)]
    )


def test_legacy_opening_balances_reject_duplicate_keys(spark, warehouse):
    parity.fill_legacy_opening(make_small_bank(spark), warehouse, JANUARY.eve)
    duplicate_key_ledger = make_small_bank(
        spark, balances=[(JANUARY.eve, 1, RUBLE, 1.0), (jan(31), 1, RUBLE, 2.0)]
    )
    with pytest.raises(ConstraintError, match="key"):
        parity.fill_legacy_opening(duplicate_key_ledger, warehouse, JANUARY.eve)
    assert warehouse.read(parity.LEGACY_BALANCES).count() == 3


def test_backfill_matches_incremental_daily_loads(spark, warehouse):
    """Account 1 has no valid version on the 3rd, an unknown side on the 5th and changes side on the 7th."""
    week = Period(jan(1), jan(7))
    ledger = make_ledger(
        spark,
        accounts=[
            account(1, side=ASSET, end=jan(2)),
            account(1, side=ASSET, start=jan(4)),
            account(1, side="A", start=jan(5), end=jan(5)),
            account(1, side=LIABILITY, start=jan(7)),
            account(2, start=jan(7)),
        ],
        postings=[
            make_posting(day, debit=1, credit=9, amount=day.day) for day in week.days
        ],
        balances=[(week.eve, 1, RUBLE, 100.0), (week.eve, 2, RUBLE, 100.0)],
    )
    balance_by_day = {1: 101, 2: 103, 4: 4, 5: None, 6: 6, 7: -1}
    expected = [
        (jan(day), 1, value, value) for day, value in balance_by_day.items()
    ] + [(jan(7), 2, 0, 0)]
    assert_rows_equal(
        explode_daily_balances(compute_balance_runs(ledger, week), week), expected
    )

    fill.fill_opening_balances(ledger, warehouse, week.eve)
    fill.fill_turnovers(ledger, warehouse, week.days)
    for day in week.days:
        fill.fill_balances(ledger, warehouse, Period.of_day(day))
    assert_rows_equal(
        warehouse.read(tables.BALANCES).filter(week.contains("on_date")), expected
    )
    overlaps_df = warehouse.read(fill.VERSION_OVERLAPS).select(
        "period_first", "account_rk"
    )
    assert_rows_equal(overlaps_df, [(jan(5), 1), (jan(7), 1)])


def test_overlong_chapter_fails_form101_write_and_logs_only_start(spark, warehouse):
    ledger = make_small_bank(spark, chart=[make_chart_row(20202, chapter="АБ")])
    with pytest.raises(ConstraintError, match="chapter"):
        closing.close_month(ledger, warehouse, JANUARY, first=True)
    assert fill.build_form101_rows(ledger, warehouse, [JANUARY]).count() == 3
    assert warehouse.read(tables.FORM101).isEmpty()
    log_df = warehouse.read(tables.PROCESS_LOG).select("process_name", "status")
    assert_rows_equal(
        log_df.filter(F.col("process_name") == FORM101_PROCESS_NAME),
        [(FORM101_PROCESS_NAME, "START")],
    )


def test_restatement_does_not_rewrite_partitions_before_first_change(spark, warehouse):
    period = Period(jan(1), jan(12))
    old_ledger = make_small_bank(spark)
    new_ledger = make_small_bank(spark, postings=SMALL_BANK["postings"][:-1])
    fill.fill_account_marts(old_ledger, warehouse, period, first=True)

    def list_earlier_partition_files() -> list[set]:
        return [
            list_data_files(warehouse, t, "on_date=2018-01-10")
            for t in (tables.TURNOVERS, tables.BALANCES)
        ]

    files_before = list_earlier_partition_files()
    restated_df = corrections.restate_balances(
        old_ledger, new_ledger, warehouse, period
    )
    changes = [(1, 1195, 1190, 1195, 1190), (2, 575, 570, 575, 570)]
    assert_rows_equal(
        restated_df, [(jan(day), *change) for day in (11, 12) for change in changes]
    )
    assert list_earlier_partition_files() == files_before
    assert (
        warehouse.read(tables.TURNOVERS).filter(F.col("on_date") == jan(11)).isEmpty()
    )
    stored_df = warehouse.read(tables.BALANCES).filter(period.contains("on_date"))
    assert to_multiset(stored_df) == to_multiset(
        explode_daily_balances(compute_balance_runs(new_ledger, period), period)
    )
    assert corrections.restate_balances(
        new_ledger, new_ledger, warehouse, period
    ).isEmpty()


@pytest.mark.parametrize(
    ("later_entries", "first_stale"),
    [
        ([], None),
        ([(BALANCE_PROCESS_NAME, "START", 2)], 2),
        ([(TURNOVER_PROCESS_NAME, "START", 3)], 3),
        ([(BALANCE_PROCESS_NAME, "END", 1)], 2),
        ([(BALANCE_PROCESS_NAME, "END", 3), (FORM101_PROCESS_NAME, "START", 1)], None),
    ],
)
def test_day_is_stale_if_restarted_or_upstream_reran_after_completion(
    spark, later_entries, first_stale
):
    entries = [(BALANCE_PROCESS_NAME, "END", day) for day in (1, 2, 3)] + later_entries
    rows = [
        (log_id, process, datetime(2018, 2, 1), status, f"day {jan(day)}")
        for log_id, (process, status, day) in enumerate(entries)
    ]
    log_df = create_local_df(spark, rows, tables.PROCESS_LOG.ddl)
    actual = closing.find_first_stale_balance_day(log_df, Period(jan(1), jan(3)))
    assert actual == (first_stale and jan(first_stale))
