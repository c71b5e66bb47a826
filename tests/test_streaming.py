"""Test streaming jobs with late-arriving data, restarts, and replayed micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import Mock, call

import pyarrow.parquet as pq
import pytest

from saldo import Period, tables
from saldo.feeds.formats import ACCOUNT_FEED, POSTING_FEED
from saldo.feeds.landing import FEED_FILES, FEED_LINES, LandingZone
from saldo.marts import closing, fill
from saldo.operators.rows import create_local_df
from saldo.plans.balances import compute_balance_runs, explode_daily_balances
from saldo.plans.turnovers import compute_daily_turnovers
from saldo.schema import Table
from saldo.session import settings
from saldo.streaming import alerts, feeds, marts
from saldo.streaming.batches import (
    add_batch,
    upsert_idempotently,
    define_batch_table,
    run_available_now,
    read_parquet_stream,
)
from tests.books import (
    DOLLAR,
    JANUARY,
    LONG_AGO,
    SMALL_BANK,
    account,
    jan,
    make_posting,
    make_small_bank,
)
from tests.support import assert_rows_equal, to_multiset, list_data_files


@pytest.fixture
def stream(spark, warehouse, tmp_path: Path):
    """Return a factory for functions that append rows to a job's source and start a new run of the job.

    With `replay=True`, the latest checkpoint commit is then deleted to simulate a crash just before
    the commit, and the job is restarted so that it reprocesses the batch.
    """

    def make_batch_runner(table: Table, job: Callable) -> Callable:
        source_dir = str(tmp_path / "inbox")

        def run_batch(rows: list[tuple], replay: bool = False) -> None:
            create_local_df(spark, rows, table.ddl).coalesce(1).write.mode(
                "append"
            ).parquet(source_dir)
            run_available_now(job(read_parquet_stream(spark, source_dir, table)))
            if replay:
                commits = Path(warehouse.location.removeprefix("file:")).glob(
                    "checkpoints/*/commits/[0-9]*"
                )
                latest_commit = max(commits)
                latest_commit.unlink()
                latest_commit.with_name(f".{latest_commit.name}.crc").unlink()
                run_available_now(job(read_parquet_stream(spark, source_dir, table)))

        return run_batch

    return make_batch_runner


def test_turnover_is_rounded_once_across_batches(spark, warehouse, stream):
    ledger = make_small_bank(spark, rates=[(LONG_AGO, None, DOLLAR, 0.5, "840")])
    run_batch = stream(
        tables.POSTINGS, lambda df: marts.build_turnover_mart_job(df, ledger, warehouse)
    )
    tiny_posting = make_posting(jan(5), debit=99, credit=3, amount=1e-8)
    run_batch([tiny_posting, make_posting(jan(9), debit=99, credit=2, amount=7)])
    run_batch([tiny_posting], replay=True)
    expected = [
        (jan(5), 3, Decimal("2e-8"), Decimal("1e-8"), 0, 0),
        (jan(9), 2, 7, 7, 0, 0),
    ]
    assert_rows_equal(warehouse.read(tables.TURNOVERS), expected)


def test_large_batches_are_merged_by_key_range_and_small_ones_appended(
    spark, warehouse, stream
):
    ledger = make_small_bank(spark, accounts=[account(key) for key in range(61)])
    run_batch = stream(
        tables.POSTINGS, lambda df: marts.build_turnover_mart_job(df, ledger, warehouse)
    )
    with settings(spark, {"spark.saldo.rowsPerTask": "30"}):
        run_batch([make_posting(jan(5), debit=99, credit=key) for key in range(40)])
        run_batch([make_posting(jan(5), debit=99, credit=key) for key in range(20, 60)])
    merged_files = list_data_files(warehouse, tables.TURNOVERS)
    key_ranges = sorted(
        sorted(pq.read_table(file)["account_rk"].to_pylist()) for file in merged_files
    )
    assert (len(key_ranges), sum(key_ranges, [])) == (3, list(range(60)))

    run_batch([make_posting(jan(5), debit=99, credit=60)])
    assert list_data_files(warehouse, tables.TURNOVERS) > merged_files
    run_batch([make_posting(jan(5), debit=99, credit=40)])
    credits_df = warehouse.read(tables.TURNOVERS).select("account_rk", "credit_amount")
    assert_rows_equal(
        credits_df, [(key, 2 if 20 <= key <= 40 else 1) for key in range(61)]
    )


def test_lost_checkpoint_raises_instead_of_double_counting(spark, warehouse):
    journal = define_batch_table("journal", "postings", tables.POSTINGS.fields)
    postings_df = make_small_bank(spark).postings
    for batch_id in (0, 0, 1):
        add_batch(warehouse, journal, postings_df, batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        add_batch(warehouse, journal, postings_df, 0)


def test_late_posting_updates_balances_from_its_date_onward(spark, warehouse, stream):
    period = Period(jan(1), jan(4))
    ledger = make_small_bank(spark)
    job = partial(
        marts.balance_mart_job,
        ledger=ledger,
        warehouse=warehouse,
        period=period,
        first=True,
    )
    run_batch = stream(tables.POSTINGS, job)

    def get_deposit_balances() -> list:
        balances_df = (
            warehouse.read(tables.BALANCES)
            .filter(period.contains("on_date"))
            .filter("account_rk = 2")
        )
        return [row.balance_out for row in balances_df.orderBy("on_date").collect()]

    run_batch([make_posting(date(2018, 3, 1), debit=1, credit=2)])
    assert get_deposit_balances() == [500, 500, 500, 500]
    run_batch([make_posting(jan(4), debit=1, credit=2, amount=10)])
    assert get_deposit_balances() == [500, 500, 500, 510]
    run_batch([make_posting(jan(2), debit=1, credit=2, amount=1)], replay=True)
    assert get_deposit_balances() == [500, 501, 501, 511]


def test_streaming_updates_closed_month_incrementally(spark, warehouse, stream):
    ledger = make_small_bank(spark)
    late_postings = [
        make_posting(jan(10), debit=1, credit=2),
        make_posting(jan(30), debit=9, credit=3),
    ]
    fill.fill_account_marts(ledger, warehouse, JANUARY, first=True)
    run_batch = stream(
        tables.POSTINGS,
        lambda df: marts.balance_mart_job(df, ledger, warehouse, JANUARY),
    )
    run_batch(late_postings[:1], replay=True)
    files_before = list_data_files(warehouse, tables.BALANCES, "on_date=2018-01-29")
    run_batch(late_postings[1:], replay=True)

    full_ledger = make_small_bank(
        spark, postings=SMALL_BANK["postings"] + late_postings
    )
    balances_df = warehouse.read(tables.BALANCES).filter(JANUARY.contains("on_date"))
    assert to_multiset(warehouse.read(tables.TURNOVERS)) == to_multiset(
        compute_daily_turnovers(full_ledger)
    )
    assert to_multiset(balances_df) == to_multiset(
        explode_daily_balances(compute_balance_runs(full_ledger, JANUARY), JANUARY)
    )
    assert to_multiset(balances_df).keys() >= {
        (jan(31), 1, 1196, 1196),
        (jan(31), 3, 13, 680),
    }
    assert (
        list_data_files(warehouse, tables.BALANCES, "on_date=2018-01-29")
        == files_before
    )

    rewritten_df = closing.get_close_status(warehouse, JANUARY).filter(
        "process_name LIKE '%turnover%' AND ends > 1"
    )
    assert_rows_equal(rewritten_df.select("on_date"), [(jan(10),), (jan(30),)])
    assert (
        len(list(Path(warehouse.location.removeprefix("file:")).glob("journal/*/*=*")))
        == 1
    )


@pytest.mark.parametrize("touched", [1, 10])
def test_only_small_batches_read_stored_daily_balances(
    spark, warehouse, stream, monkeypatch, touched
):
    period = Period(jan(1), jan(3))
    accounts = [account(key) for key in range(12)]
    initial_postings = [
        make_posting(jan(day), debit=99, credit=key)
        for key in range(12)
        for day in (1, 3)
    ]
    late_postings = [
        make_posting(jan(2), debit=99, credit=key) for key in range(touched)
    ]
    ledger = make_small_bank(
        spark, accounts=accounts, postings=initial_postings + late_postings
    )
    job = partial(
        marts.balance_mart_job,
        ledger=ledger,
        warehouse=warehouse,
        period=period,
        first=True,
    )
    run_batch = stream(tables.POSTINGS, job)
    run_batch(initial_postings)
    monkeypatch.setattr(
        warehouse, "read_partitions", read_spy := Mock(wraps=warehouse.read_partitions)
    )
    run_batch(late_postings)

    assert (call(tables.BALANCES, [jan(2), jan(3)]) in read_spy.call_args_list) == (
        touched == 1
    )
    balances_df = warehouse.read(tables.BALANCES).filter(period.contains("on_date"))
    assert to_multiset(balances_df) == to_multiset(
        explode_daily_balances(compute_balance_runs(ledger, period), period)
    )


def test_stream_requires_opening_balances_and_checkpoint(spark, warehouse, tmp_path):
    ledger = make_small_bank(spark)
    postings_df = read_parquet_stream(spark, str(tmp_path), tables.POSTINGS)
    with pytest.raises(fill.NotComputedError):
        marts.balance_mart_job(postings_df, ledger, warehouse, JANUARY)
    upsert_idempotently(
        warehouse,
        "turnover_mart",
        0,
        tables.TURNOVERS,
        compute_daily_turnovers(ledger),
        JANUARY.days,
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        marts.build_turnover_mart_job(postings_df, ledger, warehouse)


def test_ledger_turnovers_accumulate_across_batches(spark, warehouse, stream):
    ledger = make_small_bank(spark)
    run_batch = stream(
        tables.POSTINGS,
        lambda df: marts.build_ledger_turnover_job(df, ledger, warehouse),
    )
    run_batch([make_posting(jan(10), debit=99, credit=2, amount=5)])
    assert_rows_equal(
        warehouse.read(marts.LEDGER_TURNOVERS),
        [(jan(1), "40702", "П", 0, 0, 0, 5, 0, 5)],
    )
    run_batch([make_posting(jan(2), debit=99, credit=3, amount=2)], replay=True)
    assert_rows_equal(
        warehouse.read(marts.LEDGER_TURNOVERS),
        [(jan(1), "40702", "П", 0, 0, 0, 5, 100, 105)],
    )


def make_landing(spark, feed: str, headers: dict[int, str]) -> LandingZone:
    files_df = create_local_df(
        spark, [(feed, *file) for file in headers.items()], FEED_FILES.ddl
    )
    return LandingZone({FEED_FILES: files_df}.get)


def test_older_account_record_does_not_overwrite_newer_one(spark, warehouse, stream):
    landing = make_landing(
        spark, "md_account_d", dict.fromkeys((1, 2), ";".join(tables.ACCOUNTS.columns))
    )
    existing_df = create_local_df(spark, [account(1), account(2)], tables.ACCOUNTS.ddl)
    run_batch = stream(
        FEED_LINES,
        lambda df: feeds.build_account_upsert_job(df, landing, existing_df, warehouse),
    )

    def make_feed_line(delivery_no: int, line_no: int, side: str) -> tuple:
        return (
            "md_account_d",
            delivery_no,
            line_no,
            ";".join(map(str, account(1, side=side))),
        )

    run_batch([make_feed_line(2, 1, "А")])
    run_batch(
        [make_feed_line(1, 9, "?"), make_feed_line(2, 2, "too long")], replay=True
    )
    live_accounts_df = warehouse.read(feeds.LIVE_ACCOUNTS).select(
        "account_rk", "char_type", "delivery_no", "line_no"
    )
    assert_rows_equal(live_accounts_df, [(1, "А", 2, 1), (2, "П", None, None)])
    quarantine_df = warehouse.read(feeds.define_quarantine_table(ACCOUNT_FEED))
    assert_rows_equal(
        quarantine_df.select("line_no", "fault", "column_name"),
        [(2, "length", "char_type")],
    )


def test_every_posting_line_is_counted_exactly_once(spark, warehouse, stream):
    landing = make_landing(
        spark, "ft_posting_f", {1: ";".join(tables.POSTINGS.columns), 2: "oper_date"}
    )
    run_batch = stream(
        FEED_LINES, lambda df: feeds.build_posting_intake_job(df, landing, warehouse)
    )
    # The malformed line is synthetic.
    valid_line = "9-1-2018;1;2;1.5;"
    malformed_line = '9-1-2018;"1'
    run_batch(
        [
            ("ft_posting_f", 1, 1, valid_line),
            ("ft_posting_f", 1, 2, ""),
            ("ft_posting_f", 2, 1, valid_line),
        ]
    )
    run_batch(
        [("ft_posting_f", 1, 3, valid_line), ("ft_posting_f", 1, 4, malformed_line)],
        replay=True,
    )
    expected_totals = [
        (1, jan(9), 2, 3, 0),
        (1, None, 1, None, None),
        (2, None, 1, None, None),
    ]
    assert_rows_equal(feeds.compute_intake_totals(warehouse), expected_totals)
    quarantine_df = warehouse.read(feeds.define_quarantine_table(POSTING_FEED))
    assert_rows_equal(
        quarantine_df.selectExpr("string(line)", "fault"),
        [(valid_line, "header"), (malformed_line, "shape")],
    )


def test_terminal_status_permanently_clears_unfinished_alert(warehouse, stream):
    run_batch = stream(
        tables.LOAD_LOG, lambda df: alerts.build_load_alert_job(df, warehouse)
    )
    start = datetime(2018, 1, 9, 12)

    def make_log_entry(task: str, status: str, seconds: int | None = None) -> tuple:
        return (
            1,
            "job",
            task,
            start,
            seconds and start + timedelta(seconds=seconds),
            status,
            0,
        )

    def assert_alerts(expected: list[tuple]) -> None:
        assert_rows_equal(
            warehouse.read(alerts.LOAD_ALERTS).select("task_id", "state"), expected
        )

    run_batch(
        [make_log_entry("quick", "start"), make_log_entry("tardy", "failure", 301)]
    )
    assert_alerts([("quick", "unfinished")])
    run_batch([make_log_entry("quick", "success", 300)])
    assert_alerts([])
    run_batch(
        [make_log_entry("quick", "start"), make_log_entry("tardy", "start")],
        replay=True,
    )
    assert_alerts([("tardy", "slow")])
