"""Tests against a warehouse that already holds closed months and earlier deliveries. All files are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saldo import Ledger, Period, Warehouse, tables
from saldo.feeds import loads
from saldo.feeds.formats import FEEDS, POSTING_FEED, get_feed_path
from saldo.marts import closing, fill, report_files
from saldo.operators.rows import create_local_df
from saldo.sources.csv import AcceptedFile, FileRejectedError
from saldo.sources.scratch import materialize, released_scratch
from tests.books import (
    DELIVERY,
    JANUARY,
    RUBLE,
    SMALL_BANK,
    jan,
    make_posting,
    make_small_bank,
    write_delivery,
)
from tests.support import assert_rows_equal, to_multiset, list_data_files

FEBRUARY, MARCH = (Period.of_month(date(2018, month, 1)) for month in (2, 3))
POSTING_HEADER = DELIVERY["ft_posting_f"][0]


def test_balances_carry_forward_and_months_cannot_be_skipped(spark, warehouse):
    closing.close_month(make_small_bank(spark), warehouse, JANUARY, first=True)
    updated_ledger = make_small_bank(
        spark,
        postings=[make_posting(FEBRUARY.last, debit=1, credit=2, amount=5)],
        balances=[*SMALL_BANK["balances"], (JANUARY.last, 1, RUBLE, 7.0)],
    )
    files_before = [list_data_files(warehouse, table) for table in tables.LEDGER_TABLES]
    with pytest.raises(fill.NotComputedError, match="2018-02-28"):
        closing.close_month(updated_ledger, warehouse, MARCH)
    with pytest.raises(fill.NotComputedError, match="turnover"):
        fill.fill_balances(updated_ledger, warehouse, FEBRUARY)
    with pytest.raises(fill.NotComputedError, match="2018-02-01"):
        fill.fill_form101(updated_ledger, warehouse, [MARCH.first])
    assert [
        list_data_files(warehouse, table) for table in tables.LEDGER_TABLES
    ] == files_before

    closing.close_month(updated_ledger, warehouse, FEBRUARY)
    cash_df = warehouse.read(tables.FORM101).filter("ledger_account = '20202'")
    assert_rows_equal(
        cash_df.select("balance_in_total", "balance_out_total"),
        [(1000, 1195), (1195, 1200)],
    )


def test_empty_day_counts_as_computed(spark, warehouse):
    fill.fill_account_marts(
        make_small_bank(spark, accounts=[]),
        warehouse,
        Period.of_day(jan(8)),
        first=True,
    )
    fill.fill_account_marts(make_small_bank(spark), warehouse, Period.of_day(jan(9)))
    cash_df = warehouse.read(tables.BALANCES).filter("account_rk = 1")
    assert_rows_equal(cash_df, [(jan(9), 1, 100, 100)])


def test_resume_recomputes_partially_written_balances(spark, warehouse, monkeypatch):
    def fail_after_partial_write(*_args) -> None:
        partial_df = create_local_df(
            spark, [(jan(10), 1, None, None)], tables.BALANCES.ddl
        )
        warehouse.replace_days(tables.BALANCES, partial_df, [jan(10)])
        raise OSError("broken on purpose")

    ledger = make_small_bank(spark)
    period = Period(jan(1), jan(11))
    fill.fill_account_marts(ledger, warehouse, period, first=True)
    expected = to_multiset(warehouse.read(tables.BALANCES))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fill, "_replace_balances", fail_after_partial_write)
        fill.fill_balances(ledger, warehouse, Period.of_day(jan(10)))

    assert closing.resume_balances(ledger, warehouse, period) == [jan(10), jan(11)]
    assert to_multiset(warehouse.read(tables.BALANCES)) == expected


def test_restatement_propagates_to_later_months_and_preserves_their_turnovers(
    warehouse, tmp_path
):
    loads.load_valid_files(warehouse, [write_delivery(tmp_path / "filed")])
    closing.close_months(
        Ledger.from_warehouse(warehouse), warehouse, [JANUARY, FEBRUARY], first=True
    )
    (tmp_path / "ft_posting_f.csv").write_text(
        f"{POSTING_HEADER}\n09-01-2018;2;1;2;130"
    )

    diff_df, rejections = closing.restate_from_feeds(
        warehouse, [str(tmp_path)], JANUARY, feeds=[POSTING_FEED]
    )
    changes = [(JANUARY, "turn_deb", 100), (JANUARY, "balance_out", 600)]
    changes += [(FEBRUARY, "balance_in", 600), (FEBRUARY, "balance_out", 650)]
    expected = [
        (month.first, "20202", "А", f"{measure}_{suffix}", "А", "А", old, old + 30, 30)
        for month, measure, old in changes
        for suffix in ("rub", "total")
    ]
    assert_rows_equal(diff_df, expected)
    assert not rejections


def test_resume_state_is_scoped_to_one_delivery(warehouse, tmp_path):
    first = write_delivery(tmp_path / "1")
    second = write_delivery(tmp_path / "2")
    loads.load_delivery(warehouse, first, feeds=FEEDS[:3])
    assert loads.get_unfinished_feeds(warehouse, second) == FEEDS
    assert loads.resume_delivery(warehouse, first).loaded == FEEDS[3:]
    assert loads.get_unfinished_feeds(warehouse, second) == FEEDS
    assert loads.get_unfinished_feeds(warehouse, first) == ()
    assert (
        loads.get_unfinished_feeds(warehouse, write_delivery(tmp_path / "1")) == FEEDS
    )


def test_failed_full_refresh_preserves_existing_rows(warehouse, tmp_path, monkeypatch):
    postings_path = get_feed_path(write_delivery(tmp_path / "1"), POSTING_FEED)
    report_path = tmp_path / "report.csv"
    report_path.write_text("from_date,to_date,characteristic\n2018-01-01,2018-01-31,x")
    refreshes = {
        tables.POSTINGS: lambda: loads.load_feed(
            warehouse, POSTING_FEED, postings_path
        ),
        tables.FORM101: lambda: report_files.import_report(warehouse, str(report_path)),
    }
    original_as_rows_of = AcceptedFile.as_rows_of
    failing_filter = F.assert_true(F.rand() > 1, "broken on purpose").isNull()
    for table, refresh in refreshes.items():
        row_count = refresh()
        with monkeypatch.context() as patch, pytest.raises(
            PySparkException, match="broken on purpose"
        ):
            patch.setattr(
                AcceptedFile,
                "as_rows_of",
                lambda file, table: original_as_rows_of(file, table).filter(
                    failing_filter
                ),
            )
            refresh()
        assert warehouse.read(table).count() == row_count > 0
    assert (
        warehouse.read(tables.LOAD_LOG)
        .filter("status IN ('failure', 'FAILED')")
        .count()
        == 2
    )

    Path(postings_path).write_text(POSTING_HEADER)
    assert refreshes[tables.POSTINGS]() == warehouse.read(tables.POSTINGS).count() == 0


def test_each_part_file_must_start_with_header(warehouse, tmp_path):
    folder = tmp_path / "parts.csv"
    line = DELIVERY["ft_posting_f"][1]
    folder.mkdir()
    (folder / "part-0").write_text(f"{POSTING_HEADER}\n{line}\n{POSTING_HEADER}")
    (folder / "part-1").write_text(line)
    with pytest.raises(FileRejectedError, match="top of each part"):
        loads.load_feed(warehouse, POSTING_FEED, str(folder))


def test_export_with_line_breaks_round_trips_in_multiline_mode(
    spark, warehouse, tmp_path
):
    rows = [
        (jan(1), jan(31), "\n", text, "П", *[None] * 12)
        for text in ('a\n"b', "\r\n", "\n\n,")
    ]
    warehouse.overwrite(
        tables.FORM101, create_local_df(spark, rows, tables.FORM101.ddl)
    )
    report_files.export_report(warehouse, str(tmp_path))
    with pytest.raises(FileRejectedError):
        report_files.import_report(
            warehouse, report_files.get_export_path(str(tmp_path))
        )
    assert (
        report_files.import_report(
            warehouse, report_files.get_export_path(str(tmp_path)), multiline=True
        )
        == 3
    )
    assert_rows_equal(warehouse.read(tables.FORM101), rows)


def test_catalog_columns_match_declared_schema(spark, warehouse):
    for table in tables.LEDGER_TABLES:
        warehouse.create(table)
        assert spark.table(f"{warehouse.prefix}{table}").columns == table.columns


def test_scratch_warehouses_and_materialized_results_are_cleaned_up(spark):
    with released_scratch():
        scratch_warehouse = Warehouse.scratch(spark)
        materialized_df = materialize(make_small_bank(spark).postings)
        scratch_warehouse.append(tables.POSTINGS, materialized_df)
        created_paths = [
            Path(path.removeprefix("file:"))
            for path in (scratch_warehouse.location, *materialized_df.inputFiles())
        ]
        assert all(path.exists() for path in created_paths)
    assert not any(path.exists() for path in created_paths)
    assert not spark.catalog.databaseExists(f"{scratch_warehouse.prefix}ds")
