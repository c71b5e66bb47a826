"""Test CSV ingestion. All file contents, including the malformed lines, are synthetic."""

from __future__ import annotations

import gzip
import shutil
from datetime import date
from pathlib import Path

import pytest

from saldo import tables
from saldo.feeds import loads
from saldo.feeds.formats import (
    ACCOUNT_FEED,
    BALANCE_FEED,
    CURRENCY_FEED,
    FEEDS,
    POSTING_FEED,
)
from saldo.session import settings
from saldo.sources.csv import FileRejectedError
from tests.books import jan, write_delivery
from tests.support import assert_rows_equal, list_data_files

POSTING_HEADER = (
    "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n"
)


@pytest.fixture
def load(warehouse, tmp_path: Path):
    def load_content(feed, content: str | bytes) -> int:
        path = tmp_path / "feed.csv"
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return loads.load_feed(warehouse, feed, str(path))

    return load_content


def read_load_log(warehouse) -> list[tuple]:
    log_df = warehouse.read(tables.LOAD_LOG).orderBy("log_id")
    return [
        tuple(row) for row in log_df.select("status", "records_processed").collect()
    ]


def test_upsert_maps_columns_by_header_and_keeps_last_row_per_key(warehouse, load):
    load(
        BALANCE_FEED,
        "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n1.1.2018;1;7;10\n1.1.2018;2;7;20\n",
    )
    lines = [
        "Balance_Out;account_rk;on_date",
        "5;1;1.1.2018",
        "",
        ";1.0;01.01.2018",
        '"3";3;2.1.2018',
    ]
    load(BALANCE_FEED, "\r\n".join(lines).encode("utf-8-sig"))
    expected = [(jan(1), 1, 7, None), (jan(1), 2, 7, 20.0), (jan(2), 3, None, 3.0)]
    assert_rows_equal(warehouse.read(tables.REPORTED_BALANCES), expected)
    assert read_load_log(warehouse) == [
        ("start", 0),
        ("success", 2),
        ("start", 0),
        ("success", 3),
    ]


def test_key_only_file_inserts_new_rows_and_preserves_existing_values(warehouse, load):
    load(BALANCE_FEED, "on_date;account_rk;balance_out\n1.1.2018;1;10\n")
    load(BALANCE_FEED, "on_date;account_rk\n1.1.2018;1\n1.1.2018;2\n")
    expected = [(jan(1), 1, None, 10.0), (jan(1), 2, None, None)]
    assert_rows_equal(warehouse.read(tables.REPORTED_BALANCES), expected)


def test_deduplication_keeps_last_row_across_input_partitions(spark, warehouse, load):
    lines = "".join(f"1.1.2018;{n % 7};{n}\n" for n in range(7000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert load(BALANCE_FEED, "on_date;account_rk;balance_out\n" + lines) == 7000
    expected = [(jan(1), n % 7, None, n) for n in range(6993, 7000)]
    assert_rows_equal(warehouse.read(tables.REPORTED_BALANCES), expected)


def test_part_files_are_read_in_filename_order(warehouse, tmp_path):
    header = "on_date;account_rk;balance_out\n"
    parts_dir = tmp_path / "parts"
    parts_dir.mkdir()
    (parts_dir / "part-1.csv").write_text(header + "1.1.2018;1;1\n")
    (parts_dir / "part-2.csv.gz").write_bytes(
        gzip.compress((header + "1.1.2018;1;2\n" * 3).encode())
    )
    assert loads.load_feed(warehouse, BALANCE_FEED, str(parts_dir)) == 4
    assert_rows_equal(
        warehouse.read(tables.REPORTED_BALANCES), [(jan(1), 1, None, 2.0)]
    )


def test_currency_codes_are_decoded_and_truncated(warehouse, load):
    header = b"CURRENCY_RK;DATA_ACTUAL_DATE;CURRENCY_CODE;CODE_ISO_CHAR\n"
    load(
        CURRENCY_FEED,
        header + b"1;2018-01-01;036;\x80\n2;0001-01-01;;EURO\n3;9999-12-31\n",
    )
    expected = [
        (1, jan(1), None, "036", "€"),
        (2, date.min, None, "", "EUR"),
        (3, date.max, None, "", ""),
    ]
    assert_rows_equal(warehouse.read(tables.CURRENCIES), expected)


def test_posting_load_overwrites_entire_table(warehouse, load):
    load(POSTING_FEED, POSTING_HEADER + "1-1-2018;1;2;3;3\n")
    load(POSTING_FEED, POSTING_HEADER + "2-1-2018;1;2;4\n" * 2)
    assert_rows_equal(warehouse.read(tables.POSTINGS), [(jan(2), 1, 2, 4.0, None)] * 2)
    assert load(POSTING_FEED, POSTING_HEADER) == 0
    assert warehouse.read(tables.POSTINGS).isEmpty()


def test_rejected_file_logs_failure_and_leaves_table_unchanged(warehouse, load):
    valid_csv = POSTING_HEADER + "1-1-2018;1;2;3;3\n"
    invalid_cases = {
        valid_csv + "31-2-2018;1;2;3;3\n": "type of oper_date",
        valid_csv + "1-1-2018;;2;3;3\n": "required of credit_account_rk",
        valid_csv + "1-1-2018;1;2;3;3;\n": "shape",
        valid_csv + " \n": "type of oper_date",
        valid_csv.encode() + b"1-1-2018;1;2;3;\xff\n": "encoding",
        valid_csv + POSTING_HEADER: "header must stand once",
        valid_csv.replace("DEBET_AMOUNT", "DEBIT_SUM"): "unknown column debit_sum",
        valid_csv.replace("DEBET_AMOUNT", "credit_amount"): "repeated column",
        "oper_date;credit_account_rk\n": "missing column debet_account_rk",
        "\n" + valid_csv: "unknown column",
        "": "no header",
    }
    load(POSTING_FEED, valid_csv)
    files_before = list_data_files(warehouse, tables.POSTINGS)
    for content, reason in invalid_cases.items():
        with pytest.raises(FileRejectedError, match=reason):
            load(POSTING_FEED, content)
    assert list_data_files(warehouse, tables.POSTINGS) == files_before
    assert read_load_log(warehouse)[2:] == [("start", 0), ("failure", 0)] * len(
        invalid_cases
    )


def test_archive_retains_every_delivery(warehouse, tmp_path):
    (tmp_path / "postings.csv").write_text(POSTING_HEADER + "1-1-2018;1;2;3;3\n")
    for delivery_no in (1, 2):
        loads.archive_postings(warehouse, str(tmp_path / "postings.csv"), delivery_no)
    assert_rows_equal(
        warehouse.read(loads.POSTING_ARCHIVE),
        [(n, jan(1), 1, 2, 3.0, 3.0) for n in (1, 2)],
    )


def test_audit_trail_shows_each_delivery_stops_at_first_failure(warehouse, tmp_path):
    folders = {
        1: write_delivery(tmp_path / "1", without=ACCOUNT_FEED),
        2: write_delivery(tmp_path / "2", without=BALANCE_FEED),
    }
    audit_df = loads.load_deliveries(warehouse, folders)
    assert_rows_equal(
        audit_df.drop("start_time", "end_time"),
        [
            (1, "load_DS.FT_BALANCE_F", "start", 0, 0),
            (1, "load_DS.FT_BALANCE_F", "success", 2, 2),
            (1, "load_DS.FT_POSTING_F", "start", 0, 0),
            (1, "load_DS.FT_POSTING_F", "success", 2, 2),
            (1, "load_DS.MD_ACCOUNT_D", "start", 0, 0),
            (1, "load_DS.MD_ACCOUNT_D", "failure", 0, 0),
            (2, "load_DS.FT_BALANCE_F", "start", 0, 2),
            (2, "load_DS.FT_BALANCE_F", "failure", 0, 2),
        ],
    )
    assert audit_df.select("start_time").distinct().count() == 4
    assert (
        audit_df.filter(
            "IF(status = 'start', end_time IS NULL, end_time >= start_time)"
        ).count()
        == 8
    )


def test_resume_ignores_successful_loads_from_earlier_delivery(warehouse, tmp_path):
    assert (
        loads.load_delivery(warehouse, write_delivery(tmp_path / "1")).loaded == FEEDS
    )
    folder = write_delivery(tmp_path / "2", without=ACCOUNT_FEED)
    assert "no such file" in loads.load_delivery(warehouse, folder).refusal.reason
    shutil.copy(tmp_path / "1" / "md_account_d.csv", folder)
    assert loads.resume_delivery(warehouse, folder).loaded == FEEDS[2:]
    assert loads.resume_delivery(warehouse, folder).loaded == ()
