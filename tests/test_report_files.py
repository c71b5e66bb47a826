"""Tests for Form 101 export and import. All reports and malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from saldo import tables
from saldo.marts.report_files import get_export_path, export_report, import_report
from saldo.operators.rows import create_local_df
from saldo.sources.csv import FileRejectedError, read_raw_records
from tests.books import jan
from tests.support import assert_rows_equal

REPORT_COPY_TABLE = replace(tables.FORM101, name="report_copy")


def line(
    ledger_account: str | None, measure=Decimal(0), chapter: str | None = "А"
) -> tuple:
    return (jan(1), jan(31), chapter, ledger_account, "П", *[measure] * 12)


def write_form101(spark, warehouse, rows: list[tuple]) -> None:
    warehouse.overwrite(
        tables.FORM101, create_local_df(spark, rows, tables.FORM101.ddl)
    )


def test_export_quotes_only_where_needed(spark, warehouse, tmp_path):
    csv_fields = {
        None: "",
        "": "",
        " 04 ": " 04 ",
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\\b": "a\\b",
    }
    csv_fields |= {
        "a\nb": '"a\nb"',
        "a\rb": '"a\rb"',
        "#1": "#1",
        '\\"': '"\\"""',
        " ": " ",
    }
    write_form101(spark, warehouse, [line(value) for value in csv_fields])
    export_report(warehouse, str(tmp_path))
    header = ",".join(tables.FORM101.columns)
    zeros = ",0.00000000" * 12
    expected = [
        (header, f"2018-01-01,2018-01-31,А,{field},П{zeros}")
        for field in csv_fields.values()
    ]
    assert_rows_equal(read_raw_records(spark, get_export_path(str(tmp_path))), expected)


def test_round_trip_preserves_precision_nulls_and_duplicates(
    spark, warehouse, tmp_path
):
    rows = [
        line(' 0",я', Decimal("-999999999999999.99999999")),
        line(None, None, None),
    ] * 2
    (tmp_path / "notes.txt").write_text("not part of the export")
    for export_rows in ([line("old")], rows):
        write_form101(spark, warehouse, export_rows)
        export_report(warehouse, str(tmp_path))
    import_report(warehouse, get_export_path(str(tmp_path)), REPORT_COPY_TABLE)
    assert_rows_equal(warehouse.read(REPORT_COPY_TABLE), rows)
    assert (tmp_path / "notes.txt").exists()
    assert_rows_equal(
        warehouse.read(tables.LOAD_LOG).select(
            "task_id", "status", "records_processed"
        ),
        [
            ("export_to_csv", "SUCCESS", 1),
            ("export_to_csv", "SUCCESS", 4),
            ("import_from_csv", "SUCCESS", 4),
        ],
    )


def test_export_does_not_overwrite_file_it_did_not_create(warehouse, tmp_path):
    existing_file = tmp_path / "dm_f101_round_f.csv"
    existing_file.write_text("edited by hand")
    with pytest.raises(FileExistsError):
        export_report(warehouse, str(tmp_path))
    assert existing_file.read_text() == "edited by hand"
    assert_rows_equal(
        warehouse.read(tables.LOAD_LOG).select("status", "records_processed"),
        [("FAILED", 0)],
    )


def test_empty_report_round_trips(warehouse, tmp_path):
    assert export_report(warehouse, str(tmp_path)) == 0
    assert (
        import_report(warehouse, get_export_path(str(tmp_path)), REPORT_COPY_TABLE) == 0
    )


def test_import_is_atomic(warehouse, tmp_path):
    file = tmp_path / "report.csv"
    header = "Characteristic,TO_DATE,from_date,balance_in_rub,balance_in_val\n"
    valid_csv = header + "А,2018-1-31,2018-01-01,,1.000000005\n"
    file.write_text(valid_csv, encoding="utf-8")
    import_report(warehouse, str(file))
    for invalid_line in (
        "А,2018-1-31,2018-1-1,1",
        "АП,2018-1-31,2018-1-1,1,1",
        "А,2018-1-31,2018-1-1,1e15,1",
    ):
        file.write_text(valid_csv + invalid_line, encoding="utf-8")
        with pytest.raises(FileRejectedError):
            import_report(warehouse, str(file))
    expected_row = (
        jan(1),
        jan(31),
        None,
        None,
        "А",
        None,
        Decimal("1.00000001"),
        *[0] * 10,
    )
    assert_rows_equal(warehouse.read(tables.FORM101), [expected_row])
    load_log_df = warehouse.read(tables.LOAD_LOG).select("status", "records_processed")
    assert_rows_equal(load_log_df, [("SUCCESS", 1)] + [("FAILED", 0)] * 3)
