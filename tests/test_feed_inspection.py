"""Tests of feed inspections against hand-computed results. All files and their defects are synthetic."""

from __future__ import annotations

from collections.abc import Sequence

import pytest

from saldo import tables
from saldo.feeds import inspection
from saldo.feeds.formats import BALANCE_FEED, CURRENCY_FEED, RATE_FEED
from saldo.feeds.landing import (
    FEED_FILES,
    FEED_LINES,
    LOOKUP_FEED_LINES,
    LandingZone,
    get_line_table,
)
from saldo.operators.rows import create_local_df
from saldo.sources.csv import CsvFormat
from tests.books import jan
from tests.support import assert_rows_equal

HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"


def make_landing(spark, *files: tuple[CsvFormat, str, Sequence]) -> LandingZone:
    """Build a landing zone from (feed, header, lines) tuples. Deliveries and lines are numbered from 1."""
    rows = {FEED_FILES: [], FEED_LINES: [], LOOKUP_FEED_LINES: []}
    for delivery_no, (feed, header, lines) in enumerate(files, 1):
        rows[FEED_FILES].append((feed.table.name, delivery_no, header))
        rows[get_line_table(feed)] += [
            (feed.table.name, delivery_no, *line) for line in enumerate(lines, 1)
        ]
    return LandingZone(lambda table: create_local_df(spark, rows[table], table.ddl))


@pytest.fixture(scope="module")
def damaged(spark) -> LandingZone:
    balance_lines = [
        "1.1.2018;1;1;5",
        "",
        "30.02.2018;2;1;x",
        "1.1.2018;;1",
        "1.1.2018;4;1;5;6",
        '1.1.2018;"5',
    ]
    return make_landing(
        spark,
        (BALANCE_FEED, HEADER, balance_lines),
        (BALANCE_FEED, "ON_DATE;ACCOUNT_RK;COLOUR", ["1.1.2018;1;red"]),
        (BALANCE_FEED, "account_rk;on_date", []),
        (
            RATE_FEED,
            "DATA_ACTUAL_DATE;CURRENCY_RK;CODE_ISO_NUM",
            [b"2018-1-1;2;840", b"2018-1-2;2;8400"],
        ),
        (
            CURRENCY_FEED,
            "CURRENCY_RK;DATA_ACTUAL_DATE;CODE_ISO_CHAR",
            [b"2;2018-1-1;EURO", b"3;2018-1-1;\x81"],
        ),
    )


def test_file_requires_valid_header_and_lines_but_may_be_empty(damaged):
    assert_rows_equal(
        inspection.validate_files(damaged).drop("feed"),
        [
            (1, True, 5, 4, 3, False),
            (2, False, 1, None, None, False),
            (3, True, 0, 0, None, True),
            (4, True, 2, 1, 2, False),
            (5, True, 2, 1, 2, False),
        ],
    )


def test_bad_line_is_quarantined_once_with_first_violation(damaged, warehouse):
    quarantined_df = inspection.quarantine_bad_lines(damaged, warehouse)
    assert_rows_equal(
        quarantined_df.drop("feed"),
        [
            (1, 3, b"30.02.2018;2;1;x", "type", "on_date"),
            (1, 4, b"1.1.2018;;1", "required", "account_rk"),
            (1, 5, b"1.1.2018;4;1;5;6", "shape", None),
            (1, 6, b'1.1.2018;"5', "shape", None),
            (4, 2, b"2018-1-2;2;8400", "length", "code_iso_num"),
            (5, 2, b"3;2018-1-1;\x81", "encoding", None),
        ],
    )


def test_validates_every_column_of_well_formed_lines(damaged):
    violations_df = inspection.count_column_violations(damaged).filter(
        "delivery_no < 5"
    )
    assert_rows_equal(
        violations_df.select(
            "delivery_no", "column_name", "checked", "nulls", "unreadable", "too_long"
        ),
        [
            (1, "on_date", 3, 0, 1, 0),
            (1, "account_rk", 3, 1, 0, 0),
            (1, "currency_rk", 3, 0, 0, 0),
            (1, "balance_out", 3, 1, 1, 0),
            (3, "on_date", 0, 0, 0, 0),
            (3, "account_rk", 0, 0, 0, 0),
            (4, "data_actual_date", 2, 0, 0, 0),
            (4, "currency_rk", 2, 0, 0, 0),
            (4, "code_iso_num", 2, 0, 0, 1),
        ],
    )


def test_duplicate_keys_are_matched_on_parsed_values_of_valid_lines_per_file(spark):
    equivalent_lines = ["1.1.2018;1;1;0", "01.01.2018;1.0;1;-0.0"]
    conflicting_lines = [
        "1.1.2018;2;1;5",
        "1.1.2018;2;1;",
        "1.1.2018;2;1;5",
        "1.1.2018;2;1;x",
    ]
    landing = make_landing(
        spark,
        (
            BALANCE_FEED,
            HEADER,
            [*equivalent_lines, *conflicting_lines, "1.1.2018;3;1;5"],
        ),
        (BALANCE_FEED, HEADER, ["1.1.2018;3;1;6"]),
    )
    assert_rows_equal(
        inspection.find_duplicate_keys(landing).drop("feed"),
        [(1, jan(1), 1, 2, 1, 2, False), (1, jan(1), 2, 3, 3, 5, True)],
    )


def test_upsert_changes_skip_rejected_files_and_preserve_omitted_columns(spark):
    landing = make_landing(
        spark,
        (BALANCE_FEED, HEADER, ["1.1.2018;1;1;5", "1.1.2018;2;1;6", "1.1.2018;2;2;7"]),
        (BALANCE_FEED, HEADER, ["1.1.2018;1;1;99", "refused"]),
        (
            BALANCE_FEED,
            "ON_DATE;ACCOUNT_RK;BALANCE_OUT",
            ["1.1.2018;1;", "1.1.2018;2;8"],
        ),
    )
    existing_df = create_local_df(
        spark, [(jan(1), 1, 1, 5.0)], tables.REPORTED_BALANCES.ddl
    )
    assert_rows_equal(
        inspection.compute_upsert_changes(landing, BALANCE_FEED, existing_df).drop(
            "on_date"
        ),
        [
            (1, 2, "insert", None, 2, None, 7.0),
            (3, 1, "update", 1, 1, 5.0, None),
            (3, 2, "update", 2, 2, 7.0, 8.0),
        ],
    )
