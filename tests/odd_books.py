"""Generate a small, random set of extracts made up mostly of edge cases.

The data includes nested and inverted version ranges, NaN amounts and amounts on rounding ties,
skew toward one account and one posting, and malformed files. All of it, including the corrupt
text, is synthetic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from saldo import tables
from saldo.feeds.formats import FEEDS
from saldo.feeds.landing import (
    FEED_FILES,
    FEED_LINES,
    LOOKUP_FEED_LINES,
    get_line_table,
)
from saldo.schema import Table
from saldo.sources.csv import CsvFormat

NAN, INFINITY = float("nan"), float("inf")
AMOUNTS = (
    *(None, NAN, INFINITY, 0.0, -0.0, 5e-9, -1.5e-8, 1e-9, 0.1 + 0.2),
    *(1.0, -7.25, 99.99, 1234.567891235, 100000.0, 250000.5),
)
RATES = (
    None,
    NAN,
    0.0,
    1.0,
    0.5,
    1e-8,
    0.123456785,
    57.6002,
    68.8668,
    -2.5,
    1234567.12345678,
)
ACCOUNT_SIDES = ("А", "А", "А", "П", "П", "П", "A", "п", " ")
ACCOUNT_NUMBERS = (
    *(
        f"{ledger_account}810000000000001"
        for ledger_account in (20202, 20203, 30102, 40702, 40817, 99999)
    ),
    *("", "407", ' 4,"0810', "04070281", "4070281000000000000К"),
)
ACCOUNT_KEYS = (*range(-2, 38), 2**62)
HOT_ACCOUNT = 1
# Dates with a mistyped year.
EXTREME_DATES = (date(218, 1, 15), date(9999, 12, 30))

ARROW_TYPES = {
    "date": pa.date32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
EXTRACTS = (
    *tables.DETAIL_TABLES,
    *tables.LOG_TABLES,
    FEED_FILES,
    FEED_LINES,
    LOOKUP_FEED_LINES,
)


def write_extracts(folder: Path, rows_by_table: Mapping[Table, Sequence[tuple]]) -> str:
    """Write each extract as Parquet, using an empty file for tables with no rows."""
    for table in {*EXTRACTS, *rows_by_table}:
        schema = pa.schema(
            [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
        )
        records = [
            dict(zip(table.columns, row)) for row in rows_by_table.get(table, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
        )
    return str(folder)


def write_edge_case_extracts(folder: Path, seed: int = 1) -> str:
    return write_extracts(folder, generate_edge_case_rows(seed))


def generate_edge_case_rows(seed: int) -> dict[Table, list[tuple]]:
    rng = Random(seed)
    rows = {
        table: _deduplicate_by_key(table, raw_rows)
        for table, raw_rows in _generate_detail_rows(rng).items()
    }
    rows |= {
        tables.LOAD_LOG: _generate_load_log(rng),
        tables.PROCESS_LOG: _generate_process_log(rng),
    }
    rows |= {FEED_FILES: [("other", 1, "a;b")], FEED_LINES: [], LOOKUP_FEED_LINES: []}
    for delivery_no in range(1, 6):
        delivery_rows = _generate_detail_rows(rng)
        for feed in FEEDS:
            header, lines = _generate_feed_file(
                rng, feed, delivery_rows[feed.table] + rows[feed.table], delivery_no
            )
            rows[FEED_FILES].append((feed.table.name, delivery_no, header))
            if get_line_table(feed) == FEED_LINES:
                lines = [line.decode(errors="replace") for line in lines]
            numbered_lines = [
                (feed.table.name, delivery_no, 3 * i, line)
                for i, line in enumerate(lines)
            ]
            rows[get_line_table(feed)] += rng.sample(
                numbered_lines, len(numbered_lines)
            )
    rows[FEED_LINES] += [
        ("ft_posting_f", 9, 1, "of no file"),
        ("md_currency_d", 1, 1, "misplaced"),
    ]
    return rows


def _generate_detail_rows(rng: Random) -> dict[Table, list[tuple]]:
    choice = rng.choice

    def random_date() -> date:
        return date(2017, 12, 20) + timedelta(
            choice([rng.randrange(45), rng.randrange(110)])
        )

    def random_date_range(*open_ends: date | None) -> tuple[date, date | None]:
        start = random_date()
        ends = [
            start + timedelta(rng.randint(-3, max_days)) for max_days in (2, 10, 60)
        ]
        return start, choice([*ends, *open_ends])

    def random_posting() -> tuple:
        credit, debit = (
            choice([HOT_ACCOUNT, choice(ACCOUNT_KEYS), rng.randrange(44)]) for _ in "cd"
        )
        amount = choice([choice(AMOUNTS), round(rng.uniform(0, 5000), 2)])
        return (
            random_date(),
            credit,
            debit,
            amount,
            choice([amount, amount, choice(AMOUNTS)]),
        )

    postings = [random_posting() for _ in range(1000)]
    reversals = [
        (p[0] + timedelta(rng.randrange(10)), p[2], p[1], p[4], p[3])
        for p in postings[:150]
    ]
    transfer_chain = [(random_date(), 100 + i, 101 + i, 1.0, 1.0) for i in range(20)]
    duplicates = [(date(2018, 1, 15), 2, HOT_ACCOUNT, 3.5, 3.5)] * 600
    outliers = [
        (random_date(), 200, 200, None, None),
        *((day, HOT_ACCOUNT, 50, 1.0, 1.0) for day in EXTREME_DATES),
    ]
    month_ends = (
        date(2017, 11, 30),
        date(2017, 12, 31),
        date(2017, 12, 31),
        date(2018, 1, 31),
    )
    codes = ("810", "643", "840", "036", "")
    return {
        tables.POSTINGS: postings + reversals + transfer_chain + duplicates + outliers,
        tables.ACCOUNTS: [(*EXTREME_DATES, 50, ACCOUNT_NUMBERS[0], "А", 1, "840")]
        + [
            (
                *random_date_range(date(2050, 12, 31)),
                key,
                choice(ACCOUNT_NUMBERS),
                choice(ACCOUNT_SIDES),
                rng.randrange(6),
                choice(codes),
            )
            for key in ACCOUNT_KEYS
            for _ in range(20 if key == HOT_ACCOUNT else choice([1, 1, 1, 2, 4, 9]))
        ],
        tables.REPORTED_BALANCES: [
            (
                choice(month_ends),
                rng.randrange(44),
                choice([None, *range(6)]),
                choice(AMOUNTS),
            )
            for _ in range(120)
        ]
        + [(day, rng.randrange(44), 1, 1.0) for day in EXTREME_DATES[:1] * 4],
        tables.RATES: [
            (
                *random_date_range(None),
                rng.randrange(1, 5),
                choice(RATES),
                choice(codes),
            )
            for _ in range(70)
        ],
        tables.CURRENCIES: [
            (
                rng.randrange(5),
                *random_date_range(None),
                choice([None, *codes]),
                choice([None, "€", "USD", "Š;"]),
            )
            for _ in range(15)
        ],
        tables.CHART: [
            (
                *(
                    choice([None, "А", "Б", ""]),
                    "Глава",
                    choice([None, 1, 2]),
                    'Раздел "1"; ',
                    None,
                ),
                *(
                    choice([None, 202, 407]),
                    "я" * 153,
                    choice([407, 4070, 20202, 20203, 40702, 40817]),
                ),
                *(
                    choice([None, " Касса "]),
                    choice([None, *ACCOUNT_SIDES]),
                    *random_date_range(None),
                ),
            )
            for _ in range(25)
        ],
    }


def _deduplicate_by_key(table: Table, rows: list[tuple]) -> list[tuple]:
    key_indexes = [table.columns.index(name) for name in table.key]
    return (
        list({tuple(row[i] for i in key_indexes): row for row in rows}.values())
        if key_indexes
        else rows
    )


def _generate_feed_file(
    rng: Random, feed: CsvFormat, rows: list[tuple], delivery_no: int
) -> tuple[str, list[bytes]]:
    """Generate a header and lines. Deliveries 1 to 3 are valid, 4 has bad lines and 5 has invalid headers."""
    fields = [
        field for field in feed.table.fields if field.required or rng.random() < 0.75
    ]
    rng.shuffle(fields)
    names = [
        rng.choice([str.upper, str.lower, str.title])(field.name) for field in fields
    ]
    if delivery_no == 5:
        names = rng.choice(
            [
                [*names, "extra"],
                [*names, names[0]],
                [f"{name} " for name in names],
                [""],
            ]
        )

    def format_value(value: object) -> str:
        if value is None or isinstance(value, float) and not abs(value) < INFINITY:
            return rng.choice(["", '""'])
        if isinstance(value, date):
            parts = {"y": f"{value.year:04}", "m": value.month, "d": f"{value.day:02}"}
            text = "".join(str(parts.get(token, token)) for token in feed.date_layout)
        elif isinstance(value, int):
            text = rng.choice(
                [f"{value}", f"{value:+}", f" {value}.0 ", f"{value}0e-1"]
            )
        else:
            text = str(value)
        must_quote = '"' in text or ";" in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    bad_values = (
        "",
        " ",
        "NaN",
        "1,5",
        "1.5",
        "1e999",
        "31.02.2018",
        "2018-1",
        '"open',
        'a"b',
        "x;y",
        "ж" * 300,
    )
    lines = [b""]
    for row in rng.choices(rows, k=150):
        values = [
            format_value(row[feed.table.columns.index(field.name)]) for field in fields
        ]
        if delivery_no == 4 and rng.random() < 0.6:
            values[rng.randrange(len(values))] = rng.choice(bad_values)
        lines.append(
            ";".join(values).removesuffix(";").encode(feed.encoding, "replace")
        )
    if delivery_no == 4:
        lines += [lines[1] + b"\x81", b"\xed\xa0\x80", b"   ", ";".join(names).encode()]
    return ";".join(names), lines


def _generate_load_log(rng: Random) -> list[tuple]:
    choice = rng.choice
    statuses = (
        "start",
        "start",
        "success",
        "failure",
        "SUCCESS",
        "FAILED",
        "Start",
        None,
    )
    rows = []
    for log_id in rng.sample(range(5000), 600):
        start = datetime(2018, 1, 20) + timedelta(hours=25 * rng.randrange(60))
        end = start + timedelta(
            seconds=choice([-1.5, 0.000001, 20, 300, 300.000001, 7200])
        )
        job = choice(["main"] * 6 + ["branch", "", None])
        task = choice(["a", "a", "a", "A", None])
        timestamps = choice([start] * 9 + [None]), choice([end, end, None])
        rows.append(
            (log_id, job, task, *timestamps, choice(statuses), choice([None, 0, 17]))
        )
    return rows


def _generate_process_log(rng: Random) -> list[tuple]:
    """Generate log entries for a clean run in early January, followed by irregular and malformed ones."""
    processes = ("fill_account_turnover_f", "fill_account_balance_f")
    entries = [
        (process, status, f"day 2018-01-0{day}")
        for day in range(1, 10)
        for process in processes
        for status in ("START", "END")
    ]
    details = (
        None,
        "",
        "2018-01-07",
        "x 2018-02-01",
        "2018-01-02 ",
        "  2018-1-3",
        "2018-01-32",
    )
    entries += [
        (
            rng.choice([*processes, "fill_f101_round_f"]),
            rng.choice(["START", "END", "end"]),
            detail,
        )
        for detail in details * 3
    ]
    return [
        (log_id, process, datetime(2018, 2, 1, log_id // 5), status, detail)
        for log_id, (process, status, detail) in enumerate(entries)
    ]
