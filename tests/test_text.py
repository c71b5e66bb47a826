"""Tests for parsing and decoding raw feed text. All malformed inputs are synthetic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from saldo.functions import text
from saldo.operators.rows import create_local_df

INVALID_NUMBERS = [
    " ",
    "-",
    ".",
    "e5",
    "1e",
    "1 2",
    "1,5",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "١٢",
    "1\t",
    "1\n",
]


def assert_parses_to(
    spark: SparkSession, parser: Callable[[Column], Column], expected: dict
) -> None:
    input_type = "binary" if isinstance(next(iter(expected)), bytes) else "string"
    input_df = create_local_df(
        spark, [(value,) for value in expected], f"given {input_type}"
    )
    assert dict(input_df.select("given", parser(F.col("given"))).collect()) == expected


def test_parse_integer_rejects_fractional_and_out_of_range_values(spark):
    valid_inputs = [
        "12",
        "+12",
        " 012 ",
        "12.",
        "12.000",
        "1.2e1",
        "1200E-2",
        "12." + "0" * 60,
    ]
    invalid_inputs = [
        "12.5",
        "0.5",
        "12." + "0" * 60 + "1",
        "9223372036854775808",
        "1e19",
        "1e-999999999",
    ]
    expected = dict.fromkeys(valid_inputs, 12) | dict.fromkeys(
        INVALID_NUMBERS + invalid_inputs
    )
    expected |= {"-0.0": 0, "0e999999999999": 0, "-1e2": -100, "1e999999999999": None}
    expected |= {"9223372036854775807.0": 2**63 - 1, "-9223372036854775808.0": -(2**63)}
    assert_parses_to(spark, text.parse_integer, expected)
    expected_int32 = {"2147483647": 2**31 - 1, "2147483648": None, "2147483648.0": None}
    assert_parses_to(
        spark, lambda column: text.parse_integer(column, "int"), expected_int32
    )


def test_parse_double_rejects_non_finite_values(spark):
    expected = {
        "1.5": 1.5,
        " -.5 ": -0.5,
        "4.09e+06": 4.09e6,
        "5.": 5.0,
        "1e-999": 0.0,
        "1e999": None,
    }
    assert_parses_to(
        spark, text.parse_double, expected | dict.fromkeys(INVALID_NUMBERS)
    )


def test_parse_money_preserves_decimal_precision(spark):
    expected = {
        "999999999999999.99999999": Decimal("999999999999999.99999999"),
        "-0.000000005": Decimal("-0.00000001"),
        "0.000000004" + "9" * 60: 0,
        "0E-8": 0,
        "0e99": 0,
        "1e-999999999": 0,
        " 1.5e3 ": 1500,
    }
    too_large = ["1000000000000000", "999999999999999.999999995", "1e999999999"]
    assert_parses_to(
        spark, text.parse_money, expected | dict.fromkeys(INVALID_NUMBERS + too_large)
    )


def test_parse_date_rejects_wrong_formats_and_nonexistent_dates(spark):
    invalid_dates = [
        "29.02.2018",
        "1.2.18",
        "1-2-2018",
        "2018.02.01",
        "001.2.2018",
        "1.2.0000",
        " ",
        "1.2.2018 0",
    ]
    expected = dict.fromkeys(
        ["1.2.2018", " 01.02.2018 "], date(2018, 2, 1)
    ) | dict.fromkeys(invalid_dates)
    assert_parses_to(spark, lambda column: text.parse_date(column, "d.m.y"), expected)
    expected_iso = {"2020-2-29": date(2020, 2, 29), "2018": None, "2018-01-01T00": None}
    assert_parses_to(spark, text.parse_date, expected_iso)


def test_fields_must_be_unquoted_or_fully_quoted(spark):
    expected = {
        "a; b ;;": ["a", " b ", None, None],
        '"a;b";"say ""hi""";"";""""': ["a;b", 'say "hi"', None, '"'],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    malformed_lines = [
        '"a',
        'a"b',
        '"a"b',
        ' "a"',
        '"a" ',
        '"a""',
        '"' + 'x""' * 50_000,
    ]
    assert_parses_to(
        spark,
        lambda line: F.transform(text.split_fields(line, ";"), text.unquote),
        expected | dict.fromkeys(malformed_lines),
    )


def test_decode_matches_python_codecs(spark):
    samples = [b"a" + bytes([code]) for code in range(256)]
    samples += ["Счёт €😀".encode(), b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]

    def try_decode(raw: bytes, encoding: str) -> str | None:
        try:
            return raw.decode(encoding)
        except UnicodeDecodeError:
            return None

    for encoding in (text.UTF_8, text.WINDOWS_1252):
        expected = {raw: try_decode(raw, encoding) for raw in samples}
        assert_parses_to(spark, partial(text.decode, encoding=encoding), expected)
