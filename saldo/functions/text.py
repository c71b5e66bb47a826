"""Strict parsers for feed text. Invalid input yields null instead of raising an error.

Spark's casts are too lenient for ledger data: they accept `NaN`, `1d` or a bare year. Input is
therefore validated with a regex, and casts are used only for conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.money import MONEY

UTF_8 = "utf-8"
WINDOWS_1252 = "cp1252"

ISO_DATE = "y-m-d"

_DATE_PART_PATTERNS = {
    "y": "((?!0000)[0-9]{4})",
    "m": "([0-9]{1,2})",
    "d": "([0-9]{1,2})",
}
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_ZERO_PATTERN = r"\A[^1-9eE]*+(?:[eE]|\z)"


def decode(raw: Column, encoding: str) -> Column:
    """Decode bytes as UTF-8 or a single-byte encoding, returning null if any byte is invalid."""
    if encoding == UTF_8:
        return F.try_validate_utf8(raw.cast("string"))
    # Spark supports few encodings, so decode as Latin-1 (one character per byte) and then translate.
    charmap = {
        chr(code): bytes([code]).decode(encoding, "ignore") for code in range(128, 256)
    }
    translations = {
        byte: char for byte, char in charmap.items() if char not in ("", byte)
    }
    invalid_bytes = "".join(byte for byte, char in charmap.items() if not char)
    raw = raw.cast("binary")
    text = F.translate(
        F.decode(raw, "ISO-8859-1"),
        "".join(translations) + invalid_bytes,
        "".join(translations.values()),
    )
    return F.when(F.length(text) == F.length(raw), text)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed.

    A field must either contain no quotes or be fully quoted with inner quotes doubled. The patterns
    never backtrack, so long malformed lines are processed in linear time.
    """
    field_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{separator}]*+)'
    terminated_line = F.concat(line, F.lit(separator))
    return F.when(~line.contains('"'), F.split(line, separator)).when(
        terminated_line.rlike(rf"\A(?:{field_pattern}{separator})++\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({field_pattern}){separator}")),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Empty fields, quoted or not, become null."""
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def truncate_text(text: Column, length: int) -> Column:
    """Truncate to `length` characters. Null becomes the empty string."""
    return F.substring(F.coalesce(text, F.lit("")), 1, length)


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a date in a format such as `d.m.y`, with a four-digit year and one- or two-digit day and month."""
    separator = date_format[1]
    parts = date_format.split(separator)
    pattern = (
        r"\A *"
        + f"[{separator}]".join(_DATE_PART_PATTERNS[part] for part in parts)
        + r" *\z"
    )
    iso_replacement = "-".join(f"${parts.index(part) + 1}" for part in "ymd")
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def parse_double(text: Column) -> Column:
    """Parse a finite number in ASCII digits, with optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer that fits `integer_type`, accepting forms such as `12`, `12.0` or `1.2e1`."""
    # Casting rounds off any fraction, however small, so check that no significant digits were lost.
    significant_digits = F.btrim(
        F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0")
    )
    rounded = text.try_cast("decimal(19,0)")
    is_integer = F.btrim(rounded.cast("string"), F.lit("-0")) == significant_digits
    return (
        F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast(integer_type))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(~_magnitude(text).between(1, 1e19), None)
        .when(is_integer, rounded.try_cast(integer_type))
    )


def parse_money(text: Column) -> Column:
    """Parse a number with at most 15 integer digits directly to a decimal, rounded to eight places."""
    magnitude = _magnitude(text)
    return (
        F.when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 1e-9, F.lit(0).cast(MONEY))
        .when(magnitude < 1e16, text.try_cast(MONEY))
    )


def parse_value(text: Column, data_type: str, date_format: str = ISO_DATE) -> Column:
    """Parse text as the given column type."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text, date_format)
    if data_type == "double":
        return parse_double(text)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == MONEY:
        return parse_money(text)
    raise ValueError(f"columns of type {data_type} cannot be read from text")


def _magnitude(text: Column) -> Column:
    """Return the absolute value as a double, used to guard decimal casts against extreme exponents."""
    return F.abs(text.try_cast("double"))
