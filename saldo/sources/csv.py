"""Strict CSV parsing, with fields mapped to table columns by header name.

Spark's CSV reader silently repairs malformed quoting and replaces invalid bytes. A ledger must
reject such a file and report the invalid line, so lines are read raw and validated with column
expressions. Feed records never span multiple lines, which keeps large files splittable.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.functions import text
from saldo.functions.columns import built_once
from saldo.schema import Field, Table
from saldo.sources import files
from saldo.sources.scratch import temporary_scratch

RECORDS_PER_FILE = 100_000

# Sorting by these columns restores the original line order of a file.
FILE_ORDER_COLUMNS = ("_part", "_split", "_row")


class FileRejectedError(Exception):
    """Raised when a file is missing or has an invalid header or line. No rows were written."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"{path} is refused: {reason}")
        self.reason = reason


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options and parsing logic for a table.

    `clipped` columns are truncated to their maximum length instead of rejected, and are never null.
    With `short_lines`, missing trailing fields are null; otherwise the line is invalid.
    With `multiline`, quoted fields may contain line breaks, and a task reads a whole part file at once.
    """

    table: Table
    separator: str = ";"
    encoding: str = text.UTF_8
    date_layout: str = text.ISO_DATE
    clipped: tuple[str, ...] = ()
    short_lines: bool = True
    multiline: bool = False

    @built_once
    def bind_header(self, column: str) -> Column:
        """Parse and validate the header line in `column`, returning a struct.

        `places` holds each table column's zero-based field index (-1 if omitted) and `width` the
        number of fields. `fault` is null if the header has no unknown or duplicate columns and
        includes all required ones. Column order and case are ignored.
        """
        # Column names are ASCII, which is identical in all supported encodings.
        header = F.make_valid_utf8(F.col(column).cast("string"))
        lower_case = F.translate(header, string.ascii_uppercase, string.ascii_lowercase)
        names = F.split(lower_case, self.separator)
        columns = F.lit(self.table.columns)
        unknown = F.array_except(names, columns)
        missing = F.array_except(
            F.lit([f.name for f in self.table.fields if f.required]), names
        )
        error = (
            F.when(
                F.size(unknown) > 0,
                F.concat(F.lit("unknown column "), F.get(unknown, 0)),
            )
            .when(
                F.size(missing) > 0,
                F.concat(F.lit("missing column "), F.get(missing, 0)),
            )
            .when(names != F.array_distinct(names), "repeated column")
        )
        indices = F.transform(
            columns, lambda name: F.array_position(names, name).cast("int") - 1
        )
        return F.struct(
            indices.alias("places"), F.size(names).alias("width"), error.alias("fault")
        )

    def is_named(self, column: str) -> Column:
        """Return whether the parsed `header` includes the column."""
        return self._place(column) >= 0

    def read_fields(self, lines_df: DataFrame) -> DataFrame:
        """Split each `line` into fields using the parsed `header` column.

        Adds `line_fault` ('encoding', 'shape' or null) and, for each table column, its typed
        value and its raw `<column>_text`.
        """
        split_df = lines_df.withColumn("_text", self._text()).withColumn(
            "_fields", self._fields()
        )
        text_df = _with_pushdown_barrier(
            split_df.withColumns(self._texts()).drop("_text", "_fields")
        )
        return text_df.withColumns(self._values())

    def parse(self, lines_df: DataFrame, clip: bool = True) -> DataFrame:
        """Add the table's columns, plus each line's first validation error as `fault` and `column_name`.

        In addition to line-level errors, a column can fail the 'required', 'type' or 'length'
        check. `fault` is null for valid lines.
        """
        parsed_df = _with_pushdown_barrier(
            self.read_fields(lines_df)
            .withColumn("_found", self._first_fault())
            .selectExpr(*lines_df.columns, *self.table.columns, "_found.*")
        )
        for name in self.clipped if clip else ():
            truncated = text.truncate_text(F.col(name), self.table.field(name).length)
            parsed_df = parsed_df.withColumn(
                name, F.when(self.is_named(name), truncated)
            )
        return parsed_df

    @built_once
    def _text(self) -> Column:
        return text.decode(F.col("line"), self.encoding)

    @built_once
    def _fields(self) -> Column:
        return text.split_fields(F.col("_text"), self.separator)

    @built_once
    def _texts(self) -> dict[str, Column]:
        actual = F.size("_fields")
        expected = F.col("header.width")
        is_malformed = F.isnull("_fields") | (
            actual > expected if self.short_lines else actual != expected
        )
        return {
            "line_fault": F.when(F.isnull("_text"), "encoding").when(
                is_malformed, "shape"
            ),
            **{
                f"{name}_text": text.unquote(F.get("_fields", self._place(name)))
                for name in self.table.columns
            },
        }

    @built_once
    def _values(self) -> dict[str, Column]:
        return {
            field.name: text.parse_value(
                F.col(f"{field.name}_text"), field.type, self.date_layout
            )
            for field in self.table.fields
        }

    @built_once
    def _first_fault(self) -> Column:
        def build_error(error: Column, column: str | None) -> Column:
            return F.struct(
                error.alias("fault"), F.lit(column).cast("string").alias("column_name")
            )

        first_error = F.when(
            F.isnotnull("line_fault"), build_error(F.col("line_fault"), None)
        )
        for field in self.table.fields:
            for error, condition in self._faults(field).items():
                first_error = first_error.when(
                    condition, build_error(F.lit(error), field.name)
                )
        return first_error

    def _place(self, column: str) -> Column:
        return F.col("header.places")[self.table.columns.index(column)]

    def _faults(self, field: Field) -> dict[str, Column]:
        error_conditions = {}
        if field.required:
            error_conditions["required"] = is_empty(field)
        if field.type != "string":
            error_conditions["type"] = is_unreadable(field)
        if field.length and field.name not in self.clipped:
            error_conditions["length"] = is_too_long(field)
        return error_conditions


def _with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator that acts as an optimisation barrier.

    Otherwise a downstream filter is pushed into the parsing and repeats it for every field it
    references, and codegen compiles the whole parse into one method, too large for the JVM to optimise.
    """
    return df.selectExpr("inline(array(struct(*)))")


def is_empty(field: Field) -> Column:
    return F.isnull(f"{field.name}_text")


def is_unreadable(field: Field) -> Column:
    return F.isnull(field.name) & F.isnotnull(f"{field.name}_text")


def is_too_long(field: Field) -> Column:
    return (
        F.isnotnull(field.name) & (F.length(field.name) > field.length)
        if field.length
        else F.lit(False)
    )


@dataclass(frozen=True)
class AcceptedFile:
    """A validated file, whose typed `rows` have the header's `columns` plus FILE_ORDER_COLUMNS.

    `partitions` holds the rows' distinct values of the table's first partition column.
    """

    rows: DataFrame
    columns: list[str]
    line_count: int
    partitions: list

    def as_rows_of(self, table: Table) -> DataFrame:
        """Conform the rows to the table schema, filling omitted columns with their default or null."""
        return self.rows.selectExpr(
            *(
                (
                    field.name
                    if field.name in self.columns
                    else f"CAST({field.default or 'NULL'} AS {field.type}) AS {field.name}"
                )
                for field in table.fields
            )
        )


@contextmanager
def accepted_file(
    spark: SparkSession, path: str, csv_format: CsvFormat
) -> Iterator[AcceptedFile]:
    """Read and validate a file, or a directory of part files that all start with the same header.

    The input is parsed and validated in a single pass, into a staging table that exists until the
    context exits. The caller therefore writes exactly the data that was validated.
    Raises `FileRejectedError` if the input is missing or invalid.
    """
    if not files.exists(spark, path):
        raise FileRejectedError(path, "there is no such file")
    lines_df = _read_lines(spark, path, csv_format.multiline)
    first_row = (
        lines_df.filter("_split = 0")
        .select("line", csv_format.bind_header("line").alias("header"))
        .first()
    )
    if first_row is None or first_row.header.fault:
        raise FileRejectedError(
            path, first_row.header.fault if first_row else "there is no header"
        )

    indices = first_row.header.places
    field_count = first_row.header.width
    header = F.struct(F.lit(indices).alias("places"), F.lit(field_count).alias("width"))
    is_header = F.col("_is_header")
    parsed_df = csv_format.parse(
        lines_df.filter(F.length("line") > 0).withColumns(
            {"header": header, "_is_header": F.col("line") == F.lit(first_row.line)}
        )
    )
    is_invalid = F.isnotnull("fault") & ~is_header
    with temporary_scratch(spark) as scratch:
        staged_df, metrics = scratch.keep_and_measure(
            parsed_df.drop("line", "header"),
            records=F.count_if(~is_header),
            headers=F.count_if(is_header),
            bad=F.count_if(is_invalid),
            faults=F.collect_set(
                F.when(is_invalid, F.concat_ws(" of ", "fault", "column_name"))
            ),
            partitions=F.collect_set(F.expr(csv_format.table.leading_partition)),
        )
        if metrics["bad"]:
            raise FileRejectedError(
                path,
                f"{metrics['bad']} bad lines: {', '.join(sorted(metrics['faults']))}",
            )
        part_count = len(lines_df.inputFiles())
        parts_df = staged_df.groupBy("_part").agg(
            F.min_by(is_header, F.struct(*FILE_ORDER_COLUMNS)).alias("is_headed")
        )
        if metrics["headers"] != part_count or (
            part_count > 1 and parts_df.filter("is_headed").count() != part_count
        ):
            raise FileRejectedError(
                path, "the header must stand once at the top of each part"
            )
        header_columns = [
            name for name, index in zip(csv_format.table.columns, indices) if index >= 0
        ]
        records_df = staged_df.filter(~is_header).selectExpr(
            *header_columns, *FILE_ORDER_COLUMNS
        )
        yield AcceptedFile(
            records_df, header_columns, metrics["records"], metrics["partitions"]
        )


def _read_lines(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    lines_df = spark.read.text(path, wholetext=multiline, lineSep="\n").select(
        "value", "_metadata.file_name", "_metadata.file_block_start"
    )
    if multiline:
        # Don't split a part file with invalid UTF-8, since regex matching would replace those bytes.
        records = F.regexp_extract_all("value", F.lit(r'(?:[^"\n]++|"[^"]*+"?+)++'), 0)
        records_or_raw = F.when(F.is_valid_utf8("value"), records).otherwise(
            F.array("value")
        )
        lines_df = lines_df.withColumn("value", F.explode(records_or_raw))
    raw = F.col("value").cast("binary")
    line = F.when(F.endswith(raw, F.lit(b"\r")), F.substring(raw, 1, F.length(raw) - 1))
    sort_keys = (
        F.col("file_name"),
        F.col("file_block_start"),
        F.monotonically_increasing_id(),
    )
    return lines_df.select(
        line.otherwise(raw).alias("line"),
        *(c.alias(name) for c, name in zip(sort_keys, FILE_ORDER_COLUMNS)),
    )


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings, with ISO dates and decimals in plain notation rather than `0E-8`."""
    return df.selectExpr(
        *(f"TRY_CAST({name} AS STRING) AS {name}" for name in df.columns)
    )


def write_csv(df: DataFrame, path: str, separator: str = ",") -> int:
    """Write UTF-8 part files with headers, overwriting any previous export, and return the row count.

    Nulls and empty strings become empty fields. Values are never trimmed and are quoted only if needed.
    """
    existing_names = files.list_names(df.sparkSession, path)
    if not all(
        name.startswith("part-") or files.is_hidden(name) for name in existing_names
    ):
        raise FileExistsError(f"{path} is not an earlier export and is left as it is")
    observation = Observation()
    writer = cast_to_strings(df).observe(observation, F.count("*").alias("rows")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        mode="overwrite",
        sep=separator,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_csv` output unparsed, returning each `record` with the `header` of its part file.

    Tasks read whole part files, each of which holds at most RECORDS_PER_FILE records.
    """
    records = F.regexp_extract_all("value", F.lit(r'((?:[^"\n]++|"[^"]*+")++)\n'))
    return (
        spark.read.text(path, wholetext=True)
        .select(F.substring_index("value", "\n", 1).alias("header"), "value")
        .select("header", F.posexplode(records).alias("number", "record"))
        .filter("number > 0")
        .drop("number")
    )
