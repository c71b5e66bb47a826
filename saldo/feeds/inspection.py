"""Data quality reports and upsert previews for delivered files.

Each report reads all deliveries in one pass and uses map-side aggregation, so skewed file sizes
do not reduce parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.feeds.formats import FEEDS
from saldo.feeds.landing import LOOKUP_FEED_LINES, LandingZone
from saldo.functions.columns import any_of, differs
from saldo.operators.rows import union_all
from saldo.schema import Field, Table
from saldo.sources.csv import CsvFormat, is_empty, is_too_long, is_unreadable
from saldo.sources.warehouse import Warehouse

FILE_KEY_COLUMNS = ["feed", "delivery_no"]

QUARANTINE = Table(
    "quarantine",
    "feed_lines",
    (
        *LOOKUP_FEED_LINES.fields,
        Field("fault", "string"),
        Field("column_name", "string"),
    ),
    scattered=True,
)


def _validate_lines(landing: LandingZone) -> DataFrame:
    raw_line = F.col("line").cast("binary")
    return union_all(
        landing.parsed(feed).select(
            *FILE_KEY_COLUMNS, "line_no", raw_line, "fault", "column_name"
        )
        for feed in FEEDS
    )


def quarantine_bad_lines(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Quarantine and return every line that would fail a load, with its raw bytes and first error."""
    warehouse.overwrite(
        QUARANTINE, _validate_lines(landing).filter(F.isnotnull("fault"))
    )
    return warehouse.read(QUARANTINE)


def validate_files(landing: LandingZone) -> DataFrame:
    """Return each file's header validity, total and invalid line counts, and whether it can be loaded."""
    is_invalid = F.isnotnull("fault")
    line_counts = (
        union_all(
            feed.parse(landing.lines(feed)).select(
                *FILE_KEY_COLUMNS, "line_no", "fault"
            )
            for feed in FEEDS
        )
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line_no"),
        )
    )
    has_valid_header = F.isnull("header.fault")
    return (
        union_all(landing.files(feed) for feed in FEEDS)
        .join(line_counts, FILE_KEY_COLUMNS, "left")
        .fillna(0, ["line_count", "bad_lines"])
        .select(
            *FILE_KEY_COLUMNS,
            has_valid_header.alias("header_sound"),
            "line_count",
            F.when(has_valid_header, F.col("bad_lines")).alias("bad_lines"),
            F.when(has_valid_header, F.col("first_bad_line_no")).alias(
                "first_bad_line_no"
            ),
            (has_valid_header & (F.col("bad_lines") == 0)).alias("accepted"),
        )
    )


def count_column_violations(landing: LandingZone) -> DataFrame:
    """Count missing, unparseable and overlong values per file and column listed in a valid header."""
    checks = {"nulls": is_empty, "unreadable": is_unreadable, "too_long": is_too_long}

    def get_header_columns(feed: CsvFormat) -> DataFrame:
        columns = F.arrays_zip(
            F.lit(feed.table.columns).alias("column_name"),
            F.lit([field.required for field in feed.table.fields]).alias("required"),
            F.col("header.places").alias("place"),
        )
        valid_header_files = landing.files(feed).filter(F.isnull("header.fault"))
        indexed_columns = valid_header_files.select(
            *FILE_KEY_COLUMNS, F.posexplode(columns).alias("bit", "column")
        )
        return indexed_columns.filter("column.place >= 0").select(
            *FILE_KEY_COLUMNS, "bit", "column.*"
        )

    def compute_violation_masks(feed: CsvFormat) -> DataFrame:
        """Return a bitmask per well-formed line and check, with one bit set for each failing column."""
        masks = [
            sum(
                check(field).cast("int") * 2**bit
                for bit, field in enumerate(feed.table.fields)
            ).alias(name)
            for name, check in checks.items()
        ]
        return (
            feed.read_fields(landing.sound_lines(feed))
            .filter("line_fault IS NULL")
            .select(*FILE_KEY_COLUMNS, *masks)
        )

    def count_lines_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    # Mask combinations have low cardinality, so pre-aggregate by combination and fan out only the
    # counts to the individual columns.
    mask_counts = (
        union_all(map(compute_violation_masks, FEEDS))
        .groupBy(*FILE_KEY_COLUMNS, *checks)
        .count()
    )
    return (
        union_all(map(get_header_columns, FEEDS))
        .join(mask_counts, FILE_KEY_COLUMNS, "left")
        .groupBy(*FILE_KEY_COLUMNS, "column_name", "required")
        .agg(
            count_lines_where(F.lit(True)).alias("checked"),
            *(
                count_lines_where(F.bit_get(name, "bit") == 1).alias(name)
                for name in checks
            ),
        )
    )


def find_duplicate_keys(landing: LandingZone) -> DataFrame:
    """Find duplicate keys among each file's valid lines, with the line an upsert keeps and a conflict flag."""

    def get_keyed_lines(feed: CsvFormat) -> DataFrame:
        table = feed.table
        key_id, key_date = sorted(
            table.key, key=lambda name: table.field(name).type == "date"
        )
        # Serialize the value columns to JSON so all feeds share one comparable representation.
        # Adding 0 normalizes -0.0 to 0.0, so the two stay equal once serialized.
        values = [
            (
                F.col(name) + 0 if table.field(name).type == "double" else F.col(name)
            ).alias(name)
            for name in table.value_columns
        ]
        return (
            feed.parse(landing.sound_lines(feed), clip=False)
            .filter(F.isnull("fault"))
            .select(
                *FILE_KEY_COLUMNS,
                F.col(key_date).alias("key_date"),
                F.col(key_id).cast("bigint").alias("key_id"),
                "line_no",
                F.to_json(F.struct(*values)).alias("values"),
            )
        )

    return (
        union_all(get_keyed_lines(feed) for feed in FEEDS if feed.table.key)
        .groupBy(*FILE_KEY_COLUMNS, "key_date", "key_id")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("winning_line_no"),
            (F.min("values") != F.max("values")).alias("conflicting"),
        )
        .filter("line_count > 1")
    )


def compute_upsert_changes(
    landing: LandingZone, feed: CsvFormat, existing_df: DataFrame
) -> DataFrame:
    """Return the `old_` and `new_` values for every key that each accepted file inserts or changes."""
    table = feed.table
    key_window = Window.partitionBy(*table.key).orderBy("delivery_no")
    old_and_new_columns = [
        column
        for name in table.value_columns
        for column in (
            F.lag(name).over(key_window).alias(f"old_{name}"),
            F.col(name).alias(f"new_{name}"),
        )
    ]
    change_type = F.when(F.row_number().over(key_window) == 1, "insert").otherwise(
        "update"
    )
    has_changed = any_of(
        differs(f"old_{name}", f"new_{name}") for name in table.value_columns
    )
    return (
        landing.upsert_states(feed, existing_df)
        .select(
            "delivery_no", *table.key, change_type.alias("change"), *old_and_new_columns
        )
        .filter(
            F.isnotnull("delivery_no") & ((F.col("change") == "insert") | has_changed)
        )
    )
