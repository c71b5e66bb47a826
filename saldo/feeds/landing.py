"""The landing zone: delivered files stored as tables of raw lines, for inspection before loading."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.feeds.formats import CHART_FEED, CURRENCY_FEED, RATE_FEED
from saldo.operators.lookup import lookup_join
from saldo.operators.rows import latest_per_key
from saldo.operators.upsert import compute_upsert_history
from saldo.schema import Field, Table
from saldo.sources.csv import CsvFormat
from saldo.sources.files import read_extract
from saldo.sources.scratch import Scratch, materialize

_FILE_KEY_FIELDS = (
    Field("feed", "string", required=True),
    Field("delivery_no", "bigint", required=True),
)
_LINE_NO_FIELD = Field("line_no", "bigint", required=True)

FEED_FILES = Table(
    "landing", "feed_files", (*_FILE_KEY_FIELDS, Field("header", "string"))
)
FEED_LINES = Table(
    "landing",
    "feed_lines",
    (*_FILE_KEY_FIELDS, _LINE_NO_FIELD, Field("line", "string")),
)
LOOKUP_FEED_LINES = Table(
    "landing",
    "lookup_feed_lines",
    (*_FILE_KEY_FIELDS, _LINE_NO_FIELD, Field("line", "binary")),
)

# Feeds whose lines are stored as raw bytes.
LOOKUP_FEEDS = (CURRENCY_FEED, RATE_FEED, CHART_FEED)


def get_line_table(feed: CsvFormat) -> Table:
    return LOOKUP_FEED_LINES if feed in LOOKUP_FEEDS else FEED_LINES


class LandingZone:
    """Reader for landed files. Each file is a row in `feed_files` plus its rows in the feed's line table."""

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self.read = cache(read_table)

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> LandingZone:
        return cls(partial(read_extract, spark, folder))

    def with_table(self, target_table: Table, df: DataFrame) -> LandingZone:
        """Return a copy with one table's rows replaced by `df`, such as a streaming micro-batch."""
        return LandingZone(
            lambda table: df if table == target_table else self.read(table)
        )

    @cached_property
    def file_count(self) -> int:
        return self.read(FEED_FILES).count()

    def files(self, feed: CsvFormat) -> DataFrame:
        """Return a feed's files: `feed`, `delivery_no` and the `header` resolved against the schema."""
        files = self.read(FEED_FILES).filter(F.col("feed") == feed.table.name)
        return files.withColumn("header", feed.bind_header("header"))

    def lines(self, feed: CsvFormat) -> DataFrame:
        """Return the non-empty lines of all the feed's files, joined to their file's resolved `header`."""
        lines = self.read(get_line_table(feed)).filter(
            (F.col("feed") == feed.table.name) & (F.octet_length("line") > 0)
        )
        headers = self.files(feed).drop("feed")
        return lookup_join(
            lines, headers, "delivery_no", dimension_rows=self.file_count, how="inner"
        )

    def sound_lines(self, feed: CsvFormat) -> DataFrame:
        """Return the lines of files with a valid header, which parsing requires."""
        return self.lines(feed).filter(F.isnull("header.fault"))

    def parsed(self, feed: CsvFormat) -> DataFrame:
        """Parse the lines of files with a valid header into typed values, `fault` and `column_name`."""
        return feed.parse(self.sound_lines(feed))

    def sound_deliveries(self, feed: CsvFormat) -> list[int]:
        """Return the delivery numbers for which the feed's file has a valid header, oldest first."""
        valid_header_files = self.files(feed).filter(F.isnull("header.fault"))
        return sorted(
            delivery_no
            for (delivery_no,) in valid_header_files.select("delivery_no").collect()
        )

    def upsert_states(self, feed: CsvFormat, existing_df: DataFrame) -> DataFrame:
        """Return existing rows (null `delivery_no`) and each key's state after every accepted file containing it."""
        table = feed.table
        presence_columns = {name: f"{name}_is_sent" for name in table.value_columns}
        presence_flags = [
            feed.is_named(name).alias(flag) for name, flag in presence_columns.items()
        ]
        parsed_df, metrics = Scratch(existing_df.sparkSession).keep_and_measure(
            self.parsed(feed).select(
                "delivery_no", "line_no", "fault", *table.columns, *presence_flags
            ),
            refused=F.collect_set(F.when(F.isnotnull("fault"), F.col("delivery_no"))),
        )
        accepted_df = parsed_df.filter(~F.col("delivery_no").isin(metrics["refused"]))
        deduplicated_df = latest_per_key(
            accepted_df, [*table.key, "delivery_no"], ["line_no"]
        )
        return compute_upsert_history(
            existing_df, deduplicated_df, table.key, "delivery_no", presence_columns
        )

    def after_loading(self, feed: CsvFormat, existing_df: DataFrame) -> DataFrame:
        """Return the rows the table would hold after loading all accepted files, without modifying it."""
        table = feed.table
        if table.key:
            latest_df = latest_per_key(
                self.upsert_states(feed, existing_df), table.key, ["delivery_no"]
            )
            return materialize(latest_df.selectExpr(*table.columns))

        # Each file is a full refresh, so files older than the latest accepted one can be skipped.
        for delivery_no in reversed(self.sound_deliveries(feed)):
            scratch = Scratch(existing_df.sparkSession)
            parsed_df = feed.parse(
                self.lines(feed).filter(F.col("delivery_no") == delivery_no)
            )
            staged_df, metrics = scratch.keep_and_measure(
                parsed_df.selectExpr(*table.columns, "fault"), bad=F.count("fault")
            )
            if not metrics["bad"]:
                return staged_df.drop("fault")
            scratch.remove()
        return existing_df
