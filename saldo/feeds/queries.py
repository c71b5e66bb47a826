"""Reports on the delivered files in a folder of Parquet extracts. Detail tables are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.feeds import inspection
from saldo.feeds.formats import BALANCE_FEED
from saldo.feeds.landing import LandingZone
from saldo.sources.files import read_extract
from saldo.sources.warehouse import Warehouse


def feed_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the lines that would fail a load, so they can be reported to the data provider."""
    landing = LandingZone.from_extracts(spark, folder)
    return inspection.quarantine_bad_lines(landing, Warehouse.scratch(spark)).drop(
        "line"
    )


def feed_file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the load, reporting which files would be accepted and error counts for the rest."""
    return inspection.validate_files(LandingZone.from_extracts(spark, folder))


def feed_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable and overlong values per file and column to locate a faulty export."""
    return inspection.count_column_violations(LandingZone.from_extracts(spark, folder))


def feed_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys within a file. An upsert would silently keep only the last line."""
    return inspection.find_duplicate_keys(LandingZone.from_extracts(spark, folder))


def balance_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and updates that each accepted delivery makes to the reported balances."""
    existing_df = read_extract(spark, folder, BALANCE_FEED.table)
    return inspection.compute_upsert_changes(
        LandingZone.from_extracts(spark, folder), BALANCE_FEED, existing_df
    )
