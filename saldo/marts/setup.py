"""Idempotent warehouse setup and initial load of existing data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import run_concurrently
from saldo.operators.constraints import enforce_constraints
from saldo.operators.rows import union_all
from saldo.schema import Table
from saldo.sources.files import read_extract
from saldo.sources.warehouse import Warehouse

EXTRACTED_TABLES = (*tables.DETAIL_TABLES, *tables.LOG_TABLES)


def create_tables(warehouse: Warehouse) -> None:
    """Create the three layers and their eleven tables if they do not exist."""
    for table in tables.LEDGER_TABLES:
        warehouse.create(table)


def take_over(
    warehouse: Warehouse, folder: str, target_tables: Sequence[Table] = EXTRACTED_TABLES
) -> None:
    """Load the Parquet extracts in `folder` into the tables that have never been written to.

    An extract with a null required value or a duplicate key raises `ConstraintError` and is not
    written. Length limits are enforced only on new feed files, so that no historical row is lost.
    """

    def load_table(table: Table) -> None:
        if not warehouse.was_written(table):
            extract_df = read_extract(warehouse.spark, folder, table)
            enforce_constraints(extract_df, table, ["required", "key"])
            warehouse.append(table, extract_df)

    run_concurrently(
        warehouse.spark, [partial(load_table, table) for table in target_tables]
    )


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Return the layer, name, catalog columns and row count of each ledger table."""

    def describe_table(table: Table) -> DataFrame:
        return warehouse.read(table).select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(warehouse.spark.table(warehouse.name(table)).columns)).alias(
                "column_names"
            ),
            F.count("*").alias("row_count"),
        )

    return union_all(map(describe_table, tables.LEDGER_TABLES))
