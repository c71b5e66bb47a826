"""Shared test helpers for the Spark session, sample data and comparisons with reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from saldo import Warehouse
from saldo.schema import Table
from saldo.session import build_session


def start_session(work_folder: Path) -> SparkSession:
    spark = build_session(
        # Retry failed tasks once to mimic cluster behavior.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(work_folder / "shared"),
            "spark.sql.warehouse.dir": str(work_folder / "catalog"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def started_side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently for each selected test in a module. Serial runs would leave most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            test.name: pool.submit(check, **test.callspec.params)
            for test in selected_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet extract in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples. NaNs are normalized to one object so they compare equal."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = (
        [
            math.nan if isinstance(v, float) and math.isnan(v) else v
            for v in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert_multisets_equal(to_multiset(actual), Counter(expected))


def assert_multisets_equal(actual: Counter, expected: Counter) -> None:
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (unexpected or missing), (
        f"{len(unexpected)} surplus rows such as {unexpected[:3]}, "
        f"{len(missing)} missing rows such as {missing[:3]}"
    )


def list_data_files(
    warehouse: Warehouse, table: Table, partition: str = ""
) -> set[Path]:
    """Return the Parquet files of a table or partition. Every write produces new file names."""
    folder = Path(warehouse.path(table).removeprefix("file:")) / partition
    return set(folder.rglob("*.parquet"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def assert_matches_sql(result_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that column names, types and rows match the SQL result exactly, with no tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(statement, folder)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_multisets_equal(to_multiset(actual), to_multiset(expected))
