"""Test that task failures and retries neither drop nor duplicate rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark import TaskContext
from pyspark.sql import DataFrame

from saldo import tables
from saldo.marts.fill import fill_turnovers
from saldo.sources.scratch import temporary_scratch
from tests.books import JANUARY, jan, make_posting, make_small_bank
from tests.support import assert_rows_equal


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_materialized_rows_are_written_and_counted_once(spark):
    with temporary_scratch(spark) as scratch:
        materialized_df, count = scratch.keep_and_count(
            fail_first_task_attempt(spark.range(0, 50_000, numPartitions=2))
        )
        assert (
            count
            == materialized_df.count()
            == materialized_df.distinct().count()
            == 50_000
        )


def test_replace_days_writes_each_row_once(spark, warehouse):
    rows = [make_posting(jan(day), debit=1, credit=2) for day in (1, 2, 2)]
    postings_df = make_small_bank(spark, postings=rows).postings.coalesce(2)
    unshuffled_table = replace(tables.POSTINGS, scattered=False)
    for _ in range(2):
        warehouse.replace_days(
            unshuffled_table, fail_first_task_attempt(postings_df), JANUARY.days
        )
    assert_rows_equal(warehouse.read(unshuffled_table), rows)


def test_turnovers_count_each_posting_once(spark, warehouse):
    ledger = make_small_bank(
        spark, postings=[make_posting(jan(9), debit=1, credit=2)] * 100
    )
    flaky_ledger = ledger.with_table(
        tables.POSTINGS, fail_first_task_attempt(ledger.postings.coalesce(2))
    )
    fill_turnovers(flaky_ledger, warehouse, JANUARY.days)
    assert_rows_equal(
        warehouse.read(tables.TURNOVERS),
        [(jan(9), 1, 0, 0, 100, 100), (jan(9), 2, 100, 100, 0, 0)],
    )
