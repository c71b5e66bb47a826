from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import Warehouse, tables
from saldo.marts import setup
from saldo.operators.constraints import ConstraintError
from saldo.operators.rows import create_local_df
from saldo.schema import Table
from saldo.session import settings
from saldo.sources.scratch import get_checkpoint_dir, temporary_scratch
from tests.books import account, jan, make_posting
from tests.odd_books import write_extracts
from tests.support import assert_rows_equal, list_data_files

TABLE = tables.POSTINGS


def make_posting_rows(*days: int, amount: float = 1.0) -> list[tuple]:
    return [make_posting(jan(day), debit=1, credit=2, amount=amount) for day in days]


def make_postings_df(spark, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, TABLE.ddl)


def test_append_resolves_columns_by_name_and_keeps_duplicates(spark, warehouse):
    df = make_postings_df(spark, make_posting_rows(1, 1))
    warehouse.append(TABLE, df)
    warehouse.append(TABLE, df.select(*reversed(df.columns)))
    assert_rows_equal(warehouse.read(TABLE), make_posting_rows(1, 1, 1, 1))


def test_replace_days_clears_days_without_rows_and_preserves_other_partitions(
    spark, warehouse
):
    warehouse.append(TABLE, make_postings_df(spark, make_posting_rows(1, 2, 3)))
    files_before = list_data_files(warehouse, TABLE, "oper_date=2018-01-01")
    warehouse.replace_days(
        TABLE,
        make_postings_df(spark, make_posting_rows(2, amount=5)),
        [jan(2), jan(3), jan(4)],
    )
    assert_rows_equal(
        warehouse.read(TABLE), make_posting_rows(1) + make_posting_rows(2, amount=5)
    )
    assert list_data_files(warehouse, TABLE, "oper_date=2018-01-01") == files_before
    warehouse.replace_days(TABLE, make_postings_df(spark, []), [jan(2)])
    assert_rows_equal(warehouse.read(TABLE), make_posting_rows(1))


def test_overwrite_replaces_all_partitions(spark, warehouse):
    warehouse.replace_days(
        TABLE, make_postings_df(spark, make_posting_rows(1, 2)), [jan(1), jan(2)]
    )
    warehouse.overwrite(TABLE, make_postings_df(spark, make_posting_rows(3)))
    assert_rows_equal(warehouse.read(TABLE), make_posting_rows(3))


def test_overwrite_job_count_is_independent_of_dropped_partition_count(
    spark, warehouse
):
    def count_overwrite_jobs(num_days: int) -> int:
        warehouse.overwrite(
            TABLE, make_postings_df(spark, make_posting_rows(*range(1, num_days + 1)))
        )
        job_group = f"dropping {num_days} days"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            warehouse.overwrite(TABLE, make_postings_df(spark, make_posting_rows(31)))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert_rows_equal(spark.table(warehouse.name(TABLE)), make_posting_rows(31))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_overwrite_jobs(20) == count_overwrite_jobs(1)


@pytest.mark.parametrize(
    "table", [TABLE, replace(TABLE, partitions=())], ids=["by_day", "unpartitioned"]
)
def test_overwrite_can_read_from_target_and_preserves_data_on_task_failure(
    spark, warehouse, table
):
    warehouse.append(table, make_postings_df(spark, make_posting_rows(1, 2)))
    with pytest.raises(PySparkException, match="broken on purpose"):
        warehouse.overwrite(
            table,
            warehouse.read(table).filter("raise_error('broken on purpose') IS NULL"),
        )
    assert_rows_equal(warehouse.read(table), make_posting_rows(1, 2))
    warehouse.overwrite(
        table, warehouse.read(table).filter(F.col("oper_date") == jan(2))
    )
    assert_rows_equal(warehouse.read(table), make_posting_rows(2))
    layer_dir = Path(warehouse.path(table).removeprefix("file:")).parent
    assert [folder.name for folder in layer_dir.iterdir()] == [table.name]


@pytest.mark.parametrize("emptied", [False, True])
def test_failure_during_truncation_leaves_either_old_or_new_rows(
    spark, warehouse, monkeypatch, emptied
):
    warehouse.append(TABLE, make_postings_df(spark, make_posting_rows(1, 2)))
    original_insert = warehouse._insert

    def failing_insert(*args: object) -> None:
        if emptied:
            original_insert(*args)
        raise RuntimeError("broken on purpose")

    monkeypatch.setattr(warehouse, "_insert", failing_insert)
    with pytest.raises(RuntimeError, match="broken on purpose"):
        warehouse.overwrite(TABLE, make_postings_df(spark, make_posting_rows(2, 3)))
    assert_rows_equal(
        warehouse.read(TABLE),
        make_posting_rows(2, 3) if emptied else make_posting_rows(1, 2),
    )


def test_skewed_partition_is_written_by_multiple_tasks_and_small_partition_by_one(
    spark, warehouse
):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "DATE '2018-01-01' + INT(id % 100 = 0)", "id", "-id", "DOUBLE(id)", "0D"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        for _ in range(2):
            warehouse.replace_days(
                TABLE, skewed_df.toDF(*TABLE.columns), [jan(1), jan(2)]
            )
            assert len(list_data_files(warehouse, TABLE, "oper_date=2018-01-01")) >= 4
            assert len(list_data_files(warehouse, TABLE, "oper_date=2018-01-02")) == 1


def test_failed_write_leaves_table_intact(spark, warehouse):
    warehouse.append(TABLE, make_postings_df(spark, make_posting_rows(1, 2)))
    amount = F.when(F.col("oper_date") == jan(1), 7.0).otherwise(
        F.raise_error("broken on purpose")
    )
    failing_df = warehouse.read(TABLE).withColumn("credit_amount", amount)
    with pytest.raises(PySparkException, match="broken on purpose"):
        warehouse.replace_days(TABLE, failing_df, [jan(1), jan(2)])
    assert_rows_equal(warehouse.read(TABLE), make_posting_rows(1, 2))
    warehouse.overwrite(TABLE, make_postings_df(spark, make_posting_rows(3)))
    assert_rows_equal(warehouse.read(TABLE), make_posting_rows(3))


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    old = account(1, start=date(2012, 5, 1))
    recent = account(2, start=jan(1))
    updated = account(2, start=jan(1), end=jan(9))
    warehouse.append(
        tables.ACCOUNTS, create_local_df(spark, [old, recent], tables.ACCOUNTS.ddl)
    )
    files_before = list_data_files(warehouse, tables.ACCOUNTS, "start_year=2012")
    warehouse.upsert(
        tables.ACCOUNTS, create_local_df(spark, [updated], tables.ACCOUNTS.ddl)
    )
    assert_rows_equal(warehouse.read(tables.ACCOUNTS), [old, updated])
    assert (
        list_data_files(warehouse, tables.ACCOUNTS, "start_year=2012") == files_before
    )


def test_upsert_skips_unchanged_rows_and_appends_new_keys(spark, warehouse):
    def upsert_and_list_files(*rows: tuple) -> set[Path]:
        warehouse.upsert(
            tables.ACCOUNTS, create_local_df(spark, rows, tables.ACCOUNTS.ddl)
        )
        return list_data_files(warehouse, tables.ACCOUNTS)

    old = account(1, start=date(2012, 5, 1))
    recent = account(2, start=jan(1))
    new = account(3, start=jan(1))
    updated = account(2, start=jan(1), end=jan(9))
    initial_files = upsert_and_list_files(old, recent)
    assert upsert_and_list_files(old, recent) == initial_files
    assert upsert_and_list_files(old, recent, new) > initial_files
    assert upsert_and_list_files(old, updated) & initial_files == list_data_files(
        warehouse, tables.ACCOUNTS, "start_year=2012"
    )
    assert_rows_equal(warehouse.read(tables.ACCOUNTS), [old, updated, new])


def test_new_catalog_discovers_existing_tables(spark, warehouse):
    warehouse.append(TABLE, make_postings_df(spark, make_posting_rows(1, 2)))
    warehouse.replace_days(TABLE, make_postings_df(spark, []), [jan(2)])
    setup.create_tables(Warehouse(spark, warehouse.location, prefix="reopened_"))
    assert_rows_equal(
        spark.sql("SELECT oper_date FROM reopened_ds.ft_posting_f"), [(jan(1),)]
    )


def test_upsert_preserves_rows_written_through_another_catalog(spark, warehouse):
    def upsert_row(target: Warehouse, row: tuple) -> None:
        target.upsert(
            tables.ACCOUNTS, create_local_df(spark, [row], tables.ACCOUNTS.ddl)
        )

    rows = [account(1), account(2, start=jan(1)), account(3, start=jan(1))]
    upsert_row(warehouse, rows[0])
    upsert_row(Warehouse(spark, warehouse.location, prefix="elsewhere_"), rows[1])
    upsert_row(warehouse, rows[2])
    assert_rows_equal(warehouse.read(tables.ACCOUNTS), rows)


def test_prefix_cannot_be_reused_for_another_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one place"), prefix="taken_").create(TABLE)
    Warehouse(spark, str(tmp_path / "one place"), prefix="taken_").create(TABLE)
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "other"), prefix="taken_").create(TABLE)


def test_report_measures_default_to_zero(spark, warehouse):
    setup.create_tables(warehouse)
    spark.sql(
        f"INSERT INTO {warehouse.stored_name(tables.FORM101)} (from_date, to_date, characteristic) "
        "VALUES (DATE '2018-01-01', DATE '2018-01-31', 'А')"
    )
    assert_rows_equal(
        warehouse.read(tables.FORM101), [(jan(1), jan(31), None, None, "А", *[0] * 12)]
    )


def test_initial_load_skips_previously_written_table(spark, warehouse, tmp_path):
    extracts = write_extracts(tmp_path, {TABLE: make_posting_rows(1, 2)})
    setup.take_over(warehouse, extracts, [TABLE])
    warehouse.overwrite(TABLE, make_postings_df(spark, []))
    setup.take_over(warehouse, extracts, [TABLE])
    assert warehouse.read(TABLE).isEmpty()


def test_initial_load_keeps_legacy_rows_exceeding_length_limits(warehouse, tmp_path):
    rows = [account(1, side="АП")]
    setup.take_over(
        warehouse, write_extracts(tmp_path, {tables.ACCOUNTS: rows}), [tables.ACCOUNTS]
    )
    assert_rows_equal(warehouse.read(tables.ACCOUNTS), rows)


def test_initial_load_rejects_duplicate_keys(warehouse, tmp_path):
    extracts = write_extracts(tmp_path, {tables.ACCOUNTS: [account(1), account(1)]})
    with pytest.raises(ConstraintError):
        setup.take_over(warehouse, extracts, [tables.ACCOUNTS])
    assert not warehouse.was_written(tables.ACCOUNTS)


def test_scratch_files_are_written_under_checkpoint_dir_and_cleaned_up(spark):
    with temporary_scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_dictionary_encoding_is_disabled_only_for_columns_unique_per_file(
    spark, warehouse
):
    def create_and_get_ddl(table: Table) -> str:
        warehouse.create(table)
        return spark.sql(f"SHOW CREATE TABLE {warehouse.stored_name(table)}").first()[0]

    for mart_table in (tables.BALANCES, tables.TURNOVERS):
        assert "'parquet.enable.dictionary#account_rk' = 'false'" in create_and_get_ddl(
            mart_table
        )
    for detail_table in (tables.POSTINGS, tables.ACCOUNTS):
        assert "parquet.enable.dictionary" not in create_and_get_ddl(detail_table)
