"""Test that an upsert computes its change set only once. All rates are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from saldo import Warehouse, tables
from saldo.operators.rows import create_local_df
from tests.books import jan
from tests.support import assert_rows_equal, list_data_files, get_query_plan

SOURCE_SCHEMA = "data_actual_date date, currency_rk bigint, reduced_cource double"


def rate(currency: int | None, value: float | None, code: str | None = None) -> tuple:
    return (jan(1), None, currency, value, code)


def test_rewrite_scans_target_once_and_does_not_rejoin_source(spark, warehouse):
    target_rows = [rate(1, 1.0, "810"), rate(2, 50.0, "840")]
    warehouse.append(
        tables.RATES, create_local_df(spark, target_rows, tables.RATES.ddl)
    )
    with patch.object(
        warehouse, "overwrite_touched", wraps=warehouse.overwrite_touched
    ) as overwrite_spy:
        warehouse.upsert(
            tables.RATES, create_local_df(spark, [(jan(1), 2, 60.0)], SOURCE_SCHEMA)
        )
    plan = get_query_plan(overwrite_spy.call_args.args[1])
    assert plan.count("FileScan parquet spark_catalog") == plan.count("Join") == 1
    assert "LocalTableScan" not in plan
    assert_rows_equal(
        warehouse.read(tables.RATES), [rate(1, 1.0, "810"), rate(2, 60.0, "840")]
    )


@pytest.mark.parametrize("session_name", ["spark", "shuffling_spark"])
def test_upsert_handles_null_keys_duplicate_keys_and_empty_source(
    request, session_name, tmp_path
):
    session = request.getfixturevalue(session_name)
    warehouse = Warehouse(session, str(tmp_path))
    unchanged_rows = [
        rate(None, 1.0, "a"),
        rate(1, None, "b"),
        rate(2, 2.0, "c"),
        rate(2, 2.0, "c"),
    ]
    target_rows = [
        *unchanged_rows,
        rate(3, 3.0, "d"),
        rate(3, 4.0, "e"),
        rate(4, 5.0, "f"),
    ]
    warehouse.append(
        tables.RATES, create_local_df(session, target_rows, tables.RATES.ddl)
    )

    source_rows = [
        (jan(1), key, value)
        for key, value in [(None, 9.0), (1, None), (3, 4.0), (4, None), (5, 6.0)]
    ]
    warehouse.upsert(tables.RATES, create_local_df(session, source_rows, SOURCE_SCHEMA))
    upserted_rows = [
        rate(None, 9.0),
        rate(3, 4.0, "d"),
        rate(3, 4.0, "e"),
        rate(4, None, "f"),
        rate(5, 6.0),
    ]
    assert_rows_equal(warehouse.read(tables.RATES), unchanged_rows + upserted_rows)

    files_before = list_data_files(warehouse, tables.RATES)
    warehouse.upsert(tables.RATES, create_local_df(session, [], SOURCE_SCHEMA))
    assert list_data_files(warehouse, tables.RATES) == files_before
