"""Test the generic operators against brute-force implementations and on skewed data."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo import Period, tables
from saldo.functions.dates import explode_days
from saldo.operators.constraints import ConstraintError, enforce_constraints
from saldo.operators.history import History
from saldo.operators.intervals import merge_adjacent
from saldo.operators.lookup import lookup_join, repeated_lookup
from saldo.operators.rows import create_local_df, repeat_rows
from saldo.operators.running import (
    BLOCK_COLUMN,
    RunningSum,
    assign_ordered_blocks,
    add_running_sums,
)
from saldo.operators.upsert import upsert
from saldo.session import settings
from tests.books import JANUARY, account, jan
from tests.support import assert_rows_equal, to_multiset, get_query_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_largest_partition_share(df: DataFrame, partition_col=None) -> float:
    sizes = [
        n
        for _, n in df.groupBy(partition_col or F.spark_partition_id())
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def generate_overlapping_versions() -> list[tuple]:
    rng = Random(0)
    return [
        (
            key,
            start,
            rng.choice([None, *(start + timedelta(n) for n in range(-2, 20))]),
            f"{key}/{start}",
        )
        for key in range(150)
        for start in rng.sample(JANUARY.days, rng.randint(1, 12))
    ]


def get_effective_value(versions: list[tuple], key: int, day) -> str | None:
    valid_versions = [
        v for v in versions if v[0] == key and v[1] <= day <= (v[2] or day)
    ]
    return (
        max(valid_versions, key=lambda version: version[1])[3]
        if valid_versions
        else None
    )


def make_history(spark, versions: list[tuple]) -> History:
    df = create_local_df(
        spark, versions, "key int, starts date, ends date, name string"
    )
    return History(df, "key", "starts", "ends")


def test_timeline_returns_effective_version_for_each_day(spark):
    versions = generate_overlapping_versions()
    period = Period(jan(3), jan(29))
    history = make_history(spark, versions)
    timeline_df = history.timeline(["name"], period)
    expected = [
        (k, day, get_effective_value(versions, k, day))
        for k in range(150)
        for day in period.days
    ]
    daily_df = timeline_df.select("key", explode_days("valid_from", "valid_to"), "name")
    assert_rows_equal(daily_df, [row for row in expected if row[2]])
    assert history.timeline([]).count() <= history.span_bound


def test_timeline_resolves_deeply_nested_versions(spark):
    depth = 30_000
    versions = [
        (1, jan(1) - timedelta(n), jan(1) + timedelta(n), str(n)) for n in range(depth)
    ]
    day_by_offset = {n: jan(1) + timedelta(n) for n in range(1 - depth, depth)}
    expected = [(1, day, day, str(abs(n))) for n, day in day_by_offset.items()]
    assert_rows_equal(make_history(spark, versions).timeline(["name"]), expected)


@pytest.mark.parametrize(
    ("session", "day_slots"), [("spark", 1), ("spark", 7), ("shuffling_spark", 7)]
)
def test_point_in_time_join_does_not_drop_or_duplicate_facts(
    request, session, day_slots
):
    spark = request.getfixturevalue(session)
    versions = generate_overlapping_versions()
    days = Period(JANUARY.eve, jan(31) + timedelta(25)).days
    expected = [
        (key, day, get_effective_value(versions, key, day))
        for key in [None, *range(151)]
        for day in days
    ]
    fact_df = create_local_df(spark, [row[:2] for row in expected], "key int, day date")
    history = replace(make_history(spark, versions), day_slots=day_slots)
    assert_rows_equal(history.attach(fact_df, "day", ["name"]), expected)


def make_skewed_facts(spark) -> DataFrame:
    """Return a fact DataFrame in which half of the rows share one hot key."""
    return spark.range(0, 200_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id % 5000) AS key"
    )


def test_lookup_join_broadcasts_only_within_row_limit(spark):
    dim_df = spark.range(10).selectExpr("id AS key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.saldo.broadcastRows": "10",
        },
    ):
        plans = [
            get_query_plan(
                lookup_join(
                    make_skewed_facts(spark),
                    dim_df,
                    "key",
                    dimension_rows=n,
                    skewed=False,
                )
            )
            for n in (10, 11)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_lookup_join_distributes_hot_key_across_partitions(shuffling_spark):
    fact_df = make_skewed_facts(shuffling_spark)
    dim_df = shuffling_spark.range(4000).selectExpr("id AS key", "id + 1 AS value")
    with settings(shuffling_spark, NO_COALESCE_CONF):
        joined_df = lookup_join(fact_df, dim_df, "key", dimension_rows=4000)
        assert get_largest_partition_share(fact_df.join(dim_df, "key", "left")) > 0.5
        assert get_largest_partition_share(joined_df) < 0.3
        assert to_multiset(joined_df) == to_multiset(
            fact_df.join(dim_df, "key", "left")
        )


def test_repeated_lookup_distributes_hot_key_across_partitions(shuffling_spark):
    fact_df = make_skewed_facts(shuffling_spark)
    with repeated_lookup(fact_df, "key", dimension_rows=5000) as join, settings(
        shuffling_spark, NO_COALESCE_CONF
    ):
        for step in (1, 2):
            dim_df = shuffling_spark.range(5000).selectExpr(
                "id AS key", f"id + {step} AS value"
            )
            assert get_largest_partition_share(join(dim_df)) < 0.3
            assert to_multiset(join(dim_df).select("key", "value")) == to_multiset(
                fact_df.join(dim_df, "key")
            )


def test_repeated_lookups_share_one_broadcast_limit(spark):
    dim_df = spark.range(10).selectExpr("id AS key")
    for limit, expect_broadcast in (("200", True), ("199", False)):
        with settings(spark, {"spark.saldo.broadcastRows": limit}):
            with repeated_lookup(
                make_skewed_facts(spark), "key", dimension_rows=10
            ) as join:
                assert (
                    "SortMergeJoin" not in get_query_plan(join(dim_df))
                ) == expect_broadcast


def test_running_sums_split_skewed_group_of_duplicate_rows(spark):
    df = spark.range(0, 9000, numPartitions=16).selectExpr(
        "IF(id % 3 > 0, 0, id % 50) AS team", "IF(id % 3 > 0, 5, id % 11) AS value"
    )
    order_cols = ["team", "value"]
    blocks_df = assign_ordered_blocks(df, order_cols)
    assert get_largest_partition_share(blocks_df, BLOCK_COLUMN) < 0.25

    result_df = add_running_sums(
        blocks_df, order_cols, total=RunningSum(F.col("value"), within=["team"])
    )
    values_by_team = {}
    for team, value in sorted(df.collect()):
        values_by_team.setdefault(team, []).append(value)
    expected = [
        (team, *pair)
        for team, values in values_by_team.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_rows_equal(result_df.select(*order_cols, "total"), expected)


def test_repeat_rows_numbers_copies_sequentially(spark):
    repeated_df = repeat_rows(
        create_local_df(spark, [(1,), (3,), (2_000_001,)], "copies bigint"), "copies"
    )
    totals_df = repeated_df.groupBy("copies").agg(F.count("*"), F.sum("copy_no"))
    assert_rows_equal(totals_df, [(n, n, n * (n + 1) // 2) for n in (1, 3, 2_000_001)])
    assert get_largest_partition_share(repeated_df) < 0.3


def test_merges_only_adjacent_intervals_with_equal_values(spark):
    intervals = [(1, 2, None), (3, 4, None), (5, 5, "a"), (6, 9, "a"), (11, 12, "a")]
    df = create_local_df(
        spark,
        [(1, jan(a), jan(b), v) for a, b, v in intervals],
        "k int, a date, b date, v string",
    )
    expected = [
        (1, jan(1), jan(4), None),
        (1, jan(5), jan(9), "a"),
        (1, jan(11), jan(12), "a"),
    ]
    assert_rows_equal(merge_adjacent(df, "k", "a", "b", same=["v"]), expected)


def test_upsert_overwrites_source_columns_even_with_null(spark):
    target_df = create_local_df(
        spark, [(1, "a", "x"), (2, "b", "y")], "k int, sent string, omitted string"
    )
    source_df = create_local_df(spark, [(2, None), (3, "c")], "k int, sent string")
    assert_rows_equal(
        upsert(target_df, source_df, ["k"]),
        [(1, "a", "x"), (2, None, "y"), (3, "c", None)],
    )


def test_enforce_constraints_reports_each_violation(spark):
    rows = [account(1), account(1), account(2, side="АП"), account(3, end=None)]
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(
            create_local_df(spark, rows, tables.ACCOUNTS.ddl), tables.ACCOUNTS
        )
    assert exc_info.value.violations == {
        ("key", "data_actual_date,account_rk"): 1,
        ("length", "char_type"): 1,
        ("required", "data_actual_end_date"): 1,
    }
