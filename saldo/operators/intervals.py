"""Merge adjacent date intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.columns import any_of, differs


def merge_adjacent(
    intervals_df: DataFrame,
    key: str,
    first: str,
    last: str,
    *,
    same: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge a key's non-overlapping intervals where one starts the day after another ends.

    Adjacent intervals merge only if their `same` columns match under null-safe equality. A key has
    at most one interval per day, and both the window and the aggregation reuse a partitioning by key.
    """
    key_window = Window.partitionBy(key).orderBy(first)
    starts_new_group = any_of(
        [
            differs(F.lag(last).over(key_window), F.date_sub(first, 1)),
            *(differs(F.lag(name).over(key_window), name) for name in same),
        ]
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals_df.withColumn("_break", F.when(starts_new_group, F.col(first)))
        .withColumn(first, F.max("_break").over(running_window))
        .groupBy(key, first)
        .agg(
            F.max(last).alias(last),
            *(F.first(name).alias(name) for name in same),
            *aggregates,
        )
    )
