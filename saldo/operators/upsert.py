"""Upsert and merge source rows into a target by key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.lookup import broadcast_if_small, get_broadcast_limit
from saldo.operators.rows import union_all


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    source_count: int | None = None,
) -> DataFrame:
    """Insert new keys and update existing ones. `source_df` must have one row per key.

    Columns missing from `source_df` keep their target values; all others are overwritten, even with
    null. If `source_count`, an upper bound on the source rows, allows broadcasting the keys, unmatched
    target rows pass through without a shuffle. If the count is given and the source has every column,
    as with `compute_upsert_changes`, matched rows are simply replaced and the target is read once.
    """
    if source_count is not None and set(source_df.columns) == set(target_df.columns):
        keys_df = broadcast_if_small(source_df.select(*key), source_count)
        return (
            target_df.join(keys_df, list(key), "anti")
            .unionByName(source_df)
            .select(*target_df.columns)
        )
    if source_count is not None and source_count <= get_broadcast_limit(
        target_df.sparkSession
    ):
        keys_df = F.broadcast(source_df.select(*key))
        matched_df, unmatched_df = (
            target_df.join(keys_df, list(key), how) for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(upsert(matched_df, source_df, key)).select(
            *target_df.columns
        )
    update_cols = [name for name in source_df.columns if name not in key]
    updates_df = source_df.select(
        *key, F.struct(F.lit(True), *update_cols).alias("_new")
    )
    new_values = F.col("_new")
    return (
        target_df.join(updates_df, list(key), "full")
        .withColumns(
            {name: F.nvl2(new_values, new_values[name], name) for name in update_cols}
        )
        .select(*target_df.columns)
    )


def compute_upsert_changes(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str], source_count: int
) -> DataFrame:
    """Return the post-upsert rows of changed keys, with `_overwrites` true for updates of existing rows."""
    update_cols = [name for name in source_df.columns if name not in key]
    omitted_cols = [name for name in target_df.columns if name not in source_df.columns]
    values = F.struct(F.lit(True), *update_cols)
    keys_df = broadcast_if_small(source_df.select(*key), source_count)
    matched_df = target_df.join(keys_df, list(key), "semi").select(
        *key, *omitted_cols, values.alias("_old")
    )
    # If a key is duplicated in the target, replace all its rows even if one is already up to date.
    is_changed = F.bool_or(~values.eqNullSafe(F.col("_old"))).over(
        Window.partitionBy(*key)
    )
    return (
        source_df.join(matched_df, list(key), "left")
        .withColumn("_is_changed", is_changed)
        .filter("_is_changed")
        .select(*target_df.columns, F.isnotnull("_old").alias("_overwrites"))
    )


def merge_by_key(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `merge_fn` to the union of source and matching target rows, leaving other rows unchanged."""
    keys_df = broadcast_if_small(source_df.select(*key), source_df.count())
    matched_df, unmatched_df = (
        target_df.join(keys_df, list(key), how) for how in ("semi", "anti")
    )
    return unmatched_df.unionByName(merge_fn(union_all([matched_df, source_df])))


def compute_upsert_history(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    sequence_col: str,
    update_flags: Mapping[str, str],
) -> DataFrame:
    """Return every state of each key across a sequence of upserts, using a single shuffle.

    `source_df` has one row per key and `sequence_col`. `update_flags` maps each value column to the
    flag column that indicates whether a row sets it. The result contains the target rows, with a
    null `sequence_col`, and the row after each upsert.
    """

    def wrap_in_struct(name: str) -> Column:
        # The struct distinguishes an explicit null from an omitted column.
        return F.struct(F.col(name).alias("value"))

    target_values = [wrap_in_struct(name).alias(name) for name in update_flags]
    source_values = [
        F.when(F.col(flag), wrap_in_struct(name)).alias(name)
        for name, flag in update_flags.items()
    ]
    states_df = union_all(
        [
            target_df.select(*key, *target_values),
            source_df.select(*key, sequence_col, *source_values),
        ]
    )
    cumulative_window = (
        Window.partitionBy(*key)
        .orderBy(sequence_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return states_df.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(cumulative_window)["value"]
            for name in update_flags
        }
    )
