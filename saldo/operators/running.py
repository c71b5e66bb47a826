"""Running sums over groups that are too large for one task.

A plain window sorts each group in a single task. Here the rows are range-partitioned into blocks.
Each block is summed independently, and only a group's block totals are combined in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.concurrency import get_default_task_count
from saldo.operators.rows import union_all
from saldo.sources.scratch import materialize

BLOCK_COLUMN = "_block"


class RunningSum(NamedTuple):
    """A running sum of `value` partitioned by `within`, which must be a prefix of the sort columns."""

    value: Column
    within: Sequence[str]


def assign_ordered_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows into evenly sized blocks, numbered in sort order.

    The input partition ID breaks ties, so even duplicate rows are split across blocks. Range bounds
    are sampled, so the result is materialized to give every downstream step the same blocks.
    """
    return materialize(
        df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
        .repartitionByRange(
            get_default_task_count(df.sparkSession), *order, BLOCK_COLUMN
        )
        .withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def add_running_sums(
    blocks_df: DataFrame, order: Sequence[str], **sums: RunningSum
) -> DataFrame:
    """Add a column for each named integer running sum, up to and including the current row."""
    group_cols = list(max((spec.within for spec in sums.values()), key=len))
    block_key = [*group_cols, BLOCK_COLUMN]
    values_df = blocks_df.withColumns({name: spec.value for name, spec in sums.items()})

    def sum_preceding_blocks(name: str, partition_cols: Sequence[str]) -> Column:
        block_window = Window.partitionBy(*partition_cols).orderBy(
            *block_key[len(partition_cols) :]
        )
        return F.zeroifnull(
            F.sum(name).over(block_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    # Prepend an offset row to each block of a group, holding the totals of the preceding blocks.
    offsets_df = (
        values_df.groupBy(*block_key)
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumns(
            {
                name: sum_preceding_blocks(name, spec.within)
                for name, spec in sums.items()
            }
        )
    )
    cumulative_window = (
        Window.partitionBy(*block_key)
        .orderBy("_is_row", *order[len(group_cols) :])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([values_df.withColumn("_is_row", F.lit(True)), offsets_df])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in sums})
        .filter("_is_row")
        .drop("_is_row")
    )
