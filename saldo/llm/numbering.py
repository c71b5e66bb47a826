"""Assign global row numbers in descending order of size, without skew when many rows share a size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.lookup import lookup_join
from saldo.operators.rows import create_local_df
from saldo.sources.scratch import Scratch

Histogram = list[tuple[int, int]]


def number_by_size_desc(
    df: DataFrame, size_col: str, tiebreak_cols: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, Histogram]:
    """Return each row as the struct `row` with a consecutive `position`, and the row count per size.

    Rows are sorted and numbered within each partition, and only the counts per partition and size are
    combined, so the rows of one size never have to fit in a single partition. The caller must bound
    the number of distinct sizes.
    """
    sorted_df = scratch.keep(
        df.sortWithinPartitions(size_col, *tiebreak_cols).select(
            F.struct("*").alias("row"),
            F.struct(
                F.col(size_col).alias("size"), F.spark_partition_id().alias("task")
            ).alias("run"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    runs, run_count = scratch.keep_and_count(
        sorted_df.groupBy("run").agg(
            F.count("*").alias("members"), F.min("serial").alias("first_serial")
        )
    )
    runs = runs.select("*", "run.size")
    histogram = sorted(
        map(tuple, runs.groupBy("size").sum("members").collect()), reverse=True
    )

    size_offsets = zip(
        (size for size, _ in histogram),
        accumulate((n for _, n in histogram), initial=0),
    )
    size_offsets_df = create_local_df(
        df.sparkSession, list(size_offsets), "size bigint, larger bigint"
    )
    offset_within_size = F.sum("members").over(
        Window.partitionBy("size").orderBy("run.task")
    ) - F.col("members")
    run_offsets = lookup_join(
        runs, size_offsets_df, "size", dimension_rows=len(histogram), skewed=False
    ).select(
        "run",
        (F.col("larger") + offset_within_size - F.col("first_serial")).alias("shift"),
    )
    numbered = lookup_join(
        sorted_df, run_offsets, "run", dimension_rows=run_count, skewed=False
    )
    return (
        numbered.select("row", (F.col("serial") + F.col("shift")).alias("position")),
        histogram,
    )
