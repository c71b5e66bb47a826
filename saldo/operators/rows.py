"""Helpers to create, union, deduplicate and replicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldo.concurrency import get_default_task_count
from saldo.functions.columns import ColumnOrName


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which inlines the rows in the plan and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_distinct_values(rows: DataFrame, column: ColumnOrName) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as days or months."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order`.

    Spark applies the limit before and after the shuffle, so a hot key shuffles one row per task.
    """
    latest_first_window = Window.partitionBy(*key).orderBy(
        *map(F.desc_nulls_last, order)
    )
    ranked_df = rows.withColumn("_rank", F.row_number().over(latest_first_window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def repeat_rows(
    rows: DataFrame, count_col: str, copy_number_col: str = "copy_no"
) -> DataFrame:
    """Repeat each row `count_col` times (at least once), numbering its copies from 1.

    This reverses a group-and-count of duplicate rows. The copies are first split into chunks and
    repartitioned, so a row with a very large count is not exploded by a single task.
    """
    # A chunk size of sqrt(count) keeps both generated arrays short.
    chunk_size = F.ceil(F.sqrt(count_col))
    chunks_df = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, chunk_size))
    )
    chunk_end = F.least(F.col("_first") + chunk_size - 1, count_col)
    return (
        chunks_df.repartition(
            get_default_task_count(rows.sparkSession), *chunks_df.columns
        )
        .withColumn(copy_number_col, F.explode(F.sequence("_first", chunk_end)))
        .drop("_first")
    )
