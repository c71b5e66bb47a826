"""Skew-aware joins between fact and dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.concurrency import get_shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.saldo.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

# Up to this many dimension rows per task, use a shuffled hash join to avoid sorting the facts.
MAX_HASHED_ROWS_PER_TASK = 1_000_000

HOT_KEY_SAMPLE_FRACTION = 0.01

# Up to this fraction of a table, processing only the changed rows is cheaper than a full pass.
SMALL_FRACTION_THRESHOLD = 0.25

# Default join count for iterative algorithms whose number of iterations is not known in advance.
TYPICAL_LOOKUP_COUNT = 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum row count to broadcast. Assumes narrow rows of a few keys, dates and codes."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= get_broadcast_limit(df.sparkSession) else df


def should_broadcast_keys(spark: SparkSession, key_count: int, total_rows: int) -> bool:
    """Return whether the keys fit the broadcast limit and let most of `total_rows` skip a shuffle."""
    return key_count <= min(
        get_broadcast_limit(spark), SMALL_FRACTION_THRESHOLD * total_rows
    )


def sample_for_hot_keys(fact_df: DataFrame) -> DataFrame:
    return fact_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)


def find_hot_keys(sample: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that exceed a quarter of a shuffle partition, with their salt bucket counts.

    There are at most four hot keys per shuffle partition regardless of the fact table's size, so the
    result is small enough to collect into literal rows; both join sides must see the same result.
    `sample` comes from `sample_for_hot_keys` and affects only partitioning, never the join output.
    """
    spark = sample.sparkSession
    total_buckets = 4 * get_shuffle_partitions(spark)
    key_counts_df = sample.groupBy(key).count()
    row_fraction = F.col("count") / key_counts_df.agg(F.sum("count")).scalar()
    hot_keys_table = (
        key_counts_df.select(
            F.col(key).alias("_hot_key"),
            F.ceil(row_fraction * total_buckets).alias("_parts"),
        )
        .filter("_parts > 1")
        .toArrow()
    )
    return spark.createDataFrame(hot_keys_table) if hot_keys_table.num_rows else None


def salt_facts(fact_df: DataFrame, key: str, hot_keys_df: DataFrame) -> DataFrame:
    """Add a `_salt` column that distributes each hot key's rows across its salt buckets.

    The salt is derived from the input partition ID rather than row values. This also splits up
    duplicate rows, and a task retried after an executor failure assigns the same salts.
    """
    return (
        _with_salt_bucket_count(fact_df, key, hot_keys_df)
        .withColumn("_salt", F.pmod(F.spark_partition_id(), "_parts"))
        .drop("_parts")
    )


def salt_dimension(
    dimension_df: DataFrame, key: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Add a `_salt` column, replicating each hot key's rows once per salt bucket."""
    return (
        _with_salt_bucket_count(dimension_df, key, hot_keys_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .drop("_parts")
    )


def _with_salt_bucket_count(
    df: DataFrame, key: str, hot_keys_df: DataFrame
) -> DataFrame:
    return (
        df.join(F.broadcast(hot_keys_df), F.equal_null(key, "_hot_key"), "left")
        .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        .drop("_hot_key")
    )


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    *,
    dimension_rows: int,
    condition: Column | None = None,
    how: str = "left",
    skewed: bool = True,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `dimension_df` to `fact_df` on `key` and an optional extra `condition`.

    `dimension_rows` is an upper bound from an actual count. A dimension within the broadcast limit
    is broadcast, so the facts are not shuffled. Otherwise both sides are shuffled and hot keys are
    salted. Pass `skewed=False` to skip hot key detection for facts with few rows per key, such as
    daily totals. When chaining lookups, pass a `sample` of the facts taken before the first join,
    so that hot key detection does not recompute the earlier joins.
    """
    dimension_df = dimension_df.withColumnRenamed(key, "_key")
    join_condition = F.col(key) == F.col("_key")
    if condition is not None:
        join_condition &= condition

    spark = fact_df.sparkSession
    if dimension_rows <= get_broadcast_limit(spark):
        return fact_df.join(F.broadcast(dimension_df), join_condition, how).drop("_key")

    if (
        skewed
        and (hot_keys_df := find_hot_keys(sample or sample_for_hot_keys(fact_df), key))
        is not None
    ):
        fact_df = salt_facts(fact_df, key, hot_keys_df)
        dimension_df = salt_dimension(
            dimension_df, "_key", hot_keys_df
        ).withColumnRenamed("_salt", "_part")
        join_condition &= F.col("_salt") == F.col("_part")
    if dimension_rows / get_shuffle_partitions(spark) <= MAX_HASHED_ROWS_PER_TASK:
        dimension_df = dimension_df.hint("shuffle_hash")
    return fact_df.join(dimension_df, join_condition, how).drop(
        "_key", "_salt", "_part"
    )


@contextmanager
def repeated_lookup(
    fact_df: DataFrame,
    key: str,
    *,
    dimension_rows: int,
    lookups: int = TYPICAL_LOOKUP_COUNT,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the cached facts to a dimension, for iterative algorithms.

    Each join broadcasts or shuffles only the dimension. Every broadcast goes through the driver, so
    all expected `lookups` share one broadcast limit. Above that limit, the facts are salted,
    repartitioned and sorted once before caching.
    """
    spark = fact_df.sparkSession
    can_broadcast = dimension_rows * lookups <= get_broadcast_limit(spark)
    hot_keys_df = (
        None if can_broadcast else find_hot_keys(sample_for_hot_keys(fact_df), key)
    )
    join_key = [key] if hot_keys_df is None else [key, "_salt"]
    if hot_keys_df is not None:
        fact_df = salt_facts(fact_df, key, hot_keys_df)
    if not can_broadcast:
        fact_df = fact_df.repartition(*join_key).sortWithinPartitions(*join_key)
    fact_df = fact_df.persist()

    def join_dimension(dimension_df: DataFrame) -> DataFrame:
        if hot_keys_df is not None:
            dimension_df = salt_dimension(dimension_df, key, hot_keys_df)
        return fact_df.join(
            F.broadcast(dimension_df) if can_broadcast else dimension_df.hint("merge"),
            join_key,
        )

    try:
        yield join_dimension
    finally:
        fact_df.unpersist()
