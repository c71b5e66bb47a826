"""Shared helpers for document tables, which have `doc_id`, `text` and any other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.lookup import lookup_join


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once where Spark would recompute it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def key_by_content(docs_df: DataFrame) -> DataFrame:
    """Return the texts keyed by a non-null composite `doc_id` that distinguishes texts sharing an id."""
    return docs_df.select(_content_key().alias("doc_id"), "text")


def join_results(
    docs_df: DataFrame, results_df: DataFrame, result_count: int
) -> DataFrame:
    """Join each document, as the struct `doc`, to the results for its `key_by_content` key.

    The struct prevents name collisions with the result columns. Texts are shuffled only if the results
    are too large to broadcast.
    """
    keyed_df = docs_df.select(
        F.struct("*").alias("doc"), _content_key().alias("doc_id")
    )
    return lookup_join(
        keyed_df, results_df, "doc_id", dimension_rows=result_count, skewed=False
    )


def _content_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
