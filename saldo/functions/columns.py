"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Hashable, Iterable
from datetime import date
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def literal(value: date | int) -> Column:
    """Build a literal from a data value. Plain `F.lit` fails on a date with a mistyped year such as 0218."""
    return F.expr(f"DATE '{value}'") if isinstance(value, date) else F.lit(value)


def is_one_of(column: ColumnOrName, values: Iterable[date | int]) -> Column:
    return as_column(column).isin([literal(value) for value in values])


def built_once(builder: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a slow expression builder. Expressions are JVM objects, so they are cached per SparkContext."""

    @lru_cache
    def build_cached(_context: SparkContext, *args: Hashable) -> Built:
        return builder(*args)

    return wraps(builder)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality (`IS DISTINCT FROM`). The result is never null."""
    return ~F.equal_null(left, right)
