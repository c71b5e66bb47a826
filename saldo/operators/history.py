"""Point-in-time lookups on versioned (SCD Type 2) dimensions.

A version is *valid* from its start date to its end date, inclusive; a null end is open-ended.
Versions may overlap because loads never close existing ones. Among a key's valid versions, the one
with the latest start is *effective*. A key has at most one version per start date, so the size of
every group here is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.columns import literal
from saldo.operators.lookup import get_broadcast_limit, lookup_join
from saldo.operators.rows import latest_per_key
from saldo.period import Period

MAX_DATE = date.max

# Sparse table for range-maximum queries. For each power of two `step`, largest first, it holds the
# maximum end date of the `step` versions up to and including each index.
_LATEST_ENDS_SQL = """
    aggregate(
        array_repeat(2, length(bin(size(_versions))) - 1),
        array(struct(1 AS step, _versions._end AS ends)),
        (levels, factor) -> array_prepend(levels, struct(
            factor * levels[0].step AS step,
            transform(
                levels[0].ends, (own, n) -> greatest(own, get(levels[0].ends, n - levels[0].step))
            ) AS ends
        ))
    )
"""

# The dates on which the effective version can change, with its index (`place`, negative if none).
# One binary search finds the latest version that has started, and another skips expired versions.
_BOUNDARY_POINTS_SQL = """
    transform(
        sort_array(array_union(_versions._start, transform(_versions._end, ending -> ending + 1))),
        since -> struct(since AS since, aggregate(
            _levels,
            aggregate(
                _levels, -1, (n, up) -> IF(get(_versions, n + up.step)._start <= since, n + up.step, n)
            ),
            (n, down) -> IF(get(down.ends, n) < since, n - down.step, n)
        ) AS place)
    )
"""

_CHANGE_POINTS_SQL = (
    "filter(_points, (point, n) -> NOT point.place <=> get(_points, n - 1).place)"
)

_SPANS_SQL = """
    transform(_changes, (point, n) -> struct(
        point.since AS valid_from,
        get(_changes, n + 1).since - 1 AS valid_to,
        get(_versions, point.place) AS _version
    ))
"""


@dataclass(frozen=True)
class History:
    """The versions of a dimension, unique by `key` and `start`.

    Set `day_slots` for dimensions that change almost daily, such as exchange rates. Lookups then
    also join on a date bucket (the epoch day modulo the bucket count), so each fact is compared
    with a few versions of its key instead of all of them.
    """

    versions: DataFrame
    key: str
    start: str
    end: str
    day_slots: int = 1

    @cached_property
    def size(self) -> int:
        """The number of versions, cached and used to choose the join strategy for lookups."""
        return self.versions.count()

    @property
    def span_bound(self) -> int:
        """Upper bound on timeline rows: each span begins at a version's start or just after its end."""
        return 2 * self.size

    def without_open_ends(self) -> History:
        return replace(self, versions=self.versions.filter(F.isnotnull(self.end)))

    def overlaps(self, first: Column | date, last: Column | date) -> Column:
        """Return a predicate for versions that overlap the range `first` to `last`, inclusive."""
        return (F.col(self.start) <= last) & (
            F.isnull(self.end) | (F.col(self.end) >= first)
        )

    def overlapping(self, period: Period) -> DataFrame:
        return self.versions.filter(
            self.overlaps(literal(period.first), literal(period.last))
        )

    def valid_on(self, day: date) -> DataFrame:
        return self.overlapping(Period.of_day(day))

    def latest_in(self, period: Period) -> DataFrame:
        """Return each key's latest-starting version among those that overlap the period."""
        return latest_per_key(self.overlapping(period), [self.key], [self.start])

    def in_force_on(self, day: date) -> DataFrame:
        return self.latest_in(Period.of_day(day))

    def timeline(
        self, columns: Sequence[str], period: Period | None = None
    ) -> DataFrame:
        """Return non-overlapping spans (`valid_from`, `valid_to`) per key with the effective version.

        When a version expires, the latest earlier version that is still valid becomes effective. It is
        found by binary search, so a key with n versions takes O(n log n) however they are nested.
        """
        versions_df = self.versions if period is None else self.overlapping(period)
        end_sql = f"coalesce({self.end}, DATE '{MAX_DATE}')"
        version_fields = ", ".join(
            [f"{self.start} AS _start", f"{end_sql} AS _end", *columns]
        )
        # The next step references each array twice, which stops Spark from recomputing it per element.
        spans_df = (
            versions_df.filter(f"{end_sql} >= {self.start}")
            .groupBy(self.key)
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct({version_fields}))) AS _versions"
                )
            )
            .selectExpr("*", f"{_LATEST_ENDS_SQL} AS _levels")
            .selectExpr("*", f"{_BOUNDARY_POINTS_SQL} AS _points")
            .selectExpr("*", f"{_CHANGE_POINTS_SQL} AS _changes")
            .selectExpr(self.key, f"inline({_SPANS_SQL})")
            .filter("_version IS NOT NULL")
        )
        bounds = ["valid_from", "valid_to"]
        if period is not None:
            first = f"DATE '{period.first}'"
            last = f"DATE '{period.last}'"
            spans_df = spans_df.filter(f"valid_from <= {last} AND valid_to >= {first}")
            bounds = [
                f"greatest(valid_from, {first}) AS valid_from",
                f"least(valid_to, {last}) AS valid_to",
            ]
        return spans_df.selectExpr(
            self.key, *bounds, *(f"_version.{name}" for name in columns)
        )

    def attach(
        self,
        facts_df: DataFrame,
        day: str,
        columns: Sequence[str],
        *,
        prefix: str = "",
        period: Period | None = None,
        **join_options: Any,
    ) -> DataFrame:
        """Join `columns` from the version effective on each fact's `day`, without duplicating facts.

        `prefix` applies to the facts' join key and the added columns. Pass the `period` covering the
        facts to skip versions outside it. Additional options are forwarded to `lookup_join`.
        """
        spans_df = self.timeline(columns, period)
        span_bound = self.span_bound
        if period is not None and span_bound > get_broadcast_limit(
            facts_df.sparkSession
        ):
            span_bound = spans_df.count()
        join_condition = F.col(day).between(F.col("valid_from"), F.col("valid_to"))

        bucket_count = min(
            self.day_slots,
            get_broadcast_limit(facts_df.sparkSession) // max(span_bound, 1),
        )
        if bucket_count > 1:
            first = F.unix_date("valid_from")
            last = F.least(F.unix_date("valid_to"), first + (bucket_count - 1))
            spans_df = spans_df.withColumn(
                "_day_no", F.explode(F.sequence(first, last))
            )
            span_bound *= bucket_count
            join_condition &= F.pmod(F.unix_date(day), bucket_count) == F.pmod(
                "_day_no", bucket_count
            )

        return lookup_join(
            facts_df,
            spans_df.withColumnsRenamed(
                {name: prefix + name for name in (self.key, *columns)}
            ),
            prefix + self.key,
            dimension_rows=span_bound,
            condition=join_condition,
            **join_options,
        ).drop("valid_from", "valid_to", "_day_no")

    def attach_on(
        self, facts_df: DataFrame, day: date, columns: Sequence[str]
    ) -> DataFrame:
        """Join `columns` from the versions effective on a single day, without building a timeline."""
        effective_df = self.in_force_on(day).select(self.key, *columns)
        return lookup_join(facts_df, effective_df, self.key, dimension_rows=self.size)

    def faults(self) -> DataFrame:
        """Return versions that end before they start, overlap earlier ones or start after a gap.

        `from_date` and `to_date` give the affected date range.
        """
        start = F.col(self.start)
        end = F.coalesce(self.end, F.lit(MAX_DATE))
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy(start)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_prior_end = F.col("_reach")

        def build_fault(fault_type: str, first: Column, last: Column) -> Column:
            return F.struct(
                F.lit(fault_type).alias("fault"),
                first.alias("from_date"),
                last.alias("to_date"),
            )

        gap = build_fault("gap", F.date_add(max_prior_end, 1), F.date_sub(start, 1))
        fault = (
            F.when(end < start, build_fault("inverted", start, end))
            .when(
                start <= max_prior_end,
                build_fault("overlap", start, F.least(end, max_prior_end)),
            )
            .when(F.datediff(start, max_prior_end) > 1, gap)
        )
        return (
            self.versions.withColumn(
                "_reach", F.max(F.when(end >= start, end)).over(preceding_window)
            )
            .withColumn("_found", fault)
            .filter(F.isnotnull("_found"))
            .select(self.key, self.start, "_found.*")
        )
