"""Intermediate results materialized once from the detail tables and reused across month closes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import any_of, literal
from saldo.operators.history import History
from saldo.period import Period
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import Scratch


@dataclass(frozen=True, kw_only=True)
class MaterializedHistory(History):
    """A history that materializes and reuses its faults and its timelines within `period`."""

    period: Period
    scratch: Scratch
    _timelines: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False
    )

    def timeline(
        self, columns: Sequence[str], period: Period | None = None
    ) -> DataFrame:
        if period is None or Period.covering([period, self.period]) != self.period:
            return super().timeline(columns, period)
        columns = tuple(columns)
        if columns not in self._timelines:
            self._timelines[columns] = self.scratch.keep(
                super().timeline(columns, self.period)
            )
        first = literal(period.first)
        last = literal(period.last)
        bounds = {
            "valid_from": F.greatest("valid_from", first),
            "valid_to": F.least("valid_to", last),
        }
        overlaps_period = (F.col("valid_from") <= last) & (F.col("valid_to") >= first)
        return self._timelines[columns].filter(overlaps_period).withColumns(bounds)

    def faults(self) -> DataFrame:
        return self._faults

    @cached_property
    def _faults(self) -> DataFrame:
        return self.scratch.keep(super().faults())


class MaterializedLedger(Ledger):
    """A ledger for closing `months` sequentially. Valid only for the lifetime of `scratch`."""

    def __init__(self, ledger: Ledger, months: Sequence[Period], scratch: Scratch):
        super().__init__(ledger.read)
        self._months = months
        self._scratch = scratch

    @cached_property
    def posting_days(self) -> DataFrame:
        """Daily posting counts for all the months, materialized so that postings are scanned once."""
        days_df = super().posting_days.filter(
            any_of(month.contains("oper_date") for month in self._months)
        )
        return self._scratch.keep(
            days_df.groupBy("oper_date").agg(F.sum("postings").alias("postings"))
        )

    @cached_property
    def accounts(self) -> History:
        history = super().accounts
        period = Period.covering(self._months)
        return MaterializedHistory(
            history.versions,
            history.key,
            history.start,
            history.end,
            period=period,
            scratch=self._scratch,
        )
