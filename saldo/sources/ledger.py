"""Shared read access to the six detail tables for all query plans."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo import tables
from saldo.functions.accounts import is_ruble, get_ledger_account
from saldo.functions.money import to_money
from saldo.operators.history import History
from saldo.operators.lookup import get_broadcast_limit, sample_for_hot_keys
from saldo.period import Period
from saldo.schema import Table
from saldo.session import require_ansi
from saldo.sources.files import read_extract
from saldo.sources.scratch import materialize
from saldo.sources.warehouse import Warehouse

RATE_DAY_SLOTS = 64

_EPOCH = date(1970, 1, 1)


class Ledger:
    """Postings, reported balances and the four history tables, loaded through `read_table`.

    Tables are loaded lazily on first access, so a job requires only the tables it uses.
    """

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._read = read_table

    def read(self, table: Table) -> DataFrame:
        df = self._read(table)
        require_ansi(df.sparkSession)
        return df

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> Ledger:
        """Create a ledger from a directory containing one `<table>.parquet` per table."""
        return cls(partial(read_extract, spark, folder))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Ledger:
        """Create a ledger from a warehouse's detail layer. Create a new one after each load."""
        return cls(warehouse.read)

    def with_table(self, target_table: Table, df: DataFrame) -> Ledger:
        """Return a copy with one table replaced by `df`, to preview the effect of a correction."""
        return Ledger(lambda table: df if table == target_table else self.read(table))

    @cached_property
    def postings(self) -> DataFrame:
        return self.read(tables.POSTINGS)

    @cached_property
    def posting_days(self) -> DataFrame:
        """Rows whose `postings` column sums to the posting count for each `oper_date`."""
        return self.postings.select("oper_date", F.lit(1).alias("postings"))

    @cached_property
    def posting_period(self) -> Period | None:
        """The date range of the postings. Per-posting lookups prune all history outside it."""
        min_date, max_date = self.postings.agg(
            F.min("oper_date"), F.max("oper_date")
        ).first()
        return Period(min_date, max_date) if min_date else None

    @cached_property
    def posting_survey(self) -> tuple[Period | None, DataFrame]:
        """The `posting_period` and a sample of posting dates and accounts from `sample_for_hot_keys`.

        If the accounts table is too large to broadcast, lookups need both, so they are computed in one pass.
        """
        keys_df = self.postings.select(
            "oper_date", "credit_account_rk", "debet_account_rk"
        )
        if self.accounts.span_bound <= get_broadcast_limit(keys_df.sparkSession):
            return self.posting_period, sample_for_hot_keys(keys_df)
        bounds = Observation()
        epoch_day = F.unix_date("oper_date")
        observed_df = keys_df.observe(
            bounds, F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
        )
        sample_df = materialize(sample_for_hot_keys(observed_df))
        if bounds.get["first"] is None:
            return None, sample_df
        return (
            Period(
                *(_EPOCH + timedelta(bounds.get[bound]) for bound in ("first", "last"))
            ),
            sample_df,
        )

    @cached_property
    def reported_balances(self) -> DataFrame:
        return self.read(tables.REPORTED_BALANCES)

    @cached_property
    def accounts(self) -> History:
        """Account versions with the derived `ledger_account` and `is_ruble` columns."""
        versions_df = self.read(tables.ACCOUNTS).withColumns(
            {
                "ledger_account": get_ledger_account("account_number"),
                "is_ruble": is_ruble("currency_code"),
            }
        )
        return History(
            versions_df, "account_rk", "data_actual_date", "data_actual_end_date"
        )

    @cached_property
    def currencies(self) -> History:
        versions_df = self.read(tables.CURRENCIES)
        return History(
            versions_df, "currency_rk", "data_actual_date", "data_actual_end_date"
        )

    @cached_property
    def rates(self) -> History:
        """Exchange rate versions valid from `rate_start` to `rate_end`; `quoted_rate` is a nullable decimal."""
        versions_df = self.read(tables.RATES).select(
            "currency_rk",
            F.col("data_actual_date").alias("rate_start"),
            F.col("data_actual_end_date").alias("rate_end"),
            to_money("reduced_cource").alias("quoted_rate"),
        )
        return History(
            versions_df, "currency_rk", "rate_start", "rate_end", RATE_DAY_SLOTS
        )

    @cached_property
    def chart(self) -> History:
        """The chart of accounts, with `ledger_account` cast to string to match the accounts' join key."""
        versions_df = self.read(tables.CHART).withColumn(
            "ledger_account", F.col("ledger_account").cast("string")
        )
        return History(versions_df, "ledger_account", "start_date", "end_date")
