"""Trace large transfers from unknown accounts through the payment graph."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.lookup import lookup_join, repeated_lookup
from saldo.operators.rows import create_local_df, union_all
from saldo.plans.legs import CREDIT, convert_legs_to_rubles
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import materialize, temporary_scratch


def trace_funds(ledger: Ledger, min_amount_rub: int = 100_000) -> DataFrame:
    """Return the accounts reachable from an unknown account via a path of large transfers.

    Each transfer in a path debits the previously credited account, on the same day or later.
    `first_date` is an account's earliest arrival and `min_hops` its fewest hops over all paths.

    Each iteration adds one hop. An earlier arrival allows every transfer that a later one does, so
    the frontier holds only accounts whose first date just improved. The search ends when it is empty.
    """
    with temporary_scratch(ledger.postings.sparkSession) as scratch:
        transfers = scratch.keep(
            convert_legs_to_rubles(ledger, sides=[CREDIT])
            .filter("account_rk <> other_account_rk")
            .filter(F.col("amount_rub") >= min_amount_rub)
            .select(
                F.col("other_account_rk").alias("payer_rk"), "account_rk", "oper_date"
            )
            .distinct()
        )
        known_accounts = ledger.accounts.versions.select(
            F.col("account_rk").alias("payer_rk")
        )
        known_count = ledger.accounts.size
        arrivals = lookup_join(
            transfers,
            known_accounts,
            "payer_rk",
            dimension_rows=known_count,
            how="anti",
        )
        visited = create_local_df(
            transfers.sparkSession,
            [],
            "account_rk bigint, first_date date, min_hops int",
        )

        with repeated_lookup(
            transfers, "payer_rk", dimension_rows=known_count
        ) as join_transfers:
            for hops in itertools.count(1):
                visited, metrics = scratch.keep_and_measure(
                    _merge_arrivals(visited, arrivals, hops),
                    improved=F.count_if("improved"),
                )
                if not metrics["improved"]:
                    return materialize(visited.drop("improved"))
                frontier = visited.filter("improved").selectExpr(
                    "account_rk AS payer_rk", "first_date"
                )
                arrivals = join_transfers(frontier).filter("oper_date >= first_date")


def _merge_arrivals(visited: DataFrame, arrivals: DataFrame, hops: int) -> DataFrame:
    arrival_date = F.min("oper_date")
    previous_date = F.min("first_date")
    return (
        union_all([visited, arrivals.select("account_rk", "oper_date")])
        .groupBy("account_rk")
        .agg(
            F.least(arrival_date, previous_date).alias("first_date"),
            F.coalesce(F.min("min_hops"), F.lit(hops)).alias("min_hops"),
            (previous_date.isNull() | (arrival_date < previous_date)).alias("improved"),
        )
    )
