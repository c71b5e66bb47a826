"""Approximate distinct counts, quantiles and heavy hitters using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import any_of
from saldo.functions.dates import month_start
from saldo.functions.money import to_money
from saldo.operators.lookup import lookup_join
from saldo.plans.legs import convert_legs_to_rubles, split_legs
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import Scratch

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# Bounds the quantile rank error to 0.04% at 99% confidence.
KLL_SIZE = 8192
# Bounds the count error to 0.022% of the total item count.
MAX_TRACKED_ACCOUNTS = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this magnitude, a double preserves all eight decimal places of an amount.
EXACT_DOUBLE_LIMIT = 2**26

MERGE_SALT_BUCKETS = 64


def _merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges all of a group's partial sketches."""
    return F.pmod(F.spark_partition_id(), MERGE_SALT_BUCKETS)


def estimate_active_accounts(ledger: Ledger) -> DataFrame:
    """Count legs and estimate distinct accounts and counterparties per ledger account.

    Legs are scanned once to build daily sketches, which are rolled up to monthly and all-time grains.
    """
    distinct_columns = {"accounts": "account_rk", "counterparties": "other_account_rk"}
    legs = split_legs(ledger.postings)
    period = ledger.posting_period
    legs = ledger.accounts.attach(
        legs, "oper_date", ["ledger_account"], period=period, how="inner"
    )
    daily_sketches = legs.groupBy("ledger_account", "oper_date").agg(
        F.count("*").alias("legs"),
        *(
            F.hll_sketch_agg(column, HLL_REGISTER_BITS).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    grains = F.create_map(
        *(F.lit("day"), F.col("oper_date")),
        *(F.lit("month"), month_start("oper_date")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        daily_sketches.select("*", F.explode(grains).alias("grain", "period_start"))
        .groupBy("ledger_account", "grain", "period_start")
        .agg(
            F.sum("legs").alias("legs"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ),
        )
    )


def estimate_amount_quantiles(
    ledger: Ledger, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Count legs and estimate quantiles of their ruble amounts per ledger account and side.

    Quantiles are not interpolated: each is an amount that occurs in its group.
    """
    group_keys = ["ledger_account", "side"]
    legs = (
        convert_legs_to_rubles(ledger)
        .select(
            *group_keys, "amount_rub", F.col("amount_rub").cast("double").alias("size")
        )
        .withColumn("lane", _merge_salt())
        .filter(F.isnotnull("size"))
    )
    sketches = (
        legs.groupBy(*group_keys, "lane")
        .agg(F.kll_sketch_agg_double("size", KLL_SIZE).alias("sketch"))
        .groupBy(*group_keys)
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
    )
    estimates, metrics = Scratch(legs.sparkSession).keep_and_measure(
        sketches.select(
            *group_keys,
            F.kll_sketch_get_n_double("sketch").alias("legs"),
            *(
                F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
                for name, rank in quantiles.items()
            ),
        ),
        groups=F.count("*"),
        blurred=F.count_if(
            any_of(F.abs(name) >= EXACT_DOUBLE_LIMIT for name in quantiles)
        ),
    )
    if not metrics["blurred"]:
        return estimates.withColumns({name: to_money(name) for name in quantiles})

    # The sketch stores doubles, which lose precision for very large amounts. Rescan the few legs
    # of that magnitude to recover the exact decimal values for those estimates.
    join_key = F.struct(*group_keys).alias("group")
    exact_amounts = (
        lookup_join(
            legs.filter(F.abs("size") >= EXACT_DOUBLE_LIMIT).select("*", join_key),
            estimates.select(join_key, *quantiles),
            "group",
            dimension_rows=metrics["groups"],
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.min(F.when(F.col("size") == F.col(name), F.col("amount_rub"))).alias(
                    f"{name}_exact"
                )
                for name in quantiles
            )
        )
    )
    return estimates.join(exact_amounts, group_keys, "left").select(
        *group_keys,
        "legs",
        *(
            F.coalesce(f"{name}_exact", to_money(name)).alias(name)
            for name in quantiles
        ),
    )


def estimate_busiest_accounts(
    postings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return, per month and side, the accounts with at least `min_share` of the month's postings.

    The sketch never underestimates, so there are no false negatives. Accounts just below the
    threshold may appear as false positives.
    """
    if min_share * MAX_TRACKED_ACCOUNTS < 10:
        raise ValueError(f"a share of {min_share} is lost in the error of the sketch")
    group_keys = ["month", "side"]
    max_tracked = F.lit(MAX_TRACKED_ACCOUNTS)
    top_k = F.lit(math.ceil(2 / min_share))
    heavy_hitters = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        split_legs(postings)
        .withColumns({"month": month_start("oper_date"), "lane": _merge_salt()})
        .groupBy(*group_keys, "lane")
        .agg(
            F.count("*").alias("legs"),
            F.call_function(
                "approx_top_k_accumulate", F.col("account_rk"), max_tracked
            ).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("legs").alias("month_postings"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
        .select(
            *group_keys,
            "month_postings",
            F.inline(heavy_hitters).alias("account_rk", "postings"),
        )
        .filter(F.col("postings") / F.col("month_postings") >= min_share)
        .select(*group_keys, "account_rk", "month_postings", "postings")
    )
