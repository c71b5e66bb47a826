"""Audit sampling of postings."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import convert_to_rubles, to_money
from saldo.operators.rows import repeat_rows
from saldo.plans.rates import with_rate
from saldo.sources.ledger import Ledger


def draw_audit_sample(
    ledger: Ledger, seed: int, certainty_threshold_rub: int = 1_000_000
) -> DataFrame:
    """Sample debit legs independently, with probability proportional to their absolute ruble amount.

    Legs at or above `certainty_threshold_rub` are always included. `weight` is the inverse of the
    inclusion probability, so weighted sample sums are unbiased estimates of the population totals.

    Selection hashes the seed, the posting and its position in its file. Unlike a random column, this
    is deterministic regardless of input partitioning and task retries.
    """
    postings = _disambiguate_duplicates(ledger.postings)
    lookup_kwargs = {"prefix": "debet_", "period": ledger.posting_period}
    eligible = ledger.accounts.attach(
        postings, "oper_date", ["currency_rk"], how="inner", **lookup_kwargs
    )
    amount_rub = convert_to_rubles(to_money("debet_amount"), "debet_rate")
    relative_size = F.abs("amount_rub").cast("double") / certainty_threshold_rub
    probability = F.when(relative_size > 1, 1.0).otherwise(relative_size)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *postings.columns), 11) / 2**53
    )
    return (
        with_rate(eligible, ledger.rates, "oper_date", **lookup_kwargs)
        .withColumn("amount_rub", amount_rub)
        .filter(uniform_draw < probability)
        .select("oper_date", "debet_account_rk", "credit_account_rk", "amount_rub")
        .withColumn("weight", 1 / probability)
    )


def _disambiguate_duplicates(postings: DataFrame) -> DataFrame:
    """Add a `place` column that distinguishes duplicates. Only non-Parquet input requires a groupBy."""
    try:
        return postings.withColumn(
            "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
    except AnalysisException:
        return repeat_rows(
            postings.groupBy(*postings.columns).count(), "count", "place"
        )
