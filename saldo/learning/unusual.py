"""Anomaly scores for postings, so that auditors can review the most unusual ones first.

A posting is compared with the profile of the account it debits. Each of the three scores is a
negative log-likelihood, so they can be summed:

- *amount*: how far the logarithm of its ruble value is from the account's mean;
- *day*: how rarely the account posts on that weekday;
- *pair*: how rarely the account pays that counterparty.

Profiles are leave-one-out estimates, so an outlier cannot mask itself. They are smoothed towards
the bank-wide statistics, so an account with little history is treated like a
typical one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import coalesce_zero
from saldo.operators.lookup import sample_for_hot_keys, lookup_join
from saldo.plans.legs import convert_postings_to_rubles
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import Scratch

# Weight of the bank-wide prior, as an equivalent number of the account's own postings.
PRIOR_POSTINGS = 5
# Lower bound on an account's variance of log amounts, about ±10%.
MIN_VARIANCE = 0.01

WEEKDAYS = range(7)


def score_postings(ledger: Ledger) -> DataFrame:
    """Return every posting with `amount_score`, `day_score`, `pair_score` and their sum, `score`.

    `amount_rub` is the debit leg's value, else the credit leg's. If both are null, `amount_score` is 0.
    """
    scratch = Scratch(ledger.postings.sparkSession)
    log_amount = F.log1p(F.abs("amount_rub"))
    weekday = F.weekday("oper_date")
    profile_aggs = {
        "postings": F.count("*"),
        "sizes": F.count(log_amount),
        "size_sum": coalesce_zero(F.sum(log_amount)),
        "size_squares": coalesce_zero(F.sum(log_amount * log_amount)),
        "weekdays": F.array(*(F.count_if(weekday == day) for day in WEEKDAYS)),
    }
    postings_df, bank_stats = scratch.keep_and_measure(
        convert_postings_to_rubles(ledger).select(
            "oper_date",
            "credit_account_rk",
            "debet_account_rk",
            F.coalesce("debet_rub", "credit_rub").alias("amount_rub"),
        ),
        **profile_aggs,
    )
    profiles_df, account_count = scratch.keep_and_count(
        postings_df.groupBy("debet_account_rk").agg(
            *(agg.alias(name) for name, agg in profile_aggs.items())
        )
    )
    keyed_df = postings_df.withColumn(
        "pair", F.struct("debet_account_rk", "credit_account_rk")
    )
    repeated_pairs_df, pair_count = scratch.keep_and_count(
        keyed_df.groupBy("pair")
        .agg((F.count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
    )
    enriched_df = lookup_join(
        keyed_df, profiles_df, "debet_account_rk", dimension_rows=account_count
    )
    enriched_df = lookup_join(
        enriched_df,
        repeated_pairs_df,
        "pair",
        dimension_rows=pair_count,
        sample=sample_for_hot_keys(keyed_df),
    )

    def smoothed_mean(
        account_total: Column, count_col: str, prior_mean: Column | float
    ) -> Column:
        return (account_total + PRIOR_POSTINGS * prior_mean) / (
            F.col(count_col) - 1 + PRIOR_POSTINGS
        )

    amount_count = max(bank_stats["sizes"], 1)
    posting_count = max(bank_stats["postings"], 1)
    mean = smoothed_mean(
        F.col("size_sum") - log_amount, "sizes", bank_stats["size_sum"] / amount_count
    )
    mean_sq = smoothed_mean(
        F.col("size_squares") - log_amount * log_amount,
        "sizes",
        bank_stats["size_squares"] / amount_count,
    )
    variance = F.greatest(mean_sq - mean * mean, F.lit(MIN_VARIANCE))
    weekday_priors = F.lit([count / posting_count for count in bank_stats["weekdays"]])
    scores = {
        "amount_score": coalesce_zero((log_amount - mean) ** 2 / (2 * variance)),
        "day_score": -F.log(
            smoothed_mean(
                F.col("weekdays")[weekday] - 1, "postings", weekday_priors[weekday]
            )
        ),
        "pair_score": -F.log(
            smoothed_mean(
                coalesce_zero("repeats"), "postings", 1 / max(account_count, 1)
            )
        ),
    }
    return enriched_df.select(
        *postings_df.columns, *(value.alias(name) for name, value in scores.items())
    ).withColumn("score", sum(map(F.col, scores)))
