"""Predict whether an account with a non-negative month-end balance is overdrawn in the next month.

A logistic regression compares the account's closing balance with its outflows and volatility in
the month just ended. All features are ratios or logarithms, so one model fits all currencies.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import get_task_count_for_rows
from saldo.functions.accounts import ASSET, signed_movement
from saldo.functions.dates import day_count
from saldo.functions.money import coalesce_zero
from saldo.operators.rows import create_local_df, union_all
from saldo.period import Period
from saldo.plans.balances import covers_day
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import temporary_scratch
from saldo.sources.warehouse import Warehouse

FEATURES = (
    "size",
    "is_empty",
    "is_asset",
    "is_idle",
    "activity",
    "was_negative",
    "negative_share",
    "outflow_pressure",
    "drop_pressure",
    "swing_pressure",
    "drift",
    "low_water",
)


def read_daily_balances(
    ledger: Ledger, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Read a period's stored balances as one-day intervals, each with its turnover and `char_type`.

    Both marts are unioned and shuffled once, by account. A join would spread an account's days across
    partitions, and every task would then hold partial feature aggregates for nearly all accounts.
    """
    marts = tables.BALANCES, tables.TURNOVERS
    balances_df, turnovers_df = (
        warehouse.read(mart).filter(period.contains("on_date")) for mart in marts
    )
    union_df = union_all(
        [balances_df.withColumn("has_balance", F.lit(True)), turnovers_df]
    )
    value_cols = union_df.drop(*tables.BALANCES.key).columns
    daily_df = (
        union_df.repartition(
            get_task_count_for_rows(warehouse.spark, union_df.count()), "account_rk"
        )
        .groupBy(*tables.BALANCES.key)
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in value_cols))
        .filter("has_balance")
        .drop("has_balance")
    )
    return ledger.accounts.attach(
        daily_df, "on_date", ["char_type"], period=period, skewed=False
    ).withColumns({"from_date": F.col("on_date"), "to_date": F.col("on_date")})


def build_candidate_features(intervals_df: DataFrame, month: Period) -> DataFrame:
    """Build features from balance intervals for accounts with a non-negative month-end balance.

    Each row has `balance_out`, the FEATURES, which use no data after the month's last day, and the
    label `went_negative`, which is based on as much of the next month as the intervals cover.
    """
    next_month = Period.of_month(month.day_after)
    balance = F.col("balance_out")

    def overlaps(period: Period) -> Column:
        return (F.col("from_date") <= period.last) & (F.col("to_date") >= period.first)

    def double_or_zero(value: Column) -> Column:
        return coalesce_zero(value).cast("double")

    movement = F.when(
        month.contains("from_date"),
        signed_movement("char_type", "debet_amount", "credit_amount"),
    )
    balance_in_month = F.when(overlaps(month), balance)
    overlap_days = day_count(
        F.greatest("from_date", F.lit(month.first)),
        F.least("to_date", F.lit(month.last)),
    )
    account_stats_df = (
        intervals_df.filter(overlaps(Period(month.first, next_month.last)))
        .groupBy("account_rk")
        .agg(
            F.max(F.when(covers_day(month.last), balance)).alias("balance_out"),
            (F.count_if(overlaps(next_month) & (balance < 0)) > 0).alias(
                "went_negative"
            ),
            double_or_zero(
                F.count_if(covers_day(month.last) & (F.col("char_type") == ASSET))
            ).alias("is_asset"),
            F.count(movement).alias("active_days"),
            double_or_zero(F.sum(F.when(balance_in_month < 0, overlap_days))).alias(
                "negative_days"
            ),
            double_or_zero(F.min(balance_in_month)).alias("lowest"),
            double_or_zero(F.sum(F.greatest(movement, F.lit(0)))).alias("inflow"),
            double_or_zero(F.sum(F.greatest(-movement, F.lit(0)))).alias("outflow"),
            double_or_zero(F.max(F.greatest(-movement, F.lit(0)))).alias(
                "largest_drop"
            ),
        )
        .filter(balance >= 0)
    )

    closing_balance = balance.cast("double")
    inflow = F.col("inflow")
    outflow = F.col("outflow")

    def scale_by_balance(amount: Column) -> Column:
        return amount / (F.abs(amount) + closing_balance + 1)

    features = {
        "size": F.log1p(closing_balance),
        "is_empty": closing_balance == 0,
        "is_asset": F.col("is_asset"),
        "is_idle": F.col("active_days") == 0,
        "activity": F.log1p("active_days"),
        "was_negative": F.col("negative_days") > 0,
        "negative_share": F.col("negative_days") / len(month.days),
        "outflow_pressure": scale_by_balance(outflow),
        "drop_pressure": scale_by_balance(F.col("largest_drop")),
        "swing_pressure": scale_by_balance(inflow + outflow),
        "drift": scale_by_balance(inflow - outflow),
        "low_water": scale_by_balance(F.col("lowest")),
    }
    return account_stats_df.select(
        "account_rk",
        "balance_out",
        "went_negative",
        *(features[name].cast("double").alias(name) for name in FEATURES),
    )


def train(labelled_df: DataFrame, model_path: str) -> None:
    """Fit the model on one month of `build_candidate_features` output and save it to a new path."""
    examples_df = labelled_df.select(
        *FEATURES, F.col("went_negative").cast("double").alias("label")
    )
    # One all-zero example per class keeps the fit finite for a month without overdrafts.
    prior_df = create_local_df(
        labelled_df.sparkSession,
        [[0.0] * len(FEATURES) + [label] for label in (0.0, 1.0)],
        examples_df.schema.toDDL(),
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    with temporary_scratch(labelled_df.sparkSession) as scratch:
        training_df = assembler.transform(
            scratch.keep(examples_df.unionByName(prior_df).hint("rebalance"))
        )
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df).save(
            model_path
        )


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Replace the FEATURES columns with `risk`, the overdraft probability from the saved model."""
    model = LogisticRegressionModel.load(model_path)
    # Round for reproducibility: further digits depend on the order in which partial gradients were summed.
    intercept, *weights = (
        round(float(value), 5) for value in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        weight * F.col(name) for weight, name in zip(weights, FEATURES)
    )
    return features_df.withColumn("risk", 1 / (1 + F.exp(-log_odds))).drop(*FEATURES)
