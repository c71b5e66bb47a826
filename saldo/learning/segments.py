"""Account segmentation using k-means clustering on posting activity."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.concurrency import get_rows_per_task, get_task_count_for_rows
from saldo.functions.money import sum_money
from saldo.operators.rows import create_local_df
from saldo.plans.legs import CREDIT, DEBIT, convert_legs_to_rubles, is_on_side
from saldo.schema import Field, Table
from saldo.sources.ledger import Ledger

MEASURES = ("credit_legs", "debet_legs", "credit_rub", "debet_rub", "counterparties")

# One row per segment and measure, with the measure's scaling parameters and the centroid coordinate.
SEGMENT_MODEL = Table(
    "models",
    "account_segments",
    (
        Field("segment", "int", required=True),
        Field("measure", "string", required=True),
        Field("log_mean", "double", required=True),
        Field("log_deviation", "double", required=True),
        Field("centre", "double", required=True),
    ),
    key=("segment", "measure"),
)


def account_usage(ledger: Ledger) -> DataFrame:
    """Return each account's leg count and absolute ruble amount per side, and its counterparty count."""
    side_filters = {"credit": is_on_side(CREDIT), "debet": is_on_side(DEBIT)}
    legs = convert_legs_to_rubles(ledger).select(
        "account_rk", "other_account_rk", "side", "amount_rub"
    )
    spark = legs.sparkSession
    leg_count = len(side_filters) * ledger.postings.count()
    if leg_count > get_rows_per_task(spark):
        # Most pairs are rare, so a task holds nearly one partial aggregate per leg. Salting with the
        # input partition id spreads a hot pair across tasks.
        legs = legs.withColumn("part", F.spark_partition_id())
        legs = legs.repartition(
            get_task_count_for_rows(spark, leg_count),
            "account_rk",
            "other_account_rk",
            "part",
        )
    # Group by pair first to count distinct counterparties without collecting them for a high-volume account.
    return (
        legs.groupBy("account_rk", "other_account_rk")
        .agg(
            *(
                F.count_if(cond).alias(f"{side}_legs")
                for side, cond in side_filters.items()
            ),
            *(
                sum_money(F.abs("amount_rub"), cond).alias(f"{side}_rub")
                for side, cond in side_filters.items()
            ),
        )
        .groupBy("account_rk")
        .agg(
            *(F.sum(f"{side}_legs").alias(f"{side}_legs") for side in side_filters),
            *(sum_money(f"{side}_rub").alias(f"{side}_rub") for side in side_filters),
            F.count("*").alias("counterparties"),
        )
    )


def fit_segments(
    usage_df: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Fit k-means and return SEGMENT_MODEL rows. Too few distinct accounts yield fewer segments."""
    moments = usage_df.agg(
        *(
            F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in MEASURES
        )
    ).first()
    scaling = dict(zip(MEASURES, moments))
    centroids = []
    if not usage_df.isEmpty():
        scaled_df = usage_df.select(
            *(
                _standardize_measure(name, *scaling[name]).alias(name)
                for name in MEASURES
            )
        )
        features_df = VectorAssembler(
            inputCols=list(MEASURES), outputCol="features"
        ).transform(scaled_df)
        centroids = (
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3)
            .fit(features_df)
            .clusterCenters()
        )
    rows = [
        (segment, name, *scaling[name], float(value))
        for segment, centroid in enumerate(sorted(centroids, key=np.sum))
        for name, value in zip(MEASURES, centroid)
    ]
    return create_local_df(usage_df.sparkSession, rows, SEGMENT_MODEL.ddl)


def assign_segments(usage_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centroid. Segments are numbered from least to most active."""
    distances: dict[int, Column] = {}
    for segment, name, mean, stddev, centroid in sorted(model_df.collect()):
        distances[segment] = (
            distances.get(segment, 0)
            + (_standardize_measure(name, mean, stddev) - centroid) ** 2
        )
    if not distances:
        return usage_df.withColumn("segment", F.lit(0))
    candidates = [
        F.struct(d.alias("distance"), F.lit(s).alias("segment"))
        for s, d in distances.items()
    ]
    return usage_df.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def _standardize_measure(measure: str, log_mean: float, log_stddev: float) -> Column:
    return (F.log1p(measure) - log_mean) / log_stddev if log_stddev else F.lit(0.0)
