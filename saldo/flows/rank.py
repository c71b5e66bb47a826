"""Account centrality in the payment graph, computed with weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.lookup import repeated_lookup
from saldo.operators.rows import union_all
from saldo.sources.scratch import materialize, temporary_scratch


def compute_pagerank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return a PageRank `score` for each account that pays or is paid by another. Scores sum to 1.

    Edges run from the debit account to the credit account, weighted by the number of postings.
    """
    with temporary_scratch(postings.sparkSession) as scratch:
        edges = scratch.keep(
            postings.filter("credit_account_rk <> debet_account_rk")
            .groupBy(F.col("debet_account_rk").alias("account_rk"), "credit_account_rk")
            .agg(F.count("*").alias("weight"))
        )
        payees = edges.select(F.col("credit_account_rk").alias("account_rk"))
        accounts, account_count = scratch.keep_and_count(
            union_all([edges, payees])
            .groupBy("account_rk")
            .agg(F.sum("weight").alias("out_weight"))
        )
        uniform_score = 1 / max(account_count, 1)
        scores = accounts.withColumn("score", F.lit(uniform_score))

        edge_lookup = repeated_lookup(
            edges, "account_rk", dimension_rows=account_count, lookups=iterations
        )
        with edge_lookup as join_edges:
            for _ in range(iterations):
                contributions = join_edges(
                    scores.selectExpr("account_rk", "score / out_weight AS per_posting")
                ).selectExpr(
                    "credit_account_rk AS account_rk",
                    "per_posting * weight AS received",
                )
                contribution_totals, metrics = scratch.keep_and_measure(
                    union_all([accounts, contributions])
                    .groupBy("account_rk")
                    .agg(
                        F.max("out_weight").alias("out_weight"),
                        F.zeroifnull(F.sum("received")).alias("received"),
                    ),
                    total=F.zeroifnull(F.sum("received")),
                )
                # Uniformly redistribute the score not propagated along edges, including the entire
                # score of dangling nodes (accounts with no outgoing edges).
                base_score = (1 - damping * metrics["total"]) * uniform_score
                scores = contribution_totals.withColumn(
                    "score", damping * F.col("received") + base_score
                )
        return materialize(scores.select("account_rk", "score"))
