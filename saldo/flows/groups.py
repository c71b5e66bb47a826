"""Connected components of the payment graph: accounts that transact only with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.components import connected_components
from saldo.operators.lookup import lookup_join
from saldo.sources.scratch import Scratch


def find_connected_accounts(postings: DataFrame) -> DataFrame:
    """Label each account in `postings` with its component's lowest account key (`group_rk`) and `group_size`."""
    scratch = Scratch(postings.sparkSession)
    labels, _ = connected_components(
        postings, "credit_account_rk", "debet_account_rk", scratch
    )
    components, component_count = scratch.keep_and_count(
        labels.groupBy("target").agg(
            F.min("node").alias("group_rk"), F.count("*").alias("group_size")
        )
    )
    return lookup_join(
        labels, components, "target", dimension_rows=component_count
    ).select(F.col("node").alias("account_rk"), "group_rk", "group_size")
