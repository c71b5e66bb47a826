"""Built-in approximate and audit sampling queries that run on a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo import tables
from saldo.estimates import sampling, sketches
from saldo.sources.files import read_extract
from saldo.sources.ledger import Ledger


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active accounts and counterparties per ledger account and period."""
    return sketches.estimate_active_accounts(Ledger.from_extracts(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate posting amount quantiles per ledger account and side, for setting review thresholds."""
    return sketches.estimate_amount_quantiles(Ledger.from_extracts(spark, folder))


def approx_busiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which accounts appear in at least 0.5% of a month's postings."""
    return sketches.estimate_busiest_accounts(
        read_extract(spark, folder, tables.POSTINGS)
    )


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of postings that favours large amounts, with weights for extrapolation."""
    return sampling.draw_audit_sample(Ledger.from_extracts(spark, folder), seed)
