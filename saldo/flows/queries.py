"""Entry points for running payment graph analyses on a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo import tables
from saldo.flows.groups import find_connected_accounts
from saldo.flows.rank import compute_pagerank
from saldo.flows.trace import trace_funds
from saldo.sources.files import read_extract
from saldo.sources.ledger import Ledger


def account_flow_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components, which can be reconciled independently."""
    return find_connected_accounts(read_extract(spark, folder, tables.POSTINGS))


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account's centrality in the payment graph using weighted PageRank."""
    return compute_pagerank(read_extract(spark, folder, tables.POSTINGS))


def funds_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts reachable by large transfers of unknown origin, with earliest date and minimum hops."""
    return trace_funds(Ledger.from_extracts(spark, folder))
