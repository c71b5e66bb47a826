"""Reports on turnover between and within ledger accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import month_start
from saldo.functions.money import sum_money
from saldo.plans.legs import convert_legs_to_rubles, convert_postings_to_rubles
from saldo.sources.ledger import Ledger


def build_correspondence_matrix(ledger: Ledger) -> DataFrame:
    """Count postings and sum their ruble amounts per month and pair of ledger accounts.

    A leg without an open account is grouped under a null ledger account and contributes no amount.
    """
    return (
        convert_postings_to_rubles(ledger)
        .groupBy(
            month_start("oper_date").alias("month"),
            "debet_ledger_account",
            "credit_ledger_account",
        )
        .agg(
            F.count("*").alias("postings"),
            sum_money("debet_rub").alias("debet_amount_rub"),
            sum_money("credit_rub").alias("credit_amount_rub"),
        )
    )


def rank_top_accounts(ledger: Ledger, places: int = 10) -> DataFrame:
    """Return the top accounts by monthly turnover in each ledger account, with their shares.

    One ledger account may contain most customer accounts. Spark keeps only each task's top N rows
    before the ranking shuffle, and the totals use a separate aggregation instead of a window, so
    no task has to hold an entire ledger account.
    """
    group_columns = ["month", "ledger_account"]
    turnovers = (
        convert_legs_to_rubles(ledger)
        .groupBy(
            month_start("oper_date").alias("month"), "ledger_account", "account_rk"
        )
        .agg(sum_money("amount_rub").alias("turnover_rub"))
    )
    totals = turnovers.groupBy(*group_columns).agg(
        F.sum("turnover_rub").cast("double").alias("total")
    )
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("turnover_rub"), "account_rk"
    )
    share = F.try_divide(F.col("turnover_rub").cast("double"), "total")
    return (
        turnovers.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(totals, group_columns)
        .select(
            *group_columns, "place", "account_rk", "turnover_rub", share.alias("share")
        )
    )
