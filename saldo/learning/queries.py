"""Entry points that train and apply the models on a folder of Parquet extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import QUARTER
from saldo.learning import forecast, overdrafts, segments, unusual
from saldo.marts.fill import fill_account_marts
from saldo.period import Period
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import materialize, new_path
from saldo.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def learn_account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save eight account usage segments, then assign each active account to one."""
    warehouse = Warehouse.scratch(spark)
    usage_df = materialize(segments.account_usage(Ledger.from_extracts(spark, folder)))
    warehouse.overwrite(segments.SEGMENT_MODEL, segments.fit_segments(usage_df))
    return segments.assign_segments(usage_df, warehouse.read(segments.SEGMENT_MODEL))


def learn_overdraft_risk(
    spark: SparkSession, folder: str, quarter: Period = QUARTER
) -> DataFrame:
    """Train on the quarter's first month end, then score the second for overdrafts in the third month."""
    first_month = Period.of_month(quarter.first)
    second_month = Period.of_month(first_month.day_after)
    ledger = Ledger.from_extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    fill_account_marts(ledger, warehouse, quarter, first=True)
    balances_df = overdrafts.read_daily_balances(ledger, warehouse, quarter)
    model_path = new_path(spark, "overdraft-model")
    overdrafts.train(
        overdrafts.build_candidate_features(balances_df, first_month), model_path
    )
    return overdrafts.score(
        overdrafts.build_candidate_features(balances_df, second_month), model_path
    )


def learn_turnover_forecast(
    spark: SparkSession, folder: str, quarter: Period = QUARTER
) -> DataFrame:
    """Forecast the quarter's last month from the preceding days, then save and log the errors."""
    warehouse = Warehouse.scratch(spark)
    horizon = Period.of_month(quarter.last)
    training = Period(quarter.first, horizon.eve)
    forecast_df = materialize(
        forecast.forecast_turnovers(
            Ledger.from_extracts(spark, folder), training, horizon
        )
    )
    warehouse.overwrite(
        forecast.FORECAST_ERRORS, forecast.compute_forecast_errors(forecast_df)
    )
    total_errors_df = warehouse.read(forecast.FORECAST_ERRORS).filter(
        "ledger_account IS NULL"
    )
    logger.info("absolute errors: %s", total_errors_df.drop("ledger_account").first())
    return forecast_df.drop("baseline_rub")


def learn_unusual_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Score each posting by how anomalous its amount, weekday and counterparty are for its account."""
    return unusual.score_postings(Ledger.from_extracts(spark, folder))
