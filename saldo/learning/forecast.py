"""A forecast of each ledger account's daily debit turnover.

The forecast is the product of two learned components:

- the daily *volume* (the `business` column): the bank's average number of legs on that weekday,
  times a factor for special days such as paydays and month ends;
- the ledger account's *level*: its turnover per unit of volume. This is the weighted median over
  the training days, which minimises the absolute error and is robust to a single huge posting.

The legs are aggregated to one row per ledger account and day first; all windows run over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import explode_days
from saldo.functions.money import sum_money, coalesce_zero
from saldo.operators.lookup import lookup_join
from saldo.period import Period
from saldo.plans.legs import DEBIT, convert_legs_to_rubles
from saldo.schema import Field, Table
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import materialize

# Wages are paid on these days of the month, and the year begins with eight public holidays.
PAYDAYS = (10, 25)
NEW_YEAR_HOLIDAYS = 8

FORECAST_ERRORS = Table(
    "models",
    "turnover_forecast_errors",
    (
        Field("ledger_account", "string"),
        Field("forecast_error_rub", "double"),
        Field("baseline_error_rub", "double"),
    ),
)


def forecast_turnovers(
    ledger: Ledger, training_period: Period, horizon: Period
) -> DataFrame:
    """Forecast each day of `horizon` for every ledger account debited in the earlier `training_period`.

    Returns `forecast_rub` along with `actual_rub` and `baseline_rub`, the mean over the training days.
    """
    full_period = Period(training_period.first, horizon.last)
    daily_df = _aggregate_daily_debits(ledger, full_period, training_period)
    volume_df = _estimate_daily_volume(daily_df, training_period)
    daily_df = lookup_join(
        daily_df,
        volume_df,
        "on_date",
        dimension_rows=len(full_period.days),
        skewed=False,
    )

    in_training = training_period.contains("on_date")
    training_turnover = F.when(in_training, F.col("actual_rub"))
    ratio = training_turnover.cast("double") / F.col("business")
    weight = F.when(in_training, F.col("business"))
    ratio_window = Window.partitionBy("ledger_account").orderBy(ratio, "on_date")
    full_window = ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = F.min(F.when(F.col("is_upper_half"), ratio)).over(full_window)
    return (
        daily_df.withColumn(
            "is_upper_half",
            2 * F.sum(weight).over(ratio_window) >= F.sum(weight).over(full_window),
        )
        .select(
            "ledger_account",
            "on_date",
            "actual_rub",
            (F.greatest(level, F.lit(0.0)) * F.col("business")).alias("forecast_rub"),
            F.avg(training_turnover)
            .over(full_window)
            .cast("double")
            .alias("baseline_rub"),
        )
        .filter(horizon.contains("on_date"))
    )


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Sum the absolute forecast and baseline errors per ledger account; a null account is the grand total."""
    error_aggs = [
        F.sum(F.abs(F.col(f"{model}_rub") - F.col("actual_rub"))).alias(
            f"{model}_error_rub"
        )
        for model in ("forecast", "baseline")
    ]
    return forecast_df.rollup("ledger_account").agg(*error_aggs)


def _aggregate_daily_debits(
    ledger: Ledger, period: Period, training_period: Period
) -> DataFrame:
    """Return zero-filled `legs` and `actual_rub` for each day of `period` and ledger account debited in training."""
    debits_df = materialize(
        convert_legs_to_rubles(ledger, period, sides=[DEBIT])
        .groupBy("ledger_account", F.col("oper_date").alias("on_date"))
        .agg(F.count("*").alias("legs"), sum_money("amount_rub").alias("actual_rub"))
    )
    return (
        debits_df.filter(training_period.contains("on_date"))
        .select("ledger_account")
        .distinct()
        .withColumn("on_date", explode_days(F.lit(period.first), F.lit(period.last)))
        .join(debits_df, ["ledger_account", "on_date"], "left")
        .withColumns({name: coalesce_zero(name) for name in ("legs", "actual_rub")})
    )


def _estimate_daily_volume(daily_df: DataFrame, training_period: Period) -> DataFrame:
    """Estimate the number of legs per `on_date`. Add-one smoothing keeps the estimate positive."""
    day = F.col("on_date")
    day_type = (
        F.when(F.dayofyear(day) <= NEW_YEAR_HOLIDAYS, "holiday")
        .when(day == F.last_day(day), "month_end")
        .when(F.dayofmonth(day).isin(*PAYDAYS), "payday")
        .otherwise("ordinary")
    )
    in_training = training_period.contains("on_date")
    weekday_window = Window.partitionBy(F.dayofweek(day))
    day_type_window = (
        Window.partitionBy(day_type)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weekday_mean = F.avg(
        F.when(in_training & (day_type == "ordinary"), F.col("legs"))
    ).over(weekday_window)
    observed, expected = (
        coalesce_zero(F.sum(F.when(in_training, F.col(name))).over(day_type_window)) + 1
        for name in ("legs", "usual")
    )
    return (
        daily_df.groupBy(day)
        .agg(F.sum("legs").alias("legs"))
        .withColumn("usual", coalesce_zero(weekday_mean) + 1)
        .select(day, (F.col("usual") * observed / expected).alias("business"))
    )
