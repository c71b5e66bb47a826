"""Controls on the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.running import RunningSum, assign_ordered_blocks, add_running_sums
from saldo.sources.logs import (
    LOAD_FAILED,
    LOAD_SUCCEEDED,
    RUN_KEY,
    TRANSFER_FAILED,
    TRANSFER_SUCCEEDED,
    run_duration_seconds,
)

SUCCESS_STATUSES = (LOAD_SUCCEEDED, TRANSFER_SUCCEEDED)
FAILURE_STATUSES = (LOAD_FAILED, TRANSFER_FAILED)


def build_run_history(load_log: DataFrame) -> DataFrame:
    """Return each run's outcome, record count, duration and number of consecutive prior unsuccessful runs.

    The outcome comes from the run's latest log row with a terminal status. The log may be heavily
    skewed toward one task, so failure streaks are counted with block-wise running sums.
    """
    status = F.col("status")
    outcome = F.when(status.isin(*SUCCESS_STATUSES), "success").when(
        status.isin(*FAILURE_STATUSES), "failure"
    )
    terminal_row = F.max_by(
        F.struct(outcome.alias("outcome"), "records_processed", "end_time"),
        F.when(outcome.isNotNull(), F.col("log_id")),
    )
    runs = (
        load_log.dropna(subset=RUN_KEY)
        .groupBy(*RUN_KEY)
        .agg(terminal_row.alias("closing"))
        .select(*RUN_KEY, "closing.*")
        .fillna({"outcome": "unfinished"})
    )

    # Gaps and islands: runs with the same number of prior successes form a series that a success ends.
    task_key = ["dag_id", "task_id"]
    success_flag = (F.col("outcome") == "success").cast("int")
    runs_with_series = add_running_sums(
        assign_ordered_blocks(runs, RUN_KEY),
        RUN_KEY,
        successes=RunningSum(success_flag, within=task_key),
    ).withColumn("series", F.col("successes") - success_flag)
    series_key = [*task_key, "series"]
    return add_running_sums(
        runs_with_series,
        [*series_key, "start_time"],
        place=RunningSum(F.lit(1), within=series_key),
    ).select(
        *RUN_KEY,
        "outcome",
        "records_processed",
        run_duration_seconds().alias("seconds"),
        (F.col("place") - 1).alias("failures_before"),
    )
