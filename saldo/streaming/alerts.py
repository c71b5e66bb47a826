"""Alerts on loads that started but did not finish in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from saldo import tables
from saldo.operators.upsert import merge_by_key
from saldo.schema import Field, Partition, Table
from saldo.sources.logs import (
    LOAD_FAILED,
    LOAD_STARTED,
    LOAD_SUCCEEDED,
    RUN_KEY,
    run_duration_seconds,
)
from saldo.sources.warehouse import Warehouse, get_affected_partitions
from saldo.streaming.batches import build_foreach_batch_writer

_RUN_FIELDS = tuple(map(tables.LOAD_LOG.field, (*RUN_KEY, "end_time")))
_MONTH_PARTITION = Partition(
    "start_month", "date", "trunc(CAST(start_time AS DATE), 'month')"
)

# Completed loads are retained too; otherwise a duplicate start event would raise their alert again.
KNOWN_LOADS = Table(
    "journal",
    "known_loads",
    (*_RUN_FIELDS, Field("has_started", "boolean")),
    key=tuple(RUN_KEY),
    partitions=(_MONTH_PARTITION,),
)
LOAD_ALERTS = Table(
    "logs",
    "load_alerts",
    (*_RUN_FIELDS, Field("state", "string")),
    key=tuple(RUN_KEY),
    partitions=(_MONTH_PARTITION,),
    scattered=True,
)


def build_load_alert_job(
    load_log_df: DataFrame, warehouse: Warehouse, slow_after_seconds: int = 300
) -> DataStreamWriter:
    """Build the job that maintains LOAD_ALERTS: loads that have not ended ('unfinished') or ran too long ('slow').

    Log events may arrive out of order. A success or failure event clears the load's 'unfinished'
    alert whenever it arrives.
    """
    status = F.col("status")
    events_df = (
        load_log_df.dropna(subset=RUN_KEY)
        .filter(status.isin(LOAD_STARTED, LOAD_SUCCEEDED, LOAD_FAILED))
        .select(
            *RUN_KEY,
            F.when(status != LOAD_STARTED, F.col("end_time")).alias("end_time"),
            (status == LOAD_STARTED).alias("has_started"),
        )
    )
    alert_state = F.when(F.isnull("end_time"), "unfinished").when(
        run_duration_seconds() > slow_after_seconds, "slow"
    )

    def aggregate_by_run(df: DataFrame) -> DataFrame:
        return df.groupBy(*RUN_KEY).agg(
            F.min("end_time").alias("end_time"),
            F.bool_or("has_started").alias("has_started"),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        months = get_affected_partitions(KNOWN_LOADS, batch_df)
        known_loads_df = warehouse.read_partitions(KNOWN_LOADS, months)
        warehouse.overwrite_touched(
            KNOWN_LOADS,
            merge_by_key(known_loads_df, batch_df, RUN_KEY, aggregate_by_run),
        )
        alerts_df = (
            warehouse.read_partitions(KNOWN_LOADS, months)
            .withColumn("state", alert_state)
            .filter("has_started AND state IS NOT NULL")
        )
        warehouse.replace(LOAD_ALERTS, alerts_df, [(month,) for month in months])

    return build_foreach_batch_writer(
        events_df, warehouse, "load_alerts", process_batch
    )
