"""The whole platform in one call: ingest both topics, then reconcile and report every complete day.

Each stream keeps its own checkpoint and the daily step only reads stored tables, merges by key and
replaces whole report files. So a run may stop at any point: the next one goes on where the streams
stopped and ends with the same tables.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money
from fleetpulse.operators.profitability import AT_RISK, PROFITABLE, UNPROFITABLE, reconcile_profitability
from fleetpulse.plans.inputs import EXPENSE_TOPIC, TELEMETRY_TOPIC
from fleetpulse.plans.profitability import upsert_profitability, write_profitability_reports
from fleetpulse.session import checkpoint_root, new_work_dir, use_rocksdb_state_store
from fleetpulse.sources.messages import read_landed_topic
from fleetpulse.sources.tables import read_event_table
from fleetpulse.streaming.common import run_to_end
from fleetpulse.streaming.pipeline import start_pipeline
from fleetpulse.streaming.stores import read_expense_table

STATUS_COLUMNS = {"profitable": PROFITABLE, "at_risk": AT_RISK, "unprofitable": UNPROFITABLE}


class PlatformTables(NamedTuple):
    """Where the platform keeps its tables, the daily CSV reports and the checkpoints of its streams."""

    events: str
    metrics: str
    expenses: str
    profits: str
    reports: str
    checkpoints: str


def report_complete_days(spark: SparkSession, tables: PlatformTables, as_of: dt.datetime, expected: int = 25) -> DataFrame:
    """Reconcile every day with at least ``expected`` stored expense rows, merge the result into the profitability table
    and write the day's report; then one row for each day with stored events or expenses.

    All complete days are reconciled by one job from the stored tables. An incomplete day is left
    alone; its counts are 0 and its money null.
    """
    checkpoint_root(spark)
    events, expenses = read_event_table(spark, tables.events), read_expense_table(spark, tables.expenses)
    landed = expenses.groupBy(F.col("expense_date").alias("report_date")).agg(F.count("*").alias("expenses")).checkpoint()
    # A list of dates, at most one for each day of history. Partitions of other dates are not read.
    days = [r[0] for r in landed.filter(F.col("expenses") >= expected).select("report_date").collect()]
    reconciled = reconcile_profitability(
        events.filter(F.col("event_date").isin(days)), expenses.filter(F.col("expense_date").isin(days))
    ).checkpoint()
    if days:
        write_profitability_reports(upsert_profitability(spark, reconciled, tables.profits, as_of), days, tables.reports)
    results = reconciled.groupBy("report_date").agg(
        *[F.count_if(F.col("profitability_status") == status).alias(name) for name, status in STATUS_COLUMNS.items()],
        *[F.sum(exact_money(c)).cast("double").alias(c) for c in ("earnings", "profit")],
    )
    stored = events.groupBy(F.col("event_date").alias("report_date")).agg(F.count("*").alias("events"))
    rows = stored.join(landed, "report_date", "full").join(results, "report_date", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "expenses")]
    complete = F.coalesce(F.col("expenses") >= expected, F.lit(False)).alias("complete")
    return rows.select("report_date", *counts, complete, *[F.coalesce(c, F.lit(0)).alias(c) for c in STATUS_COLUMNS], "earnings", "profit")


def run_platform(
    spark: SparkSession,
    telemetry_msgs: DataFrame,
    expense_msgs: DataFrame,
    tables: PlatformTables,
    as_of: dt.datetime,
    expected: int = 25,
) -> DataFrame:
    """Read both message streams to their end into the event, metrics and expense tables, then report all complete days."""
    use_rocksdb_state_store(spark)
    streams = start_pipeline(
        telemetry_msgs, expense_msgs, tables.events, tables.metrics, tables.expenses, tables.checkpoints, available_now=True
    )
    for stream in streams:
        run_to_end(stream)
    return report_complete_days(spark, tables, as_of, expected)


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    metrics_table: str,
    profit_table: str,
    folder: str | None = None,
    as_of: str = "2026-09-28T12:00:00+00:00",
    expected: int = 25,
) -> DataFrame:
    """``run_platform`` on the landed topics of ``data_dir``. New tables, reports and checkpoints lie in ``folder``; give the
    same one again to go on from there."""
    folder = folder or new_work_dir(spark, "platform")
    tables = PlatformTables(
        f"{folder}/events", metrics_table, f"{folder}/expenses", profit_table, f"{folder}/reports", f"{folder}/checkpoints"
    )
    topics = [read_landed_topic(spark, data_dir, name, streaming=True) for name in (TELEMETRY_TOPIC, EXPENSE_TOPIC)]
    return run_platform(spark, *topics, tables, dt.datetime.fromisoformat(as_of), expected)
