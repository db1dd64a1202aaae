"""Batch backfills into date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.windows import fleet_metrics_windows
from fleetpulse.plans.inputs import clean_events
from fleetpulse.session import new_work_dir
from fleetpulse.sources.sinks import write_partitioned
from fleetpulse.sources.tables import read_event_table
from fleetpulse.streaming.metrics import upsert_fleet_metrics


def telemetry_daily_partitions(spark: SparkSession, ev: DataFrame, table: str) -> DataFrame:
    """Write clean events into ``table`` partitioned by UTC event date.

    Only the dates present in ``ev`` are replaced (dynamic overwrite), so a rerun leaves
    the same contents and other dates stay untouched. Returns rows written per date,
    counted from the table itself; the write reports which dates these are.
    """
    rows = ev.withColumn("event_date", F.to_date("event_timestamp"))
    seen = Observation()
    dates = F.array_join(F.collect_set(F.col("event_date").cast("string")), ",")
    write_partitioned(rows.observe(seen, dates.alias("dates")), table, "event_date")
    return (
        read_event_table(spark, table)
        .filter(F.col("event_date").cast("string").isin((seen.get["dates"] or "").split(",")))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("event_date")
    )


def run_telemetry_daily_partitions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Backfill the whole telemetry topic into the date-partitioned event table."""
    table = table or new_work_dir(spark, "telemetry-by-date")
    return telemetry_daily_partitions(spark, clean_events(spark, data_dir), table)


def run_upsert_fleet_metrics(spark: SparkSession, data_dir: str, table: str, length: str = "5 minutes") -> DataFrame:
    """Recompute the windowed metrics from all telemetry and merge them into ``table``."""
    return upsert_fleet_metrics(spark, fleet_metrics_windows(clean_events(spark, data_dir), length), table)
