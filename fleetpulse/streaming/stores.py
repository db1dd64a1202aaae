"""Ingest jobs: the telemetry event table and the expense table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.cleaning import clean_expenses, clean_telemetry
from fleetpulse.plans.inputs import EXPENSE_TOPIC, TELEMETRY_TOPIC
from fleetpulse.schemas import CLEAN_EVENT_COLUMNS, EVENT_TABLE, EXPENSE_COLUMNS, EXPENSE_TABLE
from fleetpulse.sources.compaction import merge_files
from fleetpulse.sources.messages import decode_expenses, decode_telemetry, read_landed_topic
from fleetpulse.sources.sinks import upsert_partitions
from fleetpulse.sources.tables import read_event_table, read_stored
from fleetpulse.streaming.common import job_dirs, run_to_end, start

EVENT_TABLE_COLUMNS = CLEAN_EVENT_COLUMNS + ["processed_at"]
EXPENSE_KEY = ["vehicle_id", "expense_date"]
ARRIVAL = ["broker_ts", "msg_offset"]


def stored_events(msgs: DataFrame) -> DataFrame:
    """Clean events as stored: stamped with ``processed_at`` and an ``event_date`` partition."""
    ev = clean_telemetry(decode_telemetry(msgs))
    return ev.withColumns(
        {"processed_at": F.current_timestamp(), "event_date": F.to_date("event_timestamp")}
    )


def start_telemetry_event_store(msgs: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append every clean event of the telemetry stream to the date-partitioned event table.

    The file sink commits each micro-batch exactly once through the checkpoint, so a
    restart neither loses nor repeats rows; an empty micro-batch writes no file.
    """
    return start(
        stored_events(msgs),
        checkpoint,
        available_now=available_now,
        sink_format="parquet",
        path=table,
        partition_by=["event_date"],
    )


def run_telemetry_event_store(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the landed telemetry topic into the event table and return its contents."""
    table, checkpoint = job_dirs(spark, "telemetry-events", table, checkpoint)
    msgs = read_landed_topic(spark, data_dir, TELEMETRY_TOPIC, streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_telemetry_event_store(msgs, table, checkpoint))
    return read_event_table(spark, table).select(*EVENT_TABLE_COLUMNS)


def compact_event_table(spark: SparkSession, table: str) -> None:
    """Keep events that were stored more than once only once, as first stored, in few files for each date.

    The stream may go on appending meanwhile, and a run that fails changes nothing.
    """
    merge_files(spark, table, EVENT_TABLE, "event_date", "processed_at")


def run_compact_event_table(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Bring the event table up to date with the landed telemetry topic, compact it, and return its contents."""
    table, checkpoint = job_dirs(spark, "telemetry-events", table, checkpoint)
    run_telemetry_event_store(spark, data_dir, table, checkpoint)
    compact_event_table(spark, table)
    return read_event_table(spark, table).select(*EVENT_TABLE_COLUMNS)


def merge_expense_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert one micro-batch of clean expenses (with arrival columns) into the table.

    The last arrival per vehicle and day wins, in the batch and against stored rows, so
    replaying a batch, or an older batch after a newer one, changes nothing.
    """
    upsert_partitions(spark, batch, table, EXPENSE_KEY, "expense_date", order=ARRIVAL)


def start_expense_store(msgs: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    spark = msgs.sparkSession
    clean = clean_expenses(decode_expenses(msgs), keep=ARRIVAL)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_expense_batch(spark, batch, table)

    return start(clean, checkpoint, available_now=available_now, foreach_batch=each_batch)


def read_expense_table(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table, EXPENSE_TABLE).select(*EXPENSE_COLUMNS)


def run_expense_store(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the landed expense topic into the expense table and return its contents."""
    table, checkpoint = job_dirs(spark, "expenses", table, checkpoint)
    msgs = read_landed_topic(spark, data_dir, EXPENSE_TOPIC, streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_expense_store(msgs, table, checkpoint))
    return read_expense_table(spark, table)
