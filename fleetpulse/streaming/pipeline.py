"""The whole streaming side as one call: event table, fleet metrics and expense table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.sources.tables import follow_event_table
from fleetpulse.streaming.common import run_to_end
from fleetpulse.streaming.metrics import start_fleet_metrics_stream
from fleetpulse.streaming.stores import start_expense_store, start_telemetry_event_store


def start_pipeline(
    telemetry_msgs: DataFrame,
    expense_msgs: DataFrame,
    event_table: str,
    metrics_table: str,
    expense_table: str,
    checkpoint_root: str,
    available_now: bool = False,
    length: str = "5 minutes",
) -> list[StreamingQuery]:
    """Start the three ingest queries, each with its own checkpoint below ``checkpoint_root``.

    * events: decode, clean and append every clean telemetry event (exactly once);
    * metrics: windowed fleet metrics of the stored events, merged into the metrics table as windows close;
    * expenses: decode, clean and upsert the last arrival per vehicle and day.

    Messages are decoded and cleaned once: the metrics follow the event table, not the topic. With
    ``available_now`` they start when all events are stored.

    A restart with the same checkpoints resumes each backlog where it stopped.
    """
    root = checkpoint_root.rstrip("/")
    events = start_telemetry_event_store(telemetry_msgs, event_table, f"{root}/events", available_now)
    expenses = start_expense_store(expense_msgs, expense_table, f"{root}/expenses", available_now)
    if available_now:
        run_to_end(events)
    stored = follow_event_table(telemetry_msgs.sparkSession, event_table)
    metrics = start_fleet_metrics_stream(stored, metrics_table, f"{root}/metrics", length, available_now)
    return [events, metrics, expenses]
