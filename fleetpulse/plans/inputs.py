"""Inputs shared by the jobs: decoded and cleaned topics, and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.cleaning import clean_expenses, clean_telemetry
from fleetpulse.operators.profitability import current_expenses
from fleetpulse.sources.messages import decode_expenses, decode_telemetry, read_landed_topic
from fleetpulse.sources.tables import read_table

TELEMETRY_TOPIC = "telemetry_msgs"
EXPENSE_TOPIC = "expense_msgs"


def decoded_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_telemetry(read_landed_topic(spark, data_dir, TELEMETRY_TOPIC))


def clean_events(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Clean telemetry events of the whole landed topic (repeats included)."""
    return clean_telemetry(decoded_telemetry(spark, data_dir), keep=keep)


def decoded_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_expenses(read_landed_topic(spark, data_dir, EXPENSE_TOPIC))


def clean_expense_rows(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return clean_expenses(decoded_expenses(spark, data_dir), keep=keep)


def expense_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expense table as the ingest job leaves it: the last arrival per vehicle-day."""
    return current_expenses(clean_expense_rows(spark, data_dir, keep=["broker_ts", "msg_offset"]))


def profit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_profit")


def metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")
