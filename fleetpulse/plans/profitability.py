"""Daily expense and profitability jobs: reconcile, upsert, report and export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import reports
from fleetpulse.operators.profitability import daily_expenses, reconcile_profitability
from fleetpulse.operators.timelines import telemetry_completeness
from fleetpulse.plans.inputs import (
    EXPENSE_TOPIC,
    clean_events,
    clean_expense_rows,
    decoded_expenses,
    expense_table,
    profit_table,
)
from fleetpulse.schemas import EXPENSE_COLUMNS, PROFIT_COLUMNS, PROFIT_TABLE, PROFIT_TABLE_COLUMNS
from fleetpulse.session import new_work_dir
from fleetpulse.sources.messages import encode_messages, publish_messages
from fleetpulse.sources.sinks import read_daily_csv, upsert_partitions, write_daily_csv
from fleetpulse.sources.tables import read_event_table, read_stored

PROFIT_KEY = ["vehicle_id", "report_date"]
EXPENSE_CSV_SCHEMA = (
    "expense_id string, vehicle_id string, fuel_cost double, maintenance_cost double, "
    "distance_covered double, service_flag string, expense_date date, generated_at timestamp"
)
REPORT_CSV_SCHEMA = (
    "vehicle_id string, report_date date, earnings double, fuel_cost double, maintenance_cost double, "
    "operating_cost double, profit double, profit_margin double, distance_covered double, "
    "service_flag string, profitability_status string"
)
DEFAULT_WEEK = [dt.date(2026, 9, 21) + dt.timedelta(days=i) for i in range(7)]


class ExpensesIncomplete(RuntimeError):
    """Raised when too few expense rows have landed for the report day."""


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _events_of(spark: SparkSession, data_dir: str, day, event_table: str | None) -> DataFrame:
    """Clean events that a report on ``day`` needs: that date's partition of the stored event
    table if there is one, else the whole raw topic."""
    return read_event_table(spark, event_table, day) if event_table else clean_events(spark, data_dir)


def run_decode_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expense message decoded into its eight raw fields, with broker position."""
    return decoded_expenses(spark, data_dir)


def run_clean_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid expense records with parsed dates."""
    return clean_expense_rows(spark, data_dir)


def run_daily_expenses(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Exact expense totals and service flag per vehicle and day, from the expense table."""
    d = daily_expenses(expense_table(spark, data_dir), day)
    return d.select(
        "vehicle_id",
        "expense_date",
        *[F.col(c).cast("double").alias(c) for c in ("fuel_cost", "maintenance_cost", "distance_covered")],
        "service_flag",
    )


def run_reconcile_profitability(
    spark: SparkSession, data_dir: str, day=None, event_table: str | None = None
) -> DataFrame:
    """Daily profit per vehicle from trip earnings and expenses (one ``day`` or all).

    With ``event_table``, stored events are read instead of the raw topic.
    """
    events = _events_of(spark, data_dir, day, event_table)
    return reconcile_profitability(events, expense_table(spark, data_dir), day)


def run_expense_completeness(
    spark: SparkSession, data_dir: str, days: list | None = None, expected: int = 25
) -> DataFrame:
    """Per requested day, whether enough expense rows landed to reconcile."""
    return reports.expense_completeness(spark, expense_table(spark, data_dir), days or DEFAULT_WEEK, expected)


def run_expense_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expense day, records and how many need service."""
    return reports.expense_batch_summary(expense_table(spark, data_dir))


def run_encode_expense_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense table rows as keyed JSON messages, ready to republish to the topic."""
    return encode_expenses(expense_table(spark, data_dir))


def encode_expenses(exp: DataFrame) -> DataFrame:
    """Expense rows as keyed messages that decode and clean to the same rows."""
    rows = exp.select(
        *[
            F.date_format(c, "yyyy-MM-dd").alias(c)
            if c == "expense_date"
            else F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(c)
            if c == "generated_at"
            else F.col(c)
            for c in EXPENSE_COLUMNS
        ]
    )
    return encode_messages(rows, "vehicle_id")


def run_publish_expense_messages(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish the expense table to the topic ``expense_msgs`` in ``topic_dir`` and read that topic back."""
    topic_dir = topic_dir or new_work_dir(spark, "published")
    publish_messages(spark, encode_expenses(expense_table(spark, data_dir)), topic_dir, EXPENSE_TOPIC)
    return clean_expense_rows(spark, topic_dir, keep=["kafka_partition", "msg_offset"]).select("kafka_partition", "msg_offset", *EXPENSE_COLUMNS)


def run_profitability_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reconciled vehicle-day with the telemetry behind it: events, and silence of the vehicle and of the fleet."""
    profits = reconcile_profitability(clean_events(spark, data_dir), expense_table(spark, data_dir))
    return telemetry_completeness(profits, clean_events(spark, data_dir))


def run_write_expense_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the expense table as one CSV folder per expense day and read it back."""
    out = out or new_work_dir(spark, "expense-csv")
    exp = expense_table(spark, data_dir)
    write_daily_csv(exp, out, "expense_date", EXPENSE_COLUMNS, sort=["vehicle_id"])
    return read_daily_csv(spark, out, EXPENSE_CSV_SCHEMA)


def write_profitability_reports(prof: DataFrame, days: list[dt.date], out: str) -> None:
    """Write a CSV report for each of ``days``: money rounded, worst rounded profit first.

    Rerunning for a day replaces that day's file only.
    """
    money = ["earnings", "fuel_cost", "maintenance_cost", "operating_cost", "profit", "profit_margin", "distance_covered"]
    rows = prof.filter(F.col("report_date").isin(days)).select(
        *[F.round(F.col(c), 2).alias(c) if c in money else F.col(c) for c in PROFIT_COLUMNS]
    )
    write_daily_csv(rows, out, "report_date", PROFIT_COLUMNS, sort=["profit", "vehicle_id"], one_file=True)


def export_profitability_report(
    spark: SparkSession, prof: DataFrame, day, out: str
) -> DataFrame:
    """Write one day's report CSV and read it back."""
    d = _day(day)
    write_profitability_reports(prof, [d], out)
    return read_daily_csv(spark, out, REPORT_CSV_SCHEMA, days=[d])


def run_export_profitability_report(
    spark: SparkSession, data_dir: str, day="2026-09-22", out: str | None = None
) -> DataFrame:
    out = out or new_work_dir(spark, "profitability-report")
    return export_profitability_report(spark, profit_table(spark, data_dir), day, out)


def upsert_profitability(spark: SparkSession, new_rows: DataFrame, table: str, as_of) -> DataFrame:
    """Merge reconciled rows into the profitability table at ``table``.

    A stored row with the same vehicle and report date is replaced in every column and
    stamped ``calculated_at = as_of``; other rows stay; only the touched report-date
    partitions are rewritten. Merging the same rows again changes nothing.
    """
    batch = new_rows.select(*PROFIT_COLUMNS, F.lit(_ts(as_of)).alias("calculated_at"))
    upsert_partitions(spark, batch, table, PROFIT_KEY, "report_date")
    return read_profit_table(spark, table)


def read_profit_table(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table, PROFIT_TABLE).select(*PROFIT_TABLE_COLUMNS)


def run_upsert_profitability(
    spark: SparkSession,
    data_dir: str,
    table: str,
    day="2026-09-22",
    as_of="2026-09-23T00:30:00Z",
    event_table: str | None = None,
) -> DataFrame:
    """Reconcile one day and merge it into the profitability table at ``table``.

    With ``event_table``, the stored events of that day are read instead of the raw topic.
    """
    events = _events_of(spark, data_dir, day, event_table)
    new = reconcile_profitability(events, expense_table(spark, data_dir), day)
    return upsert_profitability(spark, new, table, as_of)


def run_profitability_backfill(
    spark: SparkSession, data_dir: str, table: str, as_of="2026-09-28T12:00:00Z"
) -> DataFrame:
    """Reconcile every expense day in one run and merge all of them into ``table``."""
    new = reconcile_profitability(clean_events(spark, data_dir), expense_table(spark, data_dir), None)
    return upsert_profitability(spark, new, table, as_of)


def run_daily_profitability_run(
    spark: SparkSession,
    data_dir: str,
    table: str,
    day="2026-09-27",
    expected: int = 25,
    as_of=None,
    report_dir: str | None = None,
    event_table: str | None = None,
) -> DataFrame:
    """The daily batch job for one report day.

    Gates on expense arrival (fails and writes nothing when fewer than ``expected`` rows
    landed), reconciles the day, upserts it into ``table``, writes the day's CSV report
    and returns the day's status counts after the upsert. With ``event_table``, the stored
    events of that day are read instead of the raw topic.
    """
    d = _day(day)
    as_of = _ts(as_of) if as_of is not None else dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1, minutes=30)
    exp = expense_table(spark, data_dir)
    gate = reports.expense_completeness(spark, exp, [d], expected).first()
    if gate is None or not gate["complete"]:
        landed = 0 if gate is None else gate["landed"]
        raise ExpensesIncomplete(f"{landed} of {expected} expense rows landed for {d}")
    new = reconcile_profitability(_events_of(spark, data_dir, d, event_table), exp, d)
    table_df = upsert_profitability(spark, new, table, as_of)
    export_profitability_report(spark, table_df, d, report_dir or new_work_dir(spark, "profitability-report"))
    return reports.profit_status_counts(table_df, d).select("profitability_status", "vehicles")
