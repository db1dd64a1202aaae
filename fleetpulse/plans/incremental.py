"""The daily incremental run: what arrived since the previous run, and which vehicle-days it changes.

A run adds its arrivals to the stored event and expense tables, recomputes the report days they
touch from these tables, and compares them with the stored profitability. The new and changed rows
are written down first and merged afterwards. So a run that stops at any point, or runs again, ends
with the same tables and returns the same rows.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money
from fleetpulse.operators.cleaning import clean_expenses, clean_telemetry
from fleetpulse.operators.profitability import reconcile_profitability
from fleetpulse.plans.inputs import EXPENSE_TOPIC, TELEMETRY_TOPIC
from fleetpulse.plans.profitability import upsert_profitability
from fleetpulse.schemas import EVENT_TABLE, EXPENSE_TABLE, PROFIT_COLUMNS, PROFIT_TABLE
from fleetpulse.session import new_work_dir
from fleetpulse.sources.messages import decode_expenses, decode_telemetry, read_landed_topic
from fleetpulse.sources.sinks import table_exists, write_partitioned
from fleetpulse.sources.tables import read_stored
from fleetpulse.streaming.stores import ARRIVAL, merge_expense_batch

COMPARED_AMOUNTS = ("earnings", "fuel_cost", "maintenance_cost", "distance_covered")
CHANGE_COLUMNS = [
    "vehicle_id", "report_date", "restated", "previous_earnings", "earnings",
    "previous_profit", "profit", "previous_status", "profitability_status",
]


class IncrementalTables(NamedTuple):
    """Where the runs keep their tables. ``events`` is partitioned by event date and run, ``expenses`` and
    ``profits`` by day, and ``changes`` has a folder for each run."""

    events: str
    expenses: str
    profits: str
    changes: str

    @classmethod
    def below(cls, folder: str) -> IncrementalTables:
        return cls(*(f"{folder.rstrip('/')}/{name}" for name in cls._fields))


def _run_name(until: dt.datetime) -> str:
    return until.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` (vehicle-days as ``reconcile_profitability`` gives them) that ``old`` lacks or has with other
    amounts or another service flag, with the old values: all columns of ``new`` plus ``restated``,
    ``previous_earnings``, ``previous_profit`` and ``previous_status``. Amounts are compared as exact decimals."""
    before = old.select(
        F.col("vehicle_id").alias("_vehicle"),
        F.col("report_date").alias("_date"),
        *[F.col(c).alias(f"_{c}") for c in (*COMPARED_AMOUNTS, "service_flag")],
        F.col("earnings").alias("previous_earnings"),
        F.col("profit").alias("previous_profit"),
        F.col("profitability_status").alias("previous_status"),
    )
    same = F.col("service_flag").eqNullSafe(F.col("_service_flag"))
    for amount in COMPARED_AMOUNTS:
        same = same & exact_money(amount).eqNullSafe(exact_money(f"_{amount}"))
    known = F.col("_vehicle").isNotNull()
    both = new.join(before, (F.col("vehicle_id") == F.col("_vehicle")) & (F.col("report_date") == F.col("_date")), "left")
    both = both.filter(~known | ~same).withColumn("restated", known)
    return both.select(*new.columns, "restated", "previous_earnings", "previous_profit", "previous_status")


def run_increment(
    spark: SparkSession,
    telemetry_msgs: DataFrame,
    expense_msgs: DataFrame,
    tables: IncrementalTables,
    until: dt.datetime,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Take in the messages that arrived from ``since`` (default: the beginning) until just before ``until``, and return
    the vehicle-days that they add or restate (``CHANGE_COLUMNS``).

    Runs must follow each other in time, and each starts where the one before ended. Late telemetry
    and corrected expenses restate days however old; days that no arrival touches are not read.
    """
    changes = f"{tables.changes}/run={_run_name(until)}"
    if not table_exists(spark, f"{changes}/_SUCCESS"):
        arrived = F.col("broker_ts") < F.lit(until)
        if since is not None:
            arrived = arrived & (F.col("broker_ts") >= F.lit(since))

        # A partition for each run: when the run is repeated, it replaces its own events only.
        events = clean_telemetry(decode_telemetry(telemetry_msgs.filter(arrived)))
        events = events.withColumns(
            {"processed_at": F.lit(until), "event_date": F.to_date("event_timestamp"), "run": F.lit(_run_name(until))}
        )
        write_partitioned(events, tables.events, ["event_date", "run"])
        expenses = clean_expenses(decode_expenses(expense_msgs.filter(arrived)), keep=ARRIVAL).checkpoint()
        merge_expense_batch(spark, expenses, tables.expenses)

        stored = read_stored(spark, tables.events, f"{EVENT_TABLE}, run string")
        of_run = stored.filter(F.col("run") == _run_name(until)).select("event_date")
        # A list of dates, at most one for each day of history. Partitions of other dates are not read.
        days = sorted({r[0] for r in of_run.union(expenses.select("expense_date")).distinct().collect()})
        new = reconcile_profitability(
            stored.filter(F.col("event_date").isin(days)),
            read_stored(spark, tables.expenses, EXPENSE_TABLE).filter(F.col("expense_date").isin(days)),
        )
        old = read_stored(spark, tables.profits, PROFIT_TABLE).filter(F.col("report_date").isin(days))
        changed_days(old, new).write.mode("overwrite").parquet(changes)
    found = spark.read.parquet(changes)
    upsert_profitability(spark, found.select(*PROFIT_COLUMNS), tables.profits, until)
    return found.select(*CHANGE_COLUMNS)


def run_incremental_profitability(
    spark: SparkSession, data_dir: str, run_at: str = "2026-09-26T00:30:00+00:00", folder: str | None = None
) -> DataFrame:
    """Vehicle-days that the run at ``run_at`` reports for the first time or restates, after one run a day earlier
    that took in everything before. The tables lie in ``folder``."""
    tables = IncrementalTables.below(folder or new_work_dir(spark, "incremental"))
    until = dt.datetime.fromisoformat(run_at)
    topics = [read_landed_topic(spark, data_dir, name) for name in (TELEMETRY_TOPIC, EXPENSE_TOPIC)]
    previous = until - dt.timedelta(days=1)
    run_increment(spark, *topics, tables, previous)
    return run_increment(spark, *topics, tables, until, since=previous)
