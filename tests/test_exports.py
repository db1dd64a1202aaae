"""CSV exports, republished messages and date-partitioned backfills."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetpulse.operators.cleaning import clean_expenses
from fleetpulse.plans import backfill, profitability
from fleetpulse.plans.inputs import clean_events, expense_table, profit_table
from fleetpulse.sources.messages import decode_expenses
from fleetpulse.sources.tables import read_event_table


def test_encoded_expenses_decode_to_the_same_rows(spark, sf001):
    table = expense_table(spark, sf001)
    msgs = profitability.run_encode_expense_messages(spark, sf001).select(
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        "msg_key",
        "msg_value",
        F.current_timestamp().alias("broker_ts"),
    )
    back = clean_expenses(decode_expenses(msgs))
    assert sorted(back.collect()) == sorted(table.collect())
    keys = msgs.select(F.col("msg_key").cast("string").alias("k"), F.get_json_object(F.col("msg_value").cast("string"), "$.vehicle_id").alias("v"))
    assert keys.filter("k <> v").count() == 0


def test_report_csv_is_sorted_and_rerun_replaces_only_that_day(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    prof = profit_table(spark, sf001)
    first = profitability.export_profitability_report(spark, prof, "2026-09-21", out)
    rows = profitability.export_profitability_report(spark, prof, "2026-09-22", out).collect()
    assert [(r.profit, r.vehicle_id) for r in rows] == sorted((r.profit, r.vehicle_id) for r in rows)
    assert all(r.earnings == round(r.earnings, 2) for r in rows)
    day21 = os.path.join(out, "day=2026-09-21")
    before = sorted(os.listdir(day21))
    again = profitability.export_profitability_report(spark, prof, "2026-09-22", out).collect()
    assert again == rows and sorted(os.listdir(day21)) == before
    csvs = [f for f in os.listdir(os.path.join(out, "day=2026-09-22")) if f.endswith(".csv")]
    assert len(csvs) == 1
    with open(os.path.join(out, "day=2026-09-22", csvs[0])) as fh:
        assert fh.readline().strip().split(",")[:3] == ["vehicle_id", "report_date", "earnings"]
    assert first.count() > 0


def test_daily_partitions_rerun_is_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "events")
    first = sorted(backfill.run_telemetry_daily_partitions(spark, sf001, table).collect())
    second = sorted(backfill.run_telemetry_daily_partitions(spark, sf001, table).collect())
    assert first == second
    assert sum(r.rows for r in first) == clean_events(spark, sf001).count()
    assert all(isinstance(r.event_date, dt.date) for r in first)


def test_daily_run_gate_writes_nothing(spark, sf001, tmp_path):
    import pytest

    from fleetpulse.sources.sinks import write_partitioned
    from fleetpulse.sources.tables import read_table

    table, reports_dir = str(tmp_path / "profit"), str(tmp_path / "reports")
    write_partitioned(read_table(spark, sf001, "vehicle_profit"), table, "report_date")
    before = sorted(spark.read.parquet(table).collect())
    with pytest.raises(profitability.ExpensesIncomplete):
        profitability.run_daily_profitability_run(spark, sf001, table, expected=10**9, report_dir=reports_dir)
    assert sorted(spark.read.parquet(table).collect()) == before
    assert not os.path.exists(reports_dir)
    counts = profitability.run_daily_profitability_run(spark, sf001, table, report_dir=reports_dir).collect()
    assert sum(r.vehicles for r in counts) > 0 and os.path.exists(os.path.join(reports_dir, "day=2026-09-27"))


def test_one_day_from_the_event_table_equals_the_raw_topic(spark, sf001, tmp_path):
    table = str(tmp_path / "events")
    backfill.run_telemetry_daily_partitions(spark, sf001, table)
    stored = profitability.run_reconcile_profitability(spark, sf001, "2026-09-22", event_table=table)
    raw = profitability.run_reconcile_profitability(spark, sf001, "2026-09-22")
    assert sorted(stored.collect()) == sorted(raw.collect()) != []
    one_day = read_event_table(spark, table, "2026-09-22")
    assert all("event_date=2026-09-22" in f for f in one_day.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().toString()


def test_daily_partitions_of_no_events(spark, sf001, tmp_path):
    none = clean_events(spark, sf001).limit(0)
    assert backfill.telemetry_daily_partitions(spark, none, str(tmp_path / "events")).collect() == []
