"""Reconciliation, status rules, reports and the keyed upsert on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse.operators import reports
from fleetpulse.operators.profitability import reconcile_profitability
from fleetpulse.schemas import PROFIT_TABLE_COLUMNS
from fleetpulse.sources.sinks import upsert_partitions

DAY = dt.date(2026, 10, 4)
CALC = dt.datetime(2026, 10, 5, 0, 30)
PROFIT_SCHEMA = (
    "vehicle_id string, report_date date, earnings double, fuel_cost double, maintenance_cost double, "
    "operating_cost double, profit double, profit_margin double, distance_covered double, service_flag string, "
    "profitability_status string, calculated_at timestamp"
)


def _events(spark, rows):
    schema = "vehicle_id string, trip_id string, fare double, event_timestamp timestamp"
    return spark.createDataFrame(rows, schema)


def _expenses(spark, rows):
    schema = "vehicle_id string, expense_date date, fuel_cost double, maintenance_cost double, distance_covered double, service_flag string"
    return spark.createDataFrame(rows, schema)


def test_status_rules(spark):
    t = dt.datetime(2026, 10, 4, 9, 0)
    ev = _events(spark, [("B", "T1", 0.0, t), ("C", "T2", 10.0, t), ("D", "T3", 100.0, t), ("E", "T4", 50.0, t)])
    exp = _expenses(
        spark,
        [
            ("A", DAY, 0.0, 0.0, 1.0, "OK"),
            ("B", DAY, 5.0, 0.0, 1.0, "OK"),
            ("C", DAY, 10.0, 0.0, 1.0, None),
            ("D", DAY, 60.0, 30.0, 1.0, "SERVICE_REQUIRED"),
        ],
    )
    rows = {r.vehicle_id: r for r in reconcile_profitability(ev, exp).collect()}
    assert set(rows) == {"A", "B", "C", "D"}  # E has revenue but no expense row
    assert rows["A"].profitability_status == "PROFITABLE" and rows["A"].profit_margin is None
    assert rows["B"].profitability_status == "UNPROFITABLE"
    assert rows["C"].profitability_status == "AT_RISK" and rows["C"].service_flag == "OK"
    assert rows["D"].profitability_status == "PROFITABLE" and rows["D"].profit_margin == 10.0
    assert rows["D"].service_flag == "SERVICE_REQUIRED"


def _report_rows(spark):
    """Two vehicles with the same loss, one near break-even, and one with a row on two days."""
    return spark.createDataFrame(
        [
            ("van-d", DAY, 0.0, 20.0, 0.0, 20.0, -20.0, None, 9.0, "OK", "UNPROFITABLE", CALC),
            ("van-a", DAY, 40.0, 50.0, 10.0, 60.0, -20.0, -50.0, 90.0, "SERVICE_REQUIRED", "UNPROFITABLE", CALC),
            ("van-b", DAY, 80.0, 70.0, 6.0, 76.0, 4.0, 5.0, 120.0, "OK", "AT_RISK", CALC),
            ("van-c", DAY, 200.0, 50.0, 0.0, 50.0, 150.0, 75.0, 80.0, "OK", "PROFITABLE", CALC),
            ("van-c", DAY - dt.timedelta(days=1), 10.0, 1.0, 0.0, 1.0, 9.0, 90.0, 2.0, "OK", "PROFITABLE", CALC),
        ],
        PROFIT_SCHEMA,
    )


def test_daily_report(spark):
    (row,) = reports.daily_report(_report_rows(spark)).collect()
    assert (row.vehicles, row.profitable, row.at_risk, row.unprofitable) == (4, 1, 1, 2)
    assert row.unprofitable_vehicles == ["van-a", "van-d"] and row.at_risk_vehicles == ["van-b"]
    assert row.total_profit == 114.0


def test_empty_table_has_no_report(spark):
    empty = spark.createDataFrame([], PROFIT_SCHEMA)
    assert reports.daily_report(empty).count() == 0
    assert reports.profitability_gauges(empty).count() == 0
    (fresh,) = reports.report_freshness(empty, "2026-10-05T00:00:00Z").collect()
    assert fresh.age_seconds == float("inf")


def test_page_limit_and_rounding(spark):
    with pytest.raises(ValueError):
        reports.profitability_page(_report_rows(spark), 500)
    page = reports.profitability_page(_report_rows(spark), 5).collect()
    assert [r.report_date for r in page] == [DAY, DAY, DAY, DAY, DAY - dt.timedelta(days=1)]
    ranked = reports.least_profitable(_report_rows(spark)).collect()
    assert [(r.rank, r.vehicle_id) for r in ranked] == [(1, "van-a"), (2, "van-d"), (3, "van-b"), (4, "van-c")]


def test_rounding_half_away_from_zero(spark):
    rows = spark.createDataFrame(
        [("V", DAY, 101.456, 1.005, 0.0, 1.005, -2.675, None, 1.0, "OK", "PROFITABLE", CALC)], PROFIT_SCHEMA
    )
    (r,) = reports.least_profitable(rows).collect()
    assert (r.earnings, r.operating_cost, r.profit, r.profit_margin) == (101.46, 1.01, -2.68, None)


def test_upsert_replay_and_correction(spark, tmp_path):
    table = str(tmp_path / "profit")
    base = _report_rows(spark)
    upsert_partitions(spark, base, table, ["vehicle_id", "report_date"], "report_date")
    upsert_partitions(spark, base, table, ["vehicle_id", "report_date"], "report_date")
    first = sorted(spark.read.parquet(table).select(*PROFIT_TABLE_COLUMNS).collect())
    assert len(first) == 5
    fix = base.filter("vehicle_id = 'van-b' AND report_date = DATE'2026-10-04'").withColumn("profit", base.profit + 1)
    upsert_partitions(spark, fix, table, ["vehicle_id", "report_date"], "report_date")
    after = sorted(spark.read.parquet(table).select(*PROFIT_TABLE_COLUMNS).collect())
    changed = [(a, b) for a, b in zip(first, after) if a != b]
    assert len(after) == 5 and len(changed) == 1 and changed[0][1].profit == 5.0
