"""The one-pass gauge snapshot against the same gauges computed one operator at a time."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fleetpulse.functions import exact_money
from fleetpulse.operators import fleet, reports
from fleetpulse.operators.snapshot import metric_snapshot
from fleetpulse.plans.inputs import clean_events, profit_table

# The names that the alert rules read.
ALERT_NAMES = {
    "vehicles_by_status": "vehicle_profitability_status_count",
    "fleet_daily_earnings": "fleet_report_earnings",
    "fleet_daily_operating_cost": "fleet_report_operating_cost",
    "report_date_seconds": "fleet_report_date_seconds",
}
AS_OF = "2026-09-27T12:00:00Z"


def _labels(**kv):
    return json.dumps({k: v for k, v in sorted(kv.items()) if v is not None}, sort_keys=True)


def _expected(spark, data_dir):
    ev = clean_events(spark, data_dir, keep=["broker_ts"])
    prof = profit_table(spark, data_dir)
    out = {}
    for r in fleet.zone_state_counts(ev).collect():
        lab = _labels(zone=r.zone)
        out[("fleet_active_vehicles", lab)] = r.active_vehicles
        out[("fleet_idle_vehicles", lab)] = r.idle_vehicles
        out[("fleet_enroute_vehicles", lab)] = r.enroute_vehicles
        out[("fleet_on_trip_vehicles", lab)] = r.on_trip_vehicles
    earn = fleet.trip_final_fare(ev).groupBy("zone", "time_of_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_money("final_fare")).cast("double").alias("e")
    )
    for r in earn.collect():
        lab = _labels(time_of_day=r.time_of_day, zone=r.zone)
        out[("fleet_trips_total", lab)] = r.n
        out[("fleet_earnings", lab)] = r.e
    for r in reports.profitability_gauges(prof).collect():
        key = "status" if r.metric == "vehicles_by_status" else "vehicle_id"
        out[(ALERT_NAMES.get(r.metric, r.metric), _labels(**{key: r.label}))] = r.value
    for r in fleet.vehicle_idle_minutes(ev).collect():
        out[("vehicle_idle_minutes", _labels(vehicle_id=r.vehicle_id, zone=r.zone or "unknown"))] = r.idle_minutes
    (s,) = fleet.idle_summary(ev, 180).collect()
    out[("vehicles_idle_over_threshold", "{}")] = s.vehicles
    out[("idle_alert_threshold_minutes", "{}")] = 180.0
    (t,) = reports.telemetry_freshness(ev, AS_OF).collect()
    out[("telemetry_age_seconds", "{}")] = t.age_seconds
    out[("telemetry_recent_rows", "{}")] = t.recent_rows
    (rf,) = reports.report_freshness(prof, AS_OF).collect()
    out[("report_age_seconds", "{}")] = rf.age_seconds
    return out


def test_snapshot_equals_composed_gauges(spark, sf001):
    ev = clean_events(spark, sf001, keep=["broker_ts"])
    got_rows = metric_snapshot(ev, profit_table(spark, sf001), AS_OF).collect()
    got = {(r.metric, r.labels): r.value for r in got_rows}
    assert len(got) == len(got_rows)
    expected = _expected(spark, sf001)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)), k


def test_snapshot_without_telemetry(spark, sf001):
    ev = clean_events(spark, sf001, keep=["broker_ts"]).limit(0)
    rows = {(r.metric, r.labels): r.value for r in metric_snapshot(ev, profit_table(spark, sf001), AS_OF).collect()}
    assert rows[("telemetry_age_seconds", "{}")] == float("inf")
    assert rows[("vehicles_idle_over_threshold", "{}")] == 0
    assert rows[("telemetry_recent_rows", "{}")] == 0
