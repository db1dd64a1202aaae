"""The incident report on made-up alerts, logs and requests, and publishing the expense table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.operators.incidents import incident_report
from fleetpulse.operators.timelines import fleet_time_use
from fleetpulse.plans.inputs import expense_table
from fleetpulse.plans.profitability import run_publish_expense_messages
from fleetpulse.sources.messages import read_landed_topic
from tests.builders import UTC


def noon(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 10, 1, 12, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def test_incident_report(spark):
    runs = [("a", "{}", 0, 2, 30), ("b", "{}", 25, 26, 31), ("quiet", "{}", 600, 601, 602), ("pending", "{}", 0, None, 30)]
    runs = [(a, labels, noon(p), f and noon(f), noon(t)) for a, labels, p, f, t in runs]
    alerts = spark.createDataFrame(runs, "alert string, labels string, pending_at timestamp, firing_at timestamp, last_true_at timestamp")
    records = [("y.log", 1, -5, "ERROR", "api", "boom"), ("x.log", 9, -5, "ERROR", "db", "slow"), ("x.log", 2, -5.01, "ERROR", "api", "before"),
               ("x.log", 3, 30, "ERROR", "api", "last"), ("x.log", 4, 21, "INFO", "web", "fine"), ("x.log", 5, 500, "error", None, "low")]
    logs = spark.createDataFrame(
        [(f, n, noon(m), level, s, e) for f, n, m, level, s, e in records],
        "log_file string, line_no long, ts timestamp, level string, service string, event string",
    )
    requests = spark.createDataFrame([(noon(m), s) for m, s in ((1, 500), (30, 503), (30, 404), (31, 500))], "ts timestamp, status int")
    report = incident_report(alerts, logs, requests)
    found = {r.alert: (r.error_records, r.first_error_service, r.first_error_event, r.failed_requests, r.silent_services) for r in report.collect()}
    assert found == {"a": (3, "db", "slow", 2, []), "b": (1, "api", "last", 2, ["db"]), "quiet": (0, None, None, 0, ["api", "db", "web"])}
    assert "Cartesian" not in report._jdf.queryExecution().toString()


def test_publishing_twice_keeps_the_expense_table(spark, sf001, tmp_path):
    topic = str(tmp_path)
    once = sorted(run_publish_expense_messages(spark, sf001, topic).collect())
    table = sorted(map(str, expense_table(spark, sf001).collect()))
    assert sorted(map(str, expense_table(spark, topic).collect())) == table
    before = sorted(map(str, read_landed_topic(spark, topic, "expense_msgs").collect()))
    twice = run_publish_expense_messages(spark, sf001, topic)
    assert twice.count() == 2 * len(once)
    assert set(before) < set(map(str, read_landed_topic(spark, topic, "expense_msgs").collect()))
    assert sorted(map(str, expense_table(spark, topic).collect())) == table
    for r in twice.groupBy("kafka_partition").agg(F.min("msg_offset"), F.max("msg_offset"), F.count_distinct("msg_offset"), F.count("*")).collect():
        assert (r[1], r[2] + 1, r[3]) == (0, r[4], r[4])


def test_time_use_splits_stretches_at_limits(spark):
    rows = [("v", "e1", noon(-1), "N", "idle"), ("v", "e2", noon(60 * 13), "N", "on_trip"), ("v", "e0", noon(60 * 13), "S", "idle"), ("v", "e3", noon(60 * 13 + 1), "N", "idle")]
    ev = spark.createDataFrame(rows, "vehicle_id string, event_id string, event_timestamp timestamp, zone string, status string")
    found = {(str(r.day)[8:], r.time_of_day): (r.idle_minutes, r.on_trip_minutes) for r in fleet_time_use(ev).collect()}
    assert found == {("01", "midday"): (241, 0), ("01", "evening_peak"): (240, 0), ("01", "night"): (240, 0), ("02", "night"): (60, 1)}
