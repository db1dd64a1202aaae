"""Alert rules and alert runs on hand-built metric samples."""

from __future__ import annotations

import datetime as dt

from fleetpulse.operators import alerts

T0 = dt.datetime(2026, 9, 27, 0, 0, 0)
SCHEMA = "metric string, labels string, ts timestamp, value double"


def samples(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def s(sec):
    return T0 + dt.timedelta(seconds=sec)


def test_hold_time_pending_then_firing(spark):
    rows = [("telemetry_age_seconds", "{}", s(t), 100.0) for t in range(0, 35, 5)]
    rows.append(("telemetry_age_seconds", "{}", s(35), 10.0))
    (run,) = alerts.alert_states(samples(spark, rows)).collect()
    assert (run.alert, run.pending_at, run.firing_at, run.last_true_at, run.evaluations) == (
        "TelemetryDataStale",
        s(0),
        s(30),
        s(30),
        7,
    )


def test_missing_sample_ends_a_run(spark):
    rows = [("telemetry_age_seconds", "{}", s(t), 100.0) for t in (0, 5, 10, 20, 25, 30, 35, 40, 45, 50)]
    runs = sorted(alerts.alert_states(samples(spark, rows), interval_seconds=5).collect(), key=lambda r: r.pending_at)
    assert [(r.pending_at, r.firing_at, r.evaluations) for r in runs] == [(s(0), None, 3), (s(20), s(50), 7)]


def test_nan_and_exact_thresholds_do_not_fire(spark):
    rows = [
        ("telemetry_age_seconds", "{}", s(0), float("nan")),
        ("vehicle_idle_minutes", '{"vehicle_id": "V1", "zone": "unknown"}', s(0), 180.0),
        ("vehicle_idle_minutes", '{"vehicle_id": "V2", "zone": "Colombo_Northeast"}', s(0), 180.5),
    ]
    df = samples(spark, rows)
    assert alerts.alert_telemetry_stale(df).count() == 0
    assert [r.labels for r in alerts.alert_vehicle_idle(df).collect()] == ['{"vehicle_id": "V2", "zone": "Colombo_Northeast"}']


def test_fleet_rules_need_both_inputs(spark):
    rows = [
        ("fleet_idle_vehicles", '{"zone": "a"}', s(0), 7.0),
        ("fleet_idle_vehicles", '{"zone": "b"}', s(0), 0.0),
        ("fleet_active_vehicles", '{"zone": "a"}', s(0), 8.0),
        ("fleet_active_vehicles", '{"zone": "b"}', s(0), 2.0),
        ("fleet_idle_vehicles", '{"zone": "a"}', s(5), 7.0),
        ("fleet_report_earnings", "{}", s(0), 10.0),
        ("fleet_report_operating_cost", "{}", s(0), 12.5),
        ("fleet_report_earnings", "{}", s(5), 10.0),
        ("up", '{"job": "fleet-api"}', s(0), 0.0),
        ("up", '{"job": "spark-streaming"}', s(0), 0.0),
        ("api_health", "{}", s(0), 0.0),
    ]
    df = samples(spark, rows + rows[:1])  # a repeated scrape row is a copy
    (ratio,) = alerts.alert_fleet_idle_ratio(df).collect()
    assert (ratio.ts, ratio.value) == (s(0), 70.0)
    (loss,) = alerts.alert_fleet_loss(df).collect()
    assert (loss.ts, loss.value) == (s(0), -2.5)
    assert sorted(r.alert for r in alerts.alert_service_down(df).collect()) == ["APIDown", "APIHealthDown"]


def test_default_interval_is_smallest_gap(spark):
    rows = [("api_health", "{}", s(t), 1.0) for t in (0, 15, 30, 50)]
    rows += [("api_health", "{}", T0 + dt.timedelta(days=1, seconds=5), 1.0)]
    (row,) = alerts.evaluation_interval(samples(spark, rows)).collect()
    assert row.interval_seconds == 15.0


def test_runs_cross_midnight(spark):
    start = dt.datetime(2026, 9, 27, 23, 59, 30)
    rows = [("report_age_seconds", "{}", start + dt.timedelta(seconds=15 * i), 1000.0) for i in range(8)]
    rows.append(("report_age_seconds", "{}", start + dt.timedelta(seconds=15 * 8), 1.0))
    rows += [("report_age_seconds", "{}", start + dt.timedelta(seconds=15 * i), 1000.0) for i in (9, 10)]
    runs = sorted(alerts.alert_states(samples(spark, rows)).collect(), key=lambda r: r.pending_at)
    assert [(r.pending_at, r.last_true_at, r.firing_at, r.evaluations) for r in runs] == [
        (start, start + dt.timedelta(seconds=105), start + dt.timedelta(seconds=60), 8),
        (start + dt.timedelta(seconds=135), start + dt.timedelta(seconds=150), None, 2),
    ]


def _runs_in_python(evaluations, interval):
    out = []
    series = {}
    for e in evaluations:
        series.setdefault((e.alert, e.labels), []).append(e)
    for (alert, labels), rows in series.items():
        rows.sort(key=lambda e: e.ts)
        run, prev = None, None
        for e in rows:
            gap_ok = prev is not None and (e.ts - prev.ts).total_seconds() <= interval
            if e.is_true and run is not None and prev.is_true and gap_ok:
                run.append(e)
            elif e.is_true:
                run = [e]
                out.append((alert, labels, e.severity, run))
            else:
                run = None
            prev = e
    result = []
    for alert, labels, severity, run in out:
        pending = run[0].ts
        fired = [e.ts for e in run if (e.ts - pending).total_seconds() >= run[0].hold_seconds]
        result.append((alert, labels, severity, pending, run[-1].ts, fired[0] if fired else None, len(run)))
    return sorted(result, key=str)


def test_alert_states_match_a_sequential_scan(spark, sf001):
    from fleetpulse.plans.inputs import metric_samples

    df = metric_samples(spark, sf001)
    (interval,) = alerts.evaluation_interval(df).collect()
    expected = _runs_in_python(alerts.all_evaluations(df).collect(), interval.interval_seconds)
    got = sorted(
        (
            (r.alert, r.labels, r.severity, r.pending_at, r.last_true_at, r.firing_at, r.evaluations)
            for r in alerts.alert_states(df).collect()
        ),
        key=str,
    )
    assert got == expected and len(got) > 5
