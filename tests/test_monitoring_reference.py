"""Request analytics and alert rules against their reference SQL at sf0.01."""

from __future__ import annotations

import pandas as pd
import pytest

from fleetpulse.plans import monitoring
from fleetpulse.plans import monitoring_sql as msql
from tests.frames import assert_same_rows, duck

CASES = [
    (monitoring.run_notable_requests, msql.NOTABLE_REQUESTS_SQL),
    (monitoring.run_request_counts, msql.REQUEST_COUNTS_SQL),
    (monitoring.run_request_latency_histogram, msql.REQUEST_LATENCY_HISTOGRAM_SQL),
    (monitoring.run_request_health, msql.REQUEST_HEALTH_SQL),
    (monitoring.run_alert_telemetry_stale, msql.ALERT_TELEMETRY_STALE_SQL),
    (monitoring.run_alert_report_stale, msql.ALERT_REPORT_STALE_SQL),
    (monitoring.run_alert_vehicle_idle, msql.ALERT_VEHICLE_IDLE_SQL),
    (monitoring.run_alert_fleet_idle_ratio, msql.ALERT_FLEET_IDLE_RATIO_SQL),
    (monitoring.run_alert_unprofitable_count, msql.ALERT_UNPROFITABLE_COUNT_SQL),
    (monitoring.run_alert_fleet_loss, msql.ALERT_FLEET_LOSS_SQL),
    (monitoring.run_alert_service_down, msql.ALERT_SERVICE_DOWN_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference(spark, sf001, job, reference):
    assert_same_rows(job(spark, sf001), duck(sf001, reference))


def test_p95_approx_rank_error_within_one_percent(spark, sf001):
    got = monitoring.run_request_p95_approx(spark, sf001).toPandas()
    reqs = duck(sf001, "SELECT date_trunc('hour', timezone('UTC', ts)) AS h, path, duration_ms FROM api_requests")
    exact = duck(sf001, msql.REQUEST_P95_EXACT_SQL)
    assert len(got) == len(exact)
    for row in got.itertuples(index=False):
        durations = sorted(reqs[(reqs.h == pd.Timestamp(row.hour_start)) & (reqs.path == row.endpoint)].duration_ms)
        n = len(durations)
        assert n == row.requests
        target = -(-95 * n // 100)
        allowed = -(-n // 100)
        ranks = [i + 1 for i, d in enumerate(durations) if d == row.p95_ms]
        assert ranks and min(abs(r - target) for r in ranks) <= allowed


@pytest.mark.parametrize(
    "job,reference,ordered",
    [
        (monitoring.run_log_tail, msql.LOG_TAIL_SQL, True),
        (monitoring.run_log_viewer, msql.LOG_VIEWER_SQL, True),
        (monitoring.run_log_details, msql.LOG_DETAILS_SQL, False),
        (monitoring.run_parse_logs, msql.PARSE_LOGS_SQL, False),
        (monitoring.run_filter_logs, msql.FILTER_LOGS_SQL, False),
    ],
    ids=["log_tail", "log_viewer", "log_details", "parse_logs", "filter_logs"],
)
def test_log_views_match_reference(spark, sf001, job, reference, ordered):
    assert_same_rows(job(spark, sf001), duck(sf001, reference), ordered=ordered)


def test_week_of_errors(spark, sf001):
    got = monitoring.run_log_viewer(spark, sf001, since_minutes=10080, level="ERROR")
    assert_same_rows(got, duck(sf001, msql.LOG_VIEWER_WEEK_OF_ERRORS_SQL), ordered=True)
    assert got.count() == 40
