"""Monitoring jobs: gauge snapshot, alert rules, component logs and API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import alerts, logs, requests
from fleetpulse.operators.incidents import incident_report
from fleetpulse.operators.snapshot import metric_snapshot
from fleetpulse.sources.logfiles import read_log_files
from fleetpulse.plans.inputs import api_requests, clean_events, log_lines, metric_samples, profit_table


def run_metric_snapshot(spark: SparkSession, data_dir: str, as_of="2026-09-27T12:00:00Z") -> DataFrame:
    """All business and freshness gauges at ``as_of`` as one long table."""
    return metric_snapshot(clean_events(spark, data_dir, keep=["broker_ts"]), profit_table(spark, data_dir), as_of)


def run_alert_telemetry_stale(spark: SparkSession, data_dir: str, threshold: float = 60) -> DataFrame:
    """Scrapes where telemetry is older than ``threshold`` seconds."""
    return alerts.alert_telemetry_stale(metric_samples(spark, data_dir), threshold)


def run_alert_report_stale(spark: SparkSession, data_dir: str, threshold: float = 900) -> DataFrame:
    """Scrapes where the profitability report is older than ``threshold`` seconds."""
    return alerts.alert_report_stale(metric_samples(spark, data_dir), threshold)


def run_alert_vehicle_idle(spark: SparkSession, data_dir: str, threshold: float = 180) -> DataFrame:
    """Scrapes where a vehicle has been idle longer than ``threshold`` minutes."""
    return alerts.alert_vehicle_idle(metric_samples(spark, data_dir), threshold)


def run_alert_fleet_idle_ratio(spark: SparkSession, data_dir: str, threshold: float = 60) -> DataFrame:
    """Scrapes where idle vehicles exceed ``threshold`` percent of active ones."""
    return alerts.alert_fleet_idle_ratio(metric_samples(spark, data_dir), threshold)


def run_alert_unprofitable_count(spark: SparkSession, data_dir: str, threshold: float = 5) -> DataFrame:
    """Scrapes with ``threshold`` or more unprofitable vehicles on the latest day."""
    return alerts.alert_unprofitable_count(metric_samples(spark, data_dir), threshold)


def run_alert_fleet_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrapes where the latest day's earnings are below its operating cost."""
    return alerts.alert_fleet_loss(metric_samples(spark, data_dir))


def run_alert_service_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrapes where the API, its database or the API scrape target is down."""
    return alerts.alert_service_down(metric_samples(spark, data_dir))


def run_alert_states(spark: SparkSession, data_dir: str, interval_seconds: float | None = None) -> DataFrame:
    """Pending and firing runs of every alert rule over the sample history."""
    return alerts.alert_states(metric_samples(spark, data_dir), interval_seconds)


def run_parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured records from the component log lines."""
    return logs.parse_logs(log_lines(spark, data_dir))


def run_filter_logs(
    spark: SparkSession,
    data_dir: str,
    as_of="2026-09-28T00:00:00Z",
    since_minutes: float = 5,
    level: str | None = None,
    service: str | None = None,
    stage: str | None = None,
    event: str | None = None,
) -> DataFrame:
    """Log records since a cut-off, at or above a level, matching service, stage and event."""
    return logs.filter_logs(run_parse_logs(spark, data_dir), as_of, since_minutes, level, service, stage, event)


def run_log_details(spark: SparkSession, data_dir: str, width: int = 110) -> DataFrame:
    """Each log record's extra fields as one line cut to ``width``."""
    return logs.log_details(run_parse_logs(spark, data_dir), width)


def run_log_tail(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """The last ``n`` log records by time, oldest first."""
    return logs.log_tail(run_parse_logs(spark, data_dir), n)


def run_log_viewer(
    spark: SparkSession,
    data_dir: str,
    files: list[str] | None = None,
    as_of="2026-09-28T00:00:00Z",
    since_minutes: float = 5,
    level: str | None = None,
    service: str | None = None,
    stage: str | None = None,
    event: str | None = None,
    n: int = 40,
) -> DataFrame:
    """The operator's log view: every component's log merged into one timeline, filtered
    and tailed. ``files`` picks component log files; a requested file that does not
    exist simply contributes nothing."""
    lines = log_lines(spark, data_dir)
    if files is not None:
        lines = lines.filter(lines["log_file"].isin(list(files)))
    merged = logs.parse_logs(lines)
    picked = logs.filter_logs(merged, as_of, since_minutes, level, service, stage, event)
    return logs.log_tail(picked, n)


def log_viewer_from_files(
    spark: SparkSession,
    paths: list[str],
    as_of="2026-09-28T00:00:00Z",
    since_minutes: float = 5,
    level: str | None = None,
    service: str | None = None,
    stage: str | None = None,
    event: str | None = None,
    n: int = 40,
) -> DataFrame:
    """The log view over raw component log files: each existing file is parsed, the
    components are merged into one timeline (missing files are skipped), filtered and
    tailed."""
    merged = logs.parse_logs(read_log_files(spark, paths))
    picked = logs.filter_logs(merged, as_of, since_minutes, level, service, stage, event)
    return logs.log_tail(picked, n)


def run_notable_requests(spark: SparkSession, data_dir: str, slow_ms: float = 2000.0) -> DataFrame:
    """Requests worth logging: all but fast, successful scrapes."""
    return requests.notable_requests(api_requests(spark, data_dir), slow_ms)


def run_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per method, endpoint and status."""
    return requests.request_counts(api_requests(spark, data_dir))


def run_request_latency_histogram(spark: SparkSession, data_dir: str, bounds=requests.DEFAULT_BOUNDS) -> DataFrame:
    """Cumulative latency histogram in seconds per method and endpoint."""
    return requests.request_latency_histogram(api_requests(spark, data_dir), bounds)


def run_request_health(spark: SparkSession, data_dir: str, length: str = "5 minutes") -> DataFrame:
    """Per window and endpoint: request rate, exact p95 latency and 5xx share."""
    return requests.request_health(api_requests(spark, data_dir), length)


def run_request_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p95 latency per endpoint and UTC hour."""
    return requests.request_p95_approx(api_requests(spark, data_dir))


def run_incident_report(spark: SparkSession, data_dir: str, lookback_seconds: int = 300) -> DataFrame:
    """What logs and API requests show around every alert that fired."""
    runs = alerts.alert_states(metric_samples(spark, data_dir))
    return incident_report(runs, logs.parse_logs(log_lines(spark, data_dir)), api_requests(spark, data_dir), lookback_seconds)
