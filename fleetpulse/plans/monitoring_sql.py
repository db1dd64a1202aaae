"""Reference SQL (DuckDB dialect) for the request analytics and alert rules."""

NOTABLE_REQUESTS_SQL = """
SELECT request_id, timezone('UTC', ts) AS ts, method, path, status, duration_ms,
  CASE WHEN status >= 500 THEN 'ERROR' ELSE 'INFO' END AS level, duration_ms > 2000 AS slow
FROM api_requests WHERE NOT (path = '/metrics' AND status < 500 AND duration_ms <= 2000)
"""

REQUEST_COUNTS_SQL = """
SELECT method, path AS endpoint, status, count(*) AS requests FROM api_requests GROUP BY ALL
"""

REQUEST_LATENCY_HISTOGRAM_SQL = """
WITH bounds AS (
  SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]) AS le
),
pairs AS (
  SELECT method, path AS endpoint, count(*) AS count, sum(duration_ms / 1000.0) AS sum_seconds
  FROM api_requests GROUP BY ALL
)
SELECT p.method, p.endpoint, b.le,
  (SELECT count(*) FROM api_requests r
   WHERE r.method = p.method AND r.path = p.endpoint AND r.duration_ms / 1000.0 <= b.le) AS bucket,
  p.count, p.sum_seconds
FROM pairs p, bounds b
"""

REQUEST_HEALTH_SQL = """
SELECT time_bucket(INTERVAL '5 minutes', timezone('UTC', ts)) AS window_start, path AS endpoint,
  count(*) AS requests, count(*) / 300.0 AS rate_per_second,
  quantile_disc(duration_ms, 0.95) AS p95_ms,
  count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate
FROM api_requests GROUP BY ALL
"""

REQUEST_P95_EXACT_SQL = """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_start, path AS endpoint, count(*) AS requests,
  quantile_disc(duration_ms, 0.95) AS p95_ms
FROM api_requests GROUP BY ALL
"""

SAMPLES_CTE = """
WITH s AS (
  SELECT metric, labels, timezone('UTC', ts) AS ts, max(value) AS value FROM metric_samples GROUP BY ALL
)
"""

ALERT_TELEMETRY_STALE_SQL = SAMPLES_CTE + """
SELECT 'TelemetryDataStale' AS alert, labels, ts, value, 'critical' AS severity, 30 AS hold_seconds
FROM s WHERE metric = 'telemetry_age_seconds' AND NOT isnan(value) AND value > 60
"""

ALERT_REPORT_STALE_SQL = SAMPLES_CTE + """
SELECT 'ProfitabilityReportStale' AS alert, labels, ts, value, 'warning' AS severity, 60 AS hold_seconds
FROM s WHERE metric = 'report_age_seconds' AND NOT isnan(value) AND value > 900
"""

ALERT_VEHICLE_IDLE_SQL = SAMPLES_CTE + """
SELECT 'VehicleIdleTooLong' AS alert, labels, ts, value, 'warning' AS severity, 10 AS hold_seconds
FROM s WHERE metric = 'vehicle_idle_minutes' AND NOT isnan(value) AND value > 180
"""

ALERT_FLEET_IDLE_RATIO_SQL = SAMPLES_CTE + """
, t AS (
  SELECT ts, sum(value) FILTER (WHERE metric = 'fleet_idle_vehicles') AS i,
             sum(value) FILTER (WHERE metric = 'fleet_active_vehicles') AS a
  FROM s GROUP BY ts)
SELECT 'FleetIdleRatioHigh' AS alert, '{}' AS labels, ts, 100 * i / a AS value, 'warning' AS severity, 60 AS hold_seconds
FROM t WHERE i IS NOT NULL AND a > 0 AND 100 * i / a > 60
"""

ALERT_UNPROFITABLE_COUNT_SQL = SAMPLES_CTE + """
SELECT 'UnprofitableVehiclesHigh' AS alert, labels, ts, value, 'warning' AS severity, 10 AS hold_seconds
FROM s WHERE metric = 'vehicle_profitability_status_count'
  AND json_extract_string(labels, '$.status') = 'UNPROFITABLE' AND NOT isnan(value) AND value >= 5
"""

ALERT_FLEET_LOSS_SQL = SAMPLES_CTE + """
, t AS (
  SELECT ts, max(value) FILTER (WHERE metric = 'fleet_report_earnings') AS e,
             max(value) FILTER (WHERE metric = 'fleet_report_operating_cost') AS c
  FROM s WHERE labels = '{}' GROUP BY ts)
SELECT 'FleetDailyLoss' AS alert, '{}' AS labels, ts, e - c AS value, 'critical' AS severity, 10 AS hold_seconds
FROM t WHERE e IS NOT NULL AND c IS NOT NULL AND e - c < 0
"""

ALERT_SERVICE_DOWN_SQL = SAMPLES_CTE + """
SELECT CASE metric WHEN 'api_health' THEN 'APIHealthDown' WHEN 'database_health' THEN 'DatabaseUnavailable'
            ELSE 'APIDown' END AS alert,
  labels, ts, value, 'critical' AS severity, 15 AS hold_seconds
FROM s WHERE value = 0 AND (metric IN ('api_health', 'database_health')
  OR (metric = 'up' AND json_extract_string(labels, '$.job') = 'fleet-api'))
"""

# Parsed log records (without the free fields), shared by the log queries below.
LOG_RECORDS_CTE = r"""
WITH stripped AS (
  SELECT log_file, line_no, trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
  FROM app_logs
),
records AS (
  SELECT log_file, line_no,
    timezone('UTC', try_cast(json_extract_string(t, '$.ts') AS TIMESTAMPTZ)) AS ts,
    json_extract_string(t, '$.level') AS level,
    json_extract_string(t, '$.service') AS service,
    json_extract_string(t, '$.stage') AS stage,
    json_extract_string(t, '$.event') AS event
  FROM stripped
  WHERE starts_with(t, '{') AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND list_contains(json_keys(t), 'ts') AND list_contains(json_keys(t), 'event')
)
"""

LOG_TAIL_SQL = LOG_RECORDS_CTE + """
, kept AS (SELECT * FROM records WHERE ts IS NOT NULL ORDER BY ts DESC, log_file DESC, line_no DESC LIMIT 40)
SELECT CAST(row_number() OVER (ORDER BY ts, log_file, line_no) AS INTEGER) AS seq,
  log_file, line_no, ts, level, service, stage, event
FROM kept ORDER BY seq
"""

LOG_VIEWER_SQL = LOG_RECORDS_CTE + """
, kept AS (
  SELECT * FROM records WHERE ts IS NOT NULL AND ts >= TIMESTAMP '2026-09-27 23:55:00'
  ORDER BY ts DESC, log_file DESC, line_no DESC LIMIT 40
)
SELECT CAST(row_number() OVER (ORDER BY ts, log_file, line_no) AS INTEGER) AS seq,
  log_file, line_no, ts, level, service, stage, event
FROM kept ORDER BY seq
"""

LOG_VIEWER_WEEK_OF_ERRORS_SQL = LOG_RECORDS_CTE + """
, kept AS (
  SELECT * FROM records WHERE ts IS NOT NULL AND ts >= TIMESTAMP '2026-09-21 00:00:00' AND level = 'ERROR'
  ORDER BY ts DESC, log_file DESC, line_no DESC LIMIT 40
)
SELECT CAST(row_number() OVER (ORDER BY ts, log_file, line_no) AS INTEGER) AS seq,
  log_file, line_no, ts, level, service, stage, event
FROM kept ORDER BY seq
"""

# Each record's non-null extra fields as "key=value" in record order, cut to 110 characters.
LOG_DETAILS_SQL = LOG_RECORDS_CTE.replace(
    "    json_extract_string(t, '$.event') AS event\n", "    json_extract_string(t, '$.event') AS event,\n    t\n"
) + r"""
, pairs AS (
  SELECT log_file, line_no, ts, level, service, stage, event,
    list_transform(
      list_filter(json_keys(t), lambda k: k NOT IN ('ts', 'level', 'service', 'stage', 'event')
                  AND json_type(t, '$."' || k || '"') <> 'NULL'),
      lambda k: k || '=' || CASE WHEN json_type(t, '$."' || k || '"') = 'VARCHAR'
                            THEN json_extract_string(t, '$."' || k || '"')
                            ELSE CAST(json_extract(t, '$."' || k || '"') AS VARCHAR) END) AS kv
  FROM records WHERE ts IS NOT NULL
)
SELECT log_file, line_no, ts, level, service, stage, event,
  CASE WHEN length(array_to_string(kv, ' ')) > 110 THEN left(array_to_string(kv, ' '), 107) || '...'
       ELSE array_to_string(kv, ' ') END AS details
FROM pairs
"""

# Parsed log records with their non-null extra fields as a map of text values.
PARSE_LOGS_SQL = LOG_RECORDS_CTE.replace(
    "    json_extract_string(t, '$.event') AS event\n", "    json_extract_string(t, '$.event') AS event,\n    t\n"
) + r"""
SELECT log_file, line_no, ts, level, service, stage, event,
  map_from_entries(list_transform(
      list_filter(json_keys(t), lambda k: k NOT IN ('ts', 'level', 'service', 'stage', 'event')
                  AND json_type(t, '$."' || k || '"') <> 'NULL'),
      lambda k: struct_pack(key := k, value := CASE WHEN json_type(t, '$."' || k || '"') = 'VARCHAR'
                            THEN json_extract_string(t, '$."' || k || '"')
                            ELSE CAST(json_extract(t, '$."' || k || '"') AS VARCHAR) END))) AS fields
FROM records WHERE ts IS NOT NULL
"""

FILTER_LOGS_SQL = "SELECT * FROM (" + PARSE_LOGS_SQL + ") WHERE ts >= TIMESTAMP '2026-09-27 23:55:00'"
