"""Reference SQL (DuckDB dialect) for the expense and profitability jobs."""

from fleetpulse.plans.telemetry_sql import TELEMETRY_CTES

# Decoding, cleaning and the last-arrival expense table, as CTEs after the telemetry ones.
EXPENSE_CTES = TELEMETRY_CTES + r"""
, emsgs AS (
  SELECT kafka_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts,
         CASE WHEN json_valid(decode(msg_value)) AND json_type(decode(msg_value)) = 'OBJECT'
              THEN decode(msg_value) END AS j
  FROM expense_msgs
),
edecoded AS (
  SELECT kafka_partition, msg_offset, broker_ts,
    CASE WHEN json_type(j, '$.expense_id') = 'VARCHAR' THEN json_extract_string(j, '$.expense_id') END AS expense_id,
    CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id') END AS vehicle_id,
    CASE WHEN json_type(j, '$.fuel_cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.fuel_cost') AS DOUBLE) END AS fuel_cost,
    CASE WHEN json_type(j, '$.maintenance_cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.maintenance_cost') AS DOUBLE) END AS maintenance_cost,
    CASE WHEN json_type(j, '$.distance_covered') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.distance_covered') AS DOUBLE) END AS distance_covered,
    CASE WHEN json_type(j, '$.service_flag') = 'VARCHAR' THEN json_extract_string(j, '$.service_flag') END AS service_flag,
    CASE WHEN json_type(j, '$.expense_date') = 'VARCHAR' THEN json_extract_string(j, '$.expense_date') END AS expense_date,
    CASE WHEN json_type(j, '$.generated_at') = 'VARCHAR' THEN json_extract_string(j, '$.generated_at') END AS generated_at
  FROM emsgs
),
eclean AS (
  SELECT expense_id, vehicle_id, fuel_cost, maintenance_cost, distance_covered, service_flag,
    CAST(try_strptime(expense_date, '%Y-%m-%d') AS DATE) AS expense_date,
    timezone('UTC', try_cast(generated_at AS TIMESTAMPTZ)) AS generated_at,
    broker_ts, msg_offset
  FROM edecoded
  WHERE expense_id IS NOT NULL AND vehicle_id IS NOT NULL
    AND regexp_full_match(coalesce(expense_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(expense_date, '%Y-%m-%d') IS NOT NULL
    AND isfinite(fuel_cost) AND fuel_cost >= 0
    AND isfinite(maintenance_cost) AND maintenance_cost >= 0
    AND isfinite(distance_covered) AND distance_covered >= 0
),
store AS (
  SELECT expense_id, vehicle_id, fuel_cost, maintenance_cost, distance_covered, service_flag, expense_date, generated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, expense_date ORDER BY broker_ts DESC, msg_offset DESC) AS rn
        FROM eclean)
  WHERE rn = 1
),
dexp AS (
  SELECT vehicle_id, expense_date,
    sum(CAST(fuel_cost AS DECIMAL(18, 6))) AS fuel_cost,
    sum(CAST(maintenance_cost AS DECIMAL(18, 6))) AS maintenance_cost,
    sum(CAST(distance_covered AS DECIMAL(18, 6))) AS distance_covered,
    CASE WHEN bool_or(coalesce(service_flag = 'SERVICE_REQUIRED', false)) THEN 'SERVICE_REQUIRED' ELSE 'OK' END AS service_flag
  FROM store GROUP BY vehicle_id, expense_date
),
drev AS (
  SELECT vehicle_id, report_date, sum(CAST(revenue AS DECIMAL(18, 6))) AS earnings FROM daily_trips GROUP BY ALL
),
recon AS (
  SELECT d.vehicle_id, d.expense_date AS report_date,
    coalesce(r.earnings, 0) AS e, d.fuel_cost AS fu, d.maintenance_cost AS ma, d.distance_covered AS di, d.service_flag
  FROM dexp d LEFT JOIN drev r ON r.vehicle_id = d.vehicle_id AND r.report_date = d.expense_date
),
profit AS (
  SELECT vehicle_id, report_date, CAST(e AS DOUBLE) AS earnings, CAST(fu AS DOUBLE) AS fuel_cost,
    CAST(ma AS DOUBLE) AS maintenance_cost, CAST(fu + ma AS DOUBLE) AS operating_cost,
    CAST(e - fu - ma AS DOUBLE) AS profit,
    CASE WHEN e > 0 THEN CAST(e - fu - ma AS DOUBLE) / CAST(e AS DOUBLE) * 100 END AS profit_margin,
    CAST(di AS DOUBLE) AS distance_covered, service_flag,
    CASE WHEN e - fu - ma < 0 THEN 'UNPROFITABLE'
         WHEN e > 0 AND (e - fu - ma) * 10 < e THEN 'AT_RISK'
         ELSE 'PROFITABLE' END AS profitability_status
  FROM recon
)
"""

DECODED_EXPENSES_SQL = EXPENSE_CTES + "SELECT * FROM edecoded"

CLEAN_EXPENSES_SQL = EXPENSE_CTES + """
SELECT expense_id, vehicle_id, fuel_cost, maintenance_cost, distance_covered, service_flag, expense_date, generated_at
FROM eclean
"""

EXPENSE_TABLE_SQL = EXPENSE_CTES + "SELECT * FROM store"

DAILY_EXPENSES_SQL = EXPENSE_CTES + """
SELECT vehicle_id, expense_date, CAST(fuel_cost AS DOUBLE) AS fuel_cost,
  CAST(maintenance_cost AS DOUBLE) AS maintenance_cost, CAST(distance_covered AS DOUBLE) AS distance_covered, service_flag
FROM dexp
"""

RECONCILE_PROFITABILITY_SQL = EXPENSE_CTES + "SELECT * FROM profit"

EXPENSE_BATCH_SUMMARY_SQL = EXPENSE_CTES + """
SELECT expense_date, count(*) AS records, count(*) FILTER (WHERE service_flag = 'SERVICE_REQUIRED') AS service_required
FROM store GROUP BY 1 ORDER BY 1
"""

EXPENSE_COMPLETENESS_SQL = EXPENSE_CTES + """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-09-21', DATE '2026-09-28', INTERVAL 1 DAY) t(d)),
landed AS (SELECT expense_date AS day, count(*) AS landed FROM store GROUP BY 1)
SELECT days.day, coalesce(landed.landed, 0) AS landed, 25 AS expected, coalesce(landed.landed, 0) >= 25 AS complete
FROM days LEFT JOIN landed USING (day) ORDER BY days.day
"""

PROFITABILITY_BACKFILL_SQL = EXPENSE_CTES + """
SELECT * FROM (
  SELECT v.* FROM vehicle_profit v ANTI JOIN profit p USING (vehicle_id, report_date)
  UNION ALL
  SELECT p.*, TIMESTAMP '2026-09-28 12:00:00' AS calculated_at FROM profit p
)
"""

UPSERT_PROFITABILITY_SQL = EXPENSE_CTES + """
, newrows AS (SELECT * FROM profit WHERE report_date = DATE '2026-09-22')
SELECT * FROM (
  SELECT v.* FROM vehicle_profit v ANTI JOIN newrows p USING (vehicle_id, report_date)
  UNION ALL
  SELECT p.*, TIMESTAMP '2026-09-23 00:30:00' AS calculated_at FROM newrows p
)
"""

DAILY_PROFITABILITY_RUN_SQL = EXPENSE_CTES + """
, newrows AS (SELECT * FROM profit WHERE report_date = DATE '2026-09-27'),
after AS (
  SELECT v.vehicle_id, v.profitability_status FROM vehicle_profit v ANTI JOIN newrows p USING (vehicle_id, report_date)
  WHERE v.report_date = DATE '2026-09-27'
  UNION ALL SELECT vehicle_id, profitability_status FROM newrows
)
SELECT profitability_status, count(*) AS vehicles FROM after GROUP BY 1 ORDER BY 1
"""

EXPORT_PROFITABILITY_REPORT_SQL = """
SELECT vehicle_id, report_date,
  CAST(round(CAST(earnings AS DECIMAL(18, 6)), 2) AS DOUBLE) AS earnings,
  CAST(round(CAST(fuel_cost AS DECIMAL(18, 6)), 2) AS DOUBLE) AS fuel_cost,
  CAST(round(CAST(maintenance_cost AS DECIMAL(18, 6)), 2) AS DOUBLE) AS maintenance_cost,
  CAST(round(CAST(operating_cost AS DECIMAL(18, 6)), 2) AS DOUBLE) AS operating_cost,
  CAST(round(CAST(profit AS DECIMAL(18, 6)), 2) AS DOUBLE) AS profit,
  CAST(round(CAST(profit_margin AS DECIMAL(18, 6)), 2) AS DOUBLE) AS profit_margin,
  CAST(round(CAST(distance_covered AS DECIMAL(18, 6)), 2) AS DOUBLE) AS distance_covered,
  service_flag, profitability_status
FROM vehicle_profit WHERE report_date = DATE '2026-09-22'
ORDER BY round(CAST(profit AS DECIMAL(18, 6)), 2), vehicle_id
"""

PROFITABILITY_COMPLETENESS_SQL = EXPENSE_CTES + """,
points AS (
  SELECT DISTINCT vehicle_id, CAST(event_timestamp AS DATE) AS day, event_timestamp AS t FROM ev
),
limits AS (
  SELECT * FROM points
  UNION ALL SELECT DISTINCT vehicle_id, day, CAST(day AS TIMESTAMP) FROM points
  UNION ALL SELECT DISTINCT vehicle_id, day, CAST(day + 1 AS TIMESTAMP) FROM points
),
vehicles AS (
  SELECT vehicle_id, day, max(gap) AS silent FROM (
    SELECT vehicle_id, day, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY vehicle_id, day ORDER BY t)) AS gap FROM limits)
  GROUP BY ALL
),
fleet AS (
  SELECT day, max(gap) AS silent FROM (SELECT day, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY day ORDER BY t)) AS gap FROM limits)
  GROUP BY ALL
),
counts AS (
  SELECT vehicle_id, CAST(event_timestamp AS DATE) AS day, count(DISTINCT event_id) AS events FROM ev GROUP BY ALL
)
SELECT p.vehicle_id, report_date, profit, profitability_status, coalesce(events, 0) AS events,
       coalesce(v.silent / 6e7, 1440) AS vehicle_silent_minutes, coalesce(f.silent / 6e7, 1440) AS fleet_silent_minutes
FROM profit p
LEFT JOIN counts c ON c.vehicle_id = p.vehicle_id AND c.day = report_date
LEFT JOIN vehicles v ON v.vehicle_id = p.vehicle_id AND v.day = report_date
LEFT JOIN fleet f ON f.day = report_date
"""
