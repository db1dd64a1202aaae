"""Reference SQL (DuckDB dialect) for the reports over the stored profitability table."""

LATEST_CTE = """
WITH latest AS (
  SELECT * FROM vehicle_profit WHERE report_date = (SELECT max(report_date) FROM vehicle_profit)
)
"""

LATEST_REPORT_ROWS_SQL = LATEST_CTE + "SELECT * FROM latest"

DAILY_REPORT_SQL = LATEST_CTE + """
SELECT max(report_date) AS report_date, count(*) AS vehicles,
  CAST(sum(round(CAST(earnings AS DECIMAL(18, 6)), 2)) AS DOUBLE) AS total_earnings,
  CAST(sum(round(CAST(operating_cost AS DECIMAL(18, 6)), 2)) AS DOUBLE) AS total_operating_cost,
  CAST(sum(round(CAST(profit AS DECIMAL(18, 6)), 2)) AS DOUBLE) AS total_profit,
  count(*) FILTER (WHERE profitability_status = 'PROFITABLE') AS profitable,
  count(*) FILTER (WHERE profitability_status = 'AT_RISK') AS at_risk,
  count(*) FILTER (WHERE profitability_status = 'UNPROFITABLE') AS unprofitable,
  coalesce(list(vehicle_id ORDER BY profit, vehicle_id) FILTER (WHERE profitability_status = 'UNPROFITABLE'), []) AS unprofitable_vehicles,
  coalesce(list(vehicle_id ORDER BY profit, vehicle_id) FILTER (WHERE profitability_status = 'AT_RISK'), []) AS at_risk_vehicles
FROM latest HAVING count(*) > 0
"""

LEAST_PROFITABLE_SQL = LATEST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY profit, vehicle_id) AS INTEGER) AS rank, vehicle_id,
  CAST(round(CAST(earnings AS DECIMAL(18, 6)), 2) AS DOUBLE) AS earnings,
  CAST(round(CAST(operating_cost AS DECIMAL(18, 6)), 2) AS DOUBLE) AS operating_cost,
  CAST(round(CAST(profit AS DECIMAL(18, 6)), 2) AS DOUBLE) AS profit,
  CAST(round(CAST(profit_margin AS DECIMAL(18, 6)), 2) AS DOUBLE) AS profit_margin,
  service_flag, profitability_status
FROM latest ORDER BY rank
"""

PROFITABILITY_PAGE_SQL = """
SELECT * FROM vehicle_profit ORDER BY report_date DESC, vehicle_id LIMIT 25
"""

ATTENTION = """
(service_flag IS DISTINCT FROM 'OK' OR profitability_status IN ('AT_RISK', 'UNPROFITABLE'))
"""

ATTENTION_LIST_SQL = f"""
SELECT vehicle_id, report_date, service_flag, profitability_status, profit, profit_margin
FROM vehicle_profit WHERE {ATTENTION} ORDER BY report_date DESC, vehicle_id
"""

LATEST_ATTENTION_LIST_SQL = LATEST_CTE + f"""
SELECT vehicle_id, report_date, service_flag, profitability_status, profit, profit_margin
FROM latest WHERE {ATTENTION} ORDER BY vehicle_id
"""

PROFIT_STATUS_COUNTS_SQL = """
SELECT report_date, profitability_status, count(*) AS vehicles FROM vehicle_profit GROUP BY ALL ORDER BY 1, 2
"""

PROFITABILITY_GAUGES_SQL = LATEST_CTE + """
, statuses AS (SELECT unnest(['PROFITABLE', 'AT_RISK', 'UNPROFITABLE']) AS s)
SELECT 'vehicle_profit' AS metric, vehicle_id AS label, profit AS value FROM latest
UNION ALL SELECT 'vehicle_profit_margin', vehicle_id, profit_margin FROM latest WHERE profit_margin IS NOT NULL
UNION ALL SELECT 'vehicles_by_status', s, CAST((SELECT count(*) FROM latest WHERE profitability_status = s) AS DOUBLE)
  FROM statuses WHERE EXISTS (SELECT 1 FROM latest)
UNION ALL SELECT 'vehicles_service_required', NULL, CAST(count(*) FILTER (WHERE service_flag = 'SERVICE_REQUIRED') AS DOUBLE)
  FROM latest HAVING count(*) > 0
UNION ALL SELECT 'fleet_daily_earnings', NULL, CAST(sum(CAST(earnings AS DECIMAL(18, 6))) AS DOUBLE) FROM latest HAVING count(*) > 0
UNION ALL SELECT 'fleet_daily_operating_cost', NULL, CAST(sum(CAST(operating_cost AS DECIMAL(18, 6))) AS DOUBLE) FROM latest HAVING count(*) > 0
UNION ALL SELECT 'report_date_seconds', NULL, CAST(epoch(CAST(max(report_date) AS TIMESTAMP)) AS DOUBLE) FROM latest HAVING count(*) > 0
"""

REPORT_FRESHNESS_SQL = """
SELECT TIMESTAMP '2026-09-23 06:00:00' AS as_of,
  coalesce((epoch_us(TIMESTAMP '2026-09-23 06:00:00') - epoch_us(max(timezone('UTC', calculated_at)))) / 1e6, 'inf'::DOUBLE) AS age_seconds
FROM vehicle_profit
"""

VEHICLE_PROFIT_TREND_SQL = """
SELECT vehicle_id, report_date, profit,
  CAST(sum(CAST(profit AS DECIMAL(18, 6))) OVER w AS DOUBLE) AS rolling_profit,
  count(*) OVER w AS days_reported,
  count(*) FILTER (WHERE profitability_status = 'UNPROFITABLE') OVER w AS unprofitable_days
FROM vehicle_profit
WINDOW w AS (PARTITION BY vehicle_id ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
