"""Reference SQL (DuckDB dialect) for the telemetry jobs, used to test them.

Each constant is a complete query over the landed tables registered as views under
their own names. Timestamps are returned as UTC without a zone.
"""

# Decoding and cleaning of the telemetry topic, shared as leading CTEs.
TELEMETRY_CTES = r"""
WITH msgs AS (
  SELECT kafka_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts,
         CASE WHEN json_valid(decode(msg_value)) AND json_type(decode(msg_value)) = 'OBJECT'
              THEN decode(msg_value) END AS j
  FROM telemetry_msgs
),
decoded AS (
  SELECT kafka_partition, msg_offset, broker_ts,
    CASE WHEN json_type(j, '$.trip_id') = 'VARCHAR' THEN json_extract_string(j, '$.trip_id') END AS trip_id,
    CASE WHEN json_type(j, '$.driver_id') = 'VARCHAR' THEN json_extract_string(j, '$.driver_id') END AS driver_id,
    CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id') END AS vehicle_id,
    CASE WHEN json_type(j, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(j, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lon') AS DOUBLE) END AS lon,
    CASE WHEN json_type(j, '$.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.speed') AS DOUBLE) END AS speed,
    CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
    CASE WHEN json_type(j, '$.fare') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.fare') AS DOUBLE) END AS fare,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp"
  FROM msgs
),
norm AS (
  SELECT *,
    timezone('UTC', try_cast("timestamp" AS TIMESTAMPTZ)) AS ets,
    lower(trim(status, ' ')) AS st,
    trim(vehicle_id, ' ') AS vid,
    trim(driver_id, ' ') AS did,
    coalesce(fare, 0) AS f,
    coalesce(speed, 0) AS sp
  FROM decoded
),
ev AS (
  SELECT
    sha256(vid || '|' || "timestamp" || '|' || coalesce(trip_id, '') || '|' || st) AS event_id,
    trip_id, did AS driver_id, vid AS vehicle_id, lat AS latitude, lon AS longitude, sp AS speed,
    st AS status, f AS fare,
    'Colombo_' || CASE WHEN lat >= 6.9271 THEN 'North' ELSE 'South' END
               || CASE WHEN lon >= 79.8612 THEN 'east' ELSE 'west' END AS zone,
    CASE WHEN hour(ets) >= 6 AND hour(ets) < 10 THEN 'morning_peak'
         WHEN hour(ets) >= 10 AND hour(ets) < 16 THEN 'midday'
         WHEN hour(ets) >= 16 AND hour(ets) < 20 THEN 'evening_peak'
         ELSE 'night' END AS time_of_day,
    ets AS event_timestamp,
    broker_ts, kafka_partition, msg_offset
  FROM norm
  WHERE vid IS NOT NULL AND length(vid) > 0 AND ets IS NOT NULL
    AND st IN ('idle', 'enroute', 'on_trip')
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND isfinite(sp) AND sp >= 0 AND isfinite(f) AND f >= 0
),
latest AS (
  SELECT vehicle_id, zone, status, event_timestamp AS last_seen_at, event_id
  FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
          ORDER BY event_timestamp DESC, event_id DESC, zone DESC, status DESC) AS rn FROM ev)
  WHERE rn = 1
),
trips AS (
  SELECT trip_id, vehicle_id, zone, time_of_day, fare AS final_fare, event_timestamp AS fare_at
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id
          ORDER BY fare DESC, event_timestamp DESC, event_id DESC, zone DESC) AS rn
        FROM ev WHERE trip_id IS NOT NULL AND trip_id <> '')
  WHERE rn = 1
),
active AS (
  SELECT vehicle_id, max(event_timestamp) AS last_active_at FROM ev
  WHERE status IN ('enroute', 'on_trip') GROUP BY vehicle_id
),
idle AS (
  SELECT l.vehicle_id, l.zone, l.status, l.last_seen_at, a.last_active_at AS idle_since,
    CASE WHEN l.status = 'idle' AND a.last_active_at IS NOT NULL
         THEN (epoch_us(l.last_seen_at) - epoch_us(a.last_active_at)) / 60000000.0 ELSE 0.0 END AS idle_minutes
  FROM latest l LEFT JOIN active a USING (vehicle_id)
),
zone_states AS (
  SELECT zone, count(*) AS active_vehicles,
    count(*) FILTER (WHERE status = 'idle') AS idle_vehicles,
    count(*) FILTER (WHERE status = 'enroute') AS enroute_vehicles,
    count(*) FILTER (WHERE status = 'on_trip') AS on_trip_vehicles
  FROM latest GROUP BY zone
),
daily_trips AS (
  SELECT vehicle_id, trip_id, CAST(event_timestamp AS DATE) AS report_date, max(fare) AS revenue
  FROM ev WHERE trip_id IS NOT NULL AND trip_id <> ''
  GROUP BY ALL
),
win_trips AS (
  SELECT time_bucket(INTERVAL '5 minutes', event_timestamp) AS window_start,
         time_bucket(INTERVAL '5 minutes', event_timestamp) + INTERVAL '5 minutes' AS window_end,
         zone, time_of_day, trip_id, max(fare) AS max_fare
  FROM ev WHERE trip_id IS NOT NULL GROUP BY ALL
),
win_vehicles AS (
  SELECT window_start, window_end, zone, time_of_day, vehicle_id, status FROM (
    SELECT time_bucket(INTERVAL '5 minutes', event_timestamp) AS window_start,
           time_bucket(INTERVAL '5 minutes', event_timestamp) + INTERVAL '5 minutes' AS window_end,
           zone, time_of_day, vehicle_id, status,
           row_number() OVER (PARTITION BY time_bucket(INTERVAL '5 minutes', event_timestamp), zone, time_of_day, vehicle_id
                              ORDER BY event_timestamp DESC, event_id DESC, status DESC) AS rn
    FROM ev) WHERE rn = 1
),
win_earnings AS (
  SELECT window_start, window_end, zone, time_of_day, count(*) AS trips,
         CAST(sum(CAST(max_fare AS DECIMAL(18, 6))) AS DOUBLE) AS earnings
  FROM win_trips GROUP BY ALL
),
win_states AS (
  SELECT window_start, window_end, zone, time_of_day, count(*) AS active_vehicles,
    count(*) FILTER (WHERE status = 'idle') AS idle_vehicles,
    count(*) FILTER (WHERE status = 'enroute') AS enroute_vehicles,
    count(*) FILTER (WHERE status = 'on_trip') AS on_trip_vehicles
  FROM win_vehicles GROUP BY ALL
)
"""

DECODED_TELEMETRY_SQL = TELEMETRY_CTES + """
SELECT kafka_partition, msg_offset, broker_ts, trip_id, driver_id, vehicle_id, lat, lon, speed, status, fare, "timestamp"
FROM decoded
"""

CLEAN_TELEMETRY_SQL = TELEMETRY_CTES + """
SELECT event_id, trip_id, driver_id, vehicle_id, latitude, longitude, speed, status, fare, zone, time_of_day, event_timestamp
FROM ev
"""

LATEST_VEHICLE_STATE_SQL = TELEMETRY_CTES + "SELECT * FROM latest"

TRIP_FINAL_FARE_SQL = TELEMETRY_CTES + "SELECT * FROM trips"

ZONE_STATE_COUNTS_SQL = TELEMETRY_CTES + "SELECT * FROM zone_states"

ZONE_ACTIVITY_SQL = TELEMETRY_CTES + """
SELECT zone, count(*) AS trips, CAST(sum(CAST(final_fare AS DECIMAL(18, 6))) AS DOUBLE) AS earnings
FROM trips GROUP BY zone
"""

FLEET_UTILIZATION_SQL = TELEMETRY_CTES + """
, act AS (SELECT zone, count(*) AS trips, sum(CAST(final_fare AS DECIMAL(18, 6))) AS earnings FROM trips GROUP BY zone)
SELECT s.zone, s.active_vehicles, s.idle_vehicles, s.enroute_vehicles, s.on_trip_vehicles,
  CASE WHEN s.active_vehicles > 0
       THEN CAST(round(CAST(s.idle_vehicles AS DECIMAL(18, 0)) / CAST(s.active_vehicles AS DECIMAL(18, 0)), 4) AS DOUBLE)
       ELSE 0.0 END AS idle_ratio,
  coalesce(a.trips, 0) AS trips, coalesce(CAST(a.earnings AS DOUBLE), 0.0) AS earnings
FROM zone_states s LEFT JOIN act a USING (zone)
ORDER BY s.zone
"""

FLEET_EARNINGS_SQL = TELEMETRY_CTES + """
SELECT zone, time_of_day, count(*) AS trips,
       CAST(round(sum(CAST(final_fare AS DECIMAL(18, 6))), 2) AS DOUBLE) AS earnings
FROM trips GROUP BY zone, time_of_day ORDER BY zone, time_of_day
"""

LAST_ACTIVE_SQL = TELEMETRY_CTES + "SELECT * FROM active"

VEHICLE_IDLE_MINUTES_SQL = TELEMETRY_CTES + "SELECT * FROM idle ORDER BY idle_minutes DESC, vehicle_id"

IDLE_VEHICLES_SQL = TELEMETRY_CTES + """
SELECT vehicle_id, zone, status, last_seen_at, idle_since, round(idle_minutes, 1) AS idle_minutes
FROM idle WHERE idle.idle_minutes > 180 ORDER BY idle.idle_minutes DESC, vehicle_id
"""

IDLE_SUMMARY_SQL = TELEMETRY_CTES + """
SELECT 180.0 AS threshold_minutes, count(*) FILTER (WHERE idle_minutes > 180) AS vehicles FROM idle
"""

TRIP_REVENUE_DAILY_SQL = TELEMETRY_CTES + "SELECT * FROM daily_trips"

DAILY_REVENUE_SQL = TELEMETRY_CTES + """
SELECT vehicle_id, report_date, CAST(sum(CAST(revenue AS DECIMAL(18, 6))) AS DOUBLE) AS earnings, count(*) AS trips
FROM daily_trips GROUP BY ALL
"""

WINDOW_TRIP_FARES_SQL = TELEMETRY_CTES + "SELECT * FROM win_trips"

WINDOW_EARNINGS_SQL = TELEMETRY_CTES + "SELECT * FROM win_earnings"

WINDOW_VEHICLE_STATES_SQL = TELEMETRY_CTES + "SELECT * FROM win_vehicles"

WINDOW_STATE_COUNTS_SQL = TELEMETRY_CTES + "SELECT * FROM win_states"

FLEET_METRICS_WINDOWS_SQL = TELEMETRY_CTES + """
SELECT s.*, coalesce(e.trips, 0) AS trips, coalesce(e.earnings, 0.0) AS earnings
FROM win_states s LEFT JOIN win_earnings e USING (window_start, window_end, zone, time_of_day)
"""

TICK_STATUS_COUNTS_SQL = TELEMETRY_CTES + """
, t AS (
  SELECT time_bucket(INTERVAL '1 minute', event_timestamp) AS tick_start, count(*) AS events,
    count(*) FILTER (WHERE status = 'idle') AS idle,
    count(*) FILTER (WHERE status = 'enroute') AS enroute,
    count(*) FILTER (WHERE status = 'on_trip') AS on_trip
  FROM ev GROUP BY 1)
SELECT *, CAST(sum(events) OVER (ORDER BY tick_start) AS BIGINT) AS running_events FROM t ORDER BY tick_start
"""

TRIPS_PER_HOUR_SQL = TELEMETRY_CTES + """
SELECT date_trunc('hour', fare_at) AS hour_start, count(*) AS trips FROM trips GROUP BY 1 ORDER BY 1
"""

DUPLICATE_TELEMETRY_EVENTS_SQL = TELEMETRY_CTES + """
SELECT event_id, count(*) AS copies, count(DISTINCT fare) AS distinct_fares
FROM ev GROUP BY event_id HAVING count(*) >= 2
"""

ACTIVE_VEHICLES_EXACT_SQL = TELEMETRY_CTES + """
SELECT zone, CAST(event_timestamp AS DATE) AS day, count(DISTINCT vehicle_id) AS vehicles FROM ev GROUP BY ALL
"""

EARNINGS_DEFINITION_GAP_SQL = TELEMETRY_CTES + """
, a AS (SELECT CAST(fare_at AS DATE) AS day, sum(CAST(final_fare AS DECIMAL(18, 6))) AS v FROM trips GROUP BY 1),
b AS (SELECT report_date AS day, sum(CAST(revenue AS DECIMAL(18, 6))) AS v FROM daily_trips GROUP BY 1),
c AS (SELECT CAST(window_start AS DATE) AS day, sum(CAST(max_fare AS DECIMAL(18, 6))) AS v FROM win_trips GROUP BY 1),
d AS (SELECT day FROM a UNION SELECT day FROM b UNION SELECT day FROM c)
SELECT d.day, CAST(coalesce(a.v, 0) AS DOUBLE) AS per_trip, CAST(coalesce(b.v, 0) AS DOUBLE) AS per_day,
       CAST(coalesce(c.v, 0) AS DOUBLE) AS per_window
FROM d LEFT JOIN a USING (day) LEFT JOIN b USING (day) LEFT JOIN c USING (day) ORDER BY d.day
"""

TELEMETRY_FRESHNESS_SQL = TELEMETRY_CTES + """
SELECT TIMESTAMP '2026-09-27 12:00:00' AS as_of,
  coalesce((epoch_us(TIMESTAMP '2026-09-27 12:00:00') - epoch_us(max(broker_ts))) / 1e6, 'inf'::DOUBLE) AS age_seconds,
  count(*) FILTER (WHERE broker_ts > TIMESTAMP '2026-09-27 11:59:00') AS recent_rows
FROM ev WHERE broker_ts <= TIMESTAMP '2026-09-27 12:00:00'
"""

FLEET_EARNINGS_UNROUNDED_SQL = TELEMETRY_CTES + """
SELECT zone, time_of_day, count(*) AS trips, CAST(sum(CAST(final_fare AS DECIMAL(18, 6))) AS DOUBLE) AS earnings
FROM trips GROUP BY zone, time_of_day ORDER BY zone, time_of_day
"""

TELEMETRY_DAILY_PARTITIONS_SQL = TELEMETRY_CTES + """
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS "rows" FROM ev GROUP BY 1 ORDER BY 1
"""

UPSERT_FLEET_METRICS_SQL = TELEMETRY_CTES + """
, newrows AS (
  SELECT s.*, coalesce(e.trips, 0) AS trips, coalesce(e.earnings, 0.0) AS earnings
  FROM win_states s LEFT JOIN win_earnings e USING (window_start, window_end, zone, time_of_day)
)
SELECT timezone('UTC', m.window_start) AS window_start, timezone('UTC', m.window_end) AS window_end, m.zone, m.time_of_day,
  m.active_vehicles, m.idle_vehicles, m.enroute_vehicles, m.on_trip_vehicles, m.trips, m.earnings
FROM window_metrics m
WHERE NOT EXISTS (SELECT 1 FROM newrows n WHERE n.window_start = timezone('UTC', m.window_start)
  AND n.window_end = timezone('UTC', m.window_end) AND n.zone = m.zone AND n.time_of_day = m.time_of_day)
UNION ALL
SELECT * FROM newrows
"""

DRIVER_DAILY_EARNINGS_SQL = TELEMETRY_CTES + """
, finals AS (
  SELECT driver_id, fare, event_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY fare DESC, event_timestamp DESC, event_id DESC, zone DESC) AS rn
    FROM ev WHERE trip_id IS NOT NULL AND trip_id <> '') WHERE rn = 1
)
SELECT driver_id, CAST(event_timestamp AS DATE) AS day, count(*) AS trips,
  CAST(sum(CAST(fare AS DECIMAL(18, 6))) AS DOUBLE) AS earnings
FROM finals GROUP BY ALL
"""

TELEMETRY_REJECTS_SQL = TELEMETRY_CTES + """
, checked AS (
  SELECT CAST(broker_ts AS DATE) AS arrival_date,
    CASE
      WHEN trip_id IS NULL AND driver_id IS NULL AND vehicle_id IS NULL AND lat IS NULL AND lon IS NULL
           AND speed IS NULL AND status IS NULL AND fare IS NULL AND "timestamp" IS NULL THEN 'undecodable'
      WHEN vid IS NULL OR length(vid) = 0 THEN 'missing_vehicle'
      WHEN ets IS NULL THEN 'bad_timestamp'
      WHEN st IS NULL OR st NOT IN ('idle', 'enroute', 'on_trip') THEN 'unknown_status'
      WHEN NOT coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) THEN 'bad_position'
      WHEN NOT (isfinite(sp) AND sp >= 0) THEN 'bad_speed'
      WHEN NOT (isfinite(f) AND f >= 0) THEN 'bad_fare'
    END AS reason
  FROM norm
)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS clean,
  count(*) FILTER (WHERE reason = 'undecodable') AS undecodable,
  count(*) FILTER (WHERE reason = 'missing_vehicle') AS missing_vehicle,
  count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
  count(*) FILTER (WHERE reason = 'unknown_status') AS unknown_status,
  count(*) FILTER (WHERE reason = 'bad_position') AS bad_position,
  count(*) FILTER (WHERE reason = 'bad_speed') AS bad_speed,
  count(*) FILTER (WHERE reason = 'bad_fare') AS bad_fare
FROM checked GROUP BY 1 ORDER BY 1
"""

ZONE_DEMAND_BY_HOUR_SQL = TELEMETRY_CTES + """
, starts AS (
  SELECT trip_id, zone, event_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY event_timestamp, event_id, zone) AS rn
    FROM ev WHERE trip_id IS NOT NULL AND trip_id <> '') WHERE rn = 1
),
finals AS (
  SELECT trip_id, max(fare) AS fare FROM ev WHERE trip_id IS NOT NULL AND trip_id <> '' GROUP BY trip_id
)
SELECT s.zone, date_trunc('hour', s.event_timestamp) AS hour_start, count(*) AS trips,
  CAST(sum(CAST(f.fare AS DECIMAL(18, 6))) AS DOUBLE) AS earnings
FROM starts s JOIN finals f USING (trip_id) GROUP BY ALL
"""

FLEET_TIME_USE_SQL = TELEMETRY_CTES + """,
counted AS (
  SELECT vehicle_id, event_timestamp AS start, zone, status FROM ev
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_timestamp ORDER BY event_id DESC, zone DESC, status DESC) = 1
),
held AS (
  SELECT *, lead(start) OVER (PARTITION BY vehicle_id ORDER BY start) AS until FROM counted
),
hours AS (
  SELECT zone, status, h, epoch_us(least(until, h + INTERVAL 1 HOUR)) - epoch_us(greatest(start, h)) AS time
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start), until, INTERVAL 1 HOUR)) AS h FROM held WHERE until IS NOT NULL)
)
SELECT CAST(h AS DATE) AS day, zone,
       CASE WHEN hour(h) BETWEEN 6 AND 9 THEN 'morning_peak' WHEN hour(h) BETWEEN 10 AND 15 THEN 'midday'
            WHEN hour(h) BETWEEN 16 AND 19 THEN 'evening_peak' ELSE 'night' END AS time_of_day,
       coalesce(sum(time) FILTER (WHERE status = 'idle'), 0) / 6e7 AS idle_minutes,
       coalesce(sum(time) FILTER (WHERE status = 'enroute'), 0) / 6e7 AS enroute_minutes,
       coalesce(sum(time) FILTER (WHERE status = 'on_trip'), 0) / 6e7 AS on_trip_minutes,
       coalesce(sum(time) FILTER (WHERE status = 'on_trip'), 0) / sum(time) AS utilization
FROM hours WHERE time > 0 GROUP BY 1, 2, 3
"""

TRIP_RECORDS_SQL = TELEMETRY_CTES + """,
path AS (
  SELECT *, min(CASE WHEN status = 'on_trip' THEN n END) OVER (PARTITION BY trip_id) AS pickup,
         max(n) OVER (PARTITION BY trip_id) AS last,
         lag(latitude) OVER (PARTITION BY trip_id ORDER BY n) AS lat, lag(longitude) OVER (PARTITION BY trip_id ORDER BY n) AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY event_timestamp, event_id, latitude, longitude) AS n
        FROM ev WHERE trip_id <> '')
),
steps AS (
  SELECT trip_id,
         min(event_timestamp) AS assigned_at,
         max(event_timestamp) FILTER (WHERE n = pickup) AS picked_up_at,
         max(event_timestamp) AS ended_at,
         max(zone) FILTER (WHERE n = pickup) AS pickup_zone,
         max(zone) FILTER (WHERE n = last) AS dropoff_zone,
         coalesce(sum(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))))) FILTER (WHERE n > pickup), 0) AS km
  FROM path GROUP BY trip_id
)
SELECT trip_id, t.vehicle_id, assigned_at, picked_up_at, ended_at, pickup_zone, dropoff_zone,
       (epoch_us(picked_up_at) - epoch_us(assigned_at)) / 6e7 AS wait_minutes,
       (epoch_us(ended_at) - epoch_us(picked_up_at)) / 6e7 AS ride_minutes,
       CASE WHEN picked_up_at IS NOT NULL THEN km END AS distance_km, t.final_fare
FROM steps JOIN trips t USING (trip_id)
"""
