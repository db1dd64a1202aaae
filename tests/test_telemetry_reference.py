"""Telemetry jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fleetpulse.plans import reports, telemetry
from fleetpulse.plans import telemetry_sql as sql
from tests.frames import assert_same_rows, duck

CASES = [
    (telemetry.run_decode_telemetry, sql.DECODED_TELEMETRY_SQL, False),
    (telemetry.run_clean_telemetry, sql.CLEAN_TELEMETRY_SQL, False),
    (telemetry.run_latest_vehicle_state, sql.LATEST_VEHICLE_STATE_SQL, False),
    (telemetry.run_trip_final_fare, sql.TRIP_FINAL_FARE_SQL, False),
    (telemetry.run_zone_state_counts, sql.ZONE_STATE_COUNTS_SQL, False),
    (telemetry.run_zone_activity, sql.ZONE_ACTIVITY_SQL, False),
    (telemetry.run_fleet_utilization, sql.FLEET_UTILIZATION_SQL, True),
    (telemetry.run_fleet_earnings, sql.FLEET_EARNINGS_SQL, True),
    (telemetry.run_last_active, sql.LAST_ACTIVE_SQL, False),
    (telemetry.run_vehicle_idle_minutes, sql.VEHICLE_IDLE_MINUTES_SQL, True),
    (telemetry.run_idle_vehicles, sql.IDLE_VEHICLES_SQL, True),
    (telemetry.run_idle_summary, sql.IDLE_SUMMARY_SQL, False),
    (telemetry.run_trip_revenue_daily, sql.TRIP_REVENUE_DAILY_SQL, False),
    (telemetry.run_daily_revenue, sql.DAILY_REVENUE_SQL, False),
    (telemetry.run_window_trip_fares, sql.WINDOW_TRIP_FARES_SQL, False),
    (telemetry.run_window_earnings, sql.WINDOW_EARNINGS_SQL, False),
    (telemetry.run_window_vehicle_states, sql.WINDOW_VEHICLE_STATES_SQL, False),
    (telemetry.run_window_state_counts, sql.WINDOW_STATE_COUNTS_SQL, False),
    (telemetry.run_fleet_metrics_windows, sql.FLEET_METRICS_WINDOWS_SQL, False),
    (telemetry.run_tick_status_counts, sql.TICK_STATUS_COUNTS_SQL, True),
    (telemetry.run_trips_per_hour, sql.TRIPS_PER_HOUR_SQL, True),
    (telemetry.run_duplicate_telemetry_events, sql.DUPLICATE_TELEMETRY_EVENTS_SQL, False),
    (telemetry.run_active_vehicles_approx, sql.ACTIVE_VEHICLES_EXACT_SQL, False),
    (telemetry.run_earnings_definition_gap, sql.EARNINGS_DEFINITION_GAP_SQL, True),
    (reports.run_telemetry_freshness, sql.TELEMETRY_FRESHNESS_SQL, False),
    (telemetry.run_driver_daily_earnings, sql.DRIVER_DAILY_EARNINGS_SQL, False),
    (telemetry.run_telemetry_rejects, sql.TELEMETRY_REJECTS_SQL, True),
    (telemetry.run_fleet_time_use, sql.FLEET_TIME_USE_SQL, False),
    (telemetry.run_trip_records, sql.TRIP_RECORDS_SQL, False),
    (telemetry.run_zone_demand_by_hour, sql.ZONE_DEMAND_BY_HOUR_SQL, False),
]


@pytest.mark.parametrize("job,reference,ordered", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference(spark, sf001, job, reference, ordered):
    assert_same_rows(job(spark, sf001), duck(sf001, reference), ordered=ordered)
