"""Fleet state, trips, idle time and windows on hand-built events."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse.functions.columns import CITY_CENTRE
from fleetpulse.operators import fleet, windows
from fleetpulse.operators.cleaning import clean_telemetry
from fleetpulse.operators.profitability import trip_revenue_daily
from fleetpulse.sources.messages import decode_telemetry
from tests.builders import at, event, messages


def events(spark, bodies):
    return clean_telemetry(decode_telemetry(messages(spark, bodies)))


def test_a_window_ends_before_its_last_instant(spark):
    ev = events(
        spark,
        [
            event(status="enroute", fare=6.0, timestamp=at(9, 57)),
            event(status="on_trip", fare=5.0, timestamp=at(9, 59, 59)),
            event(status="idle", fare=5.5, timestamp=at(10, 0)),
            event(vehicle_id="van-2", trip_id=None, status="idle", timestamp=at(9, 55)),
        ],
    )
    before, after = windows.fleet_metrics_windows(ev).orderBy("window_start").collect()
    assert (before.window_start.minute, before.window_end, before.time_of_day) == (55, after.window_start, "morning_peak")
    assert (before.active_vehicles, before.idle_vehicles, before.enroute_vehicles, before.on_trip_vehicles) == (2, 1, 0, 1)
    assert (before.trips, before.earnings) == (1, 6.0)
    assert (after.time_of_day, after.active_vehicles, after.idle_vehicles, after.trips, after.earnings) == ("midday", 1, 1, 1, 5.5)


def test_trip_across_midnight_under_three_definitions(spark):
    ev = events(
        spark,
        [
            event(trip_id="T", fare=3.0, timestamp=at(23, 58, day=1)),
            event(trip_id="T", fare=8.0, timestamp=at(0, 2, day=2)),
        ],
    )
    assert [r.final_fare for r in fleet.trip_final_fare(ev).collect()] == [8.0]
    assert sorted(r.revenue for r in trip_revenue_daily(ev).collect()) == [3.0, 8.0]
    assert sorted(r.max_fare for r in windows.window_trip_fares(ev).collect()) == [3.0, 8.0]


def test_later_event_wins_whatever_the_input_order(spark):
    ev = events(
        spark,
        [
            event(status="idle", trip_id=None, timestamp=at(8, 34)),
            event(status="on_trip", timestamp=at(8, 31)),
        ],
    )
    (row,) = fleet.latest_vehicle_state(ev).collect()
    assert row.status == "idle"
    (w,) = windows.window_vehicle_states(ev).collect()
    assert w.status == "idle"


def test_empty_trip_id_is_a_trip_only_in_windows(spark):
    ev = events(spark, [event(trip_id="", fare=5.0)])
    assert fleet.trip_final_fare(ev).count() == 0
    assert trip_revenue_daily(ev).count() == 0
    assert windows.window_trip_fares(ev).count() == 1


def _idle_fleet(spark):
    """One vehicle for each way to be idle, or not; "edge" is so for 45 minutes, in another zone."""
    south_west = {"lat": CITY_CENTRE[0] - 1, "lon": CITY_CENTRE[1] - 1}
    return events(
        spark,
        [
            event(vehicle_id="long", status="enroute", timestamp=at(6, 0)),
            event(vehicle_id="long", status="idle", timestamp=at(6, 45, 30)),
            event(vehicle_id="back at work", timestamp=at(6, 0)),
            event(vehicle_id="back at work", status="idle", timestamp=at(6, 10)),
            event(vehicle_id="back at work", status="enroute", timestamp=at(9, 0)),
            event(vehicle_id="never used", status="idle", timestamp=at(6, 0)),
            event(vehicle_id="never used", status="idle", timestamp=at(9, 0)),
            event(vehicle_id="second break", timestamp=at(6, 0)),
            event(vehicle_id="second break", status="idle", timestamp=at(6, 50)),
            event(vehicle_id="second break", timestamp=at(7, 0)),
            event(vehicle_id="second break", status="idle", timestamp=at(7, 12)),
            event(vehicle_id="edge", timestamp=at(6, 0), **south_west),
            event(vehicle_id="edge", status="idle", timestamp=at(6, 45), **south_west),
        ],
    )


def test_idle_time_counts_from_the_last_activity(spark):
    ev = _idle_fleet(spark)
    rows = {r.vehicle_id: r for r in fleet.vehicle_idle_minutes(ev).collect()}
    minutes = {"long": 45.5, "back at work": 0.0, "never used": 0.0, "second break": 12.0, "edge": 45.0}
    assert {k: r.idle_minutes for k, r in rows.items()} == minutes
    assert rows["never used"].idle_since is None
    assert [r.vehicle_id for r in fleet.idle_vehicles(ev, 45).collect()] == ["long"]
    assert [r.vehicle_id for r in fleet.idle_vehicles(ev, 11).collect()] == ["long", "edge", "second break"]
    assert fleet.idle_summary(ev, 45).collect()[0].vehicles == 1
    with pytest.raises(ValueError):
        fleet.idle_vehicles(ev, -1)


def test_zone_counts_add_up_and_ignore_partitioning(spark):
    ev = _idle_fleet(spark)
    a = sorted(fleet.zone_state_counts(ev).collect())
    b = sorted(fleet.zone_state_counts(ev.repartition(7)).collect())
    assert a == b
    for r in a:
        assert r.active_vehicles == r.idle_vehicles + r.enroute_vehicles + r.on_trip_vehicles


def test_duplicates_do_not_change_max_based_results(spark):
    bodies = [event(trip_id="T", fare=float(f), timestamp=at(8, f)) for f in range(1, 6)]
    once = events(spark, bodies)
    twice = events(spark, bodies + bodies)
    assert fleet.trip_final_fare(once).collect() == fleet.trip_final_fare(twice).collect()
    dups = fleet.duplicate_events(twice).collect()
    assert len(dups) == 5 and all(r.copies == 2 and r.distinct_fares == 1 for r in dups)


def test_tick_running_total_crosses_days(spark):
    ev = events(spark, [event(timestamp=at(23, 59, day=1)), event(timestamp=at(0, 0, day=2)), event(timestamp=at(0, 0, 30, day=2))])
    rows = fleet.tick_status_counts(ev).collect()
    assert [(r.events, r.running_events) for r in rows] == [(1, 1), (2, 3)]


def test_idle_order_uses_unrounded_minutes(spark):
    # Two vehicles whose idle minutes round to the same tenth; the longer one comes first.
    ev = events(
        spark,
        [
            event(vehicle_id="VH-A", status="on_trip", timestamp=at(1, 0, 0)),
            event(vehicle_id="VH-A", status="idle", trip_id=None, timestamp=at(4, 20, 1)),
            event(vehicle_id="VH-B", status="on_trip", timestamp=at(1, 0, 0)),
            event(vehicle_id="VH-B", status="idle", trip_id=None, timestamp=at(4, 20, 2)),
        ],
    )
    rows = fleet.idle_vehicles(ev, 180).collect()
    assert [(r.vehicle_id, r.idle_minutes) for r in rows] == [("VH-B", 200.0), ("VH-A", 200.0)]
