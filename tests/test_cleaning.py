"""Decoding and cleaning of telemetry and expense messages, at the limits of each rule."""

from __future__ import annotations

import datetime as dt
import hashlib
from math import inf, nextafter

from fleetpulse.functions.columns import CITY_CENTRE
from fleetpulse.operators.cleaning import clean_expenses, clean_telemetry
from fleetpulse.sources.messages import decode_expenses, decode_telemetry
from tests.builders import BASE_EVENT, at, event, expense, messages


def clean(spark, changes):
    """The clean rows by the place of their message in ``changes``, each a change to the base event."""
    bodies = [event(**{"driver_id": str(i)} | change) for i, change in enumerate(changes)]
    return {int(r.driver_id): r for r in clean_telemetry(decode_telemetry(messages(spark, bodies))).collect()}


def test_ranges_include_their_ends(spark):
    inside = [{"lat": 90.0}, {"lat": -90.0}, {"lon": 180.0}, {"lon": -180.0}, {"speed": 0.0}, {"fare": 0.0}]
    outside = [
        *({"lat": nextafter(x, x * inf)} for x in (90.0, -90.0)),
        *({"lon": nextafter(x, x * inf)} for x in (180.0, -180.0)),
        *({c: -5e-324} for c in ("speed", "fare")),
        *({c: None} for c in ("lat", "lon", "vehicle_id", "status", "timestamp")),
    ]
    assert set(clean(spark, inside + outside)) == set(range(len(inside)))


def test_bodies_that_are_no_events(spark):
    bodies = ["[1, 2]", "{}", '{"vehicle_id": "van-1"', "null", " ", None]
    assert clean_telemetry(decode_telemetry(messages(spark, bodies))).count() == 0


def test_only_spaces_are_trimmed(spark):
    rows = clean(spark, [{"status": " EnRoute  "}, {"status": "idle\t"}, {"vehicle_id": " van 2 "}, {"vehicle_id": "\u00a0"}, {"trip_id": " t "}])
    assert rows.keys() == {0, 2, 3, 4}
    assert (rows[0].status, rows[2].vehicle_id, rows[3].vehicle_id, rows[4].trip_id) == ("enroute", "van 2", "\u00a0", " t ")


def test_missing_amounts_are_zero(spark):
    (row,) = clean(spark, [{"fare": None, "speed": None}]).values()
    assert (row.fare, row.speed) == (0.0, 0.0)


def test_zone_changes_at_the_centre(spark):
    lat, lon = CITY_CENTRE
    south, west = nextafter(lat, 0), nextafter(lon, 0)
    rows = clean(spark, [{"lat": a, "lon": b} for a in (lat, south) for b in (lon, west)])
    assert [rows[i].zone.split("_")[1] for i in range(4)] == ["Northeast", "Northwest", "Southeast", "Southwest"]


def test_time_of_day_changes_on_the_hour(spark):
    changes = {6: ("night", "morning_peak"), 10: ("morning_peak", "midday"), 16: ("midday", "evening_peak"), 20: ("evening_peak", "night")}
    rows = clean(spark, [{"timestamp": t} for h in changes for t in (at(h - 1, 59, 59), at(h, 0))])
    assert [rows[i].time_of_day for i in range(8)] == [name for pair in changes.values() for name in pair]


def test_times_need_a_date_and_are_kept_in_utc(spark):
    good = ["2026-10-01T23:45:00-00:30", "2026-10-02 00:15:00Z", "2026-10-02T00:15:00"]
    bad = ["00:15:00", "2026", "2026-10-02", "2026-02-30T00:15:00Z", "2026-10-02T24:15:00Z", ""]
    rows = clean(spark, [{"timestamp": t} for t in good + bad])
    assert {i: r.event_timestamp for i, r in rows.items()} == dict.fromkeys(range(3), dt.datetime(2026, 10, 2, 0, 15))


def test_event_id_hashes_the_clean_fields_and_the_time_as_sent(spark):
    rows = clean(spark, [{"status": "IDLE", "trip_id": None}, {"fare": 99.0}, {}])
    want = "|".join([BASE_EVENT["vehicle_id"], BASE_EVENT["timestamp"], "", "idle"])
    assert rows[0].event_id == hashlib.sha256(want.encode()).hexdigest()
    assert rows[1].event_id == rows[2].event_id != rows[0].event_id


def test_a_field_of_another_type_is_null_alone(spark):
    (row,) = decode_telemetry(messages(spark, [event(speed="fast")])).collect()
    assert row.speed is None and row.vehicle_id == "van-1" and row.fare == 1.25


def test_expense_dates_and_amounts(spark):
    changes = {
        "leap": {"expense_date": "2028-02-29"},
        "no leap": {"expense_date": "2026-02-29"},
        "with time": {"expense_date": "2026-09-28T00:00:00Z"},
        "free": {"fuel_cost": 0.0, "maintenance_cost": 0.0, "distance_covered": 0.0},
        "refund": {"maintenance_cost": -0.01},
        "unknown": {"fuel_cost": None},
        "bare": {"service_flag": None, "generated_at": "yesterday"},
    }
    bodies = [expense(vehicle_id=k, **v) for k, v in changes.items()] + [expense(vehicle_id=None), expense(expense_id=None)]
    rows = {r.vehicle_id: r for r in clean_expenses(decode_expenses(messages(spark, bodies))).collect()}
    assert rows.keys() == {"leap", "free", "bare"}
    assert rows["leap"].expense_date == dt.date(2028, 2, 29)
    assert rows["bare"].service_flag is None and rows["bare"].generated_at is None
