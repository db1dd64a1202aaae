"""Trip records by hand, and compaction of the event table while the stream goes on."""

from __future__ import annotations

import pytest

from fleetpulse.operators.cleaning import clean_telemetry
from fleetpulse.operators.trips import trip_records
from fleetpulse.sources import compaction
from fleetpulse.sources.messages import decode_telemetry
from fleetpulse.sources.tables import read_event_table
from fleetpulse.streaming import stores
from tests.builders import BASE_EVENT, at, event, messages


def test_trip_worked_by_hand(spark):
    lat, lon = BASE_EVENT["lat"], BASE_EVENT["lon"]
    path = [
        event(timestamp=at(6, 50), status="enroute", lat=lat - 0.1),
        event(timestamp=at(6, 56), status="on_trip", lat=lat - 0.02),
        event(timestamp=at(6, 58), status="enroute", lat=lat - 0.01),
        event(timestamp=at(7, 2), status="on_trip", fare=9.0, lat=lat),
        event(timestamp=at(9, 2, 30), status="idle", fare=9.0, lat=lat + 0.01),
    ]
    never = [event(trip_id="ride-2", status="enroute", timestamp=at(8, 0), lon=lon), event(trip_id="", timestamp=at(8, 0))]
    for bodies in (path + never, [*never, *path[::-1], path[1], path[3]]):  # order and repeats change nothing
        rows = {r.trip_id: r for r in trip_records(clean_telemetry(decode_telemetry(messages(spark, bodies)))).collect()}
        assert set(rows) == {"ride-1", "ride-2"}
        ride = rows["ride-1"]
        assert (ride.wait_minutes, ride.ride_minutes, ride.final_fare) == (6.0, 126.5, 9.0)
        assert ride.distance_km == pytest.approx(0.03 * 6371 * 3.141592653589793 / 180)
        never_picked_up = rows["ride-2"]
        assert never_picked_up.assigned_at == never_picked_up.ended_at
        assert never_picked_up.picked_up_at is never_picked_up.distance_km is never_picked_up.wait_minutes is None


def test_compaction_loses_nothing(spark, tmp_path, monkeypatch):
    topic, table, checkpoint = (str(tmp_path / n) for n in ("data", "events", "checkpoint"))

    def arrive(bodies, offset):
        messages(spark, bodies, start_offset=offset).coalesce(1).write.mode("append").parquet(f"{topic}/telemetry_msgs.parquet")
        stores.run_telemetry_event_store(spark, topic, table, checkpoint)

    def contents():
        return sorted(map(str, read_event_table(spark, table).drop("processed_at").collect()))

    arrive([event(), event(), event(fare=2.0)], 0)
    arrive([event(), event(trip_id=None, timestamp=at(7, 0, day=2))], 3)
    before = contents()
    assert len(before) == 5
    first = read_event_table(spark, table).agg({"processed_at": "min"}).first()[0]

    with monkeypatch.context() as m:  # ends after the rows are written
        m.setattr(compaction, "_finish", None)
        with pytest.raises(TypeError):
            stores.compact_event_table(spark, table)
    assert len(list((tmp_path / "events-merged").glob("*/rows"))) == 1
    assert contents() == before

    for _ in range(2):
        stores.compact_event_table(spark, table)
        assert contents() == sorted(set(before))
    assert read_event_table(spark, table).filter("fare = 1.25").agg({"processed_at": "min"}).first()[0] == first
    newest = max(p.parent for p in (tmp_path / "events-merged").glob("*/files"))
    assert len(list(newest.glob("rows/event_date=*/*.parquet"))) == 2

    arrive([event(timestamp=at(7, 30)), event()], 5)
    assert len(contents()) == len(set(before)) + 2
    stores.compact_event_table(spark, table)
    assert len(contents()) == len(set(before)) + 1


def test_a_large_date_is_merged_into_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", 20)
    topic, table, checkpoint = (str(tmp_path / n) for n in ("data", "events", "checkpoint"))
    bodies = [event(fare=float(i)) for i in range(30)] * 2 + [event(timestamp=at(7, 0, day=2))] * 2
    messages(spark, bodies).write.parquet(f"{topic}/telemetry_msgs.parquet")
    name = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few rows go into one file
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = stores.run_compact_event_table(spark, topic, table, checkpoint).collect()
    finally:
        spark.conf.set(name, before)
    assert len(rows) == 31
    assert {r.fare for r in rows} >= {float(i) for i in range(30)}
    files = [len(list(day.glob("*.parquet"))) for day in (tmp_path / "events-merged").glob("*/rows/event_date=*")]
    assert min(files) == 1 < max(files) <= 3
