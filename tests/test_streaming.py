"""Streaming jobs: restart from the checkpoint, replay, retraction and lateness."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import fleet
from fleetpulse.operators.cleaning import clean_expenses, clean_telemetry
from fleetpulse.operators.profitability import current_expenses
from fleetpulse.sources.messages import decode_expenses, decode_telemetry
from fleetpulse.streaming import metrics, state, stores
from tests.builders import UTC, at, event, expense, messages, write_topic_file


def _batch_events(spark, bodies):
    return clean_telemetry(decode_telemetry(messages(spark, bodies)))


def test_event_store_restart_loses_and_repeats_nothing(spark, tmp_path):
    folder, table, ckpt = str(tmp_path / "topic"), str(tmp_path / "events"), str(tmp_path / "ckpt")
    first = [event(timestamp=at(8, m)) for m in range(5)] + [event(timestamp=at(8, 0))]  # a producer retry
    second = [event(vehicle_id="VH-002", timestamp=at(9, m)) for m in range(3)] + [event(status="parked")]
    write_topic_file(folder, "telemetry_msgs", first, 0)
    stores.run_telemetry_event_store(spark, folder, table, ckpt)
    write_topic_file(folder, "telemetry_msgs", second, 100)
    got = stores.run_telemetry_event_store(spark, folder, table, ckpt)
    again = stores.run_telemetry_event_store(spark, folder, table, ckpt)
    expected = _batch_events(spark, first + second)
    assert got.count() == again.count() == expected.count() == 9
    assert sorted(r.event_id for r in got.collect()) == sorted(r.event_id for r in expected.collect())
    assert got.filter("processed_at IS NULL").count() == 0


def test_expense_store_last_arrival_wins_and_replay_is_harmless(spark, tmp_path):
    folder, table, ckpt = str(tmp_path / "topic"), str(tmp_path / "expenses"), str(tmp_path / "ckpt")
    t = dt.datetime(2026, 9, 29, 0, 0, tzinfo=UTC)
    first = [expense(), expense(vehicle_id="VH-002", expense_id="EXP-2")]
    correction = [expense(fuel_cost=25.0, generated_at="2026-09-20T00:00:00+00:00"), expense(vehicle_id="VH-003", expense_id="EXP-2")]
    write_topic_file(folder, "expense_msgs", first, 0, arrivals=[t, t])
    stores.run_expense_store(spark, folder, table, ckpt)
    write_topic_file(folder, "expense_msgs", correction, 10, arrivals=[t + dt.timedelta(hours=1)] * 2)
    got = sorted(stores.run_expense_store(spark, folder, table, ckpt).collect())
    rows = {r.vehicle_id: r for r in got}
    assert set(rows) == {"VH-001", "VH-002", "VH-003"}
    assert rows["VH-001"].fuel_cost == 25.0
    # Replaying the first batch after the correction changes nothing.
    old = clean_expenses(decode_expenses(messages(spark, first, arrivals=[t, t])), keep=["broker_ts", "msg_offset"])
    stores.merge_expense_batch(spark, old, table)
    assert sorted(stores.read_expense_table(spark, table).collect()) == got
    allrows = clean_expenses(
        decode_expenses(messages(spark, first + correction, arrivals=[t, t] + [t + dt.timedelta(hours=1)] * 2)),
        keep=["broker_ts", "msg_offset"],
    )
    assert sorted(current_expenses(allrows).collect()) == got


def _moving_fleet():
    first = [
        event(vehicle_id="V1", status="idle", trip_id=None, fare=0.0, timestamp=at(8, 0)),
        event(vehicle_id="V2", trip_id="T1", fare=5.0, timestamp=at(8, 1)),
    ]
    second = [
        event(vehicle_id="V1", status="on_trip", trip_id="T2", fare=1.0, lat=6.90, lon=79.85, timestamp=at(8, 10)),
        event(vehicle_id="V1", status="enroute", trip_id="T2", fare=0.0, timestamp=at(7, 0)),  # late, older
        event(vehicle_id="V2", trip_id="T1", fare=9.0, lat=6.90, lon=79.85, timestamp=at(8, 20)),
    ]
    return first, second


@pytest.mark.parametrize("which", ["zone", "earnings", "vehicle"])
def test_state_views_equal_batch_after_restart(spark, tmp_path, which):
    folder, table, ckpt = str(tmp_path / "topic"), str(tmp_path / "view"), str(tmp_path / "ckpt")
    first, second = _moving_fleet()
    job = {
        "zone": state.run_zone_state_stream,
        "earnings": state.run_fleet_earnings_stream,
        "vehicle": state.run_vehicle_state_stream,
    }[which]
    write_topic_file(folder, "telemetry_msgs", first, 0)
    job(spark, folder, table, ckpt)
    write_topic_file(folder, "telemetry_msgs", second, 100)
    got = job(spark, folder, table, ckpt)
    ev = _batch_events(spark, first + second)
    if which == "zone":
        expected = fleet.zone_state_counts(ev)
    elif which == "earnings":
        expected = fleet.zone_activity(ev)
        got = got.groupBy("zone").agg(F.sum("trips").alias("trips"), F.sum("earnings").alias("earnings"))
    else:
        expected = fleet.vehicle_idle_minutes(ev)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_metrics_stream_watermark(spark, tmp_path):
    folder, table, ckpt = str(tmp_path / "topic"), str(tmp_path / "metrics"), str(tmp_path / "ckpt")
    batches = [[(8, 30), (8, 31), (8, 32)], [(8, 36), (8, 33)], [(9, 0)], [(9, 1)], [(8, 31)], [(10, 0)]]
    offset = 0
    for i, b in enumerate(batches):
        bodies = [event(vehicle_id=f"V{offset + j}", timestamp=at(h, m)) for j, (h, m) in enumerate(b)]
        write_topic_file(folder, "telemetry_msgs", bodies, offset)
        offset += len(b)
    got = metrics.run_fleet_metrics_stream(spark, folder, table, ckpt, max_files_per_trigger=1)
    rows = {r.window_start.time(): r.active_vehicles for r in got.collect()}
    assert rows[dt.time(8, 30)] == 4  # 08:30, 08:31, 08:32 and 08:33; the late 08:31 is dropped
    assert dt.time(10, 0) not in rows


def test_pipeline_starts_three_checkpointed_queries(spark, tmp_path):
    from fleetpulse.sources.messages import read_landed_topic
    from fleetpulse.streaming.pipeline import start_pipeline

    folder = str(tmp_path / "topics")
    write_topic_file(folder, "telemetry_msgs", [event(timestamp=at(8, m)) for m in range(3)] + [event(timestamp=at(9, 0))], 0)
    write_topic_file(folder, "expense_msgs", [expense()], 0)
    tele = read_landed_topic(spark, folder, "telemetry_msgs", streaming=True)
    exp = read_landed_topic(spark, folder, "expense_msgs", streaming=True)
    out = tmp_path / "out"
    queries = start_pipeline(tele, exp, str(out / "events"), str(out / "metrics"), str(out / "expenses"), str(out / "ckpt"), available_now=True)
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None
    assert stores.read_event_table(spark, str(out / "events")).count() == 4
    assert stores.read_expense_table(spark, str(out / "expenses")).count() == 1
    assert metrics.read_metrics_table(spark, str(out / "metrics")).count() == 1


def test_metrics_follow_the_event_table_over_restarts(spark, tmp_path):
    from fleetpulse.operators.windows import fleet_metrics_windows
    from fleetpulse.sources.messages import read_landed_topic
    from fleetpulse.streaming.pipeline import start_pipeline

    folder, out = str(tmp_path / "topics"), tmp_path / "out"
    write_topic_file(folder, "expense_msgs", [expense()], 0)
    bodies = []
    for day in (1, 2, 3):
        # Each part holds two dates, so it is stored in several files.
        part = [event(vehicle_id=f"V{m}", fare=float(m), timestamp=at(h, m, day=d)) for d, h in ((day, 23), (day + 1, 1)) for m in range(9)]
        write_topic_file(folder, "telemetry_msgs", part, 100 * day)
        bodies += part
        topics = [read_landed_topic(spark, folder, name, streaming=True) for name in ("telemetry_msgs", "expense_msgs")]
        queries = start_pipeline(*topics, *(str(out / d) for d in ("events", "metrics", "expenses", "ckpt")), available_now=True)
        for q in queries:
            q.awaitTermination()
            assert q.exception() is None
        # Messages are not decoded a second time.
        assert queries[1].lastProgress["sources"][0]["description"].endswith("/events]")
    got = metrics.read_metrics_table(spark, str(out / "metrics"))
    closed = fleet_metrics_windows(_batch_events(spark, bodies)).filter(F.col("window_end") < F.lit(at(1, 0, day=4)).cast("timestamp"))
    assert sorted(got.collect()) == sorted(closed.select(*got.columns).collect()) and got.count() == 10


def test_late_events_match_a_sequential_scan(spark, sf001):
    from fleetpulse.plans.inputs import clean_events

    ev = clean_events(spark, sf001, keep=["broker_ts", "kafka_partition", "msg_offset"])
    got = sorted((r.arrived_at, r.event_id) for r in metrics.late_events(ev).collect())
    rows = sorted(ev.select("broker_ts", "kafka_partition", "msg_offset", "event_timestamp", "event_id").collect())
    expected, seen = [], None
    for r in rows:
        t = r.event_timestamp
        window_end = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0) + dt.timedelta(minutes=5)
        if seen is not None and window_end <= seen - dt.timedelta(minutes=10):
            expected.append((r.broker_ts, r.event_id))
        seen = r.event_timestamp if seen is None else max(seen, r.event_timestamp)
    assert got == sorted(expected) and len(expected) > 0


def test_stream_reads_a_topic_stored_as_a_folder(spark, tmp_path):
    folder, table, ckpt = tmp_path / "topic", str(tmp_path / "events"), str(tmp_path / "ckpt")
    part = str(folder / "telemetry_msgs.parquet")
    for minute in (0, 1):
        messages(spark, [event(timestamp=at(8, minute))], minute).write.mode("append").parquet(part)
        got = stores.run_telemetry_event_store(spark, str(folder), table, ckpt)
        assert got.count() == minute + 1


def test_views_survive_compaction_replay_and_a_busy_vehicle(spark, tmp_path):
    folder, log, ckpt = str(tmp_path / "topic"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    bodies = []
    for i in range(5):
        busy = [event(vehicle_id="busy", trip_id=f"T{i}", fare=float(m), timestamp=at(8 + i, m)) for m in range(20)]
        part = [*busy, event(vehicle_id=f"V{i}", trip_id=None, status="idle", timestamp=at(8, i))]
        write_topic_file(folder, "telemetry_msgs", part, 100 * i)
        bodies += part
    got = state.run_zone_state_stream(spark, folder, log, ckpt, max_files_per_trigger=1, compact_every=2)
    expected = sorted(fleet.zone_state_counts(_batch_events(spark, bodies)).select(*got.columns).collect())
    assert sorted(got.collect()) == expected
    assert {p.name for p in (tmp_path / "log" / "holds=all").iterdir()} == {"batch_id=1", "batch_id=3"}
    # The last batch written again, and the first one arriving late once more, change nothing.
    for batch_id, part in ((4, bodies[84:]), (5, bodies[:21])):
        states = state.vehicle_states(_batch_events(spark, part))
        state.log_batch(spark, states, batch_id, log, state.VEHICLE_STATE, compact_every=2)
        assert sorted(state.read_zone_states(spark, log).collect()) == expected


@pytest.mark.parametrize(
    "job",
    [
        stores.run_telemetry_event_store,
        stores.run_expense_store,
        state.run_vehicle_state_stream,
        state.run_zone_state_stream,
        state.run_fleet_earnings_stream,
    ],
)
def test_topics_without_valid_rows_give_empty_tables(spark, tmp_path, job):
    write_topic_file(str(tmp_path), "telemetry_msgs", ["not a message"], 0)
    write_topic_file(str(tmp_path), "expense_msgs", ["not a message"], 0)
    assert job(spark, str(tmp_path)).collect() == []
