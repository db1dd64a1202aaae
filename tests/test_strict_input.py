"""Messages and log lines that are nearly, but not quite, valid JSON or ISO-8601 (all made up)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetpulse.functions import parse_iso_timestamp
from fleetpulse.operators.logs import parse_logs
from fleetpulse.sources.messages import decode_expenses, decode_telemetry, read_landed_topic
from tests.builders import event, messages, write_topic_file


def test_fields_of_the_wrong_type_are_null(spark):
    bodies = ['{"trip_id": 123, "vehicle_id": {"a": 1}, "driver_id": "d", "lat": "NaN", "lon": NaN, "speed": "7", "fare": 3}']
    (r,) = decode_telemetry(messages(spark, bodies)).collect()
    assert (r.trip_id, r.vehicle_id, r.driver_id, r.lat, r.speed, r.fare, r.status) == (None, None, "d", None, None, 3.0, None)
    assert math.isnan(r.lon)


def test_bodies_that_are_not_one_object_give_nulls(spark):
    good = '{"expense_id": "E"}'
    bodies = [good, f" {good}\n", good.replace('"', "'"), f"{good} x", f"{good}{good}", f"{good},{good}", f"[{good}]", "7", "", None, "{}"]
    found = [r.expense_id for r in decode_expenses(messages(spark, bodies)).orderBy("msg_offset").collect()]
    assert found == ["E", "E"] + [None] * 9


def test_log_lines_must_be_one_object(spark):
    good = '{"ts": "2026-09-21T08:00:00.123Z", "event": "x"}'
    lines = [good, good.replace('"', "'"), good + " trailing", good + good, good.replace("Z", " America/New_York")]
    logs = spark.createDataFrame([("a.log", i, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string")
    assert [r.line_no for r in parse_logs(logs).collect()] == [0]


def test_times_need_iso_offsets(spark):
    good = ["2026-09-21T08:00:00Z", "2026-09-21 08:00:00+00:00", "2026-09-21T13:30:00.000000+05:30", "2026-09-21T08:00"]
    bad = ["2026-09-21T08:00:00 America/New_York", "2026-09-21T08:00:00Z x", "2026-09-21", "2026-09-21T08:00:00 UTC", "2026-13-21T08:00:00Z"]
    texts = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = [r[0] for r in texts.select(F.date_format(parse_iso_timestamp("t"), "yyyy-MM-dd HH:mm")).collect()]
    assert found == ["2026-09-21 08:00"] * len(good) + [None] * len(bad)


def test_a_stream_reads_only_its_own_topic(spark, tmp_path):
    folder = str(tmp_path)
    write_topic_file(folder, "telemetry_msgs", [event()])
    write_topic_file(folder, "telemetry_msgs_archive", [event(), event()])
    stream = read_landed_topic(spark, folder, "telemetry_msgs", streaming=True)
    query = stream.writeStream.format("memory").queryName("one_topic").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("one_topic").count() == 1
