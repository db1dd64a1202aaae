"""Log parsing against a plain-Python reading of the same lines, and request analytics."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetpulse.operators import logs, requests
from fleetpulse.sources.tables import read_table

KEYS = ("ts", "level", "service", "stage", "event")


def _expected(line: str):
    text = line.strip()
    if not text.startswith("{"):
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or "ts" not in obj or "event" not in obj or not isinstance(obj["ts"], str):
        return None
    try:
        ts = dt.datetime.fromisoformat(obj["ts"].replace("Z", "+00:00"))
    except ValueError:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)

    def text_of(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    fields = {k: text_of(v) for k, v in obj.items() if k not in KEYS and v is not None}
    return (ts, *[text_of(obj.get(k)) for k in KEYS[1:]], fields)


def test_parse_logs_matches_plain_reading(spark, sf001):
    lines = read_table(spark, sf001, "app_logs")
    expected = {}
    for r in lines.collect():
        e = _expected(r.line)
        if e is not None:
            expected[(r.log_file, r.line_no)] = e
    got = {(r.log_file, r.line_no): r for r in logs.parse_logs(lines).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert (g.ts, g.level, g.service, g.stage, g.event) == e[:5]
        assert dict(g.fields).keys() == e[5].keys()
        for k, v in e[5].items():
            if isinstance(v, str) and not v.startswith(("{", "[")):
                try:
                    assert float(g.fields[k]) == pytest.approx(float(v))
                except ValueError:
                    assert g.fields[k] == v


def _lines(spark, rows):
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def test_filter_tail_and_details(spark):
    # Made-up log lines for the test.
    rows = [
        ("a.log", 1, '{"ts": "2026-09-28T00:00:00.000Z", "level": "ERROR", "service": "api", "stage": "s", "event": "e1", "k": 1, "n": null}'),
        ("a.log", 2, '  {"ts": "2026-09-27T23:58:00.000Z", "level": "warn", "service": "api", "stage": "s", "event": "e2", "msg": "' + "x" * 200 + '"}  '),
        ("b.log", 1, "Traceback (most recent call last): boom"),
        ("b.log", 2, '{"ts": "2026-09-27T23:59:00.000Z", "level": "WARNING", "service": "db", "stage": "s", "event": "e3"}'),
        ("b.log", 3, '{"ts": "2026-09-27T23:00:00.000Z", "level": "CRITICAL", "service": "db", "stage": "s", "event": "e4"}'),
        ("b.log", 4, '{"ts": "bad", "event": "e5"}'),
        ("b.log", 5, '{"level": "INFO", "event": "e6"'),
    ]
    parsed = logs.parse_logs(_lines(spark, rows))
    assert parsed.count() == 4
    recent = logs.filter_logs(parsed, "2026-09-28T00:00:00Z", since_minutes=5, level="WARNING")
    assert sorted(r.event for r in recent.collect()) == ["e1", "e3"]
    tail = logs.log_tail(parsed, 2).collect()
    assert [(r.seq, r.event) for r in tail] == [(1, "e3"), (2, "e1")]
    with pytest.raises(ValueError):
        logs.log_tail(parsed, 0)
    details = {r.event: r.details for r in logs.log_details(parsed, 20).collect()}
    assert details["e1"] == "k=1"
    assert details["e2"] == "msg=" + "x" * 13 + "..." and len(details["e2"]) == 20


def test_request_rules(spark):
    t = dt.datetime(2026, 9, 21, 0, 0, 1)
    rows = [
        (1, t, "GET", "/metrics", 200, 100.0),
        (2, t, "GET", "/metrics", 200, 2500.0),
        (3, t, "GET", "/metrics", 503, 5.0),
        (4, t, "GET", "/alerts", 200, 5.0),
    ]
    reqs = spark.createDataFrame(rows, "request_id bigint, ts timestamp, method string, path string, status int, duration_ms double")
    got = {r.request_id: (r.level, r.slow) for r in requests.notable_requests(reqs).collect()}
    assert got == {2: ("INFO", True), 3: ("ERROR", False), 4: ("INFO", False)}
    hist = requests.request_latency_histogram(reqs).filter("endpoint = '/metrics'").orderBy("le").collect()
    assert [r.bucket for r in hist][:2] == [1, 1] and hist[-1].bucket == 3 and hist[-1]["count"] == 3
    (health,) = requests.request_health(reqs).filter("endpoint = '/metrics'").collect()
    assert (health.requests, health.p95_ms, health.error_rate) == (3, 2500.0, pytest.approx(1 / 3))


def test_log_files_are_numbered_and_merged(spark, tmp_path):
    from fleetpulse.plans.monitoring import log_viewer_from_files
    from fleetpulse.sources.logfiles import read_log_files

    # Made-up component logs for the test.
    api = tmp_path / "fleet-api-00.log"
    api.write_text(
        "\n".join(
            [f'{{"ts": "2026-09-27T23:5{i}:00.000Z", "level": "ERROR", "service": "api", "stage": "s", "event": "a{i}"}}' for i in range(5)]
            + ["Traceback (most recent call last): boom"]
        )
        + "\n"
    )
    db = tmp_path / "db-00.log"
    db.write_text('{"ts": "2026-09-27T23:57:30.000Z", "level": "ERROR", "service": "db", "stage": "s", "event": "d0"}\n')
    missing = str(tmp_path / "gone.log")
    lines = read_log_files(spark, [str(api), str(db), missing]).collect()
    assert sorted((r.log_file, r.line_no) for r in lines) == [("db-00.log", 1)] + [("fleet-api-00.log", i) for i in range(1, 7)]
    tail = log_viewer_from_files(spark, [str(api), missing, str(db)], since_minutes=10, level="ERROR", n=3).collect()
    assert [(r.seq, r.event) for r in tail] == [(1, "a3"), (2, "a4"), (3, "d0")]


def test_line_numbers_with_many_files_in_one_split(spark, tmp_path):
    from fleetpulse.sources.logfiles import read_log_files

    paths = []
    for i in range(5):
        f = tmp_path / f"c{i}.log"
        f.write_text("".join(f"line {j} of {i}\n" for j in range(1, 4 + i)))
        paths.append(str(f))
    rows = read_log_files(spark, paths).collect()
    assert len(rows) == sum(3 + i for i in range(5))
    for r in rows:
        assert r.line == f"line {r.line_no} of {r.log_file[1]}"


def test_repeated_key_keeps_the_last_value(spark):
    # Made-up log line with a repeated key.
    rows = [("a.log", 1, '{"ts": "2026-09-28T00:00:00Z", "event": "e", "k": 1, "k": 2}')]
    (r,) = logs.parse_logs(_lines(spark, rows)).collect()
    assert r.fields == {"k": "2"}


def test_files_of_one_name_are_numbered_apart(spark, tmp_path):
    from fleetpulse.sources.logfiles import read_log_files

    paths = [tmp_path / folder / "api.log" for folder in ("a", "b")]
    for path in paths:
        path.parent.mkdir()
        path.write_text("first\nsecond\n")
    rows = read_log_files(spark, [str(p) for p in paths]).collect()
    assert sorted((r.log_file, r.line_no, r.line) for r in rows) == [("api.log", 1, "first")] * 2 + [("api.log", 2, "second")] * 2
