"""Tasks that read events must not sort them all: their memory would grow with the part of the input they get."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse.operators import fleet, windows
from fleetpulse.operators.cleaning import clean_telemetry
from fleetpulse.plans import backfill, telemetry
from fleetpulse.sources.messages import decode_telemetry
from tests.builders import event, messages


@pytest.fixture
def events(spark):
    return clean_telemetry(decode_telemetry(messages(spark, [event(), event(fare=2.0)])), keep=["broker_ts"])


def sorts_while_reading(df) -> bool:
    """Whether the plan sorts events before it shuffles them."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    decode = max(i for i, line in enumerate(lines) if "Generate inline" in line)
    shuffle = max(i for i, line in enumerate(lines[:decode]) if "Exchange" in line)
    return any("Sort" in line for line in lines[shuffle:decode])


def test_fleet_utilization(events):
    assert not sorts_while_reading(fleet.fleet_utilization(events))


def test_earnings_definition_gap(spark, events, monkeypatch):
    monkeypatch.setattr(telemetry, "clean_events", lambda *_: events)
    assert not sorts_while_reading(telemetry.run_earnings_definition_gap(spark, ""))


def test_fleet_metrics_windows(events):
    assert not sorts_while_reading(windows.fleet_metrics_windows(events))


def test_upsert_fleet_metrics(spark, events, monkeypatch):
    monkeypatch.setattr(backfill, "clean_events", lambda *_: events)
    monkeypatch.setattr(backfill, "upsert_fleet_metrics", lambda spark, rows, table: rows)
    assert not sorts_while_reading(backfill.run_upsert_fleet_metrics(spark, "", ""))


def test_metric_snapshot(events):
    as_of = dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc)
    assert not sorts_while_reading(fleet.fleet_entities(events, as_of))
