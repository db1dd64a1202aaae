"""The incremental run and the run of the whole platform, on stored topics and on made-up messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.profitability import reconcile_profitability
from fleetpulse.plans import incremental, inputs, platform
from fleetpulse.plans.profitability import read_profit_table, run_reconcile_profitability
from fleetpulse.sources.messages import read_landed_topic
from fleetpulse.sources.tables import read_event_table
from tests.builders import UTC, at, event, expense, messages, write_topic_file

VALUES = ["vehicle_id", "report_date", "earnings", "fuel_cost", "maintenance_cost", "profit", "service_flag", "profitability_status"]


def rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def test_increments_add_up_to_one_full_run(spark, sf001, tmp_path):
    tables = incremental.IncrementalTables.below(str(tmp_path))
    topics = [read_landed_topic(spark, sf001, name) for name in (inputs.TELEMETRY_TOPIC, inputs.EXPENSE_TOPIC)]
    ends = [None, *(dt.datetime(2026, 9, d, 0, 30, tzinfo=UTC) for d in (24, 26)), dt.datetime(2027, 1, 1, tzinfo=UTC)]
    seen = 0
    for since, until in zip(ends, ends[1:]):
        found = incremental.run_increment(spark, *topics, tables, until, since)
        seen += found.filter("not restated").count()
    full = run_reconcile_profitability(spark, sf001)
    assert rows(read_profit_table(spark, tables.profits), VALUES) == rows(full, VALUES)
    assert seen == full.count()  # each vehicle-day is new once


def _one_day(fuel, fare):
    return [event(vehicle_id="V1", trip_id="T", fare=fare, timestamp=at(8, 0))], [expense(vehicle_id="V1", fuel_cost=fuel, expense_date="2026-10-01")]


def test_an_interrupted_increment_runs_again(spark, tmp_path, monkeypatch):
    tables = incremental.IncrementalTables.below(str(tmp_path))
    noon = dt.datetime(2026, 10, 1, 12, tzinfo=UTC)
    (e1, x1), (e2, x2) = _one_day(5.0, 20.0), _one_day(6.0, 25.0)
    arrivals = [noon, noon + dt.timedelta(days=1)]
    telemetry, costs = messages(spark, e1 + e2, arrivals=arrivals), messages(spark, x1 + x2, arrivals=arrivals)
    first, second = (a + dt.timedelta(hours=1) for a in arrivals)
    new = incremental.run_increment(spark, telemetry, costs, tables, first).collect()
    assert [(r.restated, r.previous_profit, r.profit) for r in new] == [(False, None, 15.0)]

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "upsert_profitability", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.run_increment(spark, telemetry, costs, tables, second, first)
    for _ in range(2):
        found = incremental.run_increment(spark, telemetry, costs, tables, second, first).collect()
        assert [(r.restated, r.previous_profit, r.profit, r.previous_earnings) for r in found] == [(True, 15.0, 19.0, 20.0)]
        assert [r.profit for r in read_profit_table(spark, tables.profits).collect()] == [19.0]
        assert spark.read.parquet(tables.events).count() == 2
    third = incremental.run_increment(spark, telemetry, costs, tables, second + dt.timedelta(days=1), second)
    assert third.count() == 0


def test_the_platform_resumes_and_leaves_incomplete_days_alone(spark, tmp_path):
    folder, work = str(tmp_path / "topics"), str(tmp_path / "work")
    day = "2026-10-01"
    write_topic_file(folder, "telemetry_msgs", [event(vehicle_id="V1", trip_id="T", fare=30.0, timestamp=at(8, 0))])
    write_topic_file(folder, "expense_msgs", [expense(vehicle_id="V1", expense_date=day)])

    def run():
        return platform.run_end_to_end(spark, folder, f"{work}/metrics", f"{work}/profits", work, expected=2).collect()

    (before,) = run()
    assert (str(before.report_date), before.events, before.expenses, before.complete, before.profit) == (day, 1, 1, False, None)
    write_topic_file(folder, "expense_msgs", [expense(vehicle_id="V2", expense_date=day)], start_offset=10)
    write_topic_file(folder, "telemetry_msgs", [event(vehicle_id="V9", timestamp=at(9, 0, day=2))], start_offset=10)
    after = sorted(run())
    assert [tuple(r)[1:] for r in after] == [(1, 2, True, 1, 0, 1, 30.0, -10.0), (1, 0, False, 0, 0, 0, None, None)]
    assert sorted(run()) == after
    assert read_profit_table(spark, f"{work}/profits").count() == 2
    report = spark.read.option("header", True).csv(f"{work}/reports")
    assert {r.vehicle_id for r in report.collect()} == {"V1", "V2"}


def test_the_platform_equals_the_batch_jobs(spark, sf001, tmp_path):
    work = str(tmp_path)
    found = platform.run_end_to_end(spark, sf001, f"{work}/metrics", f"{work}/profits", work, expected=25)
    full = reconcile_profitability(inputs.clean_events(spark, sf001), inputs.expense_table(spark, sf001))
    by_day = {r[0]: r[1:] for r in full.groupBy("report_date").agg(F.count("*"), F.round(F.sum("profit"), 6)).collect()}
    complete = [r for r in found.collect() if r.complete]
    assert complete and all((r.profitable + r.at_risk + r.unprofitable, round(r.profit, 6)) == by_day[r.report_date] for r in complete)
    assert found.agg(F.sum("events")).first()[0] == read_event_table(spark, f"{work}/events").count()
