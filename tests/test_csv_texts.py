"""Texts of all kinds survive the daily CSV files."""

import datetime as dt

from fleetpulse.sources.sinks import read_daily_csv, write_daily_csv


def test_texts_survive_csv(spark, tmp_path):
    texts = ["", None, " ", "two\nlines", "\r\n", "a\rb", 'say "hi"', "\\", 'end\\"', "a,b", "#note", '""', "\t", "null"]
    day = dt.date(2026, 10, 1)
    rows = [(i, t, t, day) for i, t in enumerate(texts)]
    schema = "n int, a string, b string, on_day date"
    write_daily_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"), "on_day", ["n", "a", "b", "on_day"])
    found = read_daily_csv(spark, str(tmp_path / "csv"), schema).collect()
    assert sorted(map(tuple, found)) == rows
