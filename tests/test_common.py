"""Distributed helpers against plain-Python versions on small made-up data."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from fleetpulse.operators.common import exact_percentile, global_row_number, latest_by


def _brute_percentile(values, p):
    vals = sorted(values)
    k = math.ceil(round(p * len(vals), 9))
    return vals[k - 1]


def test_exact_percentile_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 19, 20, 200, 1000][g]
        for _ in range(n):
            choice = rng.random()
            if choice < 0.2:
                v = 5.0  # many ties
            elif choice < 0.25:
                v = 0.0
            else:
                v = round(rng.lognormvariate(3, 1.5), 3)
            rows.append((f"g{g}", v))
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.5, 0.95, 0.99, 1.0):
        got = {r.g: r.q for r in exact_percentile(df, ["g"], "v", p, "q").collect()}
        for g in {r[0] for r in rows}:
            assert got[g] == _brute_percentile([v for k, v in rows if k == g], p), (g, p)


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("x")).repartition(13)
    ranked = sorted((r.rank, r.x) for r in global_row_number(df, [F.col("x").desc()]).collect())
    assert [r for r, _ in ranked] == list(range(1, 1001))
    assert [x for _, x in ranked] == list(range(999, -1, -1))


def test_latest_by_breaks_ties_on_later_columns(spark):
    df = spark.createDataFrame([("a", 1, "x", 10), ("a", 1, "y", 20), ("a", 0, "z", 30), ("b", 5, "q", 1)], "k string, t int, e string, v int")
    got = sorted(latest_by(df, ["k"], ["t", "e"], ["v"]).collect())
    assert [(r.k, r.v) for r in got] == [("a", 20), ("b", 1)]
