"""API request analytics: notable requests, counters, latency histogram and health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.common import exact_percentile

SCRAPE_PATH = "/metrics"
SLOW_MS = 2000.0

# Latency histogram bounds in seconds (the usual client-library defaults), then +Inf.
DEFAULT_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)


def notable_requests(reqs: DataFrame, slow_ms: float = SLOW_MS) -> DataFrame:
    """Every request except fast, successful scrapes, with a level and a slow flag."""
    quiet_scrape = (
        (F.col("path") == SCRAPE_PATH) & (F.col("status") < 500) & (F.col("duration_ms") <= F.lit(slow_ms))
    )
    return reqs.filter(~quiet_scrape).select(
        "request_id",
        "ts",
        "method",
        "path",
        "status",
        "duration_ms",
        F.when(F.col("status") >= 500, F.lit("ERROR")).otherwise(F.lit("INFO")).alias("level"),
        (F.col("duration_ms") > F.lit(slow_ms)).alias("slow"),
    )


def request_counts(reqs: DataFrame) -> DataFrame:
    """Requests per method, endpoint (exact path) and status."""
    return reqs.groupBy("method", F.col("path").alias("endpoint"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


def request_latency_histogram(reqs: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Cumulative latency buckets in seconds per method and endpoint, one row per bound.

    One aggregation computes every bucket with conditional counts; the rows are then
    unpivoted, so the data is read and shuffled once whatever the number of bounds.
    """
    les = sorted(float(b) for b in bounds) + [float("inf")]
    secs = F.col("duration_ms") / F.lit(1000.0)
    aggs = [F.count_if(secs <= F.lit(le)).alias(f"_b{i}") for i, le in enumerate(les)]
    per_pair = reqs.groupBy("method", F.col("path").alias("endpoint")).agg(
        *aggs, F.count(F.lit(1)).alias("count"), F.sum(secs).alias("sum_seconds")
    )
    buckets = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"_b{i}").alias("bucket")) for i, le in enumerate(les)])
    return per_pair.select(
        "method", "endpoint", F.explode(buckets).alias("_b"), "count", "sum_seconds"
    ).select("method", "endpoint", "_b.le", "_b.bucket", "count", "sum_seconds")


def _window_seconds(length: str) -> float:
    value, unit = length.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(value) * scale


def request_health(reqs: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Per tumbling window and endpoint: rate, exact p95 latency and 5xx share.

    The p95 is the smallest duration with at least 95% of the group at or below it,
    found by ``exact_percentile`` so that a busy endpoint's durations are never gathered
    into one task.
    """
    keyed = reqs.select(
        F.window("ts", length).start.alias("window_start"),
        F.col("path").alias("endpoint"),
        "duration_ms",
        "status",
    )
    keys = ["window_start", "endpoint"]
    counts = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count(F.lit(1)) / F.lit(_window_seconds(length))).alias("rate_per_second"),
        (F.count_if(F.col("status") >= 500) / F.count(F.lit(1))).alias("error_rate"),
    )
    p95 = exact_percentile(keyed, keys, "duration_ms", 0.95, "p95_ms")
    return counts.join(p95, keys, "left").select(*keys, "requests", "rate_per_second", "p95_ms", "error_rate")


def request_p95_approx(reqs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p95 latency per endpoint and UTC hour (rank error about 1/accuracy).

    The quantile sketch is mergeable, so partial sketches combine map-side and a hot
    endpoint never needs all its durations in one place.
    """
    return reqs.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), F.col("path").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_ms", 0.95, accuracy).alias("p95_ms"),
    )
