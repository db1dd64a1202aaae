"""Metric samples and alert rules as tables.

Samples are ``(metric, labels, ts, value)`` rows, ``labels`` being JSON object text
with sorted keys. Each rule evaluates at every scrape where its input has a sample and
returns its true evaluations as ``(alert, labels, ts, value, severity, hold_seconds)``.
``alert_states`` turns evaluations into pending and firing runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root


ALERT_COLUMNS = ["alert", "labels", "ts", "value", "severity", "hold_seconds"]
EMPTY_LABELS = "{}"


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One sample per (metric, labels, ts); a repeated scrape row is a copy."""
    return samples.groupBy("metric", "labels", "ts").agg(F.max("value").alias("value"))


def _gt(value, threshold: float):
    """``value > threshold`` where NaN is never greater (Spark orders NaN above all)."""
    return ~F.isnan(value) & (value > F.lit(float(threshold)))


def _evaluation(df: DataFrame, alert: str, severity: str, hold: int, cond, value=None, labels=None) -> DataFrame:
    return df.select(
        F.lit(alert).alias("alert"),
        (labels if labels is not None else F.col("labels")).alias("labels"),
        "ts",
        (value if value is not None else F.col("value")).cast("double").alias("value"),
        F.lit(severity).alias("severity"),
        F.lit(hold).cast("int").alias("hold_seconds"),
        F.coalesce(cond, F.lit(False)).alias("is_true"),
    )


def _fired(evaluations: DataFrame) -> DataFrame:
    return evaluations.filter("is_true").select(*ALERT_COLUMNS)


def _metric(samples: DataFrame, name: str) -> DataFrame:
    return samples.filter(F.col("metric") == name)


def eval_telemetry_stale(samples: DataFrame, threshold: float = 60) -> DataFrame:
    s = _metric(samples, "telemetry_age_seconds")
    return _evaluation(s, "TelemetryDataStale", "critical", 30, _gt(F.col("value"), threshold))


def eval_report_stale(samples: DataFrame, threshold: float = 900) -> DataFrame:
    s = _metric(samples, "report_age_seconds")
    return _evaluation(s, "ProfitabilityReportStale", "warning", 60, _gt(F.col("value"), threshold))


def eval_vehicle_idle(samples: DataFrame, threshold: float = 180) -> DataFrame:
    s = _metric(samples, "vehicle_idle_minutes")
    return _evaluation(s, "VehicleIdleTooLong", "warning", 10, _gt(F.col("value"), threshold))


def eval_fleet_idle_ratio(samples: DataFrame, threshold: float = 60) -> DataFrame:
    """Idle share of active vehicles over all zones, per scrape."""
    m = F.col("metric")
    per_ts = (
        samples.filter(m.isin("fleet_idle_vehicles", "fleet_active_vehicles"))
        .groupBy("ts")
        .agg(
            F.sum(F.when(m == "fleet_idle_vehicles", F.col("value"))).alias("idle"),
            F.sum(F.when(m == "fleet_active_vehicles", F.col("value"))).alias("active"),
        )
    )
    ratio = F.when(F.col("active") > 0, F.lit(100.0) * F.col("idle") / F.col("active"))
    cond = F.col("idle").isNotNull() & (F.col("active") > 0) & _gt(ratio, threshold)
    return _evaluation(per_ts, "FleetIdleRatioHigh", "warning", 60, cond, value=ratio, labels=F.lit(EMPTY_LABELS))


def eval_unprofitable_count(samples: DataFrame, threshold: float = 5) -> DataFrame:
    s = _metric(samples, "vehicle_profitability_status_count").filter(
        F.get_json_object("labels", "$.status") == "UNPROFITABLE"
    )
    cond = ~F.isnan("value") & (F.col("value") >= F.lit(float(threshold)))
    return _evaluation(s, "UnprofitableVehiclesHigh", "warning", 10, cond)


def eval_fleet_loss(samples: DataFrame) -> DataFrame:
    """Latest-day fleet earnings minus operating cost, at scrapes that have both."""
    m = F.col("metric")
    per_ts = (
        samples.filter(m.isin("fleet_report_earnings", "fleet_report_operating_cost") & (F.col("labels") == EMPTY_LABELS))
        .groupBy("ts")
        .agg(
            F.max(F.when(m == "fleet_report_earnings", F.col("value"))).alias("e"),
            F.max(F.when(m == "fleet_report_operating_cost", F.col("value"))).alias("c"),
        )
        .filter(F.col("e").isNotNull() & F.col("c").isNotNull())
    )
    diff = F.col("e") - F.col("c")
    return _evaluation(per_ts, "FleetDailyLoss", "critical", 10, diff < 0, value=diff, labels=F.lit(EMPTY_LABELS))


def eval_service_down(samples: DataFrame) -> DataFrame:
    """API health, database health and the API scrape target; a zero means down."""
    m = F.col("metric")
    is_api_up = (m == "up") & (F.get_json_object("labels", "$.job") == "fleet-api")
    s = samples.filter(m.isin("api_health", "database_health") | is_api_up)
    alert = (
        F.when(m == "api_health", F.lit("APIHealthDown"))
        .when(m == "database_health", F.lit("DatabaseUnavailable"))
        .otherwise(F.lit("APIDown"))
    )
    return s.select(
        alert.alias("alert"),
        "labels",
        "ts",
        F.col("value").cast("double").alias("value"),
        F.lit("critical").alias("severity"),
        F.lit(15).cast("int").alias("hold_seconds"),
        (F.col("value") == 0).alias("is_true"),
    )


def alert_telemetry_stale(samples: DataFrame, threshold: float = 60) -> DataFrame:
    """Telemetry older than ``threshold`` seconds."""
    return _fired(eval_telemetry_stale(dedupe_samples(samples), threshold))


def alert_report_stale(samples: DataFrame, threshold: float = 900) -> DataFrame:
    """Profitability report older than ``threshold`` seconds."""
    return _fired(eval_report_stale(dedupe_samples(samples), threshold))


def alert_vehicle_idle(samples: DataFrame, threshold: float = 180) -> DataFrame:
    """A vehicle idle longer than ``threshold`` minutes (each label set its own series)."""
    return _fired(eval_vehicle_idle(dedupe_samples(samples), threshold))


def alert_fleet_idle_ratio(samples: DataFrame, threshold: float = 60) -> DataFrame:
    """Idle vehicles above ``threshold`` percent of active vehicles across zones."""
    return _fired(eval_fleet_idle_ratio(dedupe_samples(samples), threshold))


def alert_unprofitable_count(samples: DataFrame, threshold: float = 5) -> DataFrame:
    """``threshold`` or more unprofitable vehicles on the latest report day."""
    return _fired(eval_unprofitable_count(dedupe_samples(samples), threshold))


def alert_fleet_loss(samples: DataFrame) -> DataFrame:
    """The latest day's fleet earnings below its operating cost."""
    return _fired(eval_fleet_loss(dedupe_samples(samples)))


def alert_service_down(samples: DataFrame) -> DataFrame:
    """The API, its database or the API scrape target reporting down."""
    return _fired(eval_service_down(dedupe_samples(samples)))


def all_evaluations(samples: DataFrame) -> DataFrame:
    """Every rule's true and false evaluations, from one de-duplicated sample set."""
    s = dedupe_samples(samples)
    parts = [
        eval_telemetry_stale(s),
        eval_report_stale(s),
        eval_vehicle_idle(s),
        eval_fleet_idle_ratio(s),
        eval_unprofitable_count(s),
        eval_fleet_loss(s),
        eval_service_down(s),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def evaluation_interval(samples: DataFrame) -> DataFrame:
    """The smallest gap in seconds between distinct scrape times (one row).

    Gaps inside a day come from a window partitioned by day; gaps across midnight from
    the per-day first and last scrape, one row per day.
    """
    ts = samples.select("ts").distinct().withColumn("_day", F.to_date("ts"))
    micros = F.unix_micros("ts")
    within = ts.select(
        ((micros - F.lag(micros).over(Window.partitionBy("_day").orderBy("ts"))) / F.lit(1e6)).alias("gap")
    )
    days = ts.groupBy("_day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    prev_last = F.lag(F.unix_micros("last")).over(Window.orderBy("_day"))
    across = days.select(((F.unix_micros("first") - prev_last) / F.lit(1e6)).alias("gap"))
    return within.unionByName(across).agg(F.min("gap").alias("interval_seconds"))


def alert_states(samples: DataFrame, interval_seconds: float | None = None) -> DataFrame:
    """Pending and firing runs of every rule, per alert and label set.

    A run is a maximal sequence of true evaluations no more than one evaluation interval
    apart; a false evaluation or a longer gap ends it. It fires at its first evaluation
    at least the rule's hold time after it went pending (null if it never did). The
    default interval is a scalar subquery over the sample times, not a driver round trip.

    Evaluations are ordered per series and day, never over a series' whole history: the
    previous evaluation of a day's first row and the number of runs started on earlier
    days come from one small row per series and day.
    """
    key = ["alert", "labels"]
    checkpoint_root(samples.sparkSession)
    # The evaluations feed several aggregations and joins below; checkpointing them once
    # keeps each rule from being evaluated again for every consumer.
    ev = all_evaluations(samples).withColumn("_day", F.to_date("ts")).checkpoint(eager=True)
    if interval_seconds is None:
        interval = evaluation_interval(samples).scalar()
    else:
        interval = F.lit(float(interval_seconds))
    in_day = Window.partitionBy(*key, "_day").orderBy("ts")
    by_day = Window.partitionBy(*key).orderBy("_day")
    last_of_day = ev.groupBy(*key, "_day").agg(F.max(F.struct("ts", "is_true")).alias("_last"))
    before_day = last_of_day.select(*key, "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    with_prev = ev.join(before_day, key + ["_day"]).select(
        "*",
        F.coalesce(F.lag("is_true").over(in_day), F.col("_prev_day.is_true")).alias("_prev_true"),
        F.coalesce(F.lag("ts").over(in_day), F.col("_prev_day.ts")).alias("_prev_ts"),
    )
    gap = (F.unix_micros("ts") - F.unix_micros("_prev_ts")) / F.lit(1e6)
    starts = with_prev.withColumn(
        "_start",
        (F.col("is_true") & (F.col("_prev_true").isNull() | ~F.col("_prev_true") | (gap > interval))).cast("int"),
    )
    day_starts = starts.groupBy(*key, "_day").agg(F.sum("_start").alias("_n"))
    offsets = day_starts.select(
        *key, "_day", (F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset")
    )
    true_rows = (
        starts.join(offsets, key + ["_day"])
        .withColumn(
            "_run",
            F.coalesce(F.col("_offset"), F.lit(0))
            + F.sum("_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter("is_true")
    )
    runs = true_rows.groupBy(*key, "_run").agg(
        F.min("ts").alias("pending_at"),
        F.max("ts").alias("last_true_at"),
        F.count(F.lit(1)).alias("evaluations"),
        F.max("severity").alias("severity"),
        F.max("hold_seconds").alias("_hold"),
    )
    held = (F.unix_micros("ts") - F.unix_micros("pending_at")) >= F.col("_hold").cast("long") * 1_000_000
    firing = (
        true_rows.select(*key, "_run", "ts")
        .join(runs.select(*key, "_run", "pending_at", "_hold"), key + ["_run"])
        .filter(held)
        .groupBy(*key, "_run")
        .agg(F.min("ts").alias("firing_at"))
    )
    return runs.join(firing, key + ["_run"], "left").select(
        "alert", "labels", "severity", "pending_at", "last_true_at", "firing_at", "evaluations"
    )
