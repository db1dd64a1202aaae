"""All business and freshness gauges at one moment, as one long table of samples.

The telemetry topic is read once. Each clean event becomes a vehicle row and, when it
has a trip, a trip row; one aggregation keyed by ``(kind, id)`` yields every vehicle's
latest state, last active time and arrival freshness, and every trip's final fare. Each
vehicle and trip then emits its gauge contributions, and one final aggregation keyed by
``(metric, labels)`` adds them up. Global gauges (counts over the fleet, the newest
arrival) are reduced map-side, so no single task receives all vehicles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money, labels_json, seconds_between
from fleetpulse.operators.fleet import fleet_entities
from fleetpulse.operators.reports import profitability_gauges, report_freshness

SNAPSHOT_COLUMNS = ["metric", "labels", "ts", "value"]
IDLE_THRESHOLD_MINUTES = 180.0
RECENT_SECONDS = 60

# Report gauges under the names that the alert rules read.
_REPORT_NAMES = {
    "vehicles_by_status": "vehicle_profitability_status_count",
    "fleet_daily_earnings": "fleet_report_earnings",
    "fleet_daily_operating_cost": "fleet_report_operating_cost",
    "report_date_seconds": "fleet_report_date_seconds",
}

_GAUGE = "struct<metric:string,labels:map<string,string>,value:double,money:decimal(28,6),how:string>"


def _labels(*pairs) -> Column:
    """A label map from (name, column) pairs; a null value leaves its key out."""
    entries = [F.when(v.isNotNull(), F.struct(F.lit(k).alias("key"), v.alias("value"))) for k, v in pairs]
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull()) if entries else F.array()
    return F.map_from_entries(arr.cast("array<struct<key:string,value:string>>"))


def _gauge(metric: str, labels: Column, value: Column, how: str = "sum") -> Column:
    """One gauge contribution; ``how`` (sum, min, max or money, an exact sum) says how
    contributions to one series combine."""
    money = how == "money"
    return F.struct(
        F.lit(metric).alias("metric"),
        labels.alias("labels"),
        (F.lit(None) if money else value).cast("double").alias("value"),
        (value if money else F.lit(None)).cast("decimal(28,6)").alias("money"),
        F.lit(how).alias("how"),
    ).cast(_GAUGE)


def _as_ts(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))


def _vehicle_gauges(as_of: dt.datetime) -> Column:
    zone = F.col("latest.zone")
    status = F.col("latest.status")
    minutes = F.when(
        (status == "idle") & F.col("idle_since").isNotNull(),
        seconds_between("latest.event_timestamp", "idle_since") / F.lit(60.0),
    ).otherwise(F.lit(0.0))
    zl = _labels(("zone", zone))
    one = F.lit(1)
    return F.array(
        _gauge("fleet_active_vehicles", zl, one),
        _gauge("fleet_idle_vehicles", zl, (status == "idle").cast("int")),
        _gauge("fleet_enroute_vehicles", zl, (status == "enroute").cast("int")),
        _gauge("fleet_on_trip_vehicles", zl, (status == "on_trip").cast("int")),
        _gauge(
            "vehicle_idle_minutes",
            _labels(("vehicle_id", F.col("id")), ("zone", F.coalesce(zone, F.lit("unknown")))),
            minutes,
        ),
        _gauge("vehicles_idle_over_threshold", _labels(), (minutes > F.lit(IDLE_THRESHOLD_MINUTES)).cast("int")),
        _gauge("telemetry_age_seconds", _labels(), seconds_between(F.lit(as_of), "newest_arrival"), "min"),
        _gauge("telemetry_recent_rows", _labels(), F.col("recent")),
    )


def _trip_gauges() -> Column:
    tl = _labels(("time_of_day", F.col("final.time_of_day")), ("zone", F.col("final.zone")))
    return F.array(
        _gauge("fleet_trips_total", tl, F.lit(1)),
        _gauge("fleet_earnings", tl, exact_money("final.fare"), "money"),
    )


def _defaults() -> Column:
    """Global gauges that exist even without telemetry."""
    return F.array(
        _gauge("vehicles_idle_over_threshold", _labels(), F.lit(0)),
        _gauge("idle_alert_threshold_minutes", _labels(), F.lit(IDLE_THRESHOLD_MINUTES), "max"),
        _gauge("telemetry_recent_rows", _labels(), F.lit(0)),
        _gauge("telemetry_age_seconds", _labels(), F.lit(None), "min"),
    )


def metric_snapshot(ev: DataFrame, prof: DataFrame, as_of) -> DataFrame:
    """Gauges at ``as_of``: vehicle states per zone, trips and unrounded earnings per zone
    and time of day, latest-day profitability, idle minutes per vehicle, the idle alert
    count, and telemetry and report freshness. ``ev`` must carry ``broker_ts``; only
    freshness is cut at ``as_of``. ``labels`` is JSON text with sorted keys.
    """
    at = _as_ts(as_of)
    entities = fleet_entities(ev, at, RECENT_SECONDS)
    contributions = entities.select(
        F.explode(F.when(F.col("kind") == "v", _vehicle_gauges(at)).otherwise(_trip_gauges())).alias("g")
    )
    defaults = prof.sparkSession.range(1).select(F.explode(_defaults()).alias("g"))
    gauges = profitability_gauges(prof)
    label_key = F.when(F.col("metric") == "vehicles_by_status", F.lit("status")).otherwise(F.lit("vehicle_id"))
    names = F.create_map(*[F.lit(x) for pair in _REPORT_NAMES.items() for x in pair])
    profit_rows = gauges.select(
        F.struct(
            F.coalesce(names[F.col("metric")], F.col("metric")).alias("metric"),
            F.when(F.col("label").isNotNull(), F.create_map(label_key, F.col("label")))
            .otherwise(F.create_map().cast("map<string,string>"))
            .alias("labels"),
            F.col("value").alias("_v"),
        ).alias("g")
    )
    report = report_freshness(prof, at).select(
        F.struct(F.lit("report_age_seconds").alias("metric"), _labels().alias("labels"), F.col("age_seconds").alias("_v")).alias("g")
    )
    how = F.col("_how")
    summed = (
        contributions.unionByName(defaults)
        .select(F.col("g.metric").alias("metric"), labels_json("g.labels").alias("labels"), "g.value", "g.money", "g.how")
        .groupBy("metric", "labels")
        .agg(
            F.sum(F.when(F.col("how") == "sum", F.col("value"))).alias("_sum"),
            F.min(F.when(F.col("how") == "min", F.col("value"))).alias("_min"),
            F.max(F.when(F.col("how") == "max", F.col("value"))).alias("_max"),
            F.sum("money").alias("_money"),
            F.max(F.col("how")).alias("_how"),
        )
        .select(
            "metric",
            "labels",
            F.when(how == "sum", F.col("_sum"))
            .when(how == "min", F.coalesce(F.col("_min"), F.lit(float("inf"))))
            .when(how == "money", F.col("_money").cast("double"))
            .otherwise(F.col("_max"))
            .alias("value"),
        )
    )
    exact = profit_rows.unionByName(report).select(
        F.col("g.metric").alias("metric"), labels_json("g.labels").alias("labels"), F.col("g._v").cast("double").alias("value")
    )
    return summed.unionByName(exact).select("metric", "labels", F.lit(at).alias("ts"), "value")
