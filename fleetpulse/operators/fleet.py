"""Fleet state and trip operators over clean telemetry events.

Every operator here aggregates before it joins: per-vehicle and per-trip reductions run
as partial + final aggregates, so the hot gateway vehicle that reports for several
units is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money, seconds_between
from fleetpulse.operators.common import latest_by
from fleetpulse.session import checkpoint_root

_NON_IDLE = ("enroute", "on_trip")


def _has_trip(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("trip_id").isNotNull() & (F.col("trip_id") != ""))


def latest_vehicle_state(ev: DataFrame) -> DataFrame:
    """Newest event per vehicle: zone, status, ``last_seen_at`` and ``event_id``.

    Newest by event time; ties go to the greater event id, then zone, then status, so
    the pick never depends on arrival order.
    """
    picked = latest_by(
        ev,
        ["vehicle_id"],
        ["event_timestamp", "event_id", "zone", "status"],
        ["zone", "status", "event_timestamp", "event_id"],
    )
    return picked.select(
        "vehicle_id", "zone", "status", F.col("event_timestamp").alias("last_seen_at"), "event_id"
    )


def trip_final_fare(ev: DataFrame) -> DataFrame:
    """One row per trip at its highest fare, with the zone and time of day credited.

    Fares are cumulative within a trip, so the highest one is the trip's revenue; ties
    go to the latest event, then the greater event id, then the greater zone.
    """
    picked = latest_by(
        _has_trip(ev),
        ["trip_id"],
        ["fare", "event_timestamp", "event_id", "zone"],
        ["vehicle_id", "zone", "time_of_day", "fare", "event_timestamp"],
    )
    return picked.select(
        "trip_id",
        "vehicle_id",
        "zone",
        "time_of_day",
        F.col("fare").alias("final_fare"),
        F.col("event_timestamp").alias("fare_at"),
    )


def fleet_entities(ev: DataFrame, as_of: dt.datetime | None = None, recent_seconds: int = 60) -> DataFrame:
    """One row per vehicle (kind ``v``) and per trip (kind ``t``) from a single pass.

    Events are first reduced to one row per vehicle, trip and hour. They are dealt by these
    before, as a task would otherwise sort all events of its part of the input. Each of these
    rows is expanded into a vehicle row and, when it has a non-empty trip id, a trip row; an
    aggregation keyed by ``(kind, id)`` yields each vehicle's newest event (``latest``) and last
    active time (``idle_since``) and each trip's final fare row (``final``). With ``as_of``
    (``ev`` then carries ``broker_ts``) it also yields each vehicle's newest arrival up to
    ``as_of`` and its arrivals in the last ``recent_seconds``. Jobs that need both vehicles and
    trips read the topic once.
    """
    has_trip = F.col("trip_id").isNotNull() & (F.col("trip_id") != "")
    hourly_aggs = [
        F.max(F.struct("event_timestamp", "event_id", "zone", "status")).alias("latest"),
        F.max(F.when(F.col("status").isin(*_NON_IDLE), F.col("event_timestamp"))).alias("idle_since"),
        F.max(F.struct("fare", "event_timestamp", "event_id", "zone", "time_of_day")).alias("final"),
    ]
    is_v = F.col("_k.kind") == "v"
    aggs = [
        F.max(F.when(is_v, F.col("latest"))).alias("latest"),
        F.max(F.when(is_v, F.col("idle_since"))).alias("idle_since"),
        F.max(F.when(~is_v, F.col("final"))).alias("final"),
    ]
    if as_of is not None:
        arrived = F.col("broker_ts") <= F.lit(as_of)
        recent_from = F.lit(as_of - dt.timedelta(seconds=recent_seconds))
        hourly_aggs += [
            F.max(F.when(arrived, F.col("broker_ts"))).alias("newest_arrival"),
            F.count_if(arrived & (F.col("broker_ts") > recent_from)).alias("recent"),
        ]
        aggs += [
            F.max(F.when(is_v, F.col("newest_arrival"))).alias("newest_arrival"),
            F.sum(F.when(is_v, F.col("recent")).otherwise(F.lit(0))).alias("recent"),
        ]
    hour = F.date_trunc("hour", "event_timestamp")
    dealt = ev.withColumns({"trip_id": F.when(has_trip, F.col("trip_id")), "_hour": hour}).repartition("vehicle_id", "trip_id", "_hour")
    hourly = dealt.groupBy("vehicle_id", "trip_id", "_hour").agg(*hourly_aggs)
    keys = F.array(
        F.struct(F.lit("v").alias("kind"), F.col("vehicle_id").alias("id")),
        F.when(F.col("trip_id").isNotNull(), F.struct(F.lit("t").alias("kind"), F.col("trip_id").alias("id"))),
    )
    rows = hourly.select("*", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("_k"))
    return rows.groupBy(F.col("_k.kind").alias("kind"), F.col("_k.id").alias("id")).agg(*aggs)


def _state_counts(states: DataFrame, keys: list[str]) -> DataFrame:
    st = F.col("status")
    return states.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_vehicles"),
        F.count_if(st == "idle").alias("idle_vehicles"),
        F.count_if(st == "enroute").alias("enroute_vehicles"),
        F.count_if(st == "on_trip").alias("on_trip_vehicles"),
    )


def zone_state_counts(ev: DataFrame) -> DataFrame:
    """Vehicles per zone by their latest status; ``active`` counts idle vehicles too."""
    return _state_counts(latest_vehicle_state(ev), ["zone"])


def zone_activity(ev: DataFrame) -> DataFrame:
    """All-time trips and exact earnings per zone, each trip counted once."""
    return (
        trip_final_fare(ev)
        .groupBy("zone")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(exact_money("final_fare")).cast("double").alias("earnings"),
        )
    )


def fleet_utilization(ev: DataFrame) -> DataFrame:
    """Per zone: current vehicle states, idle ratio and all-time trips and earnings.

    Zones come from the current states; a zone with trips but no vehicle in it now is
    absent. Vehicles and trips come from one pass (``fleet_entities``) and meet in one
    aggregation by zone, so there is no join.
    """
    ent = fleet_entities(ev)
    is_v = F.col("kind") == "v"
    st = F.col("latest.status")
    zone = F.when(is_v, F.col("latest.zone")).otherwise(F.col("final.zone"))
    per_zone = ent.groupBy(zone.alias("zone")).agg(
        F.count_if(is_v).alias("active_vehicles"),
        F.count_if(is_v & (st == "idle")).alias("idle_vehicles"),
        F.count_if(is_v & (st == "enroute")).alias("enroute_vehicles"),
        F.count_if(is_v & (st == "on_trip")).alias("on_trip_vehicles"),
        F.count_if(~is_v).alias("trips"),
        F.coalesce(F.sum(F.when(~is_v, exact_money("final.fare"))), F.lit(0)).cast("double").alias("earnings"),
    )
    ratio = F.when(
        F.col("active_vehicles") > 0,
        F.round(
            F.col("idle_vehicles").cast("decimal(20,0)") / F.col("active_vehicles").cast("decimal(20,0)"),
            4,
        ).cast("double"),
    ).otherwise(F.lit(0.0))
    return (
        per_zone.filter(F.col("active_vehicles") > 0)
        .select(
            "zone",
            "active_vehicles",
            "idle_vehicles",
            "enroute_vehicles",
            "on_trip_vehicles",
            ratio.alias("idle_ratio"),
            "trips",
            "earnings",
        )
        .orderBy("zone")
    )


def fleet_earnings(ev: DataFrame) -> DataFrame:
    """All-time trips and earnings (rounded to cents) per zone and time of day."""
    return (
        trip_final_fare(ev)
        .groupBy("zone", "time_of_day")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.round(F.sum(exact_money("final_fare")), 2).cast("double").alias("earnings"),
        )
        .orderBy("zone", "time_of_day")
    )


def last_active(ev: DataFrame) -> DataFrame:
    """Latest event time per vehicle at which it was enroute or on a trip."""
    return (
        ev.filter(F.col("status").isin(*_NON_IDLE))
        .groupBy("vehicle_id")
        .agg(F.max("event_timestamp").alias("last_active_at"))
    )


def vehicle_idle_rows(ev: DataFrame) -> DataFrame:
    """Unordered form of ``vehicle_idle_minutes``, for further aggregation."""
    latest = F.max(F.struct("event_timestamp", "event_id", "zone", "status")).alias("_latest")
    since = F.max(F.when(F.col("status").isin(*_NON_IDLE), F.col("event_timestamp"))).alias("idle_since")
    per_vehicle = ev.groupBy("vehicle_id").agg(latest, since)
    minutes = F.when(
        (F.col("status") == "idle") & F.col("idle_since").isNotNull(),
        seconds_between("last_seen_at", "idle_since") / F.lit(60.0),
    ).otherwise(F.lit(0.0))
    return (
        per_vehicle.select(
            "vehicle_id",
            F.col("_latest.zone").alias("zone"),
            F.col("_latest.status").alias("status"),
            F.col("_latest.event_timestamp").alias("last_seen_at"),
            "idle_since",
        )
        .withColumn("idle_minutes", minutes)
    )


def vehicle_idle_minutes(ev: DataFrame) -> DataFrame:
    """Idle minutes per vehicle, measured from its last non-idle event to its newest event.

    Latest state and last active time come out of one aggregation per vehicle, so no
    join is needed. A vehicle that was never active, or whose newest status is not idle,
    has 0 minutes. Longest first, then vehicle id.
    """
    return vehicle_idle_rows(ev).orderBy(F.desc("idle_minutes"), "vehicle_id")


def _check_threshold(threshold_minutes: float) -> float:
    if threshold_minutes is None or threshold_minutes < 0:
        raise ValueError("threshold_minutes must be >= 0")
    return float(threshold_minutes)


def idle_vehicles(ev: DataFrame, threshold_minutes: float = 180) -> DataFrame:
    """Vehicles idle strictly longer than the threshold, in the order of
    ``vehicle_idle_minutes`` (unrounded minutes, longest first), minutes rounded to 1 place."""
    t = _check_threshold(threshold_minutes)
    return (
        vehicle_idle_rows(ev)
        .filter(F.col("idle_minutes") > F.lit(t))
        .orderBy(F.desc("idle_minutes"), "vehicle_id")
        .withColumn("idle_minutes", F.round("idle_minutes", 1))
    )


def idle_summary(ev: DataFrame, threshold_minutes: float = 180) -> DataFrame:
    """The threshold and how many vehicles are idle strictly longer than it (one row)."""
    t = _check_threshold(threshold_minutes)
    return vehicle_idle_rows(ev).agg(
        F.lit(t).alias("threshold_minutes"),
        F.count_if(F.col("idle_minutes") > F.lit(t)).alias("vehicles"),
    )


def trips_per_hour(ev: DataFrame) -> DataFrame:
    """Completed trips per UTC hour of their final fare."""
    return (
        trip_final_fare(ev)
        .groupBy(F.date_trunc("hour", "fare_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("hour_start")
    )


def tick_status_counts(ev: DataFrame, tick: str = "1 minute") -> DataFrame:
    """Events per tick of event time by status, with the running total of events.

    The running total is split by day: a within-day running sum (a window partitioned
    by day) plus the total of all earlier days (a prefix sum over one row per day), so no
    single task has to order the whole history. The per-tick counts (one row per tick)
    are checkpointed once, so the events are read once for both sums.
    """
    checkpoint_root(ev.sparkSession)
    st = F.col("status")
    ticks = (
        ev.groupBy(F.window("event_timestamp", tick).start.alias("tick_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(st == "idle").alias("idle"),
            F.count_if(st == "enroute").alias("enroute"),
            F.count_if(st == "on_trip").alias("on_trip"),
        )
        .withColumn("_day", F.to_date("tick_start"))
        .checkpoint(eager=True)
    )
    days = ticks.groupBy("_day").agg(F.sum("events").alias("_day_events"))
    before = days.select(
        "_day",
        (F.sum("_day_events").over(Window.orderBy("_day")) - F.col("_day_events")).alias("_before"),
    )
    within = F.sum("events").over(
        Window.partitionBy("_day").orderBy("tick_start").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ticks.join(before, "_day")
        .select(
            "tick_start",
            "events",
            "idle",
            "enroute",
            "on_trip",
            (within + F.col("_before")).cast("bigint").alias("running_events"),
        )
        .orderBy("tick_start")
    )


def duplicate_events(ev: DataFrame) -> DataFrame:
    """Event fingerprints stored two or more times, with copies and distinct fares."""
    return (
        ev.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("fare").alias("distinct_fares"),
        )
        .filter(F.col("copies") >= 2)
    )


def active_vehicles_approx(ev: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct reporting vehicles per zone and UTC day.

    Uses mergeable HLL sketches (about 0.8% standard error at the default size); small
    counts stay exact because the sketch keeps individual hashes until it fills. Repeated
    events do not change a sketch.
    """
    return (
        ev.groupBy("zone", F.to_date("event_timestamp").alias("day"))
        .agg(F.hll_sketch_agg("vehicle_id", lg_config_k).alias("_sketch"))
        .select("zone", "day", F.hll_sketch_estimate("_sketch").alias("vehicles"))
    )


def driver_daily_earnings(ev: DataFrame) -> DataFrame:
    """Trips and exact earnings per driver and UTC day, for driver payouts.

    Each trip counts once, at its final fare, for the driver and day of the row that
    carries it (relief drivers take over some trips). Trips whose final row has no
    driver are reported under a null driver id.
    """
    trips = latest_by(
        _has_trip(ev),
        ["trip_id"],
        ["fare", "event_timestamp", "event_id", "zone"],
        ["driver_id", "fare", "event_timestamp"],
    )
    return trips.groupBy("driver_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(exact_money("fare")).cast("double").alias("earnings"),
    )


def zone_demand_by_hour(ev: DataFrame) -> DataFrame:
    """Trips by pickup zone and UTC hour, with the exact earnings of those trips.

    A trip's pickup is its first event (earliest event time, then smallest event id and
    zone); its earnings are its final (highest) fare. One aggregation per trip finds both, so
    the view is where demand starts, next to ``fleet_earnings`` which credits where a
    trip's fare ends.
    """
    per_trip = _has_trip(ev).groupBy("trip_id").agg(
        F.min(F.struct("event_timestamp", "event_id", "zone")).alias("_first"),
        F.max("fare").alias("_fare"),
    )
    return per_trip.groupBy(
        F.col("_first.zone").alias("zone"),
        F.date_trunc("hour", F.col("_first.event_timestamp")).alias("hour_start"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(exact_money("_fare")).cast("double").alias("earnings"),
    )
