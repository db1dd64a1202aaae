"""Tumbling event-time window metrics (batch form; the streaming job reuses them).

Windows are aligned to the UTC epoch and half-open, ``[window_start, window_end)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money

WINDOW_KEY = ["window_start", "window_end", "zone", "time_of_day"]


def _windowed(ev: DataFrame, length: str) -> DataFrame:
    w = F.window("event_timestamp", length)
    return ev.withColumns({"window_start": w.start, "window_end": w.end})


def window_trip_fares(ev: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Highest fare per trip within each window, zone and time of day.

    Every row with a non-null trip id counts, an empty id included; a trip seen in
    several windows or zones has a row in each.
    """
    return (
        _windowed(ev.filter(F.col("trip_id").isNotNull()), length)
        .groupBy(*WINDOW_KEY, "trip_id")
        .agg(F.max("fare").alias("max_fare"))
    )


def window_earnings(ev: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Trips and exact earnings per window, zone and time of day.

    A trip counts once per window it touches, so summing over windows overstates revenue.
    """
    return (
        window_trip_fares(ev, length)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(exact_money("max_fare")).cast("double").alias("earnings"),
        )
    )


def window_vehicle_states(ev: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Last status of each vehicle per window, zone and time of day.

    Last by event time, ties to the greater event id and then status.
    """
    last = F.max(F.struct("event_timestamp", "event_id", "status")).alias("_last")
    return (
        _windowed(ev, length)
        .groupBy(*WINDOW_KEY, "vehicle_id")
        .agg(last)
        .select(*WINDOW_KEY, "vehicle_id", F.col("_last.status").alias("status"))
    )


def window_state_counts(ev: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Vehicles per window, zone and time of day by their last status in the window."""
    st = F.col("status")
    return (
        window_vehicle_states(ev, length)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count(F.lit(1)).alias("active_vehicles"),
            F.count_if(st == "idle").alias("idle_vehicles"),
            F.count_if(st == "enroute").alias("enroute_vehicles"),
            F.count_if(st == "on_trip").alias("on_trip_vehicles"),
        )
    )


def fleet_metrics_windows(ev: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Vehicle state counts with trips and earnings per window, zone and time of day.

    One pass and no join: each event becomes a vehicle row and (with a trip) a trip
    row; a first aggregation keeps the last status per vehicle and the highest fare per
    trip within the window, zone and time of day; a second one counts and sums per
    window, zone and time of day. The same plan runs on a stream after a watermark, with
    each window emitted once when the watermark passes its end.

    A batch is dealt by window, zone and time of day first. Both aggregations then run where the
    rows are, and no task has to sort all events of its part of the input.
    """
    kinds = F.array(
        F.struct(F.lit("v").alias("kind"), F.col("vehicle_id").alias("id")),
        F.when(F.col("trip_id").isNotNull(), F.struct(F.lit("t").alias("kind"), F.col("trip_id").alias("id"))),
    )
    ev = ev.select(
        F.window("event_timestamp", length).alias("window"),
        "zone",
        "time_of_day",
        "event_timestamp",
        "event_id",
        "status",
        "fare",
        "vehicle_id",
        "trip_id",
    )
    if not ev.isStreaming:
        ev = ev.repartition("window", "zone", "time_of_day")
    rows = ev.select(
        "window",
        "zone",
        "time_of_day",
        "event_timestamp",
        "event_id",
        "status",
        "fare",
        F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k"),
    )
    is_v_row = F.col("k.kind") == "v"
    first = rows.groupBy("window", "zone", "time_of_day", F.col("k.kind").alias("kind"), F.col("k.id").alias("id")).agg(
        F.max(F.when(is_v_row, F.struct("event_timestamp", "event_id", "status"))).alias("last"),
        F.max(F.when(~is_v_row, F.col("fare"))).alias("max_fare"),
    )
    is_v = F.col("kind") == "v"
    st = F.col("last.status")
    second = first.groupBy("window", "zone", "time_of_day").agg(
        F.count_if(is_v).alias("active_vehicles"),
        F.count_if(is_v & (st == "idle")).alias("idle_vehicles"),
        F.count_if(is_v & (st == "enroute")).alias("enroute_vehicles"),
        F.count_if(is_v & (st == "on_trip")).alias("on_trip_vehicles"),
        F.count_if(~is_v).alias("trips"),
        F.coalesce(F.sum(F.when(~is_v, exact_money("max_fare"))), F.lit(0).cast("decimal(28,6)"))
        .cast("double")
        .alias("earnings"),
    )
    return second.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "zone",
        "time_of_day",
        "active_vehicles",
        "idle_vehicles",
        "enroute_vehicles",
        "on_trip_vehicles",
        "trips",
        "earnings",
    )
