"""Trips as analysts see them: when and where each began and ended, and how far it went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import seconds_between

EARTH_KM = 6371.0
_ORDER = ["event_timestamp", "event_id", "latitude", "longitude", "status", "zone"]


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.pow(F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), 2)
    part = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def trip_records(ev: DataFrame) -> DataFrame:
    """One row per trip: assigned, picked up and ended, with waiting and riding time, distance and final fare.

    A trip is assigned at its first event, picked up at its first one with status on_trip, and ended at
    its last one. ``distance_km`` follows all positions from the pickup on. A trip that was never picked
    up has no pickup, times or distance. ``vehicle_id`` is that of the final fare. Repeated events lie
    at the same place, so they add nothing.

    Events are put in order within each hour of a trip, so one that runs for days, or an id that many
    trips share, is spread over tasks; then only the hours' ends are joined up.
    """
    rows = ev.filter("trip_id != ''").select(
        "trip_id",
        F.date_trunc("hour", "event_timestamp").alias("hour"),
        F.struct(*_ORDER).alias("e"),
        F.struct("fare", "event_timestamp", "event_id", "zone", "vehicle_id").alias("paid"),
    )
    in_order = Window.partitionBy("trip_id", "hour").orderBy("e")
    riding = F.col("e.status") == "on_trip"
    rows = rows.withColumns(
        {
            "step": distance_km(F.lag("e").over(in_order), F.col("e")),
            "picked_up": F.max(riding).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    hours = rows.groupBy("trip_id", "hour").agg(
        F.min("e").alias("first"),
        F.max("e").alias("last"),
        F.min(F.when(riding, F.col("e"))).alias("pickup"),
        F.max("paid").alias("paid"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("whole"),
        F.coalesce(F.sum(F.when(F.col("picked_up"), F.col("step"))), F.lit(0.0)).alias("ridden"),
    )
    earlier = Window.partitionBy("trip_id").orderBy("hour")
    on_board = F.min("pickup").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).isNotNull()
    link = distance_km(F.lag("last").over(earlier), F.col("first"))
    hours = hours.withColumn("km", F.when(on_board, F.col("whole") + link).otherwise(F.col("ridden")))
    trips = hours.groupBy("trip_id").agg(
        F.min("first").alias("first"), F.min("pickup").alias("pickup"), F.max("last").alias("last"),
        F.max("paid").alias("paid"), F.sum("km").alias("km"),
    )
    begin, pickup, end = (F.col(f"{c}.event_timestamp") for c in ("first", "pickup", "last"))
    return trips.select(
        "trip_id",
        "paid.vehicle_id",
        begin.alias("assigned_at"),
        pickup.alias("picked_up_at"),
        end.alias("ended_at"),
        F.col("pickup.zone").alias("pickup_zone"),
        F.col("last.zone").alias("dropoff_zone"),
        (seconds_between(pickup, begin) / 60).alias("wait_minutes"),
        (seconds_between(end, pickup) / 60).alias("ride_minutes"),
        F.when(pickup.isNotNull(), F.col("km")).alias("distance_km"),
        F.col("paid.fare").alias("final_fare"),
    )
