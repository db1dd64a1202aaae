"""Cleaning of decoded telemetry and expense records.

These are single narrow stages (projections and filters) that run the same way on a
batch DataFrame and on a stream. Rejected records are dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import (
    STATUSES,
    assign_time_of_day,
    assign_zone,
    event_fingerprint,
    parse_iso_timestamp,
)
from fleetpulse.schemas import CLEAN_EVENT_COLUMNS, EXPENSE_COLUMNS


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def normalize_telemetry(raw: DataFrame) -> DataFrame:
    """Parse the event time; trim and lower-case status; trim vehicle and driver ids.

    Only ASCII spaces are trimmed (a no-break space stays part of the id); the trip id
    is left untouched; null fare and speed become 0.
    """
    return raw.withColumns(
        {
            "event_timestamp": parse_iso_timestamp("timestamp"),
            "status": F.lower(F.trim(F.col("status"))),
            "vehicle_id": F.trim(F.col("vehicle_id")),
            "driver_id": F.trim(F.col("driver_id")),
            "fare": F.coalesce(F.col("fare"), F.lit(0.0)),
            "speed": F.coalesce(F.col("speed"), F.lit(0.0)),
        }
    )


def telemetry_is_valid():
    """Predicate of a usable normalized telemetry row."""
    lat, lon, speed, fare = F.col("lat"), F.col("lon"), F.col("speed"), F.col("fare")
    return (
        F.col("vehicle_id").isNotNull()
        & (F.length("vehicle_id") > 0)
        & F.col("event_timestamp").isNotNull()
        & F.col("status").isin(*STATUSES)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & _finite(speed)
        & (speed >= 0)
        & _finite(fare)
        & (fare >= 0)
    )


def clean_telemetry(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded telemetry to clean, enriched events (12 columns plus ``keep``).

    Adds the zone quadrant, the UTC time-of-day bucket and ``event_id``, a fingerprint
    of vehicle, raw timestamp text, trip and status. ``keep`` carries extra input
    columns through, such as the broker arrival time.
    """
    norm = normalize_telemetry(raw).filter(telemetry_is_valid())
    enriched = norm.select(
        event_fingerprint("vehicle_id", "timestamp", "trip_id", "status").alias("event_id"),
        "trip_id",
        "driver_id",
        "vehicle_id",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "speed",
        "status",
        "fare",
        assign_zone("lat", "lon").alias("zone"),
        assign_time_of_day("event_timestamp").alias("time_of_day"),
        "event_timestamp",
        *(keep or []),
    )
    return enriched.select(*CLEAN_EVENT_COLUMNS, *(keep or []))


def clean_expenses(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse both dates and keep valid expense records (8 columns plus ``keep``).

    ``expense_date`` must be a real ``yyyy-MM-dd`` date; ``generated_at`` is optional
    ISO-8601 text. Ids and the date are required; the three amounts must be finite and
    non-negative. Nothing is trimmed, and a null service flag is kept.
    """
    parsed = raw.withColumns(
        {
            "expense_date": F.try_to_date(F.col("expense_date"), "yyyy-MM-dd"),
            "generated_at": parse_iso_timestamp("generated_at"),
        }
    )
    amounts = [F.col(c) for c in ("fuel_cost", "maintenance_cost", "distance_covered")]
    ok = F.col("expense_id").isNotNull() & F.col("vehicle_id").isNotNull()
    ok = ok & F.col("expense_date").isNotNull()
    for a in amounts:
        ok = ok & _finite(a) & (a >= 0)
    return parsed.filter(ok).select(*EXPENSE_COLUMNS, *(keep or []))


# Reject reasons in the order they are checked; a message gets the first that applies.
REJECT_REASONS = (
    "undecodable",
    "missing_vehicle",
    "bad_timestamp",
    "unknown_status",
    "bad_position",
    "bad_speed",
    "bad_fare",
)


def telemetry_reject_reason(raw: DataFrame) -> DataFrame:
    """Decoded telemetry with ``reject_reason``: null for a clean row, else the first
    failed check (the same checks as ``clean_telemetry``)."""
    fields = ["trip_id", "driver_id", "vehicle_id", "lat", "lon", "speed", "status", "fare", "timestamp"]
    all_null = F.lit(True)
    for c in fields:
        all_null = all_null & F.col(c).isNull()
    norm = normalize_telemetry(raw.withColumn("_undecodable", all_null))
    lat, lon, speed, fare = F.col("lat"), F.col("lon"), F.col("speed"), F.col("fare")
    reason = (
        F.when(F.col("_undecodable"), F.lit("undecodable"))
        .when(F.col("vehicle_id").isNull() | (F.length("vehicle_id") == 0), F.lit("missing_vehicle"))
        .when(F.col("event_timestamp").isNull(), F.lit("bad_timestamp"))
        .when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), F.lit("unknown_status"))
        .when(~F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False)), F.lit("bad_position"))
        .when(~(_finite(speed) & (speed >= 0)), F.lit("bad_speed"))
        .when(~(_finite(fare) & (fare >= 0)), F.lit("bad_fare"))
    )
    return norm.withColumn("reject_reason", reason).drop("_undecodable")
