"""Continuously maintained fleet views.

A view rests on one row for each vehicle or trip, which holds maxima: the newest event, the
last time in motion, or the highest fare with the event that reached it. Each micro-batch is
reduced to such rows and written as one partition of a log, named by the batch, so a replayed
batch overwrites itself. The maxima over the log are those over all events, in whatever order
and however often these arrived, so late events need no state and nothing is retracted.

Every ``compact_every``-th batch writes the rows of all vehicles or trips so far instead of its
own. Readers start from the newest such partition; older ones are not read again and may be
deleted. A log and its stream checkpoint belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money, seconds_between
from fleetpulse.operators.cleaning import clean_telemetry
from fleetpulse.plans.inputs import TELEMETRY_TOPIC
from fleetpulse.sources.messages import decode_telemetry, read_landed_topic
from fleetpulse.sources.tables import read_stored
from fleetpulse.streaming.common import job_dirs, run_to_end, start

COMPACT_EVERY = 50

VEHICLE_STATE = (
    "vehicle_id string, "
    "latest struct<event_timestamp: timestamp, event_id: string, zone: string, status: string>, "
    "idle_since timestamp"
)
TRIP_STATE = (
    "trip_id string, "
    "best struct<fare: double, event_timestamp: timestamp, event_id: string, zone: string, time_of_day: string>"
)


def vehicle_states(ev: DataFrame) -> DataFrame:
    """What each event says about its vehicle: the event itself and when it was last not idle."""
    return ev.select(
        "vehicle_id",
        F.struct("event_timestamp", "event_id", "zone", "status").alias("latest"),
        F.when(F.col("status") != "idle", F.col("event_timestamp")).alias("idle_since"),
    )


def trip_states(ev: DataFrame) -> DataFrame:
    """What each event says about its trip's fare; events without a trip are left out."""
    trips = ev.filter(F.col("trip_id").isNotNull() & (F.col("trip_id") != ""))
    return trips.select("trip_id", F.struct("fare", "event_timestamp", "event_id", "zone", "time_of_day").alias("best"))


def maxima(rows: DataFrame) -> DataFrame:
    """One row for each value of the first column, with the maximum of every other column."""
    key, *values = rows.columns
    return rows.groupBy(key).agg(*[F.max(c).alias(c) for c in values])


def _logged(spark: SparkSession, log: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the log that are still needed, of the batches before ``before`` if given."""
    rows = read_stored(spark, log, f"{schema}, holds string, batch_id bigint")
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    compacted = rows.filter("holds = 'all'").agg(F.max("batch_id")).first()[0]
    if compacted is not None:
        rows = rows.filter(F.col("batch_id") >= compacted)
    return rows.drop("holds", "batch_id")


def read_states(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """One row for each vehicle or trip of the log at ``log``."""
    return maxima(_logged(spark, log, schema))


def log_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, log: str, schema: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Write a micro-batch to the log. Writing it again changes nothing."""
    compact = (batch_id + 1) % compact_every == 0
    if compact:
        batch = batch.unionByName(_logged(spark, log, schema, before=batch_id))
    marks = {"holds": F.lit("all" if compact else "batch"), "batch_id": F.lit(batch_id).cast("bigint")}
    (
        maxima(batch)
        .withColumns(marks)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("holds", "batch_id")
        .parquet(log)
    )


def start_state_log(
    states: DataFrame,
    log: str,
    checkpoint: str,
    schema: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Keep the log at ``log`` up to date from a stream of ``vehicle_states`` or ``trip_states``."""
    spark = states.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        log_batch(spark, batch, batch_id, log, schema, compact_every)

    return start(states, checkpoint, available_now=available_now, foreach_batch=each_batch)


def _clean_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    msgs = read_landed_topic(
        spark, data_dir, TELEMETRY_TOPIC, streaming=True, max_files_per_trigger=max_files_per_trigger
    )
    return clean_telemetry(decode_telemetry(msgs))


def read_vehicle_states(spark: SparkSession, log: str) -> DataFrame:
    """Each vehicle's newest state, with idle minutes up to its newest event."""
    rows = read_states(spark, log, VEHICLE_STATE).select(
        "vehicle_id", "latest.zone", "latest.status", F.col("latest.event_timestamp").alias("last_seen_at"), "idle_since"
    )
    minutes = F.when(
        (F.col("status") == "idle") & F.col("idle_since").isNotNull(),
        seconds_between("last_seen_at", "idle_since") / F.lit(60.0),
    ).otherwise(F.lit(0.0))
    return rows.withColumn("idle_minutes", minutes)


def read_zone_states(spark: SparkSession, log: str) -> DataFrame:
    """Vehicles per zone by their newest status."""
    status = F.col("latest.status")
    return (
        read_states(spark, log, VEHICLE_STATE)
        .groupBy(F.col("latest.zone").alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("active_vehicles"),
            *[F.count_if(status == s).alias(f"{s}_vehicles") for s in ("idle", "enroute", "on_trip")],
        )
    )


def read_fleet_earnings(spark: SparkSession, log: str) -> DataFrame:
    """Trips and exact earnings per zone and time of day, each trip once at its final fare."""
    return (
        read_states(spark, log, TRIP_STATE)
        .select("best.*")
        .groupBy("zone", "time_of_day")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(exact_money("fare")).cast("double").alias("earnings"))
        .orderBy("zone", "time_of_day")
    )


def run_vehicle_state_stream(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Maintain the state of every vehicle from the telemetry stream and return it."""
    log, checkpoint = job_dirs(spark, "vehicle-state", log, checkpoint)
    states = vehicle_states(_clean_stream(spark, data_dir, max_files_per_trigger))
    run_to_end(start_state_log(states, log, checkpoint, VEHICLE_STATE, compact_every=compact_every))
    return read_vehicle_states(spark, log)


def run_zone_state_stream(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Vehicles per zone by newest status, maintained from the telemetry stream."""
    log, checkpoint = job_dirs(spark, "zone-state", log, checkpoint)
    states = vehicle_states(_clean_stream(spark, data_dir, max_files_per_trigger))
    run_to_end(start_state_log(states, log, checkpoint, VEHICLE_STATE, compact_every=compact_every))
    return read_zone_states(spark, log)


def run_fleet_earnings_stream(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Trips and earnings per zone and time of day, maintained from the telemetry stream."""
    log, checkpoint = job_dirs(spark, "fleet-earnings", log, checkpoint)
    states = trip_states(_clean_stream(spark, data_dir, max_files_per_trigger))
    run_to_end(start_state_log(states, log, checkpoint, TRIP_STATE, compact_every=compact_every))
    return read_fleet_earnings(spark, log)
