"""Jobs over the telemetry topic: cleaning, fleet state, trips, windows and earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money
from fleetpulse.operators import fleet, windows
from fleetpulse.operators.cleaning import REJECT_REASONS, telemetry_reject_reason
from fleetpulse.operators.profitability import daily_revenue, trip_revenue_daily
from fleetpulse.operators.timelines import fleet_time_use
from fleetpulse.operators.trips import trip_records
from fleetpulse.plans.inputs import clean_events, decoded_telemetry


def run_decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry message decoded into its nine raw fields, with broker position."""
    return decoded_telemetry(spark, data_dir)


def run_clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enriched telemetry events."""
    return clean_events(spark, data_dir)


def run_latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest clean event per vehicle: zone, status and time."""
    return fleet.latest_vehicle_state(clean_events(spark, data_dir))


def run_trip_final_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip at its final (highest) fare, with the zone and time of day credited."""
    return fleet.trip_final_fare(clean_events(spark, data_dir))


def run_zone_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per zone by their latest status."""
    return fleet.zone_state_counts(clean_events(spark, data_dir))


def run_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time trips and exact earnings per zone, each trip counted once."""
    return fleet.zone_activity(clean_events(spark, data_dir))


def run_fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: current vehicle states, idle ratio and all-time trips and earnings."""
    return fleet.fleet_utilization(clean_events(spark, data_dir))


def run_fleet_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time trips and earnings (to the cent) per zone and time of day."""
    return fleet.fleet_earnings(clean_events(spark, data_dir))


def run_last_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest time each vehicle was seen enroute or on a trip."""
    return fleet.last_active(clean_events(spark, data_dir))


def run_vehicle_idle_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle minutes per vehicle up to its own newest event, longest first."""
    return fleet.vehicle_idle_minutes(clean_events(spark, data_dir))


def run_idle_vehicles(spark: SparkSession, data_dir: str, threshold_minutes: float = 180) -> DataFrame:
    """Vehicles idle longer than ``threshold_minutes``."""
    return fleet.idle_vehicles(clean_events(spark, data_dir), threshold_minutes)


def run_idle_summary(spark: SparkSession, data_dir: str, threshold_minutes: float = 180) -> DataFrame:
    """How many vehicles are idle longer than ``threshold_minutes``."""
    return fleet.idle_summary(clean_events(spark, data_dir), threshold_minutes)


def run_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips per UTC hour of their final fare."""
    return fleet.trips_per_hour(clean_events(spark, data_dir))


def run_tick_status_counts(spark: SparkSession, data_dir: str, tick: str = "1 minute") -> DataFrame:
    """Events per tick of event time by status, with the running total."""
    return fleet.tick_status_counts(clean_events(spark, data_dir), tick)


def run_duplicate_telemetry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fingerprints stored more than once, to size at-least-once repeats."""
    return fleet.duplicate_events(clean_events(spark, data_dir))


def run_active_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting vehicles per zone and day (mergeable sketches)."""
    return fleet.active_vehicles_approx(clean_events(spark, data_dir))


def run_telemetry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: per UTC arrival day, messages rejected by cleaning, by the
    first check they fail, next to the day's total messages and clean rows."""
    rows = telemetry_reject_reason(decoded_telemetry(spark, data_dir)).select(
        F.to_date("broker_ts").alias("arrival_date"), "reject_reason"
    )
    return (
        rows.groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reject_reason").isNull()).alias("clean"),
            *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS],
        )
        .orderBy("arrival_date")
    )


def run_driver_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and exact earnings per driver and UTC day."""
    return fleet.driver_daily_earnings(clean_events(spark, data_dir))


def run_zone_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and their earnings by pickup zone and UTC hour."""
    return fleet.zone_demand_by_hour(clean_events(spark, data_dir))


def run_window_trip_fares(spark: SparkSession, data_dir: str, length: str = "5 minutes") -> DataFrame:
    """Highest fare per trip in each tumbling window, zone and time of day."""
    return windows.window_trip_fares(clean_events(spark, data_dir), length)


def run_window_earnings(spark: SparkSession, data_dir: str, length: str = "5 minutes") -> DataFrame:
    """Trips and exact earnings per window, zone and time of day."""
    return windows.window_earnings(clean_events(spark, data_dir), length)


def run_window_vehicle_states(spark: SparkSession, data_dir: str, length: str = "5 minutes") -> DataFrame:
    """Last status of each vehicle per window, zone and time of day."""
    return windows.window_vehicle_states(clean_events(spark, data_dir), length)


def run_window_state_counts(spark: SparkSession, data_dir: str, length: str = "5 minutes") -> DataFrame:
    """Vehicles per window, zone and time of day by their last status there."""
    return windows.window_state_counts(clean_events(spark, data_dir), length)


def run_fleet_metrics_windows(spark: SparkSession, data_dir: str, length: str = "5 minutes") -> DataFrame:
    """Windowed fleet metrics: state counts with trips and earnings."""
    return windows.fleet_metrics_windows(clean_events(spark, data_dir), length)


def run_trip_revenue_daily(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Highest fare per vehicle, trip and UTC day (one ``day`` or all)."""
    return trip_revenue_daily(clean_events(spark, data_dir), day)


def run_daily_revenue(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Exact earnings and trip count per vehicle and day."""
    return daily_revenue(clean_events(spark, data_dir), day)


def run_earnings_definition_gap(spark: SparkSession, data_dir: str, length: str = "5 minutes") -> DataFrame:
    """Per UTC day, earnings under the three definitions: once per trip, once per trip
    and day, once per trip and window.

    One pass: the highest fare per trip, vehicle, day, window, zone and time of day is found first,
    in a hash table. Each of these is expanded into a trip key, a trip-and-day key and a
    trip-and-window key; a second aggregation takes the highest fare per key (and the day of
    the final fare per trip); a third sums per day and definition.
    """
    fares = (
        clean_events(spark, data_dir)
        .filter(F.col("trip_id").isNotNull())
        .withColumn("ws", F.window("event_timestamp", length)["start"])
        .groupBy("trip_id", "vehicle_id", F.to_date("event_timestamp").alias("fare_day"), "ws", "zone", "time_of_day")
        .agg(F.max("fare").alias("fare"))
    )
    has_trip = F.col("trip_id") != ""
    empty = F.lit(None).cast("string")

    def key(kind, vehicle, day):
        return F.struct(F.lit(kind).alias("kind"), vehicle.alias("vehicle"), day.alias("day"))

    keys = F.array(
        F.when(has_trip, key("trip", empty, F.lit(None).cast("date"))),
        F.when(has_trip, key("day", F.col("vehicle_id"), F.col("fare_day"))),
        key("win", F.concat_ws("|", "zone", "time_of_day"), F.to_date("ws")),
    )
    rows = fares.select("trip_id", "fare", "fare_day", "ws", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k"))
    is_trip = F.col("k.kind") == "trip"
    per_key = rows.groupBy(
        F.col("k.kind").alias("kind"),
        "trip_id",
        F.col("k.vehicle").alias("vehicle"),
        F.col("k.day").alias("kday"),
        F.when(F.col("k.kind") == "win", F.col("ws")).alias("ws"),
    ).agg(
        F.max("fare").alias("max_fare"),
        F.max(F.when(is_trip, F.struct("fare", "fare_day"))).alias("final"),
    )
    day = F.when(F.col("kind") == "trip", F.col("final.fare_day")).otherwise(F.col("kday"))
    value = F.when(F.col("kind") == "trip", exact_money("final.fare")).otherwise(exact_money("max_fare"))
    zero = F.lit(0).cast("decimal(28,6)")

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), zero).cast("double")

    return (
        per_key.groupBy(day.alias("day"))
        .agg(total("trip").alias("per_trip"), total("day").alias("per_day"), total("win").alias("per_window"))
        .orderBy("day")
    )


def run_fleet_time_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle minutes per status, day, zone and time of day."""
    return fleet_time_use(clean_events(spark, data_dir))


def run_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's assignment, pickup and end, with waiting and riding time, distance and final fare."""
    return trip_records(clean_events(spark, data_dir))
