"""What holds between events: time spent in each status, and stretches without any event.

Each event is followed to the next one of its vehicle. A busy vehicle's history is ordered hour by
hour, in as many tasks; then only each hour's ends are put in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import assign_time_of_day
from fleetpulse.session import checkpoint_root

SECOND = 1_000_000  # microseconds, as all times here
HOUR, DAY = 3600 * SECOND, 24 * 3600 * SECOND
# The limits between times of day, and of the day, in hours.
LIMITS = (0, 6, 10, 16, 20, 24)


def _whole(at: str, unit: int) -> Column:
    return F.floor(F.col(at) / F.lit(unit)).cast("long")


def fleet_time_use(ev: DataFrame) -> DataFrame:
    """Minutes that vehicles spent idle, enroute and on trip per day, zone and time of day, over the whole history.

    An event's status and zone hold until the vehicle's next event, however long that takes; its last
    event holds for no time. Of events of one vehicle at one moment, the greatest event id counts.
    Stretches are split where a day or time of day ends, so all minutes together are each vehicle's
    time from its first event to its last.
    """
    one = ev.groupBy("vehicle_id", "event_timestamp").agg(F.max(F.struct("event_id", "zone", "status")).alias("e"))
    one = one.select("vehicle_id", F.unix_micros("event_timestamp").alias("at"), "e.zone", "e.status")
    one = one.withColumn("hour", _whole("at", HOUR))
    after = F.lead("at").over(Window.partitionBy("vehicle_id", "hour").orderBy("at"))
    hours = one.withColumn("next", after).groupBy("vehicle_id", "hour", "zone", "status").agg(
        F.sum(F.col("next") - F.col("at")).alias("time"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    # No limit lies within an hour.
    start = F.timestamp_micros(F.col("hour") * HOUR)
    within = hours.select(F.to_date(start).alias("day"), "zone", assign_time_of_day(start).alias("time_of_day"), "status", "time")

    later = Window.partitionBy("vehicle_id").orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, -1)
    ends = hours.withColumns(
        {"until": F.min("first").over(later), "end": F.max("last").over(Window.partitionBy("vehicle_id", "hour"))}
    )
    gaps = ends.filter((F.col("last") == F.col("end")) & F.col("until").isNotNull())
    days = F.explode(F.sequence(_whole("last", DAY), _whole("until", DAY))).alias("n")
    gaps = gaps.select("zone", "status", "last", "until", days)
    parts = F.array(*[F.struct(F.lit(a * HOUR).alias("from"), F.lit(b * HOUR).alias("to")) for a, b in zip(LIMITS, LIMITS[1:])])
    gaps = gaps.select("*", F.inline(parts)).withColumn("midnight", F.col("n") * DAY)
    begin = F.greatest("last", F.col("midnight") + F.col("from"))
    time = F.least("until", F.col("midnight") + F.col("to")) - begin
    moment = F.timestamp_micros(F.col("midnight") + F.col("from"))
    between = gaps.select(F.to_date(moment).alias("day"), "zone", assign_time_of_day(moment).alias("time_of_day"), "status", time.alias("time"))

    spent = within.unionByName(between).filter("time > 0").groupBy("day", "zone", "time_of_day")
    minutes = [
        (F.coalesce(F.sum(F.when(F.col("status") == s, F.col("time"))), F.lit(0)) / (60 * SECOND)).alias(f"{s}_minutes")
        for s in ("idle", "enroute", "on_trip")
    ]
    riding = F.coalesce(F.sum(F.when(F.col("status") == "on_trip", F.col("time"))), F.lit(0))
    return spent.agg(*minutes, (riding / F.sum("time")).alias("utilization"))


def longest_silence(events: DataFrame, keys: list[str], unit: int) -> DataFrame:
    """Per ``keys`` and ``day``: ``silent_minutes``, the longest stretch of the day without an event of ``events`` (``at``
    in microseconds). The day's start and end count as limits. Events are ordered within each ``unit`` of time."""
    rows = events.withColumns({"_day": _whole("at", DAY), "_unit": _whole("at", unit)})
    before = F.lag("at").over(Window.partitionBy(*keys, "_day", "_unit").orderBy("at"))
    units = rows.withColumn("_before", before).groupBy(*keys, "_day", "_unit").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.col("at") - F.col("_before")).alias("inner")
    )
    ended = F.lag("last").over(Window.partitionBy(*keys, "_day").orderBy("_unit"))
    units = units.withColumn("outer", F.col("first") - F.coalesce(ended, F.col("_day") * DAY))
    longest = F.greatest(F.max("inner"), F.max("outer"), (F.col("_day") + 1) * DAY - F.max("last"))
    found = units.groupBy(*keys, "_day").agg((longest / (60 * SECOND)).alias("silent_minutes"))
    return found.select(*keys, F.to_date(F.timestamp_micros(F.col("_day") * DAY)).alias("day"), "silent_minutes")


def telemetry_completeness(profits: DataFrame, ev: DataFrame) -> DataFrame:
    """For each reconciled vehicle-day: its profit and status, the number of different events behind it, and how long the
    vehicle, and the whole fleet, sent nothing that day.

    A long silence of the fleet points to an outage, one of the vehicle alone to that vehicle. A day
    without events is silent for all its 1,440 minutes.
    """
    checkpoint_root(ev.sparkSession)
    events = ev.groupBy("vehicle_id", "event_id").agg(F.min("event_timestamp").alias("_at"))
    events = events.select("vehicle_id", F.unix_micros("_at").alias("at")).checkpoint()  # read three times
    day = F.to_date(F.timestamp_micros("at"))
    counts = events.groupBy("vehicle_id", day.alias("day")).agg(F.count("*").alias("events"))
    vehicles = counts.join(longest_silence(events, ["vehicle_id"], HOUR), ["vehicle_id", "day"])
    fleet = longest_silence(events, [], SECOND).select("day", F.col("silent_minutes").alias("fleet"))
    rows = profits.withColumn("day", F.col("report_date")).join(vehicles, ["vehicle_id", "day"], "left").join(fleet, "day", "left")
    return rows.select(
        "vehicle_id",
        "report_date",
        "profit",
        "profitability_status",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("silent_minutes", F.lit(1440.0)).alias("vehicle_silent_minutes"),
        F.coalesce("fleet", F.lit(1440.0)).alias("fleet_silent_minutes"),
    )
