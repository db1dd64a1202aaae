"""Five-minute fleet metrics as a stream, merged into the stored metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.cleaning import clean_telemetry
from fleetpulse.operators.windows import fleet_metrics_windows
from fleetpulse.plans.inputs import TELEMETRY_TOPIC, clean_events
from fleetpulse.schemas import CLEAN_EVENT_COLUMNS, METRIC_COLUMNS, METRIC_KEY, METRIC_TABLE
from fleetpulse.sources.messages import decode_telemetry, read_landed_topic
from fleetpulse.sources.sinks import upsert_partitions
from fleetpulse.sources.tables import read_stored
from fleetpulse.streaming.common import job_dirs, run_to_end, start

LATENESS = "10 minutes"
PARTITION = "window_date"


def with_lateness(ev: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Event-time watermark: windows close ``delay`` after the newest event time seen."""
    return ev.withWatermark("event_timestamp", delay)


def streaming_fleet_metrics(ev: DataFrame, length: str = "5 minutes", lateness: str = LATENESS) -> DataFrame:
    """Windowed fleet metrics of a stream: the batch plan after a watermark.

    A window is emitted once, when the watermark passes its end; rows later than
    ``lateness`` are dropped from the metrics (they still reach the event table).
    """
    return fleet_metrics_windows(with_lateness(ev, lateness), length)


def merge_metric_rows(spark: SparkSession, new_rows: DataFrame, table: str) -> None:
    """Merge metric rows into the metrics table at ``table`` by window, zone and time of
    day, rewriting only the touched window dates. Replaying rows changes nothing."""
    batch = new_rows.select(*METRIC_COLUMNS).withColumn(PARTITION, F.to_date("window_start"))
    upsert_partitions(spark, batch, table, METRIC_KEY + [PARTITION], PARTITION)


def upsert_fleet_metrics(spark: SparkSession, new_rows: DataFrame, table: str) -> DataFrame:
    """``merge_metric_rows``, then the whole table."""
    merge_metric_rows(spark, new_rows, table)
    return read_metrics_table(spark, table)


def read_metrics_table(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table, METRIC_TABLE).select(*METRIC_COLUMNS)


def start_fleet_metrics_stream(ev: DataFrame, table: str, checkpoint: str, length: str = "5 minutes", available_now: bool = True):
    """Merge the metrics of a stream of clean events into the metrics table as windows close."""
    spark = ev.sparkSession
    metrics = streaming_fleet_metrics(ev, length)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_metric_rows(spark, batch, table)

    return start(metrics, checkpoint, available_now=available_now, foreach_batch=each_batch)


def run_fleet_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the landed telemetry topic into the metrics table at ``table``."""
    _, checkpoint = job_dirs(spark, "fleet-metrics", table, checkpoint)
    msgs = read_landed_topic(spark, data_dir, TELEMETRY_TOPIC, streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_fleet_metrics_stream(clean_telemetry(decode_telemetry(msgs)), table, checkpoint))
    return read_metrics_table(spark, table)


def late_events(ev: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Clean events that a streaming window job with this lateness bound would drop.

    Rows are taken in arrival order (``broker_ts``, then partition and offset). The
    watermark a row meets is the greatest event time of all rows that arrived before it,
    minus the lateness; a row is dropped once the watermark has reached the end of its
    five-minute window, because that window is closed.

    The running maximum is assembled from three bounded pieces instead of one window over
    the whole topic: the maximum of all earlier arrival minutes (one row per minute), of
    earlier seconds within the same minute (partitioned by minute), and of earlier rows
    within the same second (partitioned by second).
    """
    order = ["broker_ts", "kafka_partition", "msg_offset"]
    earlier = Window.unboundedPreceding, -1
    rows = ev.withColumns(
        {"_minute": F.date_trunc("minute", "broker_ts"), "_second": F.date_trunc("second", "broker_ts")}
    )
    # One shuffle by arrival second serves both the within-second running maximum and the
    # per-second maximum; the second and minute prefix tables are derived from it.
    per_row = rows.select(
        "*",
        F.max("event_timestamp").over(Window.partitionBy("_second").orderBy(*order).rowsBetween(*earlier)).alias("_within"),
        F.max("event_timestamp").over(Window.partitionBy("_second")).alias("_smax"),
    )
    per_second = per_row.groupBy("_minute", "_second").agg(F.max("_smax").alias("_smax"))
    per_minute = per_second.groupBy("_minute").agg(F.max("_smax").alias("_mmax"))
    minutes = per_minute.select(
        "_minute", F.max("_mmax").over(Window.orderBy("_minute").rowsBetween(*earlier)).alias("_before")
    )
    seconds = per_second.join(minutes, "_minute").select(
        "_second",
        F.greatest(
            F.max("_smax").over(Window.partitionBy("_minute").orderBy("_second").rowsBetween(*earlier)),
            F.col("_before"),
        ).alias("_earlier"),
    )
    seen = per_row.join(seconds, "_second", "left").withColumn("_seen", F.greatest("_within", "_earlier"))
    watermark = F.col("_seen") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    return (
        seen.withColumn("watermark", watermark)
        .filter(F.window("event_timestamp", "5 minutes")["end"] <= F.col("watermark"))
        .select(*CLEAN_EVENT_COLUMNS, F.col("broker_ts").alias("arrived_at"), "watermark")
    )


def run_late_telemetry_events(spark: SparkSession, data_dir: str, lateness_seconds: int = 600) -> DataFrame:
    return late_events(clean_events(spark, data_dir, keep=["broker_ts", "kafka_partition", "msg_offset"]), lateness_seconds)
