"""What component logs and API requests show around each alert that fired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

_KEY = ["alert", "labels", "pending_at"]
SLICE_SECONDS = 600  # spans meet records by slices of this length


def _slice(ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(ts) / SLICE_SECONDS)


def within_spans(spans: DataFrame, records: DataFrame) -> DataFrame:
    """Each record (with a time ``ts``) once for every span (``begin`` to ``end``, both included) that holds it.

    A span is cut into slices of time and a record lies in one, so records are only compared with
    spans of their own slice.
    """
    cut = spans.withColumn("_slice", F.explode(F.sequence(_slice("begin"), _slice("end"))))
    found = cut.join(records.withColumn("_slice", _slice("ts")), "_slice")
    return found.filter(F.col("ts").between(F.col("begin"), F.col("end"))).drop("_slice")


def incident_report(alerts: DataFrame, logs: DataFrame, requests: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """A row for each alert run that fired: the error records and failed requests from ``lookback_seconds`` before it went
    pending until it was last true, the first error's service and event, and the services that logged nothing meanwhile.

    ``alerts`` are runs as ``alert_states`` gives them, ``logs`` parsed records, ``requests`` API
    requests. An alert without any match keeps its row.
    """
    checkpoint_root(alerts.sparkSession)
    fired = alerts.filter("firing_at is not null").select(*_KEY, "firing_at", "last_true_at").checkpoint()
    begin = F.col("pending_at") - F.make_dt_interval(secs=F.lit(lookback_seconds))
    spans = fired.select(*_KEY, begin.alias("begin"), F.col("last_true_at").alias("end"))

    is_error = F.col("level") == "ERROR"
    first = F.struct("ts", "log_file", "line_no", "service", "event")
    seen = within_spans(spans, logs.select("ts", "log_file", "line_no", "level", "service", "event")).groupBy(*_KEY).agg(
        F.count_if(is_error).alias("errors"), F.min(F.when(is_error, first)).alias("first"), F.collect_set("service").alias("services")
    )
    failed = within_spans(spans, requests.filter("status >= 500").select("ts")).groupBy(*_KEY).agg(F.count("*").alias("failed"))
    services = logs.agg(F.array_sort(F.collect_set("service"))).scalar()  # one for each component
    rows = fired.join(seen, _KEY, "left").join(failed, _KEY, "left")
    return rows.select(
        "alert",
        "labels",
        "pending_at",
        "firing_at",
        "last_true_at",
        F.coalesce("errors", F.lit(0)).alias("error_records"),
        F.col("first.service").alias("first_error_service"),
        F.col("first.event").alias("first_error_event"),
        F.coalesce("failed", F.lit(0)).alias("failed_requests"),
        F.array_except(services, F.coalesce("services", F.array().cast("array<string>"))).alias("silent_services"),
    )
