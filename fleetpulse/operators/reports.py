"""Reports over the stored profitability and expense tables, and freshness checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money, seconds_between
from fleetpulse.operators.common import global_row_number
from fleetpulse.operators.profitability import (
    AT_RISK,
    PROFIT_STATUSES,
    PROFITABLE,
    SERVICE_REQUIRED,
    UNPROFITABLE,
)
from fleetpulse.schemas import PROFIT_TABLE_COLUMNS

INF = float("inf")


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))


def latest_report_rows(prof: DataFrame) -> DataFrame:
    """Rows of the most recent report date in the whole table (empty table: no rows).

    The latest date is a scalar subquery, computed once and applied as a plain filter
    (on a table partitioned by report date it selects one partition).
    """
    latest = prof.agg(F.max("report_date")).scalar()
    return prof.filter(F.col("report_date") == latest).select(*PROFIT_TABLE_COLUMNS)


def _cents(c: str):
    return exact_money(F.round(F.col(c), 2))


def daily_report(prof: DataFrame) -> DataFrame:
    """One summary row for the latest report day; no row when there is no report.

    Totals add each row's money rounded to cents, exactly. The unprofitable and at-risk
    lists hold vehicle ids worst profit first, ties by vehicle id.
    """
    rows = latest_report_rows(prof)
    status = F.col("profitability_status")

    def worst_first(s: str):
        picked = F.collect_list(F.when(status == s, F.struct("profit", "vehicle_id")))
        return F.transform(F.array_sort(picked), lambda x: x["vehicle_id"])

    return rows.agg(
        F.max("report_date").alias("report_date"),
        F.count(F.lit(1)).alias("vehicles"),
        F.sum(_cents("earnings")).cast("double").alias("total_earnings"),
        F.sum(_cents("operating_cost")).cast("double").alias("total_operating_cost"),
        F.sum(_cents("profit")).cast("double").alias("total_profit"),
        F.count_if(status == PROFITABLE).alias("profitable"),
        F.count_if(status == AT_RISK).alias("at_risk"),
        F.count_if(status == UNPROFITABLE).alias("unprofitable"),
        worst_first(UNPROFITABLE).alias("unprofitable_vehicles"),
        worst_first(AT_RISK).alias("at_risk_vehicles"),
    ).filter(F.col("vehicles") > 0)


def least_profitable(prof: DataFrame) -> DataFrame:
    """Latest-day detail rows, worst profit first, money rounded to cents for display."""
    rows = latest_report_rows(prof)
    ranked = global_row_number(rows, [F.col("profit").asc(), F.col("vehicle_id").asc()])
    return ranked.select(
        "rank",
        "vehicle_id",
        F.round("earnings", 2).alias("earnings"),
        F.round("operating_cost", 2).alias("operating_cost"),
        F.round("profit", 2).alias("profit"),
        F.round("profit_margin", 2).alias("profit_margin"),
        "service_flag",
        "profitability_status",
    ).orderBy("rank")


def vehicle_profit_trend(prof: DataFrame, days: int = 7) -> DataFrame:
    """Per vehicle and report day: the day's profit, and over the ``days`` calendar days
    ending that day the exact total profit, the days reported and the unprofitable days.

    Vehicles that lose money day after day stand out even when one good day hides it in
    the daily report. The window runs over one vehicle's report dates only.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    span = Window.partitionBy("vehicle_id").orderBy(F.unix_date("report_date")).rangeBetween(-(days - 1), 0)
    return prof.select(
        "vehicle_id",
        "report_date",
        "profit",
        F.sum(exact_money("profit")).over(span).cast("double").alias("rolling_profit"),
        F.count(F.lit(1)).over(span).alias("days_reported"),
        F.count_if(F.col("profitability_status") == UNPROFITABLE).over(span).alias("unprofitable_days"),
    )


def profitability_page(prof: DataFrame, limit: int = 25) -> DataFrame:
    """The first ``limit`` (1 to 100) stored rows, newest day first, then vehicle id.

    Planned as a distributed top-k (``TakeOrderedAndProject``), not a full sort.
    """
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError("limit must be an integer from 1 to 100")
    return prof.select(*PROFIT_TABLE_COLUMNS).orderBy(F.desc("report_date"), "vehicle_id").limit(limit)


def _needs_attention():
    flag_not_ok = F.coalesce(F.col("service_flag") != "OK", F.lit(True))
    return flag_not_ok | F.col("profitability_status").isin(AT_RISK, UNPROFITABLE)


_ATTENTION_COLUMNS = [
    "vehicle_id",
    "report_date",
    "service_flag",
    "profitability_status",
    "profit",
    "profit_margin",
]


def attention_list(prof: DataFrame) -> DataFrame:
    """Vehicle-days over all report dates that need service or are at risk or losing."""
    return (
        prof.filter(_needs_attention())
        .select(*_ATTENTION_COLUMNS)
        .orderBy(F.desc("report_date"), "vehicle_id")
    )


def latest_attention_list(prof: DataFrame) -> DataFrame:
    """The attention list of the latest report day only."""
    return (
        latest_report_rows(prof)
        .filter(_needs_attention())
        .select(*_ATTENTION_COLUMNS)
        .orderBy("vehicle_id")
    )


def profit_status_counts(prof: DataFrame, day=None) -> DataFrame:
    """Vehicles per profitability status for each report day (or one ``day``)."""
    rows = prof if day is None else prof.filter(F.col("report_date") == F.lit(dt.date.fromisoformat(str(day))))
    return (
        rows.groupBy("report_date", "profitability_status")
        .agg(F.count(F.lit(1)).alias("vehicles"))
        .orderBy("report_date", "profitability_status")
    )


def profitability_gauges(prof: DataFrame) -> DataFrame:
    """Monitoring gauges of the latest report day as ``(metric, label, value)`` rows.

    Per-vehicle profit and margin, zero-filled counts per status, the service-required
    count, unrounded fleet earnings and operating cost, and the report date as epoch
    seconds. No report gives no rows.
    """
    rows = latest_report_rows(prof)
    vehicle_gauges = F.array(
        F.struct(F.lit("vehicle_profit").alias("metric"), F.col("vehicle_id").alias("label"), F.col("profit").alias("value")),
        F.when(
            F.col("profit_margin").isNotNull(),
            F.struct(
                F.lit("vehicle_profit_margin").alias("metric"),
                F.col("vehicle_id").alias("label"),
                F.col("profit_margin").alias("value"),
            ),
        ),
    )
    per_vehicle = rows.select(F.explode(F.filter(vehicle_gauges, lambda g: g.isNotNull())).alias("g")).select("g.*")
    status = F.col("profitability_status")
    totals = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(status == s).cast("double").alias(f"_s_{s}") for s in PROFIT_STATUSES],
        F.count_if(F.col("service_flag") == SERVICE_REQUIRED).cast("double").alias("_service"),
        F.sum(exact_money("earnings")).cast("double").alias("_earn"),
        F.sum(exact_money("operating_cost")).cast("double").alias("_cost"),
        F.unix_timestamp(F.max("report_date").cast("timestamp")).cast("double").alias("_date"),
    ).filter(F.col("_n") > 0)
    null = F.lit(None).cast("string")
    entries = [F.struct(F.lit("vehicles_by_status").alias("metric"), F.lit(s).alias("label"), F.col(f"_s_{s}").alias("value")) for s in PROFIT_STATUSES]
    entries += [
        F.struct(F.lit("vehicles_service_required").alias("metric"), null.alias("label"), F.col("_service").alias("value")),
        F.struct(F.lit("fleet_daily_earnings").alias("metric"), null.alias("label"), F.col("_earn").alias("value")),
        F.struct(F.lit("fleet_daily_operating_cost").alias("metric"), null.alias("label"), F.col("_cost").alias("value")),
        F.struct(F.lit("report_date_seconds").alias("metric"), null.alias("label"), F.col("_date").alias("value")),
    ]
    fleet = totals.select(F.explode(F.array(*entries)).alias("g")).select("g.*")
    return per_vehicle.unionByName(fleet)


def report_freshness(prof: DataFrame, as_of) -> DataFrame:
    """Seconds from the newest ``calculated_at`` to ``as_of`` (+Infinity when empty)."""
    at = F.lit(_ts(as_of))
    return prof.agg(F.max("calculated_at").alias("_newest")).select(
        at.alias("as_of"),
        F.coalesce(seconds_between(at, "_newest"), F.lit(INF)).alias("age_seconds"),
    )


def telemetry_freshness(ev: DataFrame, as_of, recent_seconds: int = 60) -> DataFrame:
    """Age of the newest arrival at ``as_of`` and the clean rows that arrived recently.

    ``ev`` carries ``broker_ts``, the arrival time; arrivals after ``as_of`` are not
    counted (the filter reaches the scan).
    """
    at_value = _ts(as_of)
    at = F.lit(at_value)
    arrived = ev.filter(F.col("broker_ts") <= at)
    recent_from = F.lit(at_value - dt.timedelta(seconds=recent_seconds))
    return arrived.agg(
        F.max("broker_ts").alias("_newest"),
        F.count_if(F.col("broker_ts") > recent_from).alias("recent_rows"),
    ).select(
        at.alias("as_of"),
        F.coalesce(seconds_between(at, "_newest"), F.lit(INF)).alias("age_seconds"),
        "recent_rows",
    )


def expense_completeness(
    spark: SparkSession, exp: DataFrame, days: list, expected: int = 25
) -> DataFrame:
    """Per requested day: landed expense rows, the expected count and whether complete.

    ``days`` is the caller's short list, so it is broadcast against the per-day counts.
    """
    wanted = spark.createDataFrame([(dt.date.fromisoformat(str(d)),) for d in days], "day date")
    landed = (
        exp.join(F.broadcast(wanted.withColumnRenamed("day", "expense_date")), "expense_date", "left_semi")
        .groupBy(F.col("expense_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    return (
        wanted.join(landed, "day", "left")
        .select(
            "day",
            F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
            F.lit(expected).cast("bigint").alias("expected"),
            (F.coalesce("landed", F.lit(0)) >= F.lit(expected)).alias("complete"),
        )
        .orderBy("day")
    )


def expense_batch_summary(exp: DataFrame) -> DataFrame:
    """Per expense day: records and how many need service."""
    return (
        exp.groupBy("expense_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("service_flag") == SERVICE_REQUIRED).alias("service_required"),
        )
        .orderBy("expense_date")
    )
