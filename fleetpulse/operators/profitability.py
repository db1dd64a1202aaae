"""Daily revenue, expenses and profitability per vehicle.

Money is summed and compared as exact decimals and returned as double. A trip's
revenue on a day is the highest cumulative fare it reached that day, so a trip that
crosses midnight counts its pre-midnight fare again on the later day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import exact_money
from fleetpulse.operators.common import latest_by
from fleetpulse.schemas import EXPENSE_COLUMNS, PROFIT_COLUMNS

SERVICE_REQUIRED = "SERVICE_REQUIRED"
PROFITABLE, AT_RISK, UNPROFITABLE = "PROFITABLE", "AT_RISK", "UNPROFITABLE"
PROFIT_STATUSES = (PROFITABLE, AT_RISK, UNPROFITABLE)
AT_RISK_MARGIN = 10  # percent


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def events_on(ev: DataFrame, day=None) -> DataFrame:
    """Events whose event time falls on ``day`` (half-open range)."""
    if day is None:
        return ev
    d = _as_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    ts = F.col("event_timestamp")
    return ev.filter((ts >= F.lit(start)) & (ts < F.lit(end)))


def trip_revenue_daily(ev: DataFrame, day=None) -> DataFrame:
    """Highest fare per vehicle, trip and UTC day; null and empty trip ids excluded."""
    trips = events_on(ev, day).filter(F.col("trip_id").isNotNull() & (F.col("trip_id") != ""))
    return trips.groupBy(
        "vehicle_id", "trip_id", F.to_date("event_timestamp").alias("report_date")
    ).agg(F.max("fare").alias("revenue"))


def daily_revenue(ev: DataFrame, day=None) -> DataFrame:
    """Earnings (exact sum of daily trip revenues) and trip count per vehicle and day."""
    return (
        trip_revenue_daily(ev, day)
        .groupBy("vehicle_id", "report_date")
        .agg(
            F.sum(exact_money("revenue")).alias("_earnings"),
            F.count(F.lit(1)).alias("trips"),
        )
        .select(
            "vehicle_id", "report_date", F.col("_earnings").cast("double").alias("earnings"), "trips"
        )
    )


def current_expenses(clean: DataFrame) -> DataFrame:
    """The expense table's contents: one row per vehicle and day, the last to arrive.

    ``clean`` carries ``broker_ts`` and ``msg_offset``; the greatest arrival wins even
    when its ``generated_at`` is older, and every column (``expense_id`` too) comes from
    that row. The key is ``(vehicle_id, expense_date)`` only.
    """
    return latest_by(
        clean,
        ["vehicle_id", "expense_date"],
        ["broker_ts", "msg_offset"],
        [c for c in EXPENSE_COLUMNS if c not in ("vehicle_id", "expense_date")],
    ).select(*EXPENSE_COLUMNS)


def daily_expenses(exp: DataFrame, day=None) -> DataFrame:
    """Per vehicle and day: exact sums of fuel, maintenance and distance, and the flag.

    The flag is ``SERVICE_REQUIRED`` if any row says exactly that, else ``OK`` (a null
    flag counts as OK).
    """
    rows = exp if day is None else exp.filter(F.col("expense_date") == F.lit(_as_date(day)))
    return rows.groupBy("vehicle_id", "expense_date").agg(
        F.sum(exact_money("fuel_cost")).alias("fuel_cost"),
        F.sum(exact_money("maintenance_cost")).alias("maintenance_cost"),
        F.sum(exact_money("distance_covered")).alias("distance_covered"),
        F.when(F.bool_or(F.coalesce(F.col("service_flag") == SERVICE_REQUIRED, F.lit(False))), F.lit(SERVICE_REQUIRED))
        .otherwise(F.lit("OK"))
        .alias("service_flag"),
    )


def classify_profitability(profit: Column, earnings: Column) -> Column:
    """UNPROFITABLE below zero; AT_RISK under a 10% margin; otherwise PROFITABLE.

    Compared exactly: ``margin < 10`` is ``profit * 10 < earnings`` for positive
    earnings. Zero earnings with zero cost is PROFITABLE (its margin is undefined).
    """
    return (
        F.when(profit < 0, F.lit(UNPROFITABLE))
        .when((earnings > 0) & (profit * F.lit(100) < earnings * F.lit(AT_RISK_MARGIN)), F.lit(AT_RISK))
        .otherwise(F.lit(PROFITABLE))
    )


def profit_measures(df: DataFrame) -> DataFrame:
    """Operating cost, profit, margin and status from exact earnings and costs."""
    e, fuel, maint = F.col("earnings"), F.col("fuel_cost"), F.col("maintenance_cost")
    profit = e - fuel - maint
    margin = F.when(e > 0, profit.cast("double") / e.cast("double") * F.lit(100.0))
    return df.select(
        "vehicle_id",
        "report_date",
        e.cast("double").alias("earnings"),
        fuel.cast("double").alias("fuel_cost"),
        maint.cast("double").alias("maintenance_cost"),
        (fuel + maint).cast("double").alias("operating_cost"),
        profit.cast("double").alias("profit"),
        margin.alias("profit_margin"),
        F.col("distance_covered").cast("double").alias("distance_covered"),
        "service_flag",
        classify_profitability(profit, e).alias("profitability_status"),
    )


def reconcile_profitability(ev: DataFrame, exp: DataFrame, day=None) -> DataFrame:
    """Daily profit per vehicle: trip earnings against fuel and maintenance cost.

    Expenses drive the result: a vehicle-day with revenue but no expense row is not
    reported, and one without revenue earns 0. Both sides are reduced to one row per
    vehicle and day before the join; ``day=None`` reconciles every day at once.
    """
    costs = daily_expenses(exp, day).withColumnRenamed("expense_date", "report_date")
    revenue = (
        trip_revenue_daily(ev, day)
        .groupBy("vehicle_id", "report_date")
        .agg(F.sum(exact_money("revenue")).alias("_revenue"))
    )
    joined = costs.join(revenue, ["vehicle_id", "report_date"], "left").withColumn(
        "earnings", F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(28,6)"))
    )
    return profit_measures(joined).select(*PROFIT_COLUMNS)
