"""Report jobs over the stored profitability table, and freshness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import reports
from fleetpulse.plans.inputs import clean_events, profit_table


def run_latest_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profitability rows of the most recent report date."""
    return reports.latest_report_rows(profit_table(spark, data_dir))


def run_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row for the latest report day."""
    return reports.daily_report(profit_table(spark, data_dir))


def run_least_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day rows, worst profit first, money rounded for display."""
    return reports.least_profitable(profit_table(spark, data_dir))


def run_profitability_page(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """First ``limit`` stored profitability rows, newest day first."""
    return reports.profitability_page(profit_table(spark, data_dir), limit)


def run_attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored vehicle-days that need service or are at risk or losing money."""
    return reports.attention_list(profit_table(spark, data_dir))


def run_latest_attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attention list of the latest report day."""
    return reports.latest_attention_list(profit_table(spark, data_dir))


def run_profit_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per profitability status for each report day."""
    return reports.profit_status_counts(profit_table(spark, data_dir))


def run_profitability_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day profitability gauges as (metric, label, value) rows."""
    return reports.profitability_gauges(profit_table(spark, data_dir))


def run_report_freshness(spark: SparkSession, data_dir: str, as_of="2026-09-23T06:00:00Z") -> DataFrame:
    """Age of the newest profitability calculation at ``as_of``."""
    return reports.report_freshness(profit_table(spark, data_dir), as_of)


def run_telemetry_freshness(spark: SparkSession, data_dir: str, as_of="2026-09-27T12:00:00Z") -> DataFrame:
    """Age of the newest telemetry arrival and recent arrivals at ``as_of``."""
    return reports.telemetry_freshness(clean_events(spark, data_dir, keep=["broker_ts"]), as_of)


def run_vehicle_profit_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Rolling ``days``-day profit per vehicle and report day."""
    return reports.vehicle_profit_trend(profit_table(spark, data_dir), days)
