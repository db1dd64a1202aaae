"""Expense, profitability and report jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from fleetpulse.plans import profitability, reports
from fleetpulse.plans import profitability_sql as psql
from fleetpulse.plans import reports_sql as rsql
from tests.frames import assert_same_rows, duck

CASES = [
    (profitability.run_decode_expenses, psql.DECODED_EXPENSES_SQL, False),
    (profitability.run_clean_expenses, psql.CLEAN_EXPENSES_SQL, False),
    (profitability.run_daily_expenses, psql.DAILY_EXPENSES_SQL, False),
    (profitability.run_reconcile_profitability, psql.RECONCILE_PROFITABILITY_SQL, False),
    (profitability.run_expense_batch_summary, psql.EXPENSE_BATCH_SUMMARY_SQL, True),
    (profitability.run_expense_completeness, psql.EXPENSE_COMPLETENESS_SQL, True),
    (profitability.run_write_expense_csv, psql.EXPENSE_TABLE_SQL, False),
    (profitability.run_profitability_completeness, psql.PROFITABILITY_COMPLETENESS_SQL, False),
    (reports.run_latest_report_rows, rsql.LATEST_REPORT_ROWS_SQL, False),
    (reports.run_daily_report, rsql.DAILY_REPORT_SQL, False),
    (reports.run_least_profitable, rsql.LEAST_PROFITABLE_SQL, True),
    (reports.run_profitability_page, rsql.PROFITABILITY_PAGE_SQL, True),
    (reports.run_attention_list, rsql.ATTENTION_LIST_SQL, True),
    (reports.run_latest_attention_list, rsql.LATEST_ATTENTION_LIST_SQL, True),
    (reports.run_profit_status_counts, rsql.PROFIT_STATUS_COUNTS_SQL, True),
    (reports.run_profitability_gauges, rsql.PROFITABILITY_GAUGES_SQL, False),
    (reports.run_report_freshness, rsql.REPORT_FRESHNESS_SQL, False),
    (reports.run_vehicle_profit_trend, rsql.VEHICLE_PROFIT_TREND_SQL, False),
]


@pytest.mark.parametrize("job,reference,ordered", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_reference(spark, sf001, job, reference, ordered):
    assert_same_rows(job(spark, sf001), duck(sf001, reference), ordered=ordered)


def test_upsert_profitability_replaces_only_the_day(spark, sf001, tmp_path):
    from fleetpulse.sources.sinks import write_partitioned
    from fleetpulse.sources.tables import read_table

    table = str(tmp_path / "profit")
    write_partitioned(read_table(spark, sf001, "vehicle_profit"), table, "report_date")
    got = profitability.run_upsert_profitability(spark, sf001, table)
    assert_same_rows(got, duck(sf001, psql.UPSERT_PROFITABILITY_SQL))
    again = profitability.run_upsert_profitability(spark, sf001, table)
    assert_same_rows(again, duck(sf001, psql.UPSERT_PROFITABILITY_SQL))


def test_backfill_equals_reference_and_is_idempotent(spark, sf001, tmp_path):
    from fleetpulse.sources.sinks import write_partitioned
    from fleetpulse.sources.tables import read_table

    table = str(tmp_path / "profit")
    write_partitioned(read_table(spark, sf001, "vehicle_profit"), table, "report_date")
    expected = duck(sf001, psql.PROFITABILITY_BACKFILL_SQL)
    assert_same_rows(profitability.run_profitability_backfill(spark, sf001, table), expected)
    assert_same_rows(profitability.run_profitability_backfill(spark, sf001, table), expected)
