"""Physical plans: time filters reach the Parquet scan, only used columns are
read, no Python runs inside batch reports, and per-user top-k is limited
before the shuffle."""

from __future__ import annotations

import pytest

from ledgerloom.operators import history
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import Tables
from tests.helpers import folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["month_summary", "recent_transactions", "category_breakdown", "monthly_trend", "pay_cycle_savings",
           "running_balance", "budget_vs_actual", "shift_earnings", "payout_estimate", "work_stats",
           "mart_cashflow", "mart_monthly_spend", "unusual_transactions", "overlapping_shifts",
           "double_posted_entries", "category_spikes", "spend_forecast", "monthly_statement"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_reports(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, folder(data_root)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_month_summary_pushes_time_range_and_prunes(spark, data_root):
    plan = plan_of(jobs.month_summary(spark, folder(data_root)))
    scan = next(line for line in plan.splitlines() if "ledger_entries.parquet" in line)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in scan
    assert "description" not in scan.split("ReadSchema:")[1]


def test_shift_month_filter_reaches_scan(spark, data_root):
    plan = plan_of(jobs.shift_earnings(spark, folder(data_root)))
    scan = next(line for line in plan.splitlines() if "shifts.parquet" in line)
    assert "GreaterThanOrEqual(shift_date" in scan and "LessThanOrEqual(shift_date" in scan


def test_top_k_limited_before_shuffle(spark, data_root):
    plan = plan_of(jobs.recent_transactions(spark, folder(data_root)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_backtest_shuffles_monthly_totals_only(spark, data_root):
    plan = plan_of(jobs.forecast_backtest(spark, folder(data_root)))
    assert not any("user_id" in line and "month_start" in line for line in exchanges(plan))


def test_history_sends_the_ledger_once(spark, data_root):
    tables = Tables(spark, folder(data_root))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        versions = history.row_versions(tables.ledger_entries, tables.change_log, "transactions")
        versions.collect()
        assert any("Reused" in line and "description" in line for line in exchanges(plan_of(versions)))
    finally:
        spark.conf.set(name, before)


def test_recurring_series_are_grouped_in_one_shuffle(spark, data_root):
    plan = plan_of(jobs.find_recurring(spark, folder(data_root)))
    assert not any("transaction_date" in line for line in exchanges(plan))
