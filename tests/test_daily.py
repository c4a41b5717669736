"""The daily run equals the single jobs, and a stopped run changes nothing for readers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import changes, warehouse
from ledgerloom.plans import daily, jobs
from ledgerloom.sources.tables import Tables

DATE = dt.date(2025, 1, 31)


def test_one_set_per_date(spark, data_root, tmp_path, monkeypatch):
    tables, root = f"{data_root}/sf0.001", str(tmp_path)
    with pytest.raises(FileNotFoundError):
        daily.read_table(spark, root, DATE, "mart_cashflow")
    first = {tuple(row) for row in jobs.daily_refresh(spark, tables, DATE, root).collect()}
    assert {row[0] for row in first} == set(daily.CONTROLS)

    t = Tables(spark, tables)
    ledger = changes.apply_change_log(t.ledger_entries, t.change_log)
    want = {"fct_transactions": warehouse.fct_transactions(ledger, t.categories), "mart_pay_cycle": warehouse.mart_pay_cycle(ledger, DATE)}
    for name, rows in want.items():
        got = daily.read_table(spark, root, DATE, name)
        assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()
        total = rows.agg(F.sum(daily.CONTROLS[name])).first()[0]
        assert (name, rows.count(), total) in first

    # A run that fails its checks, and one that stops, leave the old set readable.
    old = daily.published_set(spark, root, DATE)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "mart_cashflow", lambda ledger: warehouse._monthly_flows(ledger.limit(5)).withColumns(
            {"net": F.lit(0), "cumulative_net": F.lit(0)}))
        with pytest.raises(daily.CheckFailed):
            jobs.daily_refresh(spark, tables, DATE, root)
    with monkeypatch.context() as patch:
        patch.setattr(daily, "publish_marker", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.daily_refresh(spark, tables, DATE, root)
    assert daily.published_set(spark, root, DATE) == old

    assert {tuple(row) for row in jobs.daily_refresh(spark, tables, DATE, root).collect()} == first
    assert daily.published_set(spark, root, DATE) > old


def test_marts_fill_empty_periods_without_joins(spark):
    ledger = spark.createDataFrame(
        [("u", dt.datetime(2024, 1, 20), "income", 9), ("u", dt.datetime(2024, 3, 2), "expense", 4), ("v", dt.datetime(2024, 2, 1), "expense", 1)],
        "user_id string, created_at timestamp_ntz, type string, amount int").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    months = warehouse.mart_cashflow(ledger)
    cycles = warehouse.mart_pay_cycle(ledger, dt.date(2024, 3, 20))
    assert sorted((r.user_id, r.month_start.month, int(r.cumulative_net), r.entries) for r in months.collect()) == [
        ("u", 1, 9, 1), ("u", 2, 9, 0), ("u", 3, 5, 1), ("v", 2, -1, 1)]
    assert sorted((r.user_id, r.start_date.month, r.start_date.day, int(r.cumulative_savings)) for r in cycles.collect()) == [
        ("u", 1, 1, 0), ("u", 1, 16, 9), ("u", 2, 1, 9), ("u", 2, 16, 9), ("u", 3, 1, 5), ("v", 2, 1, -1), ("v", 2, 16, -1), ("v", 3, 1, -1)]
    assert not [rows for rows in (months, cycles) if "Join" in rows._jdf.queryExecution().optimizedPlan().toString()]
