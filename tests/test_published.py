"""Jobs that publish tables write what they promise: JSON documents with
null fields kept, silver tables with their quarantines, one outcome per
request on the full replay."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import quality
from ledgerloom.operators import requests as rq
from ledgerloom.plans import jobs
from ledgerloom.sources.store import RunOutput, publish_marker, read_published
from ledgerloom.sources.tables import read_table
from tests.helpers import folder


def _run_dir(df) -> str:
    return df.inputFiles()[0].replace("file:", "").rsplit("/", 2)[0]


def test_dashboard_json_keeps_nulls(spark, data_root):
    records = jobs.dashboard_summary(spark, folder(data_root, "odd"))
    run = _run_dir(records)
    docs = [json.loads(line) for path in glob.glob(f"{run}/json/part-*") for line in open(path)]
    assert len(docs) == records.count() == read_table(spark, folder(data_root, "odd"), "users").count()
    assert all(set(d) == {"user_id", "summary", "category_breakdown", "monthly_trend", "pay_cycle_savings"}
               for d in docs)
    assert all(isinstance(d["category_breakdown"], list) for d in docs)


def test_silver_ledger_quarantines_rows_without_creation_time(spark, data_root):
    path = folder(data_root, "odd")
    silver = jobs.silver_ledger(spark, path)
    quarantine = spark.read.parquet(f"{_run_dir(silver)}/quarantine")
    raw = read_table(spark, path, "ledger_entries")
    assert silver.count() + quarantine.count() == raw.count()
    assert quarantine.filter(F.col("reason") != "no_created_at").count() == 0
    assert quarantine.filter(F.col("created_at").isNotNull()).count() == 0


def test_apply_api_requests_gives_one_outcome_per_request(spark, data_root):
    path = folder(data_root, "odd")
    outcomes = jobs.apply_api_requests(spark, path)
    distinct = read_table(spark, path, "api_requests").select("seq").distinct().count()
    assert outcomes.count() == distinct == outcomes.select("seq").distinct().count()
    assert outcomes.filter(F.col("status").isin("accepted", "rejected")).count() == distinct
    assert outcomes.filter((F.col("status") == "rejected") & F.col("reason").isNull()).count() == 0
    routes = {r["route"] for r in rq.parse_requests(read_table(spark, path, "api_requests")).collect()}
    assert {r["route"] for r in outcomes.select("route").distinct().collect()} == routes


def test_a_set_is_read_only_when_all_of_it_is_written(spark):
    out = RunOutput(spark, "interrupted")
    out.write("users", spark.range(3))
    with pytest.raises(FileNotFoundError):
        read_published(spark, out.root, "users")
    out.write("categories", spark.range(2))
    publish_marker(spark, out.root)
    assert [read_published(spark, out.root, name).count() for name in ("users", "categories")] == [3, 2]


def test_merging_categories_loses_no_entry_and_settles(spark, data_root):
    path = folder(data_root, "sf0.001")
    names = ("categories", "ledger_entries", "budgets", "recurring_txns")
    before = {name: read_table(spark, path, name) for name in names}
    run = next(file for file in jobs.merge_duplicate_categories(spark, path).inputFiles() if "/merge_duplicate_categories/" in file)
    run = run.replace("file:", "").rsplit("/", 2)[0]
    after = {name: read_published(spark, run, name) for name in names}
    assert after["categories"].count() < before["categories"].count()
    for name in ("ledger_entries", "recurring_txns"):
        assert after[name].select("id").exceptAll(before[name].select("id")).count() == 0
        assert after[name].count() == before[name].count()
    again = quality.merge_duplicate_categories(*[after[name] for name in names])
    for name in names:
        assert again[name].exceptAll(after[name]).count() == 0 == after[name].exceptAll(again[name]).count()
