"""Known answers on the small hand-built fixture."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import budgets, integrity, ledger, payroll, requests as rq
from ledgerloom.sources.schemas import SCHEMAS
from tests import fixture_small as fx


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_month_summary(t):
    got = by(ledger.month_summary(t["users"], t["ledger_entries"], fx.AS_OF), "user_id")
    assert (got["u1"]["total_income"], got["u1"]["total_expenses"], got["u1"]["balance"]) == (D("800"), D("40"), D("760"))
    assert (got["u2"]["total_income"], got["u2"]["total_expenses"], got["u2"]["balance"]) == (D("50"), D("0"), D("50"))
    assert (got["u3"]["total_income"], got["u3"]["total_expenses"], got["u3"]["balance"]) == (None, None, None)


def test_category_breakdown_keeps_same_names_apart(t):
    got = by(ledger.category_breakdown(t["ledger_entries"], t["categories"], fx.AS_OF), "category_id")
    assert {k: v["amount"] for k, v in got.items()} == {1: D("25.50"), 4: D("4.50")}
    assert got[1]["position"] == 1 and got[4]["position"] == 2


def test_monthly_trend(t):
    got = by(ledger.monthly_trend(t["ledger_entries"], fx.AS_OF), "user_id", "month")
    assert (got[("u1", "Jan")]["income"], got[("u1", "Jan")]["expenses"]) == (D("1000"), D("0"))
    assert (got[("u1", "Feb")]["income"], got[("u1", "Feb")]["expenses"]) == (D("0"), D("100"))
    assert (got[("u1", "Mar")]["income"], got[("u1", "Mar")]["expenses"]) == (D("800"), D("40"))
    assert (got[("u2", "Jan")]["expenses"], got[("u2", "Mar")]["income"]) == (D("20"), D("50"))
    assert len(got) == 5


def test_pay_cycle_savings_and_hidden_month(t):
    got = by(ledger.pay_cycle_savings(t["users"], t["ledger_entries"], fx.AS_OF), "user_id", "cycle_label")
    u1 = {k[1]: v["savings"] for k, v in got.items() if k[0] == "u1"}
    assert u1 == {"Jan 16 - Jan 31": D("0"), "Feb 01 - Feb 15": D("-40"), "Feb 16 - Feb 29": D("-60"),
                  "Mar 01 - Mar 15": D("764.50")}
    u2 = {k[1]: v["savings"] for k, v in got.items() if k[0] == "u2"}
    # u2's month series steps Jan 31 -> Feb 29 -> Mar 29, so March is not reached by as_of.
    assert u2 == {"Jan 01 - Jan 15": D("0"), "Jan 16 - Jan 31": D("-20"), "Feb 01 - Feb 15": D("0"),
                  "Feb 16 - Feb 29": D("0")}
    u3 = {k[1]: v["savings"] for k, v in got.items() if k[0] == "u3"}
    assert u3 == {"Mar 01 - Mar 15": D("0")}


def test_savings_rate(t):
    rates = ledger.savings_rate(ledger.pay_cycle_savings(t["users"], t["ledger_entries"], fx.AS_OF))
    got = by(rates.filter(F.col("user_id") == "u1"), "start_date")
    assert got[dt.date(2024, 3, 1)]["savings_rate"] == D("95.5625")
    assert got[dt.date(2024, 2, 1)]["savings_rate"] == D("0") and got[dt.date(2024, 2, 1)]["status"] == "deficit"


def test_budget_vs_actual_matches_month_text(t):
    got = by(budgets.budget_vs_actual(t["budgets"], t["categories"], t["ledger_entries"]), "id")
    assert [got[i]["current"] for i in (1, 2, 3, 4)] == [D("25.50"), D("40.00"), D("0"), D("0")]


def test_payout_rounds_once(t):
    got = by(payroll.payout_estimate(t["users"], t["shifts"], t["jobs"], fx.MONTH), "user_id")["u1"]
    assert (got["days_1_to_7"], got["days_8_to_15"], got["days_16_to_end"]) == (D("5.18"), D("165.18"), D("6.60"))
    assert (got["payout_on_16th"], got["payout_on_1st_next_month"]) == (D("170.35"), D("6.60"))


def test_shift_earnings_rounding(t):
    got = by(payroll.shift_earnings(t["shifts"], t["jobs"], fx.MONTH), "id")
    assert [got[i]["hours_worked"] for i in range(1, 7)] == [D("0.50"), D("0.50"), D("8.00"), D("0.33"), D("0"), D("0")]
    assert [got[i]["expected_earnings"] for i in range(1, 7)] == [D("5.18"), D("5.18"), D("160"), D("6.60"), D("0"), D("0")]


def test_work_stats_current_half(t):
    got = by(payroll.work_stats(t["users"], t["shifts"], t["jobs"], fx.MONTH, fx.AS_OF), "user_id")["u1"]
    assert (got["total_hours"], got["days_worked"], got["shift_count"]) == (D("0.33"), 2, 6)
    assert got["hours_per_day"] == pytest.approx(0.165)


def test_open_and_latest_shifts(t):
    assert {r["job_id"]: r["shift_id"] for r in payroll.open_shifts(t["shifts"], t["jobs"], fx.MONTH).collect()} == {1: 6}
    latest = {r["job_id"]: r["shift_id"] for r in payroll.latest_shifts(t["jobs"], t["shifts"], fx.MONTH).collect()}
    assert latest == {1: 6, 2: 5}


def _requests(spark, rows):
    data = [(seq, dt.datetime(2024, 3, 20, 10, 0, seq), m, p, u, json.dumps(b) if isinstance(b, dict) else b)
            for seq, m, p, u, b in rows]
    return rq.parse_requests(spark.createDataFrame(data, SCHEMAS["api_requests"]))


def test_cascade_on_category(spark, t):
    tables = {k: t[k] for k in ("users", "categories", "ledger_entries", "budgets", "jobs", "shifts")}
    none_u = spark.createDataFrame([], "uid string")
    none_j = spark.createDataFrame([], "id long")
    nxt, nulled = integrity.cascade_delete(tables, none_u, spark.createDataFrame([(1,)], "id long"), none_j)
    assert sorted(r["id"] for r in nxt["budgets"].collect()) == [3, 4]
    ledger_rows = by(nxt["ledger_entries"], "id")
    assert ledger_rows[2]["category_id"] is None and ledger_rows[4]["category_id"] is None
    assert sorted(r["id"] for r in nulled.collect()) == [2, 4]
    assert nxt["ledger_entries"].count() == 9


def test_category_choices_order(t):
    got = [(r["position"], r["name"], r["source"]) for r in
           budgets.category_choices(t["users"], t["categories"], t["category_templates"])
           .filter(F.col("user_id") == "u1").orderBy("position").collect()]
    assert got == [(1, "Bills", "own"), (2, "Food", "own"), (3, "Food", "own"), (4, "Takeouts", "preset"),
                   (5, "Luxury", "preset")]
    u3 = budgets.category_choices(t["users"], t["categories"], t["category_templates"]).filter(F.col("user_id") == "u3")
    assert [r["name"] for r in u3.orderBy("position").collect()] == ["Takeouts", "Luxury"]


def test_double_posts_chain_across_hours(spark):
    from ledgerloom.operators import quality

    # Entries made up for the test: one content posted repeatedly around hour boundaries.
    def entry(i, when, user="u9"):
        return (i, user, 7, D("12.00"), "pay-out", "income", dt.date(2024, 5, 1), fx.ts(f"2024-05-01 {when}"))

    rows = [entry(1, "10:59:30"), entry(2, "11:00:20"), entry(3, "11:01:10"), entry(4, "11:30:00"),
            entry(5, "11:30:30"), entry(6, "13:59:50"), entry(7, "14:45:00"), entry(8, "15:40:00"),
            entry(9, "16:35:00"), entry(10, "10:59:40", user="u8")]
    ledger_rows = spark.createDataFrame(rows, SCHEMAS["ledger_entries"])
    short = {r["id"]: (r["original_id"], r["seconds_after"])
             for r in quality.double_posted_entries(ledger_rows, 60).collect()}
    assert short == {2: (1, 50), 3: (1, 100), 5: (4, 30)}
    long = {r["id"]: r["original_id"] for r in quality.double_posted_entries(ledger_rows, 3600).collect()}
    # 11:30 -> 13:59:50 is more than an hour, so 6 starts a new chain that runs through 16:35.
    assert long == {2: 1, 3: 1, 4: 1, 5: 1, 7: 6, 8: 6, 9: 6}


def test_check_constraints_reports_each_breach(spark, t):
    from ledgerloom.operators import quality

    # Breaches made up for the test.
    bad_users = t["users"].unionByName(spark.createDataFrame(
        [("u1", "u1@example.test", "x" * 300, None), ("u4", None, None, None)], SCHEMAS["users"]))
    bad_cats = t["categories"].unionByName(spark.createDataFrame(
        [(6, "u9", "Misc", "other", "#1234567", None)], SCHEMAS["categories"]))
    bad_jobs = t["jobs"].unionByName(spark.createDataFrame(
        [(3, "u1", "Night", D("-1.00"), True, None)], SCHEMAS["jobs"]))
    bad_shifts = t["shifts"].unionByName(spark.createDataFrame(
        [(7, "u1", 99, fx.day("2024-03-01"), "9:00", "10:00", None, None)], SCHEMAS["shifts"]))
    bad_budgets = t["budgets"].unionByName(spark.createDataFrame(
        [(5, "u1", 1, D("1"), "2024-03", None), (6, "u1", 42, D("1"), "2024-03-01", None)], SCHEMAS["budgets"]))
    tables = {"users": bad_users, "categories": bad_cats, "ledger_entries": t["ledger_entries"],
              "budgets": bad_budgets, "jobs": bad_jobs, "shifts": bad_shifts}
    got = {tuple(r) for r in quality.check_constraints(tables).collect()}
    assert got == {
        ("users", "u1", "primary_key", "uid"), ("users", "u1", "length", "display_name"),
        ("users", "u4", "not_null", "email"), ("users", "u1@example.test", "unique", "email"),
        ("categories", "6", "enum", "type"), ("categories", "6", "length", "color"),
        ("categories", "6", "reference", "user_id"), ("jobs", "3", "rate", "hourly_rate"),
        ("shifts", "7", "time", "clock_in"), ("shifts", "7", "time", "clock_out"),
        ("shifts", "7", "reference", "job_id"),
        ("budgets", "u1|1|2024-03", "unique", "user_id|category_id|month"),
        ("budgets", "6", "reference", "category_id"), ("budgets", "6", "length", "month"),
    }


def test_fresh_ids_are_dense_and_ordered(spark):
    from ledgerloom.sources.ids import with_fresh_ids

    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = with_fresh_ids(rows, 100, ["k"], column="new_id").collect()
    assert sorted(r["new_id"] for r in got) == list(range(101, 5101))
    assert all(r["new_id"] == 101 + r["k"] for r in got)
