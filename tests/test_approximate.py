"""Approximate queries stay inside their stated error bands, checked against
brute-force answers computed in pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerloom.plans import jobs
from tests.helpers import folder, pandas_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def name(request):
    return request.param


def _exact_scores(ledger):
    exp = ledger[ledger["type"] == "expense"].copy()
    exp["amount"] = exp["amount"].astype(float)
    exp["cat"] = exp["category_id"].fillna(-(2**62)).astype("int64")
    out = {}
    for _, g in exp.groupby(["user_id", "cat"]):
        if len(g) < 5:
            continue
        m = float(np.median(g["amount"]))
        mad = float(np.median(np.abs(g["amount"] - m)))
        for i, a in zip(g["id"], g["amount"]):
            out[int(i)] = None if mad == 0 else 0.6745 * (a - m) / mad
    return out


def test_approx_unusual_band(spark, data_root, name):
    ledger = pandas_table(data_root, "ledger_entries", name)
    scores = _exact_scores(ledger)
    got = {r["id"] for r in jobs.approx_unusual_transactions(spark, folder(data_root, name)).collect()}
    must = {i for i, s in scores.items() if s is not None and abs(s) >= 5}
    never = {i for i, s in scores.items() if s is None or abs(s) < 2.5}
    assert must <= got
    assert not (got & never)
    assert got <= set(scores)


def test_exact_unusual_matches_brute_force(spark, data_root, name):
    ledger = pandas_table(data_root, "ledger_entries", name)
    want = {i for i, s in _exact_scores(ledger).items() if s is not None and abs(s) > 3.5}
    got = {r["id"] for r in jobs.unusual_transactions(spark, folder(data_root, name)).collect()}
    assert got == want


def test_amount_quantiles_rank_band(spark, data_root, name):
    ledger = pandas_table(data_root, "ledger_entries", name)
    cats = pandas_table(data_root, "categories", name)
    cats["name_n"] = cats["name"].str.strip().str.lower()
    j = ledger[ledger["type"] == "expense"].merge(cats[["id", "name_n"]], left_on="category_id", right_on="id")
    groups = {k: np.sort(g["amount"].astype(float).to_numpy()) for k, g in j.groupby("name_n")}
    rows = jobs.approx_amount_quantiles(spark, folder(data_root, name)).collect()
    assert {r["name"] for r in rows} == set(groups)
    for r in rows:
        vals = groups[r["name"]]
        n = len(vals)
        assert r["entries"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = np.nonzero(np.isclose(vals, v))[0] + 1
            assert len(positions) > 0
            assert any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions), (r["name"], q, v)


def test_active_users_within_five_percent(spark, data_root, name):
    ledger = pandas_table(data_root, "ledger_entries", name).dropna(subset=["created_at"])
    ledger["m"] = ledger["created_at"].dt.to_period("M").dt.start_time.dt.date
    exact = ledger.groupby("m").agg(entries=("id", "size"), users=("user_id", "nunique"))
    rows = {r["month_start"]: r for r in jobs.approx_active_users(spark, folder(data_root, name)).collect()}
    assert set(rows) == set(exact.index)
    for m, e in exact.iterrows():
        assert rows[m]["entries"] == e["entries"]
        assert abs(rows[m]["active_users"] - e["users"]) <= 0.05 * e["users"]


def test_top_descriptions_band(spark, data_root, name):
    ledger = pandas_table(data_root, "ledger_entries", name)
    d = ledger["description"].dropna().str.strip().str.lower()
    counts = d[d.str.len() > 0].value_counts()
    total = int(counts.sum())
    rows = jobs.approx_top_descriptions(spark, folder(data_root, name)).collect()
    assert len(rows) == min(20, len(counts))
    for r in rows:
        assert abs(r["count"] - counts[r["description"]]) <= 0.001 * total
    twentieth = counts.iloc[min(20, len(counts)) - 1]
    reported = {r["description"] for r in rows}
    assert set(counts[counts >= 1.2 * twentieth].index) <= reported
