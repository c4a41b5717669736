"""Bulk write operators equal a one-request-at-a-time replay of the same
requests (tests/replay_model.py) on the sf0.01 tables and on the small set
with redelivered and malformed requests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerloom.operators import requests as rq
from ledgerloom.sources.tables import read_table
from tests import replay_model as model
from tests.helpers import folder, pandas_table


def _records(df):
    return [{k: (None if (v is not None and v != v) else v) for k, v in row.items()}
            for row in df.to_dict("records")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root):
    name = request.param
    path = folder(data_root, name)
    raw = pandas_table(data_root, "api_requests", name)
    reqs = []
    for r in _records(raw):
        r["request_ts"] = r["request_ts"].to_pydatetime()
        reqs.append(r)
    tables = {}
    for t in ("users", "categories", "jobs", "shifts", "budgets"):
        df = pandas_table(data_root, t, name)
        tables[t] = [{k: (v.item() if hasattr(v, "item") else v) for k, v in r.items()} for r in _records(df)]
    parsed = rq.parse_requests(read_table(spark, path, "api_requests")).cache()
    return path, reqs, tables, parsed


def _spark_tables(spark, path):
    return {t: read_table(spark, path, t) for t in ("users", "categories", "jobs", "shifts", "budgets",
                                                    "category_templates")}


def _compare(got_rows, want, value_cols):
    got = {r["seq"]: r for r in got_rows}
    assert set(got) == set(want)
    for seq, (reason, val) in want.items():
        row = got[seq]
        assert row["reason"] == reason, (seq, row["reason"], reason)
        assert row["status"] == ("accepted" if reason is None else "rejected")
        if reason is None and val:
            for k in value_cols:
                if k in val:
                    g, w = row[k], val[k]
                    if isinstance(w, Decimal):
                        assert g is not None and Decimal(g) == w, (seq, k, g, w)
                    else:
                        assert g == w, (seq, k, g, w)


def test_parse_requests(spark, setup):
    path, reqs, tables, parsed = setup
    got = {r["seq"]: r.asDict() for r in rq.parsed_view(parsed).collect()}
    assert len(got) == len({r["seq"] for r in reqs})
    for r in reqs:
        want = model.parse_request(r)
        row = got[r["seq"]]
        for k, v in want.items():
            assert (list(row[k]) if k == "body_keys" else row[k]) == v, (r["seq"], k, row[k], v)
