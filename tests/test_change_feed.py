"""The change-feed merge equals a one-change-at-a-time replay in Python, and
the derived changes equal a brute-force diff of the two snapshots."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
import pytest

from ledgerloom.operators import changes
from ledgerloom.sources.tables import read_table
from tests.helpers import folder, pandas_table

PARSERS = {
    "amount": lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.01")),
    "hourly_rate": lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.01")),
    "transaction_date": lambda v: None if v is None else dt.date.fromisoformat(v),
    "shift_date": lambda v: None if v is None else dt.date.fromisoformat(v),
    "created_at": lambda v: None if v is None else dt.datetime.fromisoformat(v),
    "updated_at": lambda v: None if v is None else dt.datetime.fromisoformat(v),
}


def _py(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (Decimal, str)):
        return v.item()
    return v


def replay(snapshot: pd.DataFrame, log: pd.DataFrame, source: str) -> dict:
    cols = list(snapshot.columns)
    rows = {int(r["id"]): {c: _py(r[c]) for c in cols} for _, r in snapshot.iterrows()}
    feed = log[log["source_table"] == source].drop_duplicates("id").sort_values(["ts", "id"])
    for _, ch in feed.iterrows():
        key = int(ch["source_id"])
        if ch["op"] == "DELETE":
            rows.pop(key, None)
            continue
        payload = json.loads(ch["payload"]) if isinstance(ch["payload"], str) else {}
        row = rows.get(key, {c: None for c in cols})
        row["id"] = key
        for c in cols:
            if c in payload and c != "id":
                row[c] = PARSERS.get(c, lambda v: v)(payload[c])
        rows[key] = row
    return rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("source", ["transactions", "shifts", "budgets", "jobs"])
def test_merge_equals_replay(spark, data_root, name, source):
    table = changes.FEED_TABLES[source]
    snap_pd = pandas_table(data_root, table, name)
    log_pd = pandas_table(data_root, "change_log", name)
    want = replay(snap_pd, log_pd, source)
    snap = read_table(spark, folder(data_root, name), table)
    log = read_table(spark, folder(data_root, name), "change_log")
    got = {r["id"]: r.asDict() for r in changes.apply_change_log(snap, log, source).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for c, v in row.items():
            g = got[key][c]
            if isinstance(v, Decimal) or isinstance(g, Decimal):
                assert g is not None and v is not None and Decimal(g) == Decimal(v), (key, c, g, v)
            else:
                assert g == v, (key, c, g, v)


def test_derive_equals_brute_force_diff(spark, data_root):
    path = folder(data_root)
    old = read_table(spark, path, "ledger_entries")
    new = changes.apply_change_log(old, read_table(spark, path, "change_log"))
    o = {r["id"]: r.asDict() for r in old.collect()}
    n = {r["id"]: r.asDict() for r in new.collect()}
    want = {}
    for k in set(o) | set(n):
        if k not in o:
            want[k] = ("INSERT", [])
        elif k not in n:
            want[k] = ("DELETE", [])
        else:
            diff = sorted(c for c in o[k] if o[k][c] != n[k][c])
            if diff:
                want[k] = ("UPDATE", diff)
    got = {r["id"]: (r["op"], list(r["changed_columns"])) for r in changes.derive_change_log(old, new).collect()}
    assert got == want
