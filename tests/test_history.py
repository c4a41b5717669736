"""Row versions and past rates equal a replay of one change at a time."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerloom.operators import changes, history
from ledgerloom.plans import jobs
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import read_table
from tests.helpers import folder, pandas_table
from tests.test_change_feed import PARSERS, _py


def replay_versions(snapshot, log, source):
    """(id, version) -> change id, start, end and values."""
    columns = [name for name in snapshot.columns if name != "id"]
    found, current, counted = {}, {}, {}
    for _, row in snapshot.iterrows():
        key = int(row["id"])
        found[key, 1] = [None, None, None, {c: _py(row[c]) for c in columns}]
        current[key] = counted[key] = 1
    feed = log[log["source_table"] == source].drop_duplicates("id").sort_values(["ts", "id"])
    for _, change in feed.iterrows():
        key, at = int(change["source_id"]), change["ts"].to_pydatetime()
        old = found[key, current[key]] if current.get(key) else None
        if old:
            old[2] = at
        current[key] = None
        if change["op"] != "DELETE":
            payload = json.loads(change["payload"]) if isinstance(change["payload"], str) else {}
            values = {c: PARSERS.get(c, lambda v: v)(payload[c]) if c in payload else old[3][c] if old else None for c in columns}
            current[key] = counted[key] = counted.get(key, 0) + 1
            found[key, current[key]] = [int(change["id"]), at, None, values]
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("source", ["transactions", "jobs"])
def test_versions_equal_replay(spark, data_root, name, source):
    table = changes.FEED_TABLES[source]
    want = replay_versions(pandas_table(data_root, table, name), pandas_table(data_root, "change_log", name), source)
    snapshot = read_table(spark, folder(data_root, name), table)
    log = read_table(spark, folder(data_root, name), "change_log")
    versions = history.row_versions(snapshot, log, source).cache()
    got = {(r["id"], r["version"]): [r["change_id"], r["valid_from"], r["valid_to"], {c: r[c] for c in snapshot.columns if c != "id"}]
           for r in versions.collect()}
    assert got == want
    left = versions.filter("valid_to IS NULL").select(*snapshot.columns)
    now = changes.apply_change_log(snapshot, log, source)
    assert left.exceptAll(now).isEmpty() and now.exceptAll(left).isEmpty()


def test_shifts_keep_the_rate_of_their_time(spark):
    at = dt.datetime(2025, 1, 10, 9)
    job_rows = [(1, "u", "Bar", Decimal("10.35"), True, None), (2, "u", "Café", Decimal("20.00"), True, None)]
    shift_rows = [(i, "u", job, day, start, end, None, None) for i, (job, day, start, end) in enumerate([
        (1, dt.date(2025, 1, 10), "08:59:59", "09:29:59"), (1, dt.date(2025, 1, 10), "09:00", "09:30"), (1, dt.date(2025, 1, 10), "late", "09:30"),
        (1, dt.date(2025, 1, 12), "09:00", None), (2, dt.date(2025, 1, 9), "22:00", "02:00"), (2, dt.date(2025, 1, 20), "10:00", "11:00"),
        (3, dt.date(2025, 1, 1), "10:00", "11:00"), (3, dt.date(2025, 1, 11), "10:00", "11:00")], 1)]
    feed = [(5, "1", "UPDATE", {"hourly_rate": "11.00"}, at), (6, "1", "UPDATE", {"hourly_rate": "12.00"}, at),
            (7, "1", "UPDATE", {"name": "Pub"}, at + dt.timedelta(days=1)), (8, "2", "DELETE", None, at),
            (9, "3", "INSERT", {"user_id": "u", "hourly_rate": "15.00"}, at)]
    log = spark.createDataFrame([(i, "jobs", key, op, payload and json.dumps(payload), ts) for i, key, op, payload, ts in feed], SCHEMAS["change_log"])
    versions = history.row_versions(spark.createDataFrame(job_rows, SCHEMAS["jobs"]), log, "jobs")
    rows = history.earnings_at_past_rates(spark.createDataFrame(shift_rows, SCHEMAS["shifts"]), versions).collect()
    money = {r.id: tuple(None if x is None else str(x) for x in (r.rate_then, r.rate_now, r.earned, r.repriced)) for r in rows}
    assert money == {1: ("10.35", "12.00", "5.18", "6.00"), 2: ("12.00", "12.00", "6.00", "6.00"), 3: ("10.35", "12.00", "0.00", "0.00"),
                     4: ("12.00", "12.00", "0.00", "0.00"), 5: ("20.00", None, "80.00", None), 6: (None, None, None, None),
                     7: (None, "15.00", None, "15.00"), 8: ("15.00", "15.00", "15.00", "15.00")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_past_rates_equal_replay(spark, data_root, name):
    versions = {}
    for (key, _), version in replay_versions(pandas_table(data_root, "jobs", name), pandas_table(data_root, "change_log", name), "jobs").items():
        versions.setdefault(key, []).append(version)
    rows = jobs.earnings_at_past_rates(spark, folder(data_root, name)).collect()
    left = changes.apply_change_log(*[read_table(spark, folder(data_root, name), t) for t in ("shifts", "change_log")], "shifts").collect()
    starts = {r.id: r.clock_in for r in left}
    assert len(rows) == len(left) == len(starts)
    for row in rows:
        begins = dt.datetime.fromisoformat(f"{row.shift_date} {starts[row.id]}")
        held = [v for v in versions.get(row.job_id, []) if (v[1] is None or v[1] <= begins) and (v[2] is None or begins < v[2])]
        now = [v for v in versions.get(row.job_id, []) if v[2] is None]
        for rate, pay, found in ((row.rate_then, row.earned, held), (row.rate_now, row.repriced, now)):
            assert rate == (found[0][3]["hourly_rate"] if found else None)
            assert pay == (None if rate is None else (row.hours_worked * rate).quantize(Decimal("0.01"), ROUND_HALF_UP))
