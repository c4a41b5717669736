"""Streaming jobs end in the same state as their batch counterparts, also
when the feed arrives in several files with redeliveries and the stream is
stopped and restarted in between."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from ledgerloom.operators import budgets as budget_ops
from ledgerloom.operators import changes, requests as rq
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.common import SplitTable, file_stream
from ledgerloom.streaming import live_totals as lt
from tests.compare import normalize_rows
from tests.helpers import folder


def _split_feed(spark, src: str, table: str, dest: str, parts: int, extra_copies: int = 0) -> list[str]:
    """Write ``table`` as ``parts`` files in file order (plus some rows again
    in a last file, as redeliveries); returns the file paths in order."""
    df = read_table(spark, src, table).coalesce(1).withColumn("_n", F.monotonically_increasing_id())
    total = df.count()
    os.makedirs(f"{dest}/{table}", exist_ok=True)
    paths = []
    step = -(-total // parts)
    chunks = [df.filter((F.col("_n") >= i * step) & (F.col("_n") < (i + 1) * step)) for i in range(parts)]
    if extra_copies:
        chunks.append(df.filter(F.col("_n") % 7 == 0).limit(extra_copies))
    for i, chunk in enumerate(chunks):
        tmp = f"{dest}/_tmp{i}"
        chunk.drop("_n").coalesce(1).write.mode("overwrite").parquet(tmp)
        part = glob.glob(f"{tmp}/part-*.parquet")[0]
        path = f"{dest}/{table}/part-{i:04d}.parquet"
        shutil.move(part, path)
        paths.append(path)
    return paths


def _same(a, b):
    assert normalize_rows(tuple(r) for r in a.collect()) == normalize_rows(tuple(r) for r in b.collect())


def test_change_stream_with_restart_equals_batch(spark, data_root, tmp_path):
    src = folder(data_root)
    feed = str(tmp_path / "feed")
    files = _split_feed(spark, src, "change_log", feed, parts=4, extra_copies=25)
    held = str(tmp_path / "held")
    os.makedirs(held)
    for p in files[2:]:
        shutil.move(p, f"{held}/{os.path.basename(p)}")
    state = str(tmp_path / "state")
    jobs.change_log_stream_apply(spark, src, state_dir=state, feed_dir=feed, max_files=1)
    for p in sorted(glob.glob(f"{held}/*.parquet")):
        shutil.move(p, f"{feed}/change_log/{os.path.basename(p)}")
    got = jobs.change_log_stream_apply(spark, src, state_dir=state, feed_dir=feed, max_files=1)
    want = changes.apply_change_log(read_table(spark, src, "ledger_entries"), read_table(spark, src, "change_log"))
    _same(got, want)


def test_live_totals_equals_batch(spark, data_root, tmp_path):
    src = folder(data_root)
    feed = str(tmp_path / "feed")
    _split_feed(spark, src, "change_log", feed, parts=3, extra_copies=40)
    got = jobs.live_totals_stream(spark, src, state_dir=str(tmp_path / "state"), feed_dir=feed, max_files=1)
    want = lt.daily_totals(lt.inserted_records(read_table(spark, src, "change_log"))).select(
        "user_id", "day", F.col("income").cast("decimal(22,2)"), F.col("expenses").cast("decimal(22,2)"), "inserts")
    _same(got, want)


def test_request_ingest_equals_batch_parse(spark, data_root, tmp_path):
    src = folder(data_root, "odd")
    feed = str(tmp_path / "feed")
    _split_feed(spark, src, "api_requests", feed, parts=3, extra_copies=30)
    state = str(tmp_path / "state")
    got = jobs.request_stream_ingest(spark, src, state_dir=state, feed_dir=feed, max_files=1)
    again = jobs.request_stream_ingest(spark, src, state_dir=state, feed_dir=feed, max_files=1)
    want = rq.parsed_view(rq.parse_requests(read_table(spark, src, "api_requests")))
    _same(got, want)
    _same(again, want)


def test_live_budget_usage_equals_batch(spark, data_root, tmp_path):
    src = folder(data_root)
    feed = str(tmp_path / "feed")
    _split_feed(spark, src, "change_log", feed, parts=3, extra_copies=20)
    got = jobs.live_budget_usage_stream(spark, src, state_dir=str(tmp_path / "state"), feed_dir=feed, max_files=1)
    log = read_table(spark, src, "change_log")
    ledger = changes.apply_change_log(read_table(spark, src, "ledger_entries"), log)
    budgets = changes.apply_change_log(read_table(spark, src, "budgets"), log, "budgets")
    want = (budget_ops.budget_vs_actual(budgets, read_table(spark, src, "categories"), ledger)
            .filter(F.col("month") == "2025-01")
            .select("id", "user_id", "category_name", "target", "current", (F.col("current") > F.col("target"))))
    assert want.count() > 0
    _same(got, want)


def test_file_stream_reads_single_file_table(spark, data_root):
    stream = file_stream(spark, folder(data_root, "sf0.001"), "change_log")
    assert stream.isStreaming


def test_punch_pairs_across_batches(spark, tmp_path):
    import datetime as dt
    import json as js

    from ledgerloom.sources.schemas import SCHEMAS

    tables = str(tmp_path / "tables")
    # Jobs, shifts and requests made up for the test.
    spark.createDataFrame([(1, "u1", "Cafe", None, True, None), (2, "u1", "Depot", None, True, None)],
                          SCHEMAS["jobs"]).write.parquet(f"{tables}/jobs.parquet")
    spark.createDataFrame([(10, "u1", 1, dt.date(2025, 1, 2), "08:00:00", None, None, None),
                           (11, "u1", 2, dt.date(2025, 1, 2), "07:00:00", "08:00:00", None, None)],
                          SCHEMAS["shifts"]).write.parquet(f"{tables}/shifts.parquet")

    def req(seq, method, path, user, body):
        return (seq, dt.datetime(2025, 1, 3, 9, seq), method, path, user, js.dumps(body))

    first = [req(1, "POST", "/api/shifts/clock-in", "u1", {"job_id": 1}),
             req(2, "POST", "/api/shifts/clock-in", "u1", {"job_id": 1})]
    second = [req(3, "PATCH", "/api/shifts/10/clock-out", "u1", {"clock_out": "17:00"}),
              req(4, "PATCH", "/api/shifts/10/clock-out", "u1", {}),
              req(5, "POST", "/api/shifts/clock-in", "u2", {"job_id": 1}),
              req(6, "POST", "/api/shifts/clock-in", "u1", {"job_id": 2, "clock_in": "10:15"})]
    third = [req(7, "POST", "/api/shifts/clock-in", "u1", {"job_id": 1}),
             req(8, "POST", "/api/shifts/clock-in", "u1", {"job_id": 1}),
             req(9, "PATCH", "/api/shifts/11/clock-out", "u1", {"clock_out": "18:00"})]
    feed = str(tmp_path / "feed")
    for i, rows in enumerate((first, second, third)):
        tmp = f"{feed}/_tmp{i}"
        spark.createDataFrame(rows, SCHEMAS["api_requests"]).coalesce(1).write.parquet(tmp)
        os.makedirs(f"{feed}/api_requests", exist_ok=True)
        shutil.move(glob.glob(f"{tmp}/part-*.parquet")[0], f"{feed}/api_requests/part-{i}.parquet")
    got = {r["pair_key"]: (r["status"], r["in_seq"], r["out_seq"], r["clock_in"], r["clock_out"])
           for r in jobs.shift_punch_stream(spark, tables, state_dir=str(tmp_path / "state"), feed_dir=feed, max_files=1).collect()}
    # Shift 10 is open in the table: no clock-in on job 1 until seq 3 has closed it.
    assert got == {1: ("conflict", 1, None, "09:01:00", None), 2: ("conflict", 2, None, "09:02:00", None),
                   3: ("closed_existing", None, 3, "08:00:00", "17:00:00"),
                   4: ("closed_existing", None, 4, "08:00:00", "09:04:00"),
                   6: ("closed", 6, 9, "10:15:00", "18:00:00"),
                   7: ("open", 7, None, "09:07:00", None), 8: ("conflict", 8, None, "09:08:00", None)}


def test_batches_rewrite_only_the_splits_they_touch(spark, tmp_path):
    def rows(*keys, value):
        return spark.createDataFrame([(key, value) for key in keys], "key long, value string")

    def files():
        return {os.path.relpath(path, tmp_path) for path in glob.glob(f"{tmp_path}/b=*/_split=*")}

    table = SplitTable(spark, str(tmp_path), ["key"], splits=8)
    assert table.read() is None
    table.upsert(0, rows(*range(50), value="a"))
    first = files()
    assert len(first) == 8
    table.upsert(1, rows(3, 99, value="b"))
    assert len(files() - first) <= 2 and first <= files()
    # After a restart, the last batch is replayed from what was there before it.
    again = SplitTable(spark, str(tmp_path), ["key"], splits=8)
    again.upsert(1, rows(3, 99, value="c"))
    again.upsert(2, rows(3, value="d"))
    again.upsert(3, rows(4, value="e"))
    got = dict(again.read().select("key", "value").collect())
    assert got == dict.fromkeys(range(50), "a") | {3: "d", 4: "e", 99: "c"}
    # What this run wrote and two later lists no longer need is gone; older runs' files stay.
    split_of_3 = next(path.split("/")[1] for path in files() if path.startswith("b=2/"))
    assert f"b=1/{split_of_3}" not in files() and f"b=0/{split_of_3}" in files()


def test_punches_need_whole_ids_and_their_own_user(spark):
    import datetime as dt
    import json as js

    from ledgerloom.sources.schemas import SCHEMAS
    from ledgerloom.streaming.punches import punch_events

    # Made-up punches: a broken id, another user's name, and a proper one.
    bodies = [{"job_id": 5.7}, {"job_id": 5, "user_id": "u2"}, {"job_id": "5", "user_id": "u1"}]
    feed = spark.createDataFrame([(seq, dt.datetime(2025, 1, 3, 9), "POST", "/api/shifts/clock-in", "u1", js.dumps(body))
                                  for seq, body in enumerate(bodies)], SCHEMAS["api_requests"])
    jobs_table = spark.createDataFrame([(5, "u1", "Cafe", None, True, None)], SCHEMAS["jobs"])
    assert [row.seq for row in punch_events(feed, jobs_table, spark.createDataFrame([], SCHEMAS["shifts"])).collect()] == [2]


def test_paths_with_a_last_newline_are_unknown(spark):
    import datetime as dt

    from ledgerloom.sources.schemas import SCHEMAS

    # Made-up paths that end in a newline.
    feed = spark.createDataFrame([(1, dt.datetime(2025, 1, 3), "PATCH", "/api/jobs/12\n", "u1", "{}"),
                                  (2, dt.datetime(2025, 1, 3), "POST", "/api/jobs\n", "u1", "{}")], SCHEMAS["api_requests"])
    assert {row.seq: (row.route, row.target_id) for row in rq.parse_requests(feed).collect()} == {1: ("patch_job", None), 2: ("unknown", None)}
