"""Pair clock-in and clock-out punches from the request stream into shifts,
live, per user and job.

Punches are validated against the job and shift tables (stream-static
joins: the job must be the caller's; a clock-out must name the caller's
shift, which gives its job).  Each (user, job) keeps at most one open punch
in streaming state: a clock-in opens it, unless one is open already or the
table has an open shift that no clock-out has closed yet (a conflict).  A
clock-out closes the open shift of the table that it names.  If that one is
closed, it closes the open punch, which has no id of its own to be named by;
without one, it sets the named shift's end anew.  Every micro-batch
upserts the changed pairs into the punch table, keyed by the punch that
opened the pair (or the clock-out, for shifts opened before the stream).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.operators import requests as rq
from ledgerloom.streaming.common import SplitTable, prefer_disk_state, run_until_caught_up

PAIR_SCHEMA = ("user_id string, job_id long, pair_key long, in_seq long, out_seq long, shift_id long, "
               "shift_date date, clock_in string, clock_out string, status string")
STATE_SCHEMA = "in_seq long, shift_date date, clock_in string, closed array<long>"


def punch_events(requests: DataFrame, jobs: DataFrame, shifts: DataFrame) -> DataFrame:
    """Valid clock-in and clock-out punches with their (user, job) key.

    n_open counts the open shifts that the table has for the key; was_open and
    since tell of the shift that a clock-out names.
    """
    parsed = rq.parse_requests(requests)
    ins = (rq.with_fields(parsed.filter(F.col("route") == "clock_in"), "user_id", "job_id", "shift_date", "clock_in")
           .withColumn("job_id", rq.id_of("job_id"))
           .join(jobs.select(F.col("id").alias("job_id"), F.col("user_id").alias("_owner")), "job_id")
           .filter((F.col("_owner") == F.col("user_id")) & rq.first_failure(*rq.auth_checks()).isNull())
           .select("user_id", "job_id", "seq", F.lit("in").alias("kind"), F.lit(None).cast("long").alias("shift_id"),
                   F.when(rq.blank("shift_date"), rq.request_date()).otherwise(rq.date_of("shift_date"))
                   .alias("shift_date"),
                   F.when(rq.blank("clock_in"), rq.request_hhmm()).otherwise(rq.time_of("clock_in")).alias("time"),
                   F.lit(False).alias("was_open"), F.lit(None).cast("string").alias("since"))
           .filter(F.col("shift_date").isNotNull() & F.col("time").isNotNull()))
    outs = (rq.with_fields(parsed.filter(F.col("route") == "clock_out"), "user_id", "clock_out")
            .join(shifts.select(F.col("id").alias("target_id"), F.col("user_id").alias("_owner"), "job_id",
                                "shift_date", F.col("clock_out").isNull().alias("was_open"),
                                F.col("clock_in").alias("since")), "target_id")
            .filter((F.col("_owner") == F.col("user_id")) & rq.first_failure(*rq.auth_checks()).isNull())
            .select("user_id", "job_id", "seq", F.lit("out").alias("kind"), F.col("target_id").alias("shift_id"),
                    "shift_date",
                    F.when(rq.blank("clock_out"), rq.request_hhmm()).otherwise(rq.time_of("clock_out")).alias("time"),
                    "was_open", "since")
            .filter(F.col("time").isNotNull()))
    open_shifts = shifts.filter(F.col("clock_out").isNull()).groupBy("user_id", "job_id").agg(F.count("*").alias("n_open"))
    return (ins.unionByName(outs).join(open_shifts, ["user_id", "job_id"], "left")
            .withColumn("n_open", F.coalesce("n_open", F.lit(0))))


def pair_punches(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per (user, job): walk this batch's punches in seq order against the
    state: the open punch, and which open shifts of the table are closed by now."""
    user_id, job_id = key
    events = pd.concat(list(batches)).sort_values("seq")
    *kept, closed = state.get if state.exists else (None, None, None, [])
    open_punch, closed = None if kept[0] is None else tuple(kept), set(closed)
    rows = []
    for ev in events.itertuples(index=False):
        if ev.kind == "in":
            if open_punch is not None or ev.n_open > len(closed):
                rows.append((user_id, job_id, ev.seq, ev.seq, None, None, ev.shift_date, ev.time, None, "conflict"))
                continue
            open_punch = (ev.seq, ev.shift_date, ev.time)
            rows.append((user_id, job_id, ev.seq, ev.seq, None, None, ev.shift_date, ev.time, None, "open"))
        elif open_punch is not None and (not ev.was_open or ev.shift_id in closed):
            in_seq, day, time_in = open_punch
            rows.append((user_id, job_id, in_seq, in_seq, ev.seq, None, day, time_in, ev.time, "closed"))
            open_punch = None
        else:
            rows.append((user_id, job_id, ev.seq, None, ev.seq, ev.shift_id, ev.shift_date, ev.since, ev.time,
                         "closed_existing"))
            if ev.was_open:
                closed.add(int(ev.shift_id))
    if open_punch is not None or closed:
        state.update((*(open_punch or (None, None, None)), sorted(closed)))
    elif state.exists:
        state.remove()
    yield pd.DataFrame(rows, columns=["user_id", "job_id", "pair_key", "in_seq", "out_seq", "shift_id",
                                      "shift_date", "clock_in", "clock_out", "status"])


def punch_stream(spark: SparkSession, requests: DataFrame, jobs: DataFrame, shifts: DataFrame,
                 state_dir: str) -> DataFrame:
    """Run until caught up; returns the punch table (one row per pair)."""
    prefer_disk_state(spark)
    root = state_dir.rstrip("/")
    table = SplitTable(spark, f"{root}/pairs", ["user_id", "job_id", "pair_key"])
    events = punch_events(requests.dropDuplicates(["seq"]), jobs, shifts)
    pairs = events.groupBy("user_id", "job_id").applyInPandasWithState(
        pair_punches, PAIR_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A pair that opens and closes within the batch is given twice; the later row counts.
        whole = F.struct(F.coalesce("out_seq", F.lit(-1)).alias("latest"), *[c for c in batch.columns if c not in table.keys])
        newest = batch.groupBy(*table.keys).agg(F.max(whole).alias("p")).select(*table.keys, "p.*").select(*batch.columns)
        table.upsert(batch_id, newest)

    query = (pairs.writeStream.outputMode("append").foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    result = table.read()
    return result if result is not None else spark.createDataFrame([], PAIR_SCHEMA)
