"""Runnable jobs, one per query, each a function of (spark, tables_dir).

A job reads the Parquet tables it needs from ``tables_dir``, applies an
operator with the parameters below and returns the result DataFrame.  Jobs
that publish tables write below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import (analytics, budgets, categorize, changes, history, integrity, ledger, outlook, payees,
                                  payroll, quality, recurring, trends, warehouse, writes)
from ledgerloom.operators import requests as rq
from ledgerloom.plans import daily
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.ids import max_id, seq_of_id, with_fresh_ids
from ledgerloom.functions.calendar import day_start as cal_day_start
from ledgerloom.session import new_run_dir
from ledgerloom.streaming import ledger_feed, live_totals as live_totals_mod, punches, request_ingest
from ledgerloom.streaming.common import file_stream
from ledgerloom.sources.store import RunOutput, publish_marker
from ledgerloom.sources.schemas import APP_TABLES
from ledgerloom.sources.tables import Tables

# Default parameters of the reporting jobs: the ledger snapshot ends on
# 2024-12-31, so reports look at December 2024 as of the 20th.
AS_OF = dt.date(2024, 12, 20)
MONTH = "2024-12"
LEDGER_END = dt.date(2024, 12, 31)
RUN_DATE = dt.date(2025, 1, 31)
INGEST_DATE = dt.date(2025, 1, 1)
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


def month_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.month_summary(t.users, t.ledger_entries, as_of)


def recent_transactions(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.recent_transactions(t.ledger_entries, t.categories, n)


def category_breakdown(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.category_breakdown(t.ledger_entries, t.categories, as_of)


def monthly_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.monthly_trend(t.ledger_entries, as_of)


def pay_cycle_calendar(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.pay_cycle_calendar(t.users, t.ledger_entries, as_of)


def pay_cycle_savings(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.pay_cycle_savings(t.users, t.ledger_entries, as_of)


def savings_rate(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.savings_rate(ledger.pay_cycle_savings(t.users, t.ledger_entries, as_of))


def dashboard_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Builds the per-user dashboard records, publishes them as one JSON
    document per user (null fields kept) and returns the published rows."""
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, "dashboard_summary")
    records = out.write("records", ledger.dashboard_summary(t.users, t.ledger_entries, t.categories, as_of))
    out.write_json("json", records)
    return records


def activity_feed(spark: SparkSession, tables_dir: str, now=NOW, n: int = 50) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.activity_feed(ledger.recent_transactions(t.ledger_entries, t.categories, n), now)


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.running_balance(t.ledger_entries)


def budget_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return budgets.budget_vs_actual(t.budgets, t.categories, t.ledger_entries)


def budget_alerts(spark: SparkSession, tables_dir: str, near_ratio: str = "0.8") -> DataFrame:
    t = Tables(spark, tables_dir)
    return budgets.budget_alerts(budgets.budget_vs_actual(t.budgets, t.categories, t.ledger_entries),
                                 near_ratio)


def list_categories(spark: SparkSession, tables_dir: str, type_filter: str | None = None) -> DataFrame:
    return budgets.list_categories(Tables(spark, tables_dir).categories, type_filter)


def category_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return budgets.category_choices(t.users, t.categories, t.category_templates)


def list_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budgets.list_jobs(Tables(spark, tables_dir).jobs)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every account id that appears on the request feed."""
    t = Tables(spark, tables_dir)
    return budgets.user_profiles(t.users, t.api_requests.select(F.col("user_id").alias("uid")))


def shift_earnings(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payroll.shift_earnings(t.shifts, t.jobs, month)


def payout_estimate(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payroll.payout_estimate(t.users, t.shifts, t.jobs, month)


def work_stats(spark: SparkSession, tables_dir: str, month: str = MONTH, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payroll.work_stats(t.users, t.shifts, t.jobs, month, as_of)


def open_shifts(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payroll.open_shifts(t.shifts, t.jobs, month)


def latest_shifts(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payroll.latest_shifts(t.jobs, t.shifts, month)


def salary_entries(spark: SparkSession, tables_dir: str, month: str = MONTH, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payroll.salary_entries(payroll.payout_estimate(t.users, t.shifts, t.jobs, month), month, as_of)


def stale_open_shifts(spark: SparkSession, tables_dir: str, as_of=AS_OF, stale_days: int = 2) -> DataFrame:
    return payroll.stale_open_shifts(Tables(spark, tables_dir).shifts, as_of, stale_days)


def overlapping_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.overlapping_shifts(Tables(spark, tables_dir).shifts)


def _silver(spark: SparkSession, name: str, pair) -> DataFrame:
    """Publish a silver table and its quarantine; return the published table."""
    good, bad = pair
    out = RunOutput(spark, name)
    out.write("quarantine", bad)
    return out.write("silver", good)


def silver_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _silver(spark, "silver_ledger", warehouse.silver_ledger(t.ledger_entries, t.categories))


def silver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _silver(spark, "silver_shifts", warehouse.silver_shifts(t.shifts, t.jobs))


def silver_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _silver(spark, "silver_budgets", warehouse.silver_budgets(t.budgets))


def row_count_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three silver jobs and check that every input row was either
    kept or quarantined."""
    t = Tables(spark, tables_dir)
    rows = []
    for job, raw, pair in (
            ("silver_ledger", t.ledger_entries, warehouse.silver_ledger(t.ledger_entries, t.categories)),
            ("silver_shifts", t.shifts, warehouse.silver_shifts(t.shifts, t.jobs)),
            ("silver_budgets", t.budgets, warehouse.silver_budgets(t.budgets))):
        out = RunOutput(spark, job)
        kept = out.write("silver", pair[0]).count()
        quarantined = out.write("quarantine", pair[1]).count()
        rows.append((job, raw.count(), kept, quarantined))
    return (spark.createDataFrame(rows, "job string, rows_in bigint, rows_out bigint, rows_quarantined bigint")
            .withColumn("balanced", F.col("rows_in") == F.col("rows_out") + F.col("rows_quarantined")))


def fct_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse.fct_transactions(t.ledger_entries, t.categories)


def dim_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse.dim_categories(t.categories, t.category_templates, t.ledger_entries)


def category_merge_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_merge_map(Tables(spark, tables_dir).categories)


def merge_duplicate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge categories that were seeded twice or respelled, and publish the
    categories, ledger, budgets and recurring entries that follow, together.
    Returns what each remaining category took over and holds."""
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, "merge_duplicate_categories")
    merged = quality.merge_duplicate_categories(t.categories, t.ledger_entries, t.budgets, t.recurring_txns)
    after = {name: out.write(name, rows) for name, rows in merged.items()}
    publish_marker(spark, out.root)
    return quality.merged_category_usage(t.categories, after)


def mart_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse.mart_monthly_spend(t.ledger_entries, t.categories)


def mart_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.mart_cashflow(Tables(spark, tables_dir).ledger_entries)


def mart_pay_cycle(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return warehouse.mart_pay_cycle(Tables(spark, tables_dir).ledger_entries, as_of)


def mart_budget_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse.mart_budget_vs_actual(t.budgets, t.ledger_entries)


def mart_earnings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse.mart_earnings_summary(t.shifts, t.jobs)


def reconcile_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cash-flow mart, then reconcile the published mart with the ledger."""
    t = Tables(spark, tables_dir)
    mart = RunOutput(spark, "mart_cashflow").write("mart", warehouse.mart_cashflow(t.ledger_entries))
    return warehouse.reconcile_marts(t.ledger_entries, mart)


def monthly_statement(spark: SparkSession, tables_dir: str, month: str = MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse.monthly_statement(t.users, t.ledger_entries, t.categories, t.budgets, t.shifts,
                                       t.jobs, month)


def cross_owner_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.cross_owner_references(t.ledger_entries, t.categories)


def double_posted_entries(spark: SparkSession, tables_dir: str, gap_seconds: int = 60) -> DataFrame:
    return quality.double_posted_entries(Tables(spark, tables_dir).ledger_entries, gap_seconds)


def change_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.change_feed_quality(Tables(spark, tables_dir).change_log)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_constraints({name: getattr(t, name) for name in APP_TABLES})


def spend_forecast(spark: SparkSession, tables_dir: str, target_month: str = MONTH) -> DataFrame:
    return analytics.spend_forecast(Tables(spark, tables_dir).ledger_entries, target_month)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.forecast_backtest(Tables(spark, tables_dir).ledger_entries)


def forecast_budget_risk(spark: SparkSession, tables_dir: str, target_month: str = MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.forecast_budget_risk(t.budgets, analytics.spend_forecast(t.ledger_entries, target_month),
                                          target_month)


def unusual_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unusual_transactions(Tables(spark, tables_dir).ledger_entries)


def approx_unusual_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_unusual_transactions(Tables(spark, tables_dir).ledger_entries)


def category_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.category_spikes(Tables(spark, tables_dir).ledger_entries)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.approx_amount_quantiles(t.ledger_entries, t.categories)


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_active_users(Tables(spark, tables_dir).ledger_entries)


def approx_top_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_top_descriptions(Tables(spark, tables_dir).ledger_entries)


def auto_categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four fifths of the labelled entries, record the held-out
    accuracy, save the model, and suggest a category for every uncategorised
    expense with a description."""
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, "auto_categorize")
    # Written, as training and evaluation read it several times.
    labelled = out.write("labelled", categorize.labelled_entries(t.ledger_entries, t.categories))
    model = categorize.train(labelled.filter(~categorize.is_holdout()))
    model = categorize.Model(*[out.write(f"model/{name}", table) for name, table in model._asdict().items()])
    accuracy = categorize.holdout_accuracy(model, labelled.filter(categorize.is_holdout()))
    out.write("metrics", spark.createDataFrame([("holdout_accuracy", accuracy)], "metric string, value double"))
    return out.write("suggestions", categorize.predict(model, categorize.entries_to_score(t.ledger_entries)))


def expand_recurring(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return recurring.expand_recurring(Tables(spark, tables_dir).recurring_txns, as_of)


def find_recurring(spark: SparkSession, tables_dir: str, as_of=LEDGER_END) -> DataFrame:
    """Propose a recurring entry for every payment or income that comes back regularly."""
    t = Tables(spark, tables_dir)
    return recurring.find_recurring(t.ledger_entries, t.recurring_txns, as_of)


def post_recurring(spark: SparkSession, tables_dir: str, as_of=AS_OF, ledger_append_dir: str | None = None) -> DataFrame:
    """Append due, not yet posted occurrences to a new ledger snapshot (fresh
    ids, transaction_date = due date) and publish recurring_txns with every
    schedule advanced past ``as_of``."""
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, "post_recurring")
    summary, new, next_recurring = recurring.post_recurring(t.recurring_txns, t.ledger_entries, as_of)
    summary = out.write("summary", summary)
    entries = with_fresh_ids(new, max_id(t.ledger_entries), ["id", "due_date"], column="entry_id")
    appended = entries.select(F.col("entry_id").alias("id"), "user_id", "category_id", "amount", "description",
                              "type", F.col("due_date").alias("transaction_date"),
                              F.col("due_date").cast("timestamp_ntz").alias("created_at"))
    out.append("ledger_entries", appended, ledger_append_dir)
    out.write("recurring_txns", next_recurring)
    return summary


def apply_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into every fed table and publish the next
    snapshots; returns the next ledger."""
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, "apply_change_log")
    for source, table in changes.FEED_TABLES.items():
        if source != "transactions":
            out.write(table, changes.apply_change_log(getattr(t, table), t.change_log, source))
    return out.write("ledger_entries", changes.apply_change_log(t.ledger_entries, t.change_log, "transactions"))


def ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table: every version of each ledger entry with the time it was valid."""
    t = Tables(spark, tables_dir)
    return RunOutput(spark, "ledger_history").write(
        "ledger_history", history.row_versions(t.ledger_entries, t.change_log, "transactions"))


def earnings_at_past_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price the shifts left after the change feed at the rates of their time."""
    t = Tables(spark, tables_dir)
    return history.earnings_at_past_rates(changes.apply_change_log(t.shifts, t.change_log, "shifts"),
                                          history.row_versions(t.jobs, t.change_log, "jobs"))


def derive_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new = RunOutput(spark, "derive_change_log").write(
        "ledger_entries", changes.apply_change_log(t.ledger_entries, t.change_log, "transactions"))
    return changes.derive_change_log(t.ledger_entries, new)


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete users without a creation time, non-canonical duplicate
    categories and inactive jobs with the schema's cascades; publish all six
    next snapshots together and report counts per table."""
    t = Tables(spark, tables_dir)
    tables = {name: getattr(t, name) for name in APP_TABLES}
    users = t.users.filter(F.col("created_at").isNull()).select("uid")
    cats = quality.category_merge_map(t.categories).filter(F.col("id") != F.col("canonical_id")).select("id")
    jobs_ = t.jobs.filter(~F.col("is_active")).select("id")
    nxt, nulled = integrity.cascade_delete(tables, users, cats, jobs_)
    out = RunOutput(spark, "cascade_delete")
    staged = RunOutput(spark, "cascade_delete", root=out.path("staging"))
    written = {name: staged.write(name, df) for name, df in nxt.items()}
    nulled_count = nulled.count()
    rows = []
    for name in APP_TABLES:
        before, after = tables[name].count(), written[name].count()
        rows.append((name, before, before - after, nulled_count if name == "ledger_entries" else 0, after))
    publish_marker(spark, out.path("staging"))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, "
                                       "rows_nulled bigint, rows_after bigint")


def bronze_snapshot(spark: SparkSession, tables_dir: str, ingest_date=INGEST_DATE,
                    bronze_dir: str | None = None) -> DataFrame:
    """Land every application table, unchanged plus ingest_date, in the bronze
    area partitioned by ingest_date; a rerun for the same date replaces only
    that date's partition."""
    t = Tables(spark, tables_dir)
    root = (bronze_dir or f"{checkpoint_root(spark)}/ledgerloom/bronze").rstrip("/")
    day = dt.date.fromisoformat(str(ingest_date))
    rows = []
    for name in APP_TABLES:
        # The date's own folder: also a table that is empty now replaces its earlier copy.
        path = f"{root}/{name}/ingest_date={day}"
        getattr(t, name).write.mode("overwrite").parquet(path)
        rows.append((name, day, spark.read.parquet(path).count()))
    return (spark.createDataFrame(rows, "table_name string, ingest_date date, rows bigint")
            .withColumn("check_ok", F.col("rows") > 0))


def daily_refresh(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, publish_dir: str | None = None) -> DataFrame:
    """Take in the change feed, rebuild all silver tables and gold marts, check
    them, and publish them as the set of ``run_date`` below ``publish_dir``."""
    root = publish_dir or f"{checkpoint_root(spark)}/ledgerloom/daily"
    return daily.run(Tables(spark, tables_dir), root, run_date)


def salary_to_income(spark: SparkSession, tables_dir: str, month: str = MONTH, as_of=AS_OF,
                     appended_paths: tuple[str, ...] = (), ledger_append_dir: str | None = None) -> DataFrame:
    """Post the month's positive payouts as income once: candidates already
    in the ledger (same user, income, same description) are skipped; the rest
    are appended to the ledger with fresh ids.  ``appended_paths`` name rows
    appended to the ledger since the snapshot in ``tables_dir`` was taken."""
    t = Tables(spark, tables_dir)
    ledger_now = t.ledger_entries
    for path in appended_paths:
        ledger_now = ledger_now.unionByName(spark.read.schema(t.ledger_entries.schema).parquet(path))
    out = RunOutput(spark, "salary_to_income")
    entries = payroll.salary_entries(payroll.payout_estimate(t.users, t.shifts, t.jobs, month), month, as_of)
    new = out.write("appended", payroll.unposted_salary(entries, ledger_now, month))
    numbered = with_fresh_ids(new, max_id(ledger_now), ["dedupe_key"])
    rows = numbered.select("id", "user_id", "category_id", F.col("amount").cast("decimal(12,2)").alias("amount"),
                           "description", "type", "transaction_date",
                           cal_day_start(as_of).alias("created_at"))
    out.append("ledger_entries", rows, ledger_append_dir)
    return new.select("dedupe_key", "user_id", "amount", "description", "transaction_date")


# ---------------------------------------------------------------- write path

def _first_seq(parsed: DataFrame) -> int:
    value = parsed.agg(F.min("seq")).first()[0]
    return int(value or 0)


def _parsed(spark: SparkSession, t: Tables, out: RunOutput) -> DataFrame:
    """Parse the request feed once and publish it, so every later step reads
    the parsed table instead of re-parsing the JSON bodies."""
    parsed = rq.parse_requests(t.api_requests)
    written = out.write("parsed_requests", parsed.withColumn("v", F.col("v").cast("string")))
    return written.withColumn("v", F.expr("try_parse_json(v)")).persist(StorageLevel.MEMORY_AND_DISK)


def parse_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw feed, drop redeliveries, name routes, check bodies; publish
    the parsed requests and quarantine bodies that do not parse."""
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, "parse_api_requests")
    parsed = _parsed(spark, t, out)
    bad = parsed.filter(~F.col("body_ok")).select(
        "seq", "request_ts", "route", "user_id", "body",
        F.when(F.col("body").isNull(), F.lit("missing_body"))
        .when(F.col("v").isNull(), F.lit("unparsable_body")).otherwise(F.lit("not_an_object")).alias("reason"))
    out.write("quarantine", bad)
    return rq.parsed_view(parsed)


def _write_job(spark: SparkSession, tables_dir: str, name: str):
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, name)
    parsed = _parsed(spark, t, out)
    return t, out, parsed, _first_seq(parsed)


def add_transactions(spark: SparkSession, tables_dir: str, ledger_append_dir: str | None = None) -> DataFrame:
    t, out, parsed, first = _write_job(spark, tables_dir, "add_transactions")
    outcomes, new = writes.add_transactions(parsed, t.categories, max_id(t.ledger_entries), first)
    outcomes = out.write("outcomes", outcomes)
    out.append("ledger_entries", new, ledger_append_dir)
    out.write("rejected", outcomes.filter(F.col("status") == "rejected"))
    return outcomes


def add_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, first = _write_job(spark, tables_dir, "add_categories")
    outcomes, new = writes.add_categories(parsed, max_id(t.categories), first)
    outcomes = out.write("outcomes", outcomes)
    out.append("categories", new)
    return outcomes


def resolve_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, first = _write_job(spark, tables_dir, "resolve_categories")
    resolved = out.write("resolved", writes.resolve_categories(parsed, t.categories, max_id(t.categories), first))
    out.append("categories", writes.created_categories(resolved))
    return resolved.select("seq", "user_id", "typed", "action", "matched_id")


def record_transactions(spark: SparkSession, tables_dir: str, ledger_append_dir: str | None = None) -> DataFrame:
    """Resolve typed category names, validate and append entries; the new
    categories and ledger snapshots are published together."""
    t, out, parsed, first = _write_job(spark, tables_dir, "record_transactions")
    outcomes, new_cats, new_rows = writes.record_transactions(
        parsed, t.categories, max_id(t.categories), max_id(t.ledger_entries), first)
    outcomes = out.write("outcomes", outcomes)
    out.append("categories", new_cats)
    out.append("ledger_entries", new_rows, ledger_append_dir)
    out.write("rejected", outcomes.filter(F.col("status") == "rejected"))
    publish_marker(spark, out.root)
    return outcomes


def upsert_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, first = _write_job(spark, tables_dir, "upsert_budgets")
    outcomes, nxt = writes.upsert_budgets(parsed, t.budgets, t.categories, max_id(t.budgets), first)
    outcomes = out.write("outcomes", outcomes)
    out.write("budgets", nxt)
    return outcomes


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, _ = _write_job(spark, tables_dir, "upsert_users")
    outcomes, nxt, _created = writes.upsert_users(parsed, t.users)
    outcomes = out.write("outcomes", outcomes)
    out.write("users", nxt)
    return outcomes


def seed_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default categories for every account the registration batch creates."""
    t, out, parsed, first = _write_job(spark, tables_dir, "seed_categories")
    _, _, created = writes.upsert_users(parsed, t.users)
    seeded = out.write("seeded", writes.seed_categories(created, t.category_templates, max_id(t.categories), first))
    stamps = created.join(parsed.select("seq", "request_ts"), "seq").select(
        F.col("uid").alias("user_id"), F.col("request_ts").alias("created_at"))
    out.append("categories", seeded.join(stamps, "user_id", "left").select(*t.categories.columns))
    return seeded.select("user_id", "ordinal", "name", "type", "color")


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert accounts and seed defaults for new ones; users and categories
    snapshots are published together."""
    t, out, parsed, first = _write_job(spark, tables_dir, "register_users")
    outcomes, nxt, created = writes.upsert_users(parsed, t.users)
    outcomes = out.write("outcomes", outcomes)
    seeded = writes.seed_categories(created, t.category_templates, max_id(t.categories), first)
    out.write("users", nxt)
    stamps = created.join(parsed.select("seq", "request_ts"), "seq").select(
        F.col("uid").alias("user_id"), F.col("request_ts").alias("created_at"))
    out.append("categories", seeded.join(stamps, "user_id", "left").select(*t.categories.columns))
    publish_marker(spark, out.root)
    n_defaults = t.category_templates.filter(F.col("kind") == "default").count()
    return outcomes.select("seq", "status", "reason", "uid", "is_new",
                           F.when(F.col("is_new"), F.lit(n_defaults)).otherwise(F.lit(0)).alias("seeded"))


def add_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, first = _write_job(spark, tables_dir, "add_jobs")
    outcomes, new = writes.add_jobs(parsed, max_id(t.jobs), first)
    outcomes = out.write("outcomes", outcomes)
    out.append("jobs", new)
    return outcomes


def patch_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, _ = _write_job(spark, tables_dir, "patch_jobs")
    outcomes, nxt = writes.patch_jobs(parsed, t.jobs)
    outcomes = out.write("outcomes", outcomes)
    out.write("jobs", nxt)
    return outcomes


def clock_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, first = _write_job(spark, tables_dir, "clock_in")
    outcomes, new = writes.clock_in(parsed, t.jobs, t.shifts, max_id(t.shifts), first)
    outcomes = out.write("outcomes", outcomes)
    out.append("shifts", new)
    return outcomes


def clock_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, _ = _write_job(spark, tables_dir, "clock_out")
    outcomes, nxt = writes.clock_out(parsed, t.shifts)
    outcomes = out.write("outcomes", outcomes)
    out.write("shifts", nxt)
    return outcomes


def patch_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, _ = _write_job(spark, tables_dir, "patch_shifts")
    outcomes, nxt = writes.patch_shifts(parsed, t.shifts)
    outcomes = out.write("outcomes", outcomes)
    out.write("shifts", nxt)
    return outcomes


def delete_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, out, parsed, _ = _write_job(spark, tables_dir, "delete_shifts")
    outcomes, nxt = writes.delete_shifts(parsed, t.shifts)
    outcomes = out.write("outcomes", outcomes)
    out.write("shifts", nxt)
    return outcomes


def apply_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole feed across all routes in seq order and publish next
    snapshots of every table together.

    Requests of other routes matter to a request only by the rows they made:
    accounts seed categories, and entries, budgets and shifts name categories
    and jobs.  So each route is applied in bulk, to tables that tell which request
    made a row, and a request sees only what earlier ones made.  Returns every
    request's outcome with its route.
    """
    t, out, parsed, first = _write_job(spark, tables_dir, "apply_api_requests")

    def made(rows: DataFrame, after: int, per_request: int = 1) -> DataFrame:
        return rows.withColumn("_since", seq_of_id(F.col("id"), first, after, per_request))

    results = []
    o_users, users_next, created = writes.upsert_users(parsed, t.users)
    out.write("users", users_next)
    results.append(o_users)

    last_category = max_id(t.categories)
    seeded = writes.seed_categories(created, t.category_templates, last_category, first)
    stamps = created.join(parsed.select("seq", "request_ts"), "seq").select(
        F.col("uid").alias("user_id"), "seq", F.col("request_ts").alias("created_at"))
    seeded = out.write("categories_seeded", seeded.join(stamps, "user_id", "left").select(*t.categories.columns, "seq"))
    cats = t.categories.unionByName(seeded.withColumnRenamed("seq", "_since"), allowMissingColumns=True)
    last_category = max(last_category, max_id(seeded))
    o_cats, new_cats = writes.add_categories(parsed, last_category, first)
    cats = cats.unionByName(made(out.append("categories_added", new_cats), last_category))
    results.append(o_cats)

    last_category = max(last_category, max_id(cats))
    o_tx, named_cats, new_rows = writes.record_transactions(parsed, cats, last_category, max_id(t.ledger_entries), first)
    cats = cats.unionByName(made(out.append("categories_resolved", named_cats), last_category))
    out.append("ledger_entries", new_rows)
    results.append(o_tx)

    o_budgets, budgets_next = writes.upsert_budgets(parsed, t.budgets, cats, max_id(t.budgets), first)
    out.write("budgets", budgets_next)
    results.append(o_budgets)

    last_job = max_id(t.jobs)
    o_jobs, new_jobs = writes.add_jobs(parsed, last_job, first)
    jobs_now = t.jobs.unionByName(made(out.append("jobs", new_jobs), last_job), allowMissingColumns=True)
    o_patches, jobs_next = writes.patch_jobs(parsed, jobs_now)
    out.write("jobs_next", jobs_next.drop("_since"))
    o_shifts, shifts_next = writes.replay_shifts(parsed, jobs_now, t.shifts, max_id(t.shifts), first)
    out.write("shifts", shifts_next)
    results += [o_jobs, o_patches, o_shifts]

    results.append(parsed.filter(F.col("route") == "unknown").select(
        "seq", F.lit("rejected").alias("status"), F.lit("unknown_route").alias("reason")))
    outcomes = reduce(DataFrame.unionByName, [rows.select("seq", "status", "reason") for rows in results])
    written = out.write("outcomes", outcomes.join(parsed.select("seq", "route"), "seq").select("seq", "route", "status", "reason"))
    publish_marker(spark, out.root)
    return written


# ---------------------------------------------------------------- streams

def _stream_state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    """Streaming jobs resume from ``state_dir`` when it is given (restart);
    otherwise each run starts fresh below the shared checkpoint folder."""
    return state_dir or new_run_dir(spark, name)


def change_log_stream_apply(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            feed_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the ledger current by streaming the change feed (from ``feed_dir``,
    default the tables folder) into it; returns the maintained ledger."""
    t = Tables(spark, tables_dir)
    feed = file_stream(spark, feed_dir or tables_dir, "change_log", max_files)
    return ledger_feed.stream_apply_change_log(spark, t.ledger_entries, feed,
                                               _stream_state(spark, "change_log_stream_apply", state_dir))


def live_totals_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       feed_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    feed = file_stream(spark, feed_dir or tables_dir, "change_log", max_files)
    return live_totals_mod.live_totals(spark, feed, _stream_state(spark, "live_totals_stream", state_dir))


def live_budget_usage_stream(spark: SparkSession, tables_dir: str, month: str = "2025-01",
                             state_dir: str | None = None, feed_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    feed = file_stream(spark, feed_dir or tables_dir, "change_log", max_files)
    return ledger_feed.live_budget_usage(spark, t.ledger_entries, feed, t.budgets, t.categories,
                                         _stream_state(spark, "live_budget_usage_stream", state_dir), month)


def request_stream_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          feed_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    feed = file_stream(spark, feed_dir or tables_dir, "api_requests", max_files)
    return request_ingest.ingest_requests(spark, feed, _stream_state(spark, "request_stream_ingest", state_dir))


def shift_punch_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       feed_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Pair clock-in and clock-out punches of the request stream into shifts."""
    t = Tables(spark, tables_dir)
    feed = file_stream(spark, feed_dir or tables_dir, "api_requests", max_files)
    return punches.punch_stream(spark, feed, t.jobs, t.shifts, _stream_state(spark, "shift_punch_stream", state_dir))


def upcoming_recurring(spark: SparkSession, tables_dir: str, as_of=AS_OF, months: int = 1) -> DataFrame:
    return recurring.upcoming_recurring(Tables(spark, tables_dir).recurring_txns, as_of, months)


def budget_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse.budget_month_close(t.budgets, t.ledger_entries)


def balance_outlook(spark: SparkSession, tables_dir: str, as_of=LEDGER_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlook.balance_outlook(t.users, t.ledger_entries, t.recurring_txns, t.shifts, t.jobs, as_of)


def pay_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outlook.pay_received(t.users, t.shifts, t.jobs, t.ledger_entries, t.categories)


def payee_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payees.payee_spend(Tables(spark, tables_dir).ledger_entries)


def budget_creep(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trends.budget_creep(t.budgets, t.ledger_entries)


def signup_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trends.signup_retention(t.users, t.ledger_entries, t.shifts)


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cash-flow mart, then merge the change feed into the ledger
    and publish the restated months and the corrected mart."""
    t = Tables(spark, tables_dir)
    out = RunOutput(spark, "restated_months")
    published = out.write("published", warehouse.mart_cashflow(t.ledger_entries))
    merged = changes.apply_change_log(t.ledger_entries, t.change_log, "transactions")
    restated = out.write("restated", trends.restated_months(published, warehouse.mart_cashflow(merged)))
    out.write("corrected", trends.corrected_mart(published, restated))
    return restated
