"""The daily run: take in the change feed, rebuild silver tables and gold
marts, check them, and publish them as one set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.operators import changes, warehouse
from ledgerloom.sources.schemas import APP_TABLES
from ledgerloom.sources.store import RunOutput, new_version, publish_marker, read_published, versions_of
from ledgerloom.sources.tables import Tables

# The column whose sum checks each published table.
CONTROLS = {"silver_ledger": "signed_amount", "silver_shifts": "earnings", "silver_budgets": "amount", "fct_transactions": "signed_amount",
            "dim_categories": "entries", "mart_monthly_spend": "amount", "mart_budget_vs_actual": "actual", "mart_earnings_summary": "earnings",
            "mart_cashflow": "net", "mart_pay_cycle": "savings"}


class CheckFailed(RuntimeError):
    """A set of tables isn't fit to be published."""


def _sets(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/run_date={cal.as_date(run_date)}"


def published_set(spark: SparkSession, root: str, run_date) -> str:
    """Folder of the newest finished set of ``run_date``.  A run that stopped
    half-way leaves the set before it in place."""
    found = versions_of(spark, _sets(root, run_date))
    if not found:
        raise FileNotFoundError(f"no finished set for {cal.as_date(run_date)} below {root}")
    return found[-1]


def read_table(spark: SparkSession, root: str, run_date, name: str) -> DataFrame:
    return read_published(spark, published_set(spark, root, run_date), name)


def run(t: Tables, root: str, run_date) -> DataFrame:
    """Build and publish the set of ``run_date``; one row per built table with its row count and control total.

    All tables go to a new folder, which counts only once its marker is
    written after all checks.  A rerun adds a newer set for the same date and leaves
    those of other dates alone.
    """
    spark = t.spark
    out = RunOutput(spark, "daily_refresh", new_version(_sets(root, run_date)))
    raw = {name: out.write(f"raw/{name}", getattr(t, name)) for name in APP_TABLES}
    for source, name in changes.FEED_TABLES.items():
        current = changes.apply_change_log(raw[name], t.change_log, source)
        if name == "ledger_entries":
            # With a user's entries side by side, the marts add most of them up before they shuffle anything.
            current = current.hint("rebalance", F.col("user_id")).sortWithinPartitions("user_id")
        raw[name] = out.write(f"current/{name}", current)

    built = {}
    for name, source, (good, bad) in (
            ("silver_ledger", "ledger_entries", warehouse.silver_ledger(raw["ledger_entries"], raw["categories"])),
            ("silver_shifts", "shifts", warehouse.silver_shifts(raw["shifts"], raw["jobs"])),
            ("silver_budgets", "budgets", warehouse.silver_budgets(raw["budgets"]))):
        built[name] = out.write(name, good)
        kept, quarantined, given = built[name].count(), out.write(f"quarantine/{name}", bad).count(), raw[source].count()
        if kept + quarantined != given:
            raise CheckFailed(f"{name}: {given} rows came in, {kept} were kept and {quarantined} quarantined")
    marts = {
        "fct_transactions": warehouse.fct_transactions(raw["ledger_entries"], raw["categories"]),
        "dim_categories": warehouse.dim_categories(raw["categories"], t.category_templates, raw["ledger_entries"]),
        "mart_monthly_spend": warehouse.mart_monthly_spend(raw["ledger_entries"], raw["categories"]),
        "mart_budget_vs_actual": warehouse.mart_budget_vs_actual(raw["budgets"], raw["ledger_entries"]),
        "mart_earnings_summary": warehouse.mart_earnings_summary(raw["shifts"], raw["jobs"]),
        "mart_cashflow": warehouse.mart_cashflow(raw["ledger_entries"]),
        "mart_pay_cycle": warehouse.mart_pay_cycle(raw["ledger_entries"], run_date)}
    built |= {name: out.write(name, rows) for name, rows in marts.items()}
    wrong = warehouse.reconcile_marts(raw["ledger_entries"], built["mart_cashflow"]).filter(~F.col("matched"))
    if not wrong.isEmpty():
        raise CheckFailed(f"mart_cashflow differs from the ledger, e.g. in {wrong.first()}")

    totals = [built[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                              F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias("control_total"))
              for name, column in CONTROLS.items()]
    summary = totals[0]
    for one in totals[1:]:
        summary = summary.unionByName(one)
    summary = out.write("summary", summary)
    publish_marker(spark, out.root)
    return summary
