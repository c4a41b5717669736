"""Keep application tables current from the change feed as a stream, and keep
live budget usage for one month on top of them.

The stream holds what the changes of each key come to (see
``operators.changes.changes_per_key``), in a table split by key.  These rows
combine in any order, so a late change lands in its right place and a
redelivered one changes nothing.  A micro-batch reads and rewrites the splits
that it touches, and never the base tables; those are read once, when the
result is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.operators.changes import apply_keys, changes_per_key, combine_keys, distinct_changes
from ledgerloom.streaming.common import SplitTable, run_until_caught_up


def maintain_tables(spark: SparkSession, bases: dict[str, DataFrame], feed: DataFrame, state_dir: str) -> dict[str, DataFrame]:
    """Run the feed stream until caught up; ``bases`` maps a source table name
    of the feed to its snapshot.  Returns the tables after the feed."""
    root = state_dir.rstrip("/")
    tables = {source: SplitTable(spark, f"{root}/{source}", ["key"]) for source in bases}

    def process(batch: DataFrame, batch_id: int) -> None:
        for source, base in bases.items():
            tables[source].upsert(batch_id, changes_per_key(distinct_changes(batch, source), base.schema),
                                  merge=lambda old, new: combine_keys(old.unionByName(new)))

    query = (feed.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    held = {source: table.read() for source, table in tables.items()}
    return {source: base if held[source] is None else apply_keys(base, held[source]) for source, base in bases.items()}


def stream_apply_change_log(spark: SparkSession, base: DataFrame, feed: DataFrame, state_dir: str) -> DataFrame:
    """The maintained ledger after the feed has been processed."""
    return maintain_tables(spark, {"transactions": base}, feed, state_dir)["transactions"]


def live_budget_usage(spark: SparkSession, base: DataFrame, feed: DataFrame, budgets: DataFrame,
                      categories: DataFrame, state_dir: str, month: str = "2025-01") -> DataFrame:
    """Budget usage of ``month`` after the feed's ledger and budget changes
    (budgets for a new month typically arrive through the feed)."""
    start, end = cal.month_bounds(month)
    now = maintain_tables(spark, {"transactions": base, "budgets": budgets}, feed, state_dir)
    spent = (now["transactions"].filter((F.col("type") == "expense") & F.col("category_id").isNotNull()
                                        & (F.col("created_at") >= cal.day_start(start)) & (F.col("created_at") < cal.next_day_start(end)))
             .groupBy("user_id", "category_id").agg(F.sum("amount").alias("spent")))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    current = F.coalesce(F.col("spent"), F.lit(0)).cast("decimal(22,2)")
    return (now["budgets"].filter(F.col("month") == month)
            .join(cats, "category_id", "inner")
            .join(spent, ["user_id", "category_id"], "left")
            .select("id", "user_id", "category_name", F.col("amount").alias("target"),
                    current.alias("current"), (current > F.col("amount")).alias("over")))
