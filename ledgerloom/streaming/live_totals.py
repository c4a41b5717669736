"""Live per-user daily totals of newly recorded entries from the change feed.

A plain Structured Streaming aggregation: redelivered records are dropped by
change id (state keyed by id, so a copy arriving much later is still
recognised), the rest are summed per (user, day) in update mode, and each
micro-batch upserts the changed rows into the totals table.  No watermark is
set, because a late record must still correct its day; the RocksDB state
store keeps the id and group state on disk, not in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.streaming.common import SplitTable, prefer_disk_state, run_until_caught_up


def inserted_records(feed: DataFrame) -> DataFrame:
    amount = F.get_json_object("payload", "$.amount").cast("decimal(12,2)")
    return (feed.filter((F.col("source_table") == "transactions") & (F.col("op") == "INSERT"))
            .dropDuplicates(["id"])
            .select(F.get_json_object("payload", "$.user_id").alias("user_id"), F.to_date("ts").alias("day"),
                    F.get_json_object("payload", "$.type").alias("type"), amount.alias("amount")))


def daily_totals(records: DataFrame) -> DataFrame:
    zero = F.lit(0)
    return (records.groupBy("user_id", "day")
            .agg(F.sum(F.when(F.col("type") == "income", F.col("amount")).otherwise(zero)).alias("income"),
                 F.sum(F.when(F.col("type") == "expense", F.col("amount")).otherwise(zero)).alias("expenses"),
                 F.count(F.lit(1)).alias("inserts")))


def live_totals(spark: SparkSession, feed: DataFrame, state_dir: str) -> DataFrame:
    """Run until caught up and return the totals table."""
    prefer_disk_state(spark)
    root = state_dir.rstrip("/")
    table = SplitTable(spark, f"{root}/totals", ["user_id", "day"])
    query = (daily_totals(inserted_records(feed)).writeStream.outputMode("update")
             .foreachBatch(lambda updated, batch_id: table.upsert(batch_id, updated)).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    result = table.read()
    if result is None:
        result = spark.createDataFrame(
            [], "user_id string, day date, income decimal(22,2), expenses decimal(22,2), inserts bigint")
    return result.select("user_id", "day", F.col("income").cast("decimal(22,2)").alias("income"),
                         F.col("expenses").cast("decimal(22,2)").alias("expenses"), "inserts")
