"""The skew-safe helpers give exactly what the plain window would, on data
where one key holds most rows (made up for the test, with null keys and ties)."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions.joins import with_group_values
from ledgerloom.functions.ranking import bucketed_row_number


def _skewed(spark):
    return (spark.range(0, 20000, numPartitions=8)
            .select(F.when(F.col("id") % 3 != 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
                    .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
                    (F.col("id") * 7919 % 97).alias("day"), (F.col("id") * 104729 % 1000).alias("value"),
                    F.col("id")))


def test_bucketed_row_number_equals_plain_window(spark):
    df = _skewed(spark)
    order = [F.col("day").desc(), F.col("value").desc(), F.col("id").desc()]
    got = bucketed_row_number(df, ["key"], F.col("day"), order, descending_buckets=True)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_group_values_equal_window_aggregates(spark):
    df = _skewed(spark)
    got = with_group_values(df, ["key"], F.min("value").alias("lo"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("key")
    want = df.withColumn("lo", F.min("value").over(w)).withColumn("n", F.count(F.lit(1)).over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
