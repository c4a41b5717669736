"""Exact medians of groups that may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """The median of ``value`` per ``keys``: the mean of the two middle values of an even number.

    The counts of whole units tell in which unit the middle lies.  Only the
    values of that unit are counted one by one and put in order, so no task holds a
    group.  These units are broadcast, one or two per group: there may be many
    rows, but not many millions of groups.  Values and keys must not be null.
    """
    df = df.select(*keys, value, F.floor(value).alias("_unit"))
    units = df.groupBy(*keys, "_unit").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    placed = units.select(*keys, "_unit", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), "_n",
                          F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"))
    # Ranks of the two middle values, equal for an odd number.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = placed.filter((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).drop("_n")
    upto = Window.partitionBy(*keys, "_unit").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (df.join(F.broadcast(middle), [*keys, "_unit"])
              .groupBy(*keys, "_unit", "_before", "_all", value).agg(F.count(F.lit(1)).alias("_n")))
    ranked = (counts.withColumn("_last", F.col("_before") + F.sum("_n").over(upto))
              .withColumn("_first", F.col("_last") - F.col("_n") + 1))
    return ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_last") >= low, F.col(value))) + F.max(F.when(F.col("_first") <= high, F.col(value)))) / 2).alias(name))
