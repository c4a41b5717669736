"""Row numbering inside groups that may be very large.

``Window.partitionBy(key)`` sends a whole group to one task.  When the
ordering starts with a coarse column (a date, an hour), the group can be cut
into buckets of that column instead: rows are numbered inside (key, bucket)
and each bucket adds the number of rows of the buckets before it, taken from
a small per-(key, bucket) count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.joins import join_null_safe


def bucketed_row_number(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                        descending_buckets: bool, name: str = "position",
                        null_bucket_first: bool = False) -> DataFrame:
    """Add ``name`` = row_number() over (partition by keys order by order),
    computed per (keys, bucket).  ``bucket`` must sort the same way as the
    leading ``order`` column (``descending_buckets`` when that column is
    descending, ``null_bucket_first`` when its nulls sort first), so every
    row of an earlier bucket comes first."""
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    b = F.col("_bucket")
    if descending_buckets:
        bucket_order = b.desc_nulls_first() if null_bucket_first else b.desc_nulls_last()
    else:
        bucket_order = b.asc_nulls_first() if null_bucket_first else b.asc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (join_null_safe(with_bucket, offsets, [*keys, "_bucket"])
            .select(*df.columns, (F.col("_offset") + F.row_number().over(inside)).cast("int").alias(name)))


def name_prefix(col: str) -> Column:
    """A bucket that sorts like the name itself: its first two characters."""
    return F.substring(F.col(col), 1, 2)
