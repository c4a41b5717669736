"""Fresh unique ids for appended rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_id(table: DataFrame, column: str = "id") -> int:
    """Largest existing id (0 for an empty table): one aggregate, one value."""
    value = table.agg(F.max(column)).first()[0]
    return int(value or 0)


def with_fresh_ids(rows: DataFrame, after: int, order: list[str | Column], column: str = "id") -> DataFrame:
    """Number ``rows`` after + 1, after + 2, ... in ``order``.

    The rows are range-partitioned by ``order`` and checkpointed, so the
    partition of every row is fixed even if work is retried; each partition
    then adds the row count of the partitions before it (a table with one row
    per partition, safe to broadcast) to a row number inside the partition.
    Dense, deterministic ids, computed in parallel and entirely in the JVM.
    """
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(column, (F.lit(after) + F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
            .drop("_part", "_offset"))


def ids_from_seq(seq: Column, first_seq: int, after: int, per_request: int = 1, offset: Column | int = 0) -> Column:
    """Ids for rows created by requests: after + (seq - first_seq) * per_request
    + offset + 1.  Each request owns a block of ``per_request`` ids, so ids
    are unique without any shuffle as long as ``offset < per_request``."""
    return (F.lit(after) + (seq - F.lit(first_seq)) * F.lit(per_request) + offset + F.lit(1)).cast("bigint")


def seq_of_id(row_id: Column, first_seq: int, after: int, per_request: int = 1) -> Column:
    """The request whose block of :func:`ids_from_seq` holds ``row_id``."""
    return (F.lit(first_seq) + F.floor((row_id - F.lit(after + 1)) / F.lit(per_request))).cast("bigint")
