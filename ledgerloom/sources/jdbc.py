"""Read the application tables straight from the application database.

A thin layer over Spark's JDBC source: reads are split into parallel ranges
of a numeric column, and the result is cast to the declared schema so the
operators see the same types as from Parquet.  The database's JDBC driver
must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table`` (missing ones as null)."""
    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[table].fields])


def jdbc_options(url: str, table: str, partition_column: str | None = None, lower: int | None = None,
                 upper: int | None = None, partitions: int = 64, fetch_size: int = 10_000,
                 properties: dict[str, str] | None = None) -> dict[str, str]:
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        options.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                       numPartitions=str(partitions))
    return options


def read_jdbc_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read one application table over JDBC, in parallel ranges when a
    partition column and bounds are given."""
    raw = spark.read.format("jdbc").options(**jdbc_options(url, table, **kwargs)).load()
    return conform(raw, table)
