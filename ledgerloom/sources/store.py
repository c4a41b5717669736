"""Publishing tables: every run writes below its own folder of the shared
checkpoint root, and jobs hand back what they wrote, read from storage, so
downstream work does not recompute (or re-shuffle) the lineage."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_run_dir, path_exists, subfolders


class RunOutput:
    """A run's output folder holding one Parquet (or JSON) table per name."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = (root or new_run_dir(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def append(self, name: str, rows: DataFrame, append_dir: str | None = None) -> DataFrame:
        """Publish rows appended to table ``name`` without rewriting the table.

        With ``append_dir`` (the live table folder) the rows are added there as
        new files, Spark's append mode; otherwise they are written to
        ``<run>/<name>_appended`` and the next snapshot is the table plus
        that folder.  Either way the cost is the new rows, not the table.
        """
        written = self.write(f"{name}_appended", rows)
        if append_dir:
            written.write.mode("append").parquet(append_dir)
        return written

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_json(self, name: str, df: DataFrame) -> str:
        """One JSON document per row, null fields written out."""
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(self.path(name))
        return self.path(name)


def publish_marker(spark: SparkSession, folder: str) -> None:
    """Mark a folder of tables as complete, after the last of them is written."""
    spark.createDataFrame([("complete",)], "state string").coalesce(1).write.mode("overwrite").json(
        f"{folder}/_PUBLISHED")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a set that is published together.  Refuses a set
    without its marker, so readers see all of its tables or none."""
    if not path_exists(spark, f"{folder}/_PUBLISHED/_SUCCESS"):
        raise FileNotFoundError(f"{folder} is not published: the run that writes it has not finished")
    return spark.read.parquet(f"{folder}/{name}")


def versions_of(spark: SparkSession, folder: str) -> list[str]:
    """The finished sets below ``folder``, oldest first.  Each run writes a new
    one whose name begins with its time, and marks it when all is written."""
    if not path_exists(spark, folder):
        return []
    return [path for path in sorted(subfolders(spark, folder)) if path_exists(spark, f"{path}/_PUBLISHED/_SUCCESS")]


def new_version(folder: str) -> str:
    """A folder for the next set below ``folder``."""
    return f"{folder}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
