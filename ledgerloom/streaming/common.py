"""Stream sources and per-batch versioned tables shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.session import is_folder, path_exists, remove_folder, subfolders
from ledgerloom.sources.schemas import SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder`` in arrival order, at
    most ``max_files`` per micro-batch.  The table is one file
    ``<table>.parquet``, or a folder of part files named so or ``<table>``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    if path_exists(spark, path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(f"{folder.rstrip('/')}/{table}")


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state (dedupe keys, open punches, running totals) in the
    RocksDB state store, on local disk rather than executor memory, unless
    the session already chose a provider."""
    current = spark.conf.get(STATE_PROVIDER_KEY, DEFAULT_PROVIDER)
    if current == DEFAULT_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class SplitTable:
    """A table that micro-batches keep current, split by a hash of its keys.

    A batch reads and rewrites only the splits that hold its keys.  Its files lie
    in ``<root>/b=<batch>``, and a list of each split's newest batch in
    ``<root>/_splits/b=<batch>`` commits them.  A batch replayed after a restart starts
    from the list before its own, so it writes the same again.  Files that
    the last two lists don't need are removed, if this run wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], splits: int = 64):
        self.spark, self.root, self.keys, self.splits = spark, root.rstrip("/"), keys, splits
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _newest(self, before: int | None = None) -> dict[int, int]:
        """Newest batch of each split."""
        lists = f"{self.root}/_splits"
        done = [int(path.rsplit("=", 1)[1]) for path in subfolders(self.spark, lists)
                if path_exists(self.spark, f"{path}/_SUCCESS")] if path_exists(self.spark, lists) else []
        done = [batch for batch in done if before is None or batch < before]
        if not done:
            return {}
        return {row.split: row.newest for row in self.spark.read.parquet(f"{lists}/b={max(done)}").collect()}

    def _read(self, newest: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/b={batch}/_split={split}" for split, batch in newest.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """The whole table after the last batch, or None before the first."""
        return self._read(self._newest())

    def replace_rows(self, old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select(*self.keys), self.keys, "left_anti").unionByName(new)

    def upsert(self, batch_id: int, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Put the rows of a batch in place of those with the same keys, or ``merge`` (old, new) rows."""
        split = F.pmod(F.hash(*self.keys), F.lit(self.splits))
        rows = rows.persist()
        touched = [row[0] for row in rows.select(split).distinct().collect()]  # at most ``splits``
        newest = self._newest(batch_id)
        old = self._read({number: newest[number] for number in touched if number in newest})
        merged = rows if old is None else (merge or self.replace_rows)(old, rows)
        folder = f"{self.root}/b={batch_id}"
        if touched:
            merged.withColumn("_split", split).repartition("_split").write.mode("overwrite").partitionBy("_split").parquet(folder)
        rows.unpersist()
        now = newest | dict.fromkeys(touched, batch_id)
        self.spark.createDataFrame(list(now.items()), "split int, newest long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/_splits/b={batch_id}")
        for path in self._replaced:
            remove_folder(self.spark, path)
        self._replaced = [path for number in touched if number in newest
                          if (path := f"{self.root}/b={newest[number]}/_split={number}") in self._written]
        self._written |= {f"{folder}/_split={number}" for number in touched}


def batch_folder_write(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch append: batch ``b`` owns ``<root>/batch=<b>``."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")
