"""Row-change feed: merge changes into snapshots and derive changes from two
snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.schemas import SCHEMAS

# Source table names of the feed and the snapshot table each one maintains.
FEED_TABLES = {"transactions": "ledger_entries", "shifts": "shifts", "budgets": "budgets", "jobs": "jobs"}


def changes_of(change_log: DataFrame, source_table: str) -> DataFrame:
    """The changes of one source table with their parsed payload, as often as they were delivered."""
    return (change_log.filter(F.col("source_table") == source_table)
            .select("id", F.col("source_id").cast("bigint").alias("key"), "op", "ts",
                    F.expr("try_parse_json(payload)").alias("v")))


def distinct_changes(change_log: DataFrame, source_table: str) -> DataFrame:
    """One row per change id of one source table (redeliveries are identical rows)."""
    return changes_of(change_log.filter(F.col("source_table") == source_table).dropDuplicates(["id"]), source_table)


def changes_per_key(changes: DataFrame, schema: T.StructType) -> DataFrame:
    """What a table's changes come to, one row per key.

    Holds the last change, the last DELETE, and for each column of ``schema``
    the last change that names it with its value.  All are maxima by (ts, id),
    so rows of earlier and later changes combine by :func:`combine_keys`,
    whatever order they arrive in and however often.
    """
    order = F.struct("ts", "id")
    written = F.col("op").isin("INSERT", "UPDATE")
    aggs = [F.max(F.struct("ts", "id", "op")).alias("_last"), F.max(F.when(F.col("op") == "DELETE", order)).alias("_deleted")]
    for f in schema.fields:
        if f.name != "id":
            path = f"$.{f.name}"
            value = F.expr(f"try_variant_get(v, '{path}', '{f.dataType.simpleString()}')")
            aggs.append(F.max(F.when(written & F.expr(f"variant_get(v, '{path}')").isNotNull(), F.struct(order.alias("at"), value.alias("value"))))
                        .alias(f"_c_{f.name}"))
    return changes.groupBy("key").agg(*aggs)


def combine_keys(rows: DataFrame) -> DataFrame:
    """One row per key from several of :func:`changes_per_key`."""
    return rows.groupBy("key").agg(*[F.max(c).alias(c) for c in rows.columns if c != "key"])


def apply_keys(snapshot: DataFrame, per_key: DataFrame) -> DataFrame:
    """The snapshot after the changes of ``per_key``.

    A column takes its last value given since the row's last DELETE; without
    one it keeps the snapshot's value, unless the row was deleted in between.
    Rows of the snapshot are joined with the (small) changes, and only its ids
    are looked up for rows that the changes add.
    """
    columns = [f for f in snapshot.schema.fields if f.name != "id"]
    left = F.col("_last").isNull() | (F.col("_last.op") != "DELETE")

    def after(f: T.StructField, stored: Column) -> Column:
        given = F.col(f"_c_{f.name}")
        return (F.when(given.isNotNull() & (F.col("_deleted").isNull() | (given["at"] > F.col("_deleted"))), given["value"])
                .when(F.col("_deleted").isNull(), stored).cast(f.dataType).alias(f.name))

    per_key = per_key.withColumnRenamed("key", "id")
    kept = snapshot.join(per_key, "id", "left").filter(left).select("id", *[after(f, F.col(f.name)) for f in columns])
    added = (per_key.filter(F.col("_last.op") != "DELETE").join(snapshot.select("id"), "id", "left_anti")
             .select("id", *[after(f, F.lit(None)) for f in columns]))
    return kept.unionByName(added).select(*snapshot.columns)


def apply_change_log(snapshot: DataFrame, change_log: DataFrame, source_table: str = "transactions") -> DataFrame:
    """Merge a table's changes into its snapshot.

    Per key, changes apply in (ts, id) order: INSERT and UPDATE set the
    columns present in the payload (JSON null sets null), creating the row if
    needed; DELETE removes it.
    """
    return apply_keys(snapshot, changes_per_key(changes_of(change_log, source_table), snapshot.schema))


def derive_change_log(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Changes that turn ``old`` into ``new``: INSERT, DELETE, or UPDATE with
    the sorted names of the columns that differ (null equals null)."""
    cols = [c for c in old.columns if c != key]
    o = old.select(F.col(key), *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(F.col(key), *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    both = o.join(n, key, "full_outer")
    diff = F.filter(F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())
    op = (F.when(F.col("_in_old").isNull(), F.lit("INSERT"))
          .when(F.col("_in_new").isNull(), F.lit("DELETE"))
          .when(F.size(diff) > 0, F.lit("UPDATE")))
    return (both.select(F.col(key).alias("id"), op.alias("op"),
                        F.when(op == "UPDATE", F.sort_array(diff)).otherwise(F.array().cast("array<string>"))
                        .alias("changed_columns"))
            .filter(F.col("op").isNotNull()))


def feed_schema(source_table: str) -> T.StructType:
    return SCHEMAS[FEED_TABLES[source_table]]
