"""Data-quality operators: category de-duplication map, cross-owner
references, double-posted entries, change-feed quality and schema checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.joins import join_null_safe, left_join_known, with_group_values
from ledgerloom.functions.text import normalize_name

TYPES = ("income", "expense")


def category_merge_map(categories: DataFrame) -> DataFrame:
    """Each category mapped to the smallest id among the same user's
    categories of the same type and normalised name."""
    named = categories.withColumn("normalized_name", normalize_name(F.col("name")))
    return (with_group_values(named, ["user_id", "type", "normalized_name"],
                              F.min("id").alias("canonical_id"), F.count(F.lit(1)).alias("group_size"))
            .select("id", "user_id", "normalized_name", "canonical_id", "group_size"))


def cross_owner_references(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Entries pointing at an unknown category, another user's category or a
    category of the other type (an entry may have two issues)."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("user_id").alias("category_owner"),
                             F.col("type").alias("category_type"), F.lit(True).alias("_known"))
    joined = ledger.filter(F.col("category_id").isNotNull()).join(cats, "category_id", "left")
    issues = F.filter(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_category")),
        F.when(F.col("_known") & (F.col("category_owner") != F.col("user_id")), F.lit("foreign_owner")),
        F.when(F.col("_known") & (F.col("category_type") != F.col("type")), F.lit("type_mismatch"))),
        lambda x: x.isNotNull())
    return (joined.select("id", "user_id", "category_id", "category_owner",
                          F.explode(issues).alias("issue"))
            .select("id", "issue", "user_id", "category_id", "category_owner"))


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, without any time-zone conversion."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


CONTENT = ["user_id", "type", "amount", "category_id", "description", "transaction_date"]


def double_posted_entries(ledger: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Entries repeating the same content within ``gap_seconds`` of the
    previous identical entry; a chain of repeats points at its first entry.

    Rows are ordered within (content, clock hour) buckets, so identical
    content posted very often is still spread over many tasks.  Each bucket
    is summarised (first and last entry, whether a new chain starts in it,
    the origin of its last chain); a window over those small summaries links
    a bucket to the chain still running from the buckets before it.
    """
    gap = gap_seconds * 1_000_000
    keys = CONTENT + ["_hour"]
    dated = ledger.filter(F.col("created_at").isNotNull())
    # Only content that occurs more than once can repeat (a cheap, partially
    # aggregated count removes the bulk of the ledger first).
    repeated = dated.groupBy(*CONTENT).count().filter(F.col("count") > 1).drop("count")
    entries = (join_null_safe(dated, repeated, CONTENT, "left_semi")
               .select("id", "created_at", *CONTENT,
                       epoch_micros(F.col("created_at")).alias("us"),
                       F.date_trunc("hour", F.col("created_at")).alias("_hour")))
    in_bucket = Window.partitionBy(*keys).orderBy("created_at", "id")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_bucket = Window.partitionBy(*CONTENT).orderBy("_hour")
    last_of = (entries.groupBy(*keys).agg(F.max(F.struct("created_at", "id", "us")).alias("_last"))
               .select(*keys, F.lag("_last.us").over(by_bucket).alias("_prev_bucket_us")))
    marked = (join_null_safe(entries, last_of, keys)
              .withColumn("_prev_us", F.coalesce(F.lag("us").over(in_bucket), F.col("_prev_bucket_us")))
              .withColumn("repeat", F.coalesce(F.col("us") - F.col("_prev_us") <= gap, F.lit(False)))
              .withColumn("_local_origin", F.last(F.when(~F.col("repeat"), F.struct("id", "us")),
                                                  ignorenulls=True).over(upto)))
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = (marked.groupBy(*keys)
               .agg(F.max((~F.col("repeat")).cast("int")).alias("_has_start"),
                    F.max_by("_local_origin", F.struct("created_at", "id")).alias("_last_origin"))
               .select(*keys, F.last(F.when(F.col("_has_start") == 1, F.col("_last_origin")),
                                     ignorenulls=True).over(before).alias("_inherited")))
    origin = F.coalesce(F.col("_local_origin"), F.col("_inherited"))
    return (join_null_safe(marked.filter(F.col("repeat")), summary, keys)
            .select("id", origin["id"].alias("original_id"), "user_id", "amount",
                    F.floor((F.col("us") - origin["us"]) / 1_000_000).cast("bigint").alias("seconds_after")))


def change_feed_quality(change_log: DataFrame) -> DataFrame:
    """Daily records, redeliveries and operations per source table.

    Redelivered records are identical rows, so they are first collapsed per
    change id (partial aggregation), then counted per table and day.
    """
    changes = (change_log.groupBy("id", "source_table", "source_id", "op", "ts",
                                  F.col("payload").isNull().alias("no_payload"))
               .agg(F.count(F.lit(1)).alias("copies")))

    def ops(name: str) -> Column:
        return F.sum(F.when(F.col("op") == name, 1).otherwise(0)).cast("bigint")

    return (changes.groupBy("source_table", F.to_date("ts").alias("day"))
            .agg(F.sum("copies").alias("records"), F.count(F.lit(1)).alias("distinct_changes"),
                 ops("INSERT").alias("inserts"), ops("UPDATE").alias("updates"),
                 ops("DELETE").alias("deletes"), F.count_distinct("source_id").alias("keys"),
                 F.sum(F.when((F.col("op") != "DELETE") & F.col("no_payload"), 1).otherwise(0))
                 .cast("bigint").alias("missing_payload"))
            .select("source_table", "day", "records", "distinct_changes",
                    (F.col("records") - F.col("distinct_changes")).alias("redelivered"),
                    "inserts", "updates", "deletes", "keys", "missing_payload"))


# Required columns, length limits and references of the application schema.
NOT_NULL = {
    "users": ["uid", "email"],
    "categories": ["id", "user_id", "name", "type"],
    "ledger_entries": ["id", "user_id", "amount", "type", "transaction_date"],
    "budgets": ["id", "user_id", "category_id", "amount", "month"],
    "jobs": ["id", "user_id", "name", "hourly_rate", "is_active"],
    "shifts": ["id", "user_id", "job_id", "shift_date", "clock_in"],
}
MAX_LENGTH = {
    "users": {"uid": 128, "email": 255, "display_name": 255},
    "categories": {"name": 100, "color": 7},
    "budgets": {"month": 7},
    "jobs": {"name": 150},
}
STRICT_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per breach of a key, unique, not-null, enum, length, rate,
    time or reference rule: (table_name, row_key, rule, column_name).

    Row rules run in one pass per table (an array of possible breaches per
    row, exploded); keys are checked by aggregation and references by anti
    joins against the parents' distinct keys.
    """
    out: list[DataFrame] = []

    def key_of(name: str) -> str:
        return "uid" if name == "users" else "id"

    def rule(cond: Column, name: str, column: str) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name")))

    def repeated(name: str, df: DataFrame, cols: list[str], rule_name: str) -> None:
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        out.append(df.filter(present).groupBy(*cols).count().filter(F.col("count") > 1)
                   .select(F.lit(name).alias("table_name"), value.alias("row_key"),
                           F.lit(rule_name).alias("rule"), F.lit("|".join(cols)).alias("column_name")))

    def parent_keys(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()

    parents = {"user_id": parent_keys(tables["users"], "uid"),
               "category_id": parent_keys(tables["categories"], "id"),
               "job_id": parent_keys(tables["jobs"], "id")}

    for name, df in tables.items():
        if name not in NOT_NULL:
            continue
        repeated(name, df, [key_of(name)], "primary_key")
        checks = [rule(F.col(c).isNull(), "not_null", c) for c in NOT_NULL[name]]
        checks += [rule(F.length(c) > limit, "length", c) for c, limit in MAX_LENGTH.get(name, {}).items()]
        if name in ("categories", "ledger_entries"):
            checks.append(rule(F.col("type").isNotNull() & ~F.col("type").isin(*TYPES), "enum", "type"))
        if name == "jobs":
            checks.append(rule(F.col("hourly_rate") < 0, "rate", "hourly_rate"))
        if name == "shifts":
            checks += [rule(F.col(c).isNotNull() & ~F.col(c).rlike(STRICT_TIME), "time", c)
                       for c in ("clock_in", "clock_out")]
        found = F.filter(F.array(*checks), lambda x: x.isNotNull())
        out.append(df.select(F.col(key_of(name)).cast("string").alias("row_key"), F.explode(found).alias("b"))
                   .select(F.lit(name).alias("table_name"), "row_key", "b.rule", "b.column_name"))
        refs = [] if name == "users" else ["user_id"]
        refs += ["category_id"] if name in ("ledger_entries", "budgets") else []
        refs += ["job_id"] if name == "shifts" else []
        for col in refs:
            orphans = df.filter(F.col(col).isNotNull()).join(parents[col], F.col(col) == F.col("_ref"),
                                                             "left_anti")
            out.append(orphans.select(F.lit(name).alias("table_name"),
                                      F.col(key_of(name)).cast("string").alias("row_key"),
                                      F.lit("reference").alias("rule"), F.lit(col).alias("column_name")))
    repeated("users", tables["users"], ["email"], "unique")
    repeated("budgets", tables["budgets"], ["user_id", "category_id", "month"], "unique")
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def merge_duplicate_categories(categories: DataFrame, ledger: DataFrame, budgets: DataFrame, recurring: DataFrame
                               ) -> dict[str, DataFrame]:
    """The four tables after every duplicate category is merged into its canonical one.

    Rows that name a duplicate name the canonical category instead.  Budgets
    that then fall on the same user, category and month become one: the first
    id stays, with the latest amount, as when a budget is set again.
    """
    moved = (category_merge_map(categories).filter(F.col("id") != F.col("canonical_id"))
             .groupBy(F.col("id").alias("category_id")).agg(F.min("canonical_id").alias("_canonical")))

    def repoint(table: DataFrame) -> DataFrame:
        return (left_join_known(table, moved, "category_id")
                .withColumn("category_id", F.coalesce("_canonical", "category_id")).select(*table.columns))

    keys = ["user_id", "category_id", "month"]
    rest = [name for name in budgets.columns if name not in (*keys, "id", "amount")]
    merged = repoint(budgets).groupBy(*keys).agg(
        F.min("id").alias("_first"), F.max_by("amount", "id").alias("amount"), *[F.min_by(name, "id").alias(name) for name in rest])
    return {"categories": categories.join(moved.select(F.col("category_id").alias("id")), "id", "left_anti").select(*categories.columns),
            "ledger_entries": repoint(ledger), "budgets": merged.withColumnRenamed("_first", "id").select(*budgets.columns),
            "recurring_txns": repoint(recurring)}


def merged_category_usage(before: DataFrame, after: dict[str, DataFrame]) -> DataFrame:
    """Per remaining category: how many were merged into it, and what now points to it.  ``before``: the categories before merging."""
    sizes = category_merge_map(before).select("id", (F.col("group_size") - 1).alias("absorbed"))

    def per_category(name: str, *aggs: Column) -> DataFrame:
        return after[name].filter(F.col("category_id").isNotNull()).groupBy(F.col("category_id").alias("id")).agg(*aggs)

    count = F.count(F.lit(1))
    return (after["categories"].select("id", "user_id", "name", "type").join(sizes, "id")
            .join(per_category("ledger_entries", count.alias("entries")), "id", "left")
            .join(per_category("recurring_txns", count.alias("recurring")), "id", "left")
            .join(per_category("budgets", count.alias("budgets"), F.sum("amount").cast("decimal(22,2)").alias("budget_total")), "id", "left")
            .na.fill(0, ["entries", "recurring", "budgets"])
            .withColumn("budget_total", F.coalesce("budget_total", F.lit(0)).cast("decimal(22,2)")))
