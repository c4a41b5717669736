"""Referential cascades of the application schema, applied in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cascade_delete(tables: dict[str, DataFrame], users: DataFrame, categories: DataFrame,
                   jobs: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the given users, categories and jobs (DataFrames of keys: ``uid``
    or ``id``) with the schema's cascades.

    A deleted user takes their categories, entries, budgets, jobs and shifts;
    a deleted category takes its budgets and is nulled on entries (whoever
    owns them); a deleted job takes its shifts.  Returns the next tables and
    one count row per table.
    """
    gone_users = users.select(F.col("uid").alias("_u")).distinct()
    cats = tables["categories"]
    gone_cats = (categories.select(F.col("id").alias("_c"))
                 .unionByName(cats.join(gone_users, F.col("user_id") == F.col("_u"), "left_semi")
                              .select(F.col("id").alias("_c")))
                 .distinct())
    gone_jobs = (jobs.select(F.col("id").alias("_j"))
                 .unionByName(tables["jobs"].join(gone_users, F.col("user_id") == F.col("_u"), "left_semi")
                              .select(F.col("id").alias("_j")))
                 .distinct())

    def without_users(df: DataFrame, col: str = "user_id") -> DataFrame:
        return df.join(gone_users, F.col(col) == F.col("_u"), "left_anti")

    nxt: dict[str, DataFrame] = {}
    nxt["users"] = without_users(tables["users"], "uid")
    nxt["categories"] = cats.join(gone_cats, F.col("id") == F.col("_c"), "left_anti")
    nxt["jobs"] = tables["jobs"].join(gone_jobs, F.col("id") == F.col("_j"), "left_anti")
    nxt["budgets"] = without_users(tables["budgets"]).join(
        gone_cats, F.col("category_id") == F.col("_c"), "left_anti")
    nxt["shifts"] = without_users(tables["shifts"]).join(gone_jobs, F.col("job_id") == F.col("_j"), "left_anti")
    kept_ledger = without_users(tables["ledger_entries"])
    flagged = (kept_ledger.join(gone_cats.withColumn("_hit", F.lit(True)), F.col("category_id") == F.col("_c"), "left")
               .withColumn("_nulled", F.coalesce("_hit", F.lit(False))))
    nxt["ledger_entries"] = (flagged.withColumn("category_id", F.when(F.col("_nulled"), F.lit(None).cast("bigint"))
                                                 .otherwise(F.col("category_id")))
                             .select(*tables["ledger_entries"].columns))
    nulled = flagged.filter(F.col("_nulled"))
    return nxt, nulled
