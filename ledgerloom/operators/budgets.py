"""Budgets and the per-user dimension lists: budget versus actual, alerts,
category and job lists, category choices and profile lookup."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.ranking import bucketed_row_number, name_prefix
from ledgerloom.functions.text import non_empty

EXPENSE = "expense"


def monthly_category_spend(ledger: DataFrame) -> DataFrame:
    """Expense totals per (user, category id, 'yyyy-MM' of created_at)."""
    return (ledger.filter((F.col("type") == EXPENSE) & F.col("created_at").isNotNull()
                          & F.col("category_id").isNotNull())
            .groupBy("user_id", "category_id",
                     F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(F.sum("amount").alias("spent")))


def budget_vs_actual(budgets: DataFrame, categories: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each budget with a known category and its month's expenses.

    The month matches as text, exactly as stored, so '2024-3' or '2024/03'
    always shows 0 spent.  The ledger is pre-aggregated per user, category and
    month before the join (a decorrelated form of a per-budget subquery).
    """
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                             "color")
    zero = F.lit(0).cast("decimal(22,2)")
    rows = (budgets.select("id", "user_id", "category_id", F.col("amount").alias("target"), "month")
            .join(cats, "category_id", "inner")
            .join(monthly_category_spend(ledger), ["user_id", "category_id", "month"], "left")
            .select("user_id", "id", "target", "month", "category_name", "color",
                    F.coalesce("spent", zero).alias("current")))
    return bucketed_row_number(rows, ["user_id"], F.col("month"),
                               [F.col("month").desc(), F.col("category_name"), F.col("id")],
                               descending_buckets=True)


def budget_alerts(budget_rows: DataFrame, near_ratio: Decimal | float | str = Decimal("0.8")) -> DataFrame:
    """Budgets over their limit ('over') or at ``near_ratio`` of it ('near')."""
    ratio = F.lit(Decimal(str(near_ratio)))
    target, current = F.col("target"), F.col("current")
    status = (F.when(current > target, F.lit("over"))
              .when((target > 0) & (current >= ratio * target), F.lit("near")))
    used = F.when(target != 0, F.round(current / target * 100, 2))
    return (budget_rows.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("id", "user_id", "month", "category_name", "target", "current",
                    used.cast("decimal(38,2)").alias("used_pct"), "status"))


def list_categories(categories: DataFrame, type_filter: str | None = None) -> DataFrame:
    """Each user's categories by name (binary order, ties by id), optionally of
    one type ignoring case."""
    cats = categories
    if type_filter is not None:
        cats = cats.filter(F.lower("type") == type_filter.lower())
    return bucketed_row_number(cats.select("user_id", "id", "name", "type", "color", "created_at"),
                               ["user_id"], name_prefix("name"), [F.col("name"), F.col("id")],
                               descending_buckets=False)


def category_choices(users: DataFrame, categories: DataFrame, templates: DataFrame) -> DataFrame:
    """Expense names offered per user: own expense categories (by name, then
    id), then the fixed presets in ordinal order; duplicates are kept.

    Presets are a fixed, small template table, so they are broadcast; preset
    positions follow each user's own count, which avoids a window over the
    combined list.
    """
    uids = users.select(F.col("uid").alias("user_id"))
    own = bucketed_row_number(
        categories.filter(F.lower("type") == EXPENSE).join(uids, "user_id", "left_semi").select("user_id", "id", "name"),
        ["user_id"], name_prefix("name"), [F.col("name"), F.col("id")], descending_buckets=False
    ).select("user_id", "name", "position", F.lit("own").alias("source"))
    own_count = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("own_count"))
    presets = (templates.filter(F.col("kind") == "preset")
               .select("name", F.row_number().over(Window.orderBy("ordinal")).alias("rank")))
    offered = (uids.join(own_count, "user_id", "left")
               .crossJoin(F.broadcast(presets))
               .select("user_id", "name",
                       (F.coalesce("own_count", F.lit(0)) + F.col("rank")).cast("int").alias("position"),
                       F.lit("preset").alias("source")))
    return own.unionByName(offered).select("user_id", "position", "name", "source")


def list_jobs(jobs: DataFrame) -> DataFrame:
    """Each user's jobs, newest first (null created_at first, ties by larger id)."""
    return bucketed_row_number(jobs.select("user_id", "id", "name", "hourly_rate", "is_active", "created_at"),
                               ["user_id"], F.to_date("created_at"),
                               [F.col("created_at").desc_nulls_first(), F.col("id").desc()],
                               descending_buckets=True, null_bucket_first=True)


def user_profiles(users: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Profile of each requested account id with a found flag and the name to
    show (display name, else email, else 'User')."""
    ids = requested_ids.select(F.col("uid")).filter(F.col("uid").isNotNull()).distinct()
    found = users.select("uid", "email", "display_name", "created_at",
                         F.lit(True).alias("_found"))
    shown = (F.when(non_empty(F.col("display_name")), F.col("display_name"))
             .when(non_empty(F.col("email")), F.col("email")).otherwise(F.lit("User")))
    return (ids.join(found, "uid", "left")
            .select("uid", F.coalesce("_found", F.lit(False)).alias("found"), "email",
                    "display_name", "created_at",
                    F.when(F.col("_found"), shown).alias("shown_name")))
