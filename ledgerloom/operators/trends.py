"""Developments over months: budgets that keep being exceeded, accounts that
stay in use, and published months whose figures have moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions.joins import join_null_safe
from ledgerloom.operators.warehouse import mart_budget_vs_actual


def budget_creep(budgets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Runs of calendar months in which a category went over its budget.

    A month within budget, or without one, ends a run.  Where several budgets
    mean the same month, the one with the largest id counts.  A run is
    ``ongoing`` if the category has no budget for a later month.
    """
    keys = ["user_id", "category_id"]
    months = (mart_budget_vs_actual(budgets, ledger).filter("valid_month")
              .groupBy(*keys, "month_start").agg(F.max_by(-F.col("variance"), "id").alias("over")))
    order = Window.partitionBy(*keys).orderBy("month_start")
    number = F.year("month_start") * 12 + F.month("month_start")
    # Among months over budget, number minus rank is the same all through a run.
    over = (months.withColumn("_last", F.max("month_start").over(Window.partitionBy(*keys)))
            .filter("over > 0").withColumn("_run", number - F.row_number().over(order)))
    return (over.groupBy(*keys, "_run")
            .agg(F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"),
                 F.count(F.lit(1)).cast("int").alias("months"), F.sum("over").cast("decimal(33,2)").alias("overspent"),
                 F.min_by("month_start", F.struct(-F.col("over"), "month_start")).alias("worst_month"),
                 (F.max("month_start") == F.max("_last")).alias("ongoing"))
            .drop("_run"))


def signup_retention(users: DataFrame, ledger: DataFrame, shifts: DataFrame) -> DataFrame:
    """How many of each month's new accounts record entries or shifts in that
    month and every later one, up to the last month with any activity."""
    joined = users.filter(F.col("created_at").isNotNull()).select(
        F.col("uid").alias("user_id"), cal.month_start("created_at").alias("cohort_month"))

    def months_of(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("created_at").isNotNull())
                .select("user_id", cal.month_start("created_at").alias("month")).distinct())

    active = (months_of(ledger).union(months_of(shifts)).distinct().join(joined, "user_id")
              .filter("month >= cohort_month").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    last = active.agg(F.max("month")).scalar()
    grid = (joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("users")).withColumn("_last", last)
            .filter("cohort_month <= _last")
            .select("cohort_month", "users", F.explode(F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    count = F.coalesce("active", F.lit(0).cast("long"))
    return (grid.join(active, ["cohort_month", "month"], "left")
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "users",
                    count.alias("active"), (count / F.col("users")).alias("retained")))


RESTATED = ["income", "expenses", "cumulative_net", "entries"]


def restated_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months of the cash-flow mart that only one side has or whose figures
    differ, with the figures of both sides."""
    keys = ["user_id", "month_start"]
    sides = [mart.select(*keys, *[F.col(name).alias(f"{side}_{name}") for name in RESTATED])
             for side, mart in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], keys, "full_outer")
    differs = ~F.struct(*[f"old_{name}" for name in RESTATED]).eqNullSafe(F.struct(*[F.col(f"new_{name}").alias(f"old_{name}") for name in RESTATED]))
    change = (F.when(F.col("old_entries").isNull(), "added").when(F.col("new_entries").isNull(), "removed").otherwise("changed"))
    return both.filter(differs).select(*keys, change.alias("change"), *[f"{side}_{name}" for name in RESTATED for side in ("old", "new")])


def corrected_mart(published: DataFrame, restated: DataFrame) -> DataFrame:
    """The published cash-flow mart with the restated months put right; all
    other rows are taken over as they are."""
    income, expenses = F.col("new_income"), F.col("new_expenses")
    figures = restated.filter("change != 'removed'").select(
        "user_id", "month_start", income.alias("income"), expenses.alias("expenses"), (income - expenses).alias("net"),
        F.col("new_cumulative_net").alias("cumulative_net"), F.col("new_entries").alias("entries"))
    kept = join_null_safe(published, restated.select("user_id", "month_start"), ["user_id", "month_start"], "left_anti")
    return kept.unionByName(figures)
