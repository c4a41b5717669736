"""What lies ahead and what was due: each user's balance over the coming days,
and the wages that shifts earned against those that arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions.text import normalize_name
from ledgerloom.operators.ledger import EXPENSE, INCOME
from ledgerloom.operators.payroll import priced_shifts
from ledgerloom.operators.recurring import expand_recurring


def half_month_pay(shifts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Pay expected per user and half-month, rounded once, with its payday: the
    16th for days 1 to 15, the 1st of the next month for the rest."""
    pay = (priced_shifts(shifts, jobs)
           .groupBy("user_id", cal.half_month_start(F.col("shift_date")).alias("half_start"))
           .agg(F.round(F.sum("unrounded_pay"), 2).cast("decimal(25,2)").alias("expected")))
    return pay.withColumn("payday", payday_of(F.col("half_start")))


def payday_of(half_start: Column) -> Column:
    return F.date_add(cal.half_month_end(half_start), 1)


def balance_outlook(users: DataFrame, ledger: DataFrame, recurring: DataFrame, shifts: DataFrame, jobs: DataFrame,
                    as_of, days: int = 31) -> DataFrame:
    """Each user's balance from ``as_of`` through the ``days`` after it.

    Opens with all entries recorded by ``as_of``; scheduled entries and the pay
    of shifts worked by ``as_of`` then move it on their dates.  Returns the
    opening balance, what is to come in and go out, the closing balance, the
    lowest with its first day, and the first day below zero (null if none).
    Only days on which money moves are rows, at most ``days`` + 1 per user.
    """
    as_of = cal.as_date(as_of)
    until = as_of + dt.timedelta(days=days)
    amount, income, expense = F.col("amount"), F.col("type") == INCOME, F.col("type") == EXPENSE
    signed = F.when(income, amount).when(expense, -amount).otherwise(F.lit(0))
    zero = F.lit(0)
    opening = (ledger.filter(F.col("created_at") < cal.next_day_start(as_of))
               .groupBy("user_id").agg(F.sum(signed).alias("moved")))
    start = (users.select(F.col("uid").alias("user_id")).join(opening, "user_id", "left")
             .select("user_id", F.lit(as_of).alias("day"), F.coalesce("moved", zero).cast("decimal(28,2)").alias("moved"),
                     zero.alias("income"), zero.alias("expenses"), zero.alias("pay")))
    due = (expand_recurring(recurring, until).filter(F.col("due_date") > F.lit(as_of))
           .groupBy("user_id", F.col("due_date").alias("day"))
           .agg(F.sum(signed).alias("moved"), F.sum(F.when(income, amount).otherwise(zero)).alias("income"),
                F.sum(F.when(expense, amount).otherwise(zero)).alias("expenses"))
           .withColumn("pay", zero))
    # Shifts of earlier halves were paid by as_of.
    unpaid = shifts.filter(F.col("shift_date").between(F.lit(as_of.replace(day=1 if as_of.day <= 15 else 16)), F.lit(as_of)))
    pay = (half_month_pay(unpaid, jobs).filter(F.col("payday") <= F.lit(until))
           .select("user_id", F.col("payday").alias("day"), F.col("expected").alias("moved"), zero.alias("income"),
                   zero.alias("expenses"), F.col("expected").alias("pay")))
    moves = start.unionByName(due.unionByName(pay).join(start.select("user_id"), "user_id", "left_semi"))
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = (moves.groupBy("user_id", "day").agg(*[F.sum(name).alias(name) for name in ("moved", "income", "expenses", "pay")])
             .withColumn("balance", F.sum("moved").over(upto).cast("decimal(28,2)")))
    return daily.groupBy("user_id").agg(
        F.min_by("balance", "day").cast("decimal(23,2)").alias("opening"),
        F.sum("income").cast("decimal(22,2)").alias("recurring_income"),
        F.sum("expenses").cast("decimal(22,2)").alias("recurring_expenses"),
        F.sum("pay").cast("decimal(25,2)").alias("expected_pay"),
        F.max_by("balance", "day").alias("closing"),
        F.min("balance").alias("lowest"),
        F.min_by("day", F.struct("balance", "day")).alias("lowest_on"),
        F.min(F.when(F.col("balance") < 0, F.col("day"))).alias("short_on"))


def pay_received(users: DataFrame, shifts: DataFrame, jobs: DataFrame, ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Expected and received pay of every half-month, from each user's first
    half with expected pay to the last one.

    Pay counts for a half if it is dated from the half's payday to the day
    before the next one.  It is income without a category, as posted salaries
    are, or in a category named 'Wages'.  ``behind`` is what is still owed
    over this and all earlier halves, so that late pay evens out.
    """
    expected = (half_month_pay(shifts, jobs).filter(F.col("expected") > 0)
                .join(users.select(F.col("uid").alias("user_id")), "user_id", "left_semi"))
    # Halves are numbered from year 0, two a month.
    number = (F.year("half_start") * 24 + F.month("half_start") * 2 + (F.dayofmonth("half_start") > 15).cast("int")).alias("n")
    span = (expected.groupBy("user_id").agg(F.min(number).alias("first"), F.max(number).alias("last"))
            .select("user_id", F.explode(F.sequence("first", "last")).alias("n")))
    month = F.floor((F.col("n") - 2) / 2).cast("int")
    half_start = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, 1 + 15 * (F.col("n") % 2))
    halves = span.select("user_id", half_start.alias("half_start")).withColumn("payday", payday_of(F.col("half_start")))
    income = ledger.filter(F.col("type") == INCOME).select("user_id", "category_id", "amount", "transaction_date")
    wages = categories.filter(normalize_name(F.col("name")) == "wages").select(F.col("id").alias("category_id"))
    received = (income.filter(F.col("category_id").isNull())
                .unionByName(income.filter(F.col("category_id").isNotNull()).join(wages, "category_id", "left_semi"))
                .groupBy("user_id", cal.half_month_start(F.col("transaction_date")).alias("payday"))
                .agg(F.sum("amount").alias("received")))
    upto = Window.partitionBy("user_id").orderBy("half_start").rowsBetween(Window.unboundedPreceding, 0)
    rows = (halves.join(expected.select("user_id", "half_start", "expected"), ["user_id", "half_start"], "left")
            .join(received, ["user_id", "payday"], "left")
            .select("user_id", "half_start", "payday", F.coalesce("expected", F.lit(0)).cast("decimal(25,2)").alias("expected"),
                    F.coalesce("received", F.lit(0)).cast("decimal(22,2)").alias("received")))
    return rows.withColumn("behind", F.sum(F.col("expected") - F.col("received")).over(upto).cast("decimal(36,2)"))
