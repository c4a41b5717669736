"""Ledger analytics for every user at once: month summary, recent entries,
category breakdown, six-month trend, half-month pay cycles, the dashboard
record, savings rate, activity feed and running balance.

All ledger aggregates place an entry by ``created_at`` (when it was typed),
not by ``transaction_date``.  Operators taking ``as_of`` ignore entries created
after that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions.text import non_empty

INCOME, EXPENSE = "income", "expense"
DEFAULT_COLOR = "#3b82f6"


def _sum_of(kind: str) -> Column:
    return F.sum(F.when(F.col("type") == kind, F.col("amount")).otherwise(F.lit(0)))


def _created_between(start_day, end_day) -> Column:
    """created_at from midnight of ``start_day`` through the end of ``end_day``."""
    return (F.col("created_at") >= cal.day_start(start_day)) & \
        (F.col("created_at") < cal.next_day_start(end_day))


def month_summary(users: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Income, expenses and net of the month holding ``as_of``, per registered user.

    A user without counted entries gets three nulls; otherwise a missing type
    gives 0.  The time test is a range on ``created_at`` so it reaches the scan.
    """
    as_of = cal.as_date(as_of)
    counted = (ledger.filter(_created_between(as_of.replace(day=1), as_of))
               .groupBy("user_id")
               .agg(_sum_of(INCOME).alias("total_income"), _sum_of(EXPENSE).alias("total_expenses")))
    return (users.select(F.col("uid").alias("user_id"))
            .join(counted, "user_id", "left")
            .select("user_id", "total_income", "total_expenses",
                    (F.col("total_income") - F.col("total_expenses")).alias("balance")))


def recent_transactions(ledger: DataFrame, categories: DataFrame, n: int = 50) -> DataFrame:
    """Each user's ``n`` newest entries (null ``created_at`` first, ties by larger
    id) with the category's name and colour.

    ``row_number() <= n`` is planned as a partial per-partition group limit
    before the shuffle, so even a user holding a large share of the ledger
    ships at most ``n`` rows per input partition.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_first(),
                                                  F.col("id").desc())
    top = (ledger.select("user_id", "id", "category_id", "amount", "description", "type",
                         "transaction_date", "created_at")
           .withColumn("position", F.row_number().over(order))
           .filter(F.col("position") <= n))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                             F.col("color").alias("category_color"))
    return (top.join(cats, "category_id", "left")
            .select("user_id", "id", "amount", "description", "type", "transaction_date",
                    "created_at", "category_name", "category_color", "position"))


def category_breakdown(ledger: DataFrame, categories: DataFrame, as_of) -> DataFrame:
    """Current-month expense totals per user and category id, largest first.

    Matches on category id alone, so same-named categories stay apart and
    uncategorised or unknown ids drop out.
    """
    as_of = cal.as_date(as_of)
    totals = (ledger.filter(_created_between(as_of.replace(day=1), as_of)
                            & (F.col("type") == EXPENSE) & F.col("category_id").isNotNull())
              .groupBy("user_id", "category_id").agg(F.sum("amount").alias("amount")))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"),
                             "color")
    order = Window.partitionBy("user_id").orderBy(F.col("amount").desc(), F.col("category_id"))
    return (totals.join(cats, "category_id", "inner")
            .withColumn("position", F.row_number().over(order))
            .select("user_id", "category_id", "category", "color", "amount", "position"))


def monthly_trend(ledger: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Income and expenses per calendar month since midnight ``months`` months
    before ``as_of``; up to ``months + 1`` months appear, the first partial."""
    as_of = cal.as_date(as_of)
    start = cal.add_months(as_of, -months)
    per_month = (ledger.filter(_created_between(start, as_of))
                 .groupBy("user_id", cal.month_start("created_at").alias("month_start"))
                 .agg(_sum_of(INCOME).alias("income"), _sum_of(EXPENSE).alias("expenses")))
    order = Window.partitionBy("user_id").orderBy("month_start")
    return per_month.select("user_id", "month_start", cal.month_abbr("month_start").alias("month"),
                            "income", "expenses",
                            F.row_number().over(order).alias("position"))


def _anchors(users: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Each user's first non-null ``created_at`` on or before ``as_of``, else
    midnight of ``as_of``."""
    first = (ledger.filter(F.col("created_at") < cal.next_day_start(as_of))
             .groupBy("user_id").agg(F.min("created_at").alias("anchor")))
    return (users.select(F.col("uid").alias("user_id"))
            .join(first, "user_id", "left")
            .withColumn("anchor", F.coalesce("anchor", cal.day_start(as_of))))


def pay_cycle_calendar(users: DataFrame, ledger: DataFrame, as_of, n: int = 4) -> DataFrame:
    """The latest ``n`` (at most 4) completed half-month cycles per user.

    The month series starts at the user's first entry and steps one calendar
    month at a time, keeping the time of day and carrying the day clamp
    forward (Jan 31 -> Feb 29 -> Mar 29).  Only the step inside ``as_of``'s
    month can fall after midnight of ``as_of``, which hides that month's
    cycles; earlier steps are always in the past.  Four cycles need at most
    three months, so the candidates are built per user row with array
    functions and no shuffle beyond the anchor aggregation.
    """
    if not 1 <= n <= 4:
        raise ValueError("n must be between 1 and 4")
    as_of = cal.as_date(as_of)
    first_of_month = as_of.replace(day=1)
    anchor = F.col("anchor")
    a_month = F.trunc(F.to_date(anchor), "month")
    steps = F.lit(as_of.year * 12 + as_of.month) - (F.year(anchor) * 12 + F.month(anchor))
    # Smallest month length over the steps 1..k (24 steps always contain a
    # 28-day February, so later steps cannot lower it further).
    min_len = F.aggregate(F.sequence(F.lit(1), F.least(steps, F.lit(24))), F.lit(31),
                          lambda acc, j: F.least(acc, F.dayofmonth(F.last_day(F.add_months(a_month, j)))))
    step_day = F.when(steps == 0, F.dayofmonth(anchor)).otherwise(
        F.least(F.dayofmonth(anchor), min_len))
    at_midnight = anchor == F.date_trunc("day", anchor).cast("timestamp_ntz")
    current_included = (step_day < as_of.day) | ((step_day == as_of.day) & at_midnight)

    candidates = []
    for back in (2, 1, 0):
        m_start = cal.add_months(first_of_month, -back)
        ok_month = a_month <= F.lit(m_start)
        if back == 0:
            ok_month = ok_month & current_included
        for half in (1, 2):
            start = m_start if half == 1 else m_start.replace(day=16)
            end = m_start.replace(day=15) if half == 1 else cal.month_bounds(f"{m_start:%Y-%m}")[1]
            if end > as_of:
                continue
            candidates.append(F.struct(F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
                                       F.lit(half).alias("cycle_num"), ok_month.alias("ok")))
    kept = F.filter(F.array(*candidates), lambda c: c["ok"])
    latest = F.slice(kept, F.greatest(F.size(kept) - (n - 1), F.lit(1)), n)
    return (_anchors(users, ledger, as_of)
            .select("user_id", F.posexplode(latest).alias("pos", "c"))
            .select("user_id", F.col("c.start_date").alias("start_date"),
                    F.col("c.end_date").alias("end_date"),
                    F.date_format("c.start_date", "yyyy-MM").alias("year_month"),
                    F.col("c.cycle_num").alias("cycle_num"),
                    cal.cycle_label(F.col("c.start_date"), F.col("c.end_date")).alias("cycle_label"),
                    (F.col("pos") + 1).alias("position")))


def pay_cycle_savings(users: DataFrame, ledger: DataFrame, as_of, n: int = 4) -> DataFrame:
    """Income, expenses and savings of each cycle of :func:`pay_cycle_calendar`.

    Entries are summed per (user, cycle start) derived from the created date
    (partial aggregation before the shuffle), then joined to the cycles on
    that key: the date range join becomes an equi-join because half-month
    cycles never overlap.
    """
    as_of = cal.as_date(as_of)
    cycles = pay_cycle_calendar(users, ledger, as_of, n)
    earliest = cal.add_months(as_of.replace(day=1), -2)
    per_cycle = (ledger.filter(_created_between(earliest, as_of))
                 .groupBy("user_id", cal.half_month_start(F.to_date("created_at")).alias("start_date"))
                 .agg(_sum_of(INCOME).alias("income_amount"), _sum_of(EXPENSE).alias("expenses")))
    zero = F.lit(0).cast("decimal(22,2)")
    return (cycles.join(per_cycle, ["user_id", "start_date"], "left")
            .select("user_id", "start_date", "cycle_label",
                    F.coalesce("income_amount", zero).alias("income_amount"),
                    F.coalesce("expenses", zero).alias("expenses"),
                    (F.coalesce("income_amount", zero) - F.coalesce("expenses", zero)).alias("savings"),
                    "position"))


def savings_rate(cycle_savings: DataFrame) -> DataFrame:
    """Savings rate (savings / income * 100, 0 unless income > 0), status and
    progress (absolute rate capped at 100), rounded to four decimals."""
    rate = F.when(F.col("income_amount") > 0,
                  F.round(F.col("savings") / F.col("income_amount") * 100, 4)).otherwise(F.lit(0))
    return cycle_savings.select(
        "user_id", "start_date",
        rate.cast("decimal(38,4)").alias("savings_rate"),
        F.when(F.col("savings") >= 0, "saved").otherwise("deficit").alias("status"),
        F.least(F.abs(rate), F.lit(100)).cast("decimal(38,4)").alias("progress"))


def dashboard_summary(users: DataFrame, ledger: DataFrame, categories: DataFrame, as_of) -> DataFrame:
    """One nested record per user: month summary (nulls as 0), category
    breakdown (missing colour shown as the default blue), trend and pay-cycle
    savings.  Lists are per-user and bounded (categories, 7 months, 4 cycles)."""
    zero22, zero23 = F.lit(0).cast("decimal(22,2)"), F.lit(0).cast("decimal(23,2)")
    summary = month_summary(users, ledger, as_of).select(
        "user_id",
        F.struct(F.coalesce("total_income", zero22).alias("total_income"),
                 F.coalesce("total_expenses", zero22).alias("total_expenses"),
                 F.coalesce("balance", zero23).alias("balance")).alias("summary"))

    def nested(df: DataFrame, name: str, order: str, *fields: Column) -> DataFrame:
        items = F.sort_array(F.collect_list(F.struct(F.col(order).alias("_k"), *fields)))
        return df.groupBy("user_id").agg(
            F.transform(items, lambda s: s.dropFields("_k")).alias(name))

    breakdown = nested(category_breakdown(ledger, categories, as_of), "category_breakdown", "position",
                       F.col("category"), F.coalesce("color", F.lit(DEFAULT_COLOR)).alias("color"),
                       F.col("amount"))
    trend = nested(monthly_trend(ledger, as_of), "monthly_trend", "position",
                   F.col("month"), F.col("income"), F.col("expenses"))
    cycles = nested(pay_cycle_savings(users, ledger, as_of), "pay_cycle_savings", "position",
                    F.col("cycle_label"), F.col("income_amount"), F.col("expenses"), F.col("savings"))
    out = summary.join(breakdown, "user_id", "left").join(trend, "user_id", "left") \
        .join(cycles, "user_id", "left")
    for name in ("category_breakdown", "monthly_trend", "pay_cycle_savings"):
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(out.schema[name].dataType)))
    return out.select("user_id", "summary", "category_breakdown", "monthly_trend", "pay_cycle_savings")


def activity_feed(recent: DataFrame, now) -> DataFrame:
    """Display fields of :func:`recent_transactions` rows: title, label,
    signed amount text and relative age at ``now``."""
    is_income = F.col("type") == INCOME
    kind = F.when(is_income, F.lit("Income")).otherwise(F.lit("Expense"))
    title = (F.when(non_empty(F.col("description")), F.col("description"))
             .when(is_income, F.lit("Income"))
             .when(non_empty(F.col("category_name")), F.col("category_name"))
             .otherwise(F.lit("Expense")))
    label = F.when(non_empty(F.col("category_name")), F.col("category_name")).otherwise(kind)
    amount_text = F.concat(F.when(is_income, F.lit("+")).otherwise(F.lit("")),
                           F.col("amount").cast("string"))
    since = F.coalesce(F.col("created_at"), F.col("transaction_date").cast("timestamp_ntz"))
    micros = F.timestamp_diff("MICROSECOND", since, cal.ts_lit(now))
    s = F.floor(micros / 1_000_000)
    days = F.floor(s / 86400)
    age = (F.when(s < 60, F.concat(s.cast("string"), F.lit(" sec ago")))
           .when(s < 3600, F.concat(F.floor(s / 60).cast("string"), F.lit(" min ago")))
           .when(s < 86400, F.concat(F.floor(s / 3600).cast("string"), F.lit(" hours ago")))
           .when(days == 1, F.lit("1 day ago"))
           .otherwise(F.concat(days.cast("string"), F.lit(" days ago"))))
    return recent.select("user_id", "id", title.alias("title"), label.alias("label"),
                         amount_text.alias("amount_text"), age.alias("age"), "position")


def signed_amount(amount: str = "amount", kind: str = "type") -> Column:
    """amount for income, -amount for expense, as decimal(13,2)."""
    return (F.when(F.col(kind) == INCOME, F.col(amount))
            .when(F.col(kind) == EXPENSE, -F.col(amount)).cast("decimal(13,2)"))


def running_balance(ledger: DataFrame) -> DataFrame:
    """Each entry with the user's cumulative net balance after it.

    A plain window per user would send one heavy user's whole history to a
    single task.  Instead the prefix sum runs in two levels: per (user, day)
    totals get a cumulative offset over the small per-user day series, and
    the window over rows is partitioned by (user, day), so no task holds more
    than one user-day of entries.
    """
    entries = (ledger.filter(F.col("created_at").isNotNull())
               .select("id", "user_id", "created_at", signed_amount().alias("signed_amount"),
                       F.to_date("created_at").alias("day")))
    per_day = entries.groupBy("user_id", "day").agg(F.sum("signed_amount").alias("day_net"),
                                                      F.count(F.lit(1)).alias("day_entries"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("user_id", "day",
                             F.coalesce(F.sum("day_net").over(before), F.lit(0)).alias("net_before"),
                             F.coalesce(F.sum("day_entries").over(before), F.lit(0)).alias("count_before"))
    within = Window.partitionBy("user_id", "day").orderBy("created_at", "id")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (entries.join(offsets, ["user_id", "day"])
            .select("id", "user_id", "created_at", "signed_amount",
                    (F.col("net_before") + F.sum("signed_amount").over(running))
                    .cast("decimal(23,2)").alias("balance_after"),
                    (F.col("count_before") + F.row_number().over(within)).cast("bigint")
                    .alias("entry_number")))
