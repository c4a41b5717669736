"""Scheduled repeating entries: list the occurrences due by a date and post
them into the ledger exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions.joins import join_null_safe
from ledgerloom.functions.text import letters_only, normalize_name

# Cadence words and their step: (days, months).
CADENCES = {"weekly": (7, 0), "biweekly": (14, 0), "fortnightly": (14, 0),
            "monthly": (0, 1), "quarterly": (0, 3), "yearly": (0, 12)}


# What makes a series: (name, days, months, days it may be off, least number of dates).
SERIES = [("weekly", 7, 0, 1, 4), ("biweekly", 14, 0, 2, 4), ("monthly", 0, 1, 4, 3), ("quarterly", 0, 3, 5, 3), ("yearly", 0, 12, 7, 3)]
#: At least this share of a series' dates must be on time, and at most this share may be missing.
ON_TIME, MISSED = 0.85, 0.15


def _step(cadence: Column, which: int) -> Column:
    expr = None
    for word, step in CADENCES.items():
        expr = (F.when(cadence == word, F.lit(step[which])) if expr is None
                else expr.when(cadence == word, F.lit(step[which])))
    return expr


def _occurrence(start: Column, k: Column) -> Column:
    """Occurrence k counted from the start itself: days add, months clamp."""
    return F.when(F.col("step_days") > 0, F.date_add(start, (k * F.col("step_days")).cast("int"))) \
        .otherwise(F.add_months(start, (k * F.col("step_months")).cast("int")))


def scheduled(recurring: DataFrame, as_of) -> DataFrame:
    """Active rows with a readable cadence, their step and number of due
    occurrences (0 when the next due date is after ``as_of``)."""
    as_of = cal.date_lit(as_of)
    cadence = normalize_name(F.col("cadence"))
    rows = (recurring.filter(F.col("active"))
            .withColumn("step_days", _step(cadence, 0)).withColumn("step_months", _step(cadence, 1))
            .filter(F.col("step_days").isNotNull()))
    # Upper bound on the occurrence count; month steps are re-checked below.
    span_days = F.datediff(as_of, F.col("next_due_date"))
    bound = F.when(F.col("step_days") > 0, F.floor(span_days / F.col("step_days")) + 1) \
        .otherwise(F.floor(F.months_between(as_of, F.col("next_due_date")) / F.col("step_months")) + 2)
    return rows.withColumn("_bound", F.when(span_days >= 0, bound).otherwise(F.lit(0)).cast("int"))


def expand_recurring(recurring: DataFrame, as_of) -> DataFrame:
    """Every occurrence of each active recurring entry from its next due date
    through ``as_of``."""
    rows = scheduled(recurring, as_of).filter(F.col("_bound") > 0)
    occ = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("_bound") - 1)).alias("k"))
    return (occ.withColumn("due_date", _occurrence(F.col("next_due_date"), F.col("k")))
            .filter(F.col("due_date") <= cal.date_lit(as_of))
            .select("id", "due_date", F.col("k").cast("int").alias("k"), "user_id", "category_id", "amount",
                    "type", "description"))


def post_recurring(recurring: DataFrame, ledger: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(summary per recurring row, occurrences to post, next recurring table).

    An occurrence is already posted when the ledger has an entry of the same
    user, type, amount and description (null equals null) dated on the due
    date.  The ledger is pruned to the due-date range before the semi-join.
    """
    occ = expand_recurring(recurring, as_of)
    lo = occ.agg(F.min("due_date")).first()[0]
    keys = ["user_id", "type", "amount", "transaction_date", "description"]
    posted = ledger.select(*keys)
    if lo is not None:
        posted = posted.filter(F.col("transaction_date").between(F.lit(lo), cal.date_lit(as_of)))
    posted = posted.distinct()
    occ = occ.withColumn("transaction_date", F.col("due_date"))
    cond = None
    for k in keys:
        c = occ[k].eqNullSafe(posted[k])
        cond = c if cond is None else cond & c
    new = occ.join(posted, cond, "left_anti")
    counts = (occ.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("due"))
              .join(new.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("posted")), "id", "left"))
    rows = scheduled(recurring, as_of)
    advanced = F.when(F.col("due") > 0, _occurrence(F.col("next_due_date"), F.col("due"))) \
        .otherwise(F.col("next_due_date"))
    summary = (rows.join(counts, "id", "left")
               .withColumn("due", F.coalesce("due", F.lit(0)))
               .withColumn("posted", F.coalesce("posted", F.lit(0)))
               .select("id", "due", "posted", (F.col("due") - F.col("posted")).alias("skipped"),
                       advanced.alias("next_due_date")))
    next_table = (recurring.join(summary.select("id", F.col("next_due_date").alias("_next")), "id", "left")
                  .withColumn("next_due_date", F.coalesce("_next", "next_due_date")).drop("_next")
                  .select(*recurring.columns))
    return summary, new.select("id", "due_date", "user_id", "category_id", "amount", "type", "description"), next_table


def upcoming_recurring(recurring: DataFrame, as_of, months: int = 1) -> DataFrame:
    """Cash-flow outlook: per user, the recurring occurrences due after
    ``as_of`` and up to ``months`` calendar months later, with projected
    income and expenses and the first due date."""
    as_of = cal.as_date(as_of)
    until = cal.add_months(as_of, months)
    ahead = expand_recurring(recurring, until).filter(F.col("due_date") > F.lit(as_of))
    zero = F.lit(0)
    return (ahead.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.sum(F.when(F.col("type") == "income", F.col("amount")).otherwise(zero))
                 .cast("decimal(22,2)").alias("projected_income"),
                 F.sum(F.when(F.col("type") == "expense", F.col("amount")).otherwise(zero))
                 .cast("decimal(22,2)").alias("projected_expenses"),
                 F.min("due_date").alias("first_due")))


def _like_entries(df: DataFrame) -> DataFrame:
    """Add ``_like``: entries with the same letters in their description are
    alike; without any, those with the same category and amount."""
    text = letters_only(F.col("description"))
    return df.withColumn("_like", F.when(F.length(text) > 0, text).otherwise(
        F.concat_ws("|", F.lit(""), F.coalesce(F.col("category_id").cast("string"), F.lit("")), F.col("amount").cast("string"))))


def find_recurring(ledger: DataFrame, recurring: DataFrame, as_of) -> DataFrame:
    """Payments and income that come back regularly, each as a proposed recurring entry.

    Like entries of a user (see ``_like_entries``) form a series if the gaps
    between their dates fit one cadence: a gap may span several steps, whose
    missing dates are counted, and months keep the most frequent day of the series,
    clamped to their length (Jan 31, Feb 29, Mar 31).  Weekends may move a date
    by some days.  The cadence with the most dates on time is taken.  Series
    that stopped, and those that ``recurring`` already has, aren't proposed.

    Returns user_id, type, description, category_id and amount of the newest
    entry, cadence, next_due_date (the first after ``as_of``), occurrences,
    missed, on_time (share of dates) and first_date and last_date.  Equal dates
    count once, so a group holds at most one date per day of the history.
    Entries are sent to their group once, as its dates and newest entry; most groups
    have too few dates for any cadence and end there.
    """
    as_of = cal.as_date(as_of)
    keys = ["user_id", "type", "_like"]
    entries = _like_entries(ledger.filter(F.col("transaction_date") <= F.lit(as_of)))
    newest = F.max(F.struct("transaction_date", "id", "description", "category_id", "amount")).alias("_newest")
    groups = entries.groupBy(*keys).agg(F.collect_set("transaction_date").alias("_dates"), newest)
    dates = (groups.filter(F.size("_dates") >= min(least for *_, least in SERIES))
             .select(*keys, "_newest", F.explode("_dates").alias("transaction_date")))
    days = Window.partitionBy(*keys).orderBy("transaction_date")
    gaps = dates.select(*keys, "_newest", F.col("transaction_date").alias("_on"), F.lag("transaction_date").over(days).alias("_before"),
                        (-F.mode(-F.dayofmonth("transaction_date"), True).over(Window.partitionBy(*keys))).alias("_day"))
    series = F.array(*[F.struct(F.lit(name).alias("cadence"), F.lit(n).alias("days"), F.lit(months).alias("months"), F.lit(off).alias("off"),
                                F.lit(least).alias("least")) for name, n, months, off, least in SERIES])
    tried = gaps.select("*", F.explode(series).alias("s")).select("*", "s.*").drop("s")

    def after(start: Column, steps: Column) -> Column:
        """The date ``steps`` steps on; for months, on the day of the series as far as the month has it."""
        month = F.add_months(F.trunc(start, "month"), (steps * F.col("months")).cast("int"))
        on_day = F.date_add(month, F.least(F.col("_day"), F.dayofmonth(F.last_day(month))) - 1)
        return F.when(F.col("days") > 0, F.date_add(start, (steps * F.col("days")).cast("int"))).otherwise(on_day)

    gap = F.datediff("_on", "_before")
    steps = F.greatest(F.round(gap / F.when(F.col("days") > 0, F.col("days")).otherwise(F.col("months") * 30.44)), F.lit(1.0)).cast("int")
    fits = (tried.withColumn("_steps", steps)
            .withColumn("_fits", F.abs(F.datediff("_on", after(F.col("_before"), F.col("_steps")))) <= F.col("off"))
            .groupBy(*keys, "cadence", "days", "months", "least", "_day")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.sum(F.col("_steps") - 1).alias("missed"),
                 F.avg(F.col("_fits").cast("double")).alias("on_time"), F.min("_on").alias("first_date"), F.max("_on").alias("last_date"),
                 F.max("_newest").alias("_newest"))
            .filter((F.col("occurrences") >= F.col("least")) & (F.col("on_time") >= ON_TIME)
                    & (F.col("missed") <= MISSED * (F.col("missed") + F.col("occurrences")))))
    best = (fits.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in fits.columns if c not in keys]),
                                             F.struct("on_time", -F.col("missed"), F.col("days") + 30 * F.col("months"))).alias("b"))
            .select(*keys, "b.*"))
    # The first date after as_of; a series is over once two dates in a row are missing.
    ahead = F.filter(F.transform(F.sequence(F.lit(1), F.lit(2)), lambda k: after(F.col("last_date"), k)), lambda day: day > F.lit(as_of))
    known = _like_entries(recurring).select(*keys).distinct()
    return (join_null_safe(best.withColumn("next_due_date", F.get(ahead, 0)).filter(F.col("next_due_date").isNotNull()), known, keys, "left_anti")
            .select("user_id", "type", "_newest.description", "_newest.category_id", "_newest.amount", "cadence", "next_due_date",
                    F.col("occurrences").cast("int").alias("occurrences"), F.col("missed").cast("int").alias("missed"), "on_time", "first_date", "last_date"))
