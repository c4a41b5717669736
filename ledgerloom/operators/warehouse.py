"""Silver and gold layers: typed, cleaned tables with quarantines, the
ledger fact, the category dimension and the monthly, pay-cycle, budget and
earnings marts, plus their reconciliation and the monthly statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions import clock
from ledgerloom.functions.joins import with_group_values, left_join_known
from ledgerloom.functions.text import normalize_name, strip_ws
from ledgerloom.operators.ledger import EXPENSE, INCOME, signed_amount
from ledgerloom.operators.payroll import priced_shifts, shifts_in_month
from ledgerloom.operators.quality import category_merge_map


def _quarantine(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("reason", F.lit(reason))


def _known_category(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                             F.col("type").alias("category_type"),
                             F.col("user_id").alias("category_owner"), F.lit(True).alias("_known"))


def silver_ledger(ledger: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantined rows).  Entries without ``created_at`` are
    quarantined; unknown category ids become null; descriptions are trimmed
    of Unicode white space (null when nothing is left)."""
    desc = strip_ws(F.col("description"))
    good = (left_join_known(ledger.filter(F.col("created_at").isNotNull()),
                            _known_category(categories).select("category_id", "_known"), "category_id")
            .select("id", "user_id",
                    F.when(F.col("_known"), F.col("category_id")).alias("category_id"),
                    "amount", signed_amount().alias("signed_amount"), "type",
                    F.when(F.length(desc) > 0, desc).alias("description"),
                    "transaction_date", "created_at",
                    F.to_date("created_at").alias("created_date"),
                    cal.month_start("created_at").alias("month_start"),
                    F.datediff(F.to_date("created_at"), F.col("transaction_date")).alias("backdated_days")))
    bad = _quarantine(ledger.filter(F.col("created_at").isNull()), "no_created_at")
    return good, bad


def silver_shifts(shifts: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantined rows).  Rows with an unreadable clock-in, or
    a clock-out that is neither null nor readable, are quarantined."""
    readable = clock.is_valid_time(F.col("clock_in")) & (
        F.col("clock_out").isNull() | clock.is_valid_time(F.col("clock_out")))
    rates = jobs.select(F.col("id").alias("job_id"), "hourly_rate", F.lit(True).alias("job_found"))
    in_m, out_m = clock.clock_minute(F.col("clock_in")), clock.clock_minute(F.col("clock_out"))
    minutes = F.coalesce(clock.span_minutes(in_m, out_m), F.lit(0))
    hours = clock.hours_from_minutes(minutes)
    good = (shifts.filter(readable).join(rates, "job_id", "left")
            .select("id", "user_id", "job_id", "shift_date", in_m.alias("in_minute"),
                    out_m.alias("out_minute"), F.col("clock_out").isNull().alias("is_open"),
                    (out_m < in_m).alias("overnight"), minutes.cast("int").alias("minutes"),
                    hours.alias("hours_worked"),
                    F.coalesce("job_found", F.lit(False)).alias("job_found"), "hourly_rate",
                    clock.rounded_pay(hours, F.col("hourly_rate")).alias("earnings")))
    bad = _quarantine(shifts.filter(~readable), "bad_time")
    return good, bad


def silver_budgets(budgets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantined rows).  Month text 'yyyy-M' or 'yyyy-MM'
    becomes a date; two readable budgets of one user, category and month are
    flagged as duplicate keys."""
    parsed = budgets.withColumn("month_start", cal.parse_month_text(F.col("month")))
    readable = with_group_values(parsed.filter(F.col("month_start").isNotNull()),
                                 ["user_id", "category_id", "month_start"], F.count(F.lit(1)).alias("_same_key"))
    good = readable.select("id", "user_id", "category_id", "amount", "month_start",
                           F.col("month").alias("month_text"), (F.col("_same_key") > 1).alias("duplicate_key"))
    bad = _quarantine(parsed.filter(F.col("month_start").isNull()).drop("month_start"), "bad_month")
    return good, bad


def fct_transactions(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Ledger fact: signed amount, month and category attributes per entry."""
    return (left_join_known(ledger.filter(F.col("created_at").isNotNull()), _known_category(categories), "category_id")
            .select("id", "user_id", "created_at", cal.month_start("created_at").alias("month_start"),
                    "transaction_date", "type", "amount", signed_amount().alias("signed_amount"),
                    F.when(F.col("_known"), F.col("category_id")).alias("category_id"),
                    "category_name", "category_type",
                    F.when(F.col("_known"), F.col("category_owner") == F.col("user_id"))
                    .alias("category_owner_matches")))


def dim_categories(categories: DataFrame, templates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Category dimension: normalised name, canonical id, default flag and usage.

    The default templates are a fixed table of eleven rows and are broadcast.
    """
    merge = category_merge_map(categories).select("id", "normalized_name", "canonical_id")
    defaults = (templates.filter(F.col("kind") == "default")
                .select("name", "type").distinct().withColumn("is_default", F.lit(True)))
    usage = (ledger.filter(F.col("category_id").isNotNull())
             .groupBy(F.col("category_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("entries"), F.min("created_at").alias("first_used"),
                  F.max("created_at").alias("last_used")))
    return (categories.join(merge, "id", "left")
            .join(F.broadcast(defaults), ["name", "type"], "left")
            .join(usage, "id", "left")
            .select("id", "user_id", "name", "type", "color", "normalized_name", "canonical_id",
                    F.coalesce("is_default", F.lit(False)).alias("is_default"),
                    F.coalesce("entries", F.lit(0).cast("bigint")).alias("entries"),
                    "first_used", "last_used"))


def mart_monthly_spend(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Expense totals per user, month and category (unknown or missing
    categories grouped as null) with each row's share of the user's month."""
    sums = (ledger.filter((F.col("type") == EXPENSE) & F.col("created_at").isNotNull())
            .groupBy("user_id", cal.month_start("created_at").alias("month_start"), "category_id")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries")))
    known = _known_category(categories).select("category_id", "category_name", "_known")
    # Shuffled once for both the sums and the total of the user's month.
    spend = (left_join_known(sums, known, "category_id").repartition("user_id", "month_start")
             .groupBy("user_id", "month_start", F.when(F.col("_known"), F.col("category_id")).alias("category_id"),
                      "category_name")
             .agg(F.sum("amount").cast("decimal(22,2)").alias("amount"), F.sum("entries").alias("entries")))
    total = F.sum("amount").over(Window.partitionBy("user_id", "month_start"))
    return spend.select("user_id", "month_start", "category_id", "category_name", "amount", "entries",
                        F.when(total != 0, F.col("amount").cast("double") / total.cast("double")).alias("share"))


def _monthly_flows(ledger: DataFrame) -> DataFrame:
    return (ledger.filter(F.col("created_at").isNotNull())
            .groupBy("user_id", cal.month_start("created_at").alias("month_start"))
            .agg(F.sum(F.when(F.col("type") == INCOME, F.col("amount")).otherwise(F.lit(0))).alias("income"),
                 F.sum(F.when(F.col("type") == EXPENSE, F.col("amount")).otherwise(F.lit(0))).alias("expenses"),
                 F.count(F.lit(1)).alias("entries")))


def mart_cashflow(ledger: DataFrame) -> DataFrame:
    """Monthly income, expenses, net and running balance per user, every
    month from the first to the last with entries (empty months as zeros)."""
    following = F.lead("month_start").over(Window.partitionBy("user_id").orderBy("month_start"))
    # Each month also stands for the empty ones up to the next, which takes no join.
    until = F.coalesce(F.add_months(following, -1), F.col("month_start"))
    flows = _monthly_flows(ledger).withColumn("_until", until).select(
        "*", F.explode(F.sequence("month_start", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    own = F.col("_month") == F.col("month_start")
    zero = F.lit(0).cast("decimal(22,2)")
    filled = flows.select("user_id", F.col("_month").alias("month_start"), F.when(own, F.col("income")).otherwise(zero).alias("income"),
                          F.when(own, F.col("expenses")).otherwise(zero).alias("expenses"),
                          F.when(own, F.col("entries")).otherwise(F.lit(0).cast("bigint")).alias("entries"))
    upto = Window.partitionBy("user_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    net = (F.col("income") - F.col("expenses"))
    return filled.select("user_id", "month_start", "income", "expenses", net.alias("net"),
                         F.sum(net).over(upto).cast("decimal(33,2)").alias("cumulative_net"), "entries")


def mart_pay_cycle(ledger: DataFrame, as_of) -> DataFrame:
    """Every half-month cycle of each user's history up to ``as_of`` (plain
    calendar, first half of the first entry's month onward) with income,
    expenses, savings and cumulative savings."""
    as_of = cal.as_date(as_of)
    seen = ledger.filter(F.col("created_at") < cal.next_day_start(as_of))
    per_cycle = (seen.groupBy("user_id", cal.half_month_start(F.to_date("created_at")).alias("start_date"))
                 .agg(F.sum(F.when(F.col("type") == INCOME, F.col("amount")).otherwise(F.lit(0))).alias("inc"),
                      F.sum(F.when(F.col("type") == EXPENSE, F.col("amount")).otherwise(F.lit(0))).alias("exp")))
    along = Window.partitionBy("user_id").orderBy("start_date")
    # Each cycle also stands for the empty ones up to the next, the first one for its whole month; this takes no join.
    spans = per_cycle.select("*", F.lead("start_date").over(along).alias("_next"),
                             F.when(F.lag("start_date").over(along).isNull(), F.trunc("start_date", "month"))
                             .otherwise(F.col("start_date")).alias("_from"))
    months = F.sequence(F.trunc("_from", "month"), F.coalesce(F.trunc("_next", "month"), F.lit(as_of.replace(day=1))), F.expr("INTERVAL 1 MONTH"))
    cycles = (spans.select("*", F.explode(months).alias("_m"))
              .select("*", F.explode(F.array(F.col("_m"), F.date_add("_m", 15))).alias("_start"))
              .filter((F.col("_start") >= F.col("_from")) & (F.col("_next").isNull() | (F.col("_start") < F.col("_next"))))
              .select("user_id", F.col("_start").alias("start_date"), cal.half_month_end(F.col("_start")).alias("end_date"),
                      *[F.when(F.col("_start") == F.col("start_date"), F.col(name)).alias(name) for name in ("inc", "exp")])
              .filter(F.col("end_date") <= F.lit(as_of)))
    zero = F.lit(0).cast("decimal(22,2)")
    upto = Window.partitionBy("user_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, 0)
    savings = F.col("income_amount") - F.col("expenses")
    return (cycles
            .select("user_id", "start_date", "end_date",
                    cal.cycle_label(F.col("start_date"), F.col("end_date")).alias("cycle_label"),
                    F.coalesce("inc", zero).alias("income_amount"), F.coalesce("exp", zero).alias("expenses"))
            .select("*", savings.alias("savings"),
                    F.sum(savings).over(upto).cast("decimal(33,2)").alias("cumulative_savings")))


def mart_budget_vs_actual(budgets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every budget against its calendar month's expenses, with the month text
    normalised ('2024-3' and '2024-03' both mean March), variance and use."""
    spent = (ledger.filter((F.col("type") == EXPENSE) & F.col("created_at").isNotNull()
                           & F.col("category_id").isNotNull())
             .groupBy("user_id", "category_id", cal.month_start("created_at").alias("month_start"))
             .agg(F.sum("amount").alias("spent")))
    actual = F.coalesce(F.col("spent"), F.lit(0).cast("decimal(22,2)"))
    target = F.col("amount")
    return (budgets.withColumn("month_start", cal.parse_month_text(F.col("month")))
            .join(spent, ["user_id", "category_id", "month_start"], "left")
            .select("id", "user_id", "category_id", "month", "month_start",
                    F.col("month_start").isNotNull().alias("valid_month"), target.alias("target"),
                    actual.alias("actual"), (target - actual).alias("variance"),
                    F.when(target != 0, F.round(actual / target * 100, 2)).cast("decimal(38,2)")
                    .alias("used_pct")))


def mart_earnings_summary(shifts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hours and expected earnings per user, job and month over all shifts."""
    return (priced_shifts(shifts, jobs)
            .groupBy("user_id", "job_id", cal.month_start("shift_date").alias("month_start"))
            .agg(F.first("job_name").alias("job_name"), F.count(F.lit(1)).alias("shifts"),
                 F.sum(F.when(F.col("clock_out").isNull(), 1).otherwise(0)).cast("bigint").alias("open_shifts"),
                 F.count_distinct("shift_date").alias("days_worked"),
                 F.sum("hours_worked").cast("decimal(14,2)").alias("hours"),
                 F.sum("expected_earnings").cast("decimal(25,2)").alias("earnings")))


def reconcile_marts(ledger: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Compare the cash-flow mart with sums taken straight from the ledger."""
    source = _monthly_flows(ledger).select(
        "user_id", "month_start", F.col("income").alias("source_income"),
        F.col("expenses").alias("source_expenses"), F.col("entries").alias("source_entries"))
    mart = cashflow.filter(F.col("entries") > 0).select(
        "user_id", "month_start", F.col("income").alias("mart_income"),
        F.col("expenses").alias("mart_expenses"), F.col("entries").alias("mart_entries"))
    both = source.join(mart, ["user_id", "month_start"], "full_outer")
    matched = (F.col("source_entries").isNotNull() & F.col("mart_entries").isNotNull()
               & (F.col("source_income") == F.col("mart_income"))
               & (F.col("source_expenses") == F.col("mart_expenses"))
               & (F.col("source_entries") == F.col("mart_entries")))
    return both.select("user_id", "month_start", "source_income", "source_expenses", "source_entries",
                       "mart_income", "mart_expenses", "mart_entries",
                       F.coalesce(matched, F.lit(False)).alias("matched"))


def monthly_statement(users: DataFrame, ledger: DataFrame, categories: DataFrame, budgets: DataFrame,
                      shifts: DataFrame, jobs: DataFrame, month: str) -> DataFrame:
    """One statement per user for ``month``: cash flow, top spending category,
    budgets exceeded and expected shift earnings."""
    start, end = cal.month_bounds(month)
    in_month = ledger.filter((F.col("created_at") >= cal.day_start(start))
                             & (F.col("created_at") < cal.next_day_start(end)))
    flows = in_month.groupBy("user_id").agg(
        F.sum(F.when(F.col("type") == INCOME, F.col("amount")).otherwise(F.lit(0))).alias("income"),
        F.sum(F.when(F.col("type") == EXPENSE, F.col("amount")).otherwise(F.lit(0))).alias("expenses"))
    per_cat = (in_month.filter((F.col("type") == EXPENSE) & F.col("category_id").isNotNull())
               .groupBy("user_id", "category_id").agg(F.sum("amount").alias("spent")))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    top = (per_cat.join(names, "category_id", "inner")
           .groupBy("user_id")
           .agg(F.max(F.struct(F.col("spent"), (-F.col("category_id")).alias("neg_id"), F.col("category")))
                .alias("top"))
           .select("user_id", F.col("top.category").alias("top_category")))
    over = (budgets.filter(F.col("month") == month)
            .join(per_cat, ["user_id", "category_id"], "left")
            .filter(F.coalesce(F.col("spent"), F.lit(0)) > F.col("amount"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("budgets_over")))
    work = (priced_shifts(shifts_in_month(shifts, month), jobs).groupBy("user_id")
            .agg(F.sum("hours_worked").alias("shift_hours"), F.sum("expected_earnings").alias("shift_earnings")))
    zero = F.lit(0)
    return (users.select(F.col("uid").alias("user_id"))
            .join(flows, "user_id", "left").join(top, "user_id", "left")
            .join(over, "user_id", "left").join(work, "user_id", "left")
            .select("user_id",
                    F.coalesce("income", zero).cast("decimal(22,2)").alias("income"),
                    F.coalesce("expenses", zero).cast("decimal(22,2)").alias("expenses"),
                    "top_category",
                    F.coalesce("budgets_over", zero).cast("bigint").alias("budgets_over"),
                    F.coalesce("shift_hours", zero).cast("decimal(14,2)").alias("shift_hours"),
                    F.coalesce("shift_earnings", zero).cast("decimal(25,2)").alias("shift_earnings")))


def budget_month_close(budgets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per user and budget month (readable month text only): budgets met and
    exceeded, and the unspent and overspent totals, from the budget mart."""
    mart = mart_budget_vs_actual(budgets, ledger).filter(F.col("valid_month"))
    zero = F.lit(0)
    return (mart.groupBy("user_id", "month_start")
            .agg(F.count(F.lit(1)).alias("budgets"),
                 F.sum(F.when(F.col("actual") <= F.col("target"), 1).otherwise(0)).cast("bigint").alias("met"),
                 F.sum(F.when(F.col("actual") > F.col("target"), 1).otherwise(0)).cast("bigint").alias("exceeded"),
                 F.sum(F.greatest(F.col("target") - F.col("actual"), zero)).cast("decimal(23,2)").alias("unspent"),
                 F.sum(F.greatest(F.col("actual") - F.col("target"), zero)).cast("decimal(23,2)")
                 .alias("overspent")))
