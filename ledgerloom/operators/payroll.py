"""Shifts and pay: priced shifts of a month, semi-monthly payout estimate,
work statistics, open and latest shifts, salary entries and audits.

Pay uses the job's current rate.  Per-shift earnings are hours (rounded to
hundredths) times rate rounded to cents; the payout estimate sums the
unrounded products and rounds once per bucket, so the two may differ by cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions import clock
from ledgerloom.functions.ranking import bucketed_row_number

EM_DASH, EN_DASH = "—", "–"


def shifts_in_month(shifts: DataFrame, month: str) -> DataFrame:
    start, end = cal.month_bounds(month)
    return shifts.filter(F.col("shift_date").between(F.lit(start), F.lit(end)))


def priced_shifts(shifts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Shifts whose job id is known, with job name, rate, hours and pay."""
    job_cols = jobs.select(F.col("id").alias("job_id"), F.col("name").alias("job_name"),
                           "hourly_rate")
    hours = clock.shift_hours(F.col("clock_in"), F.col("clock_out"))
    return (shifts.join(job_cols, "job_id", "inner")
            .withColumn("hours_worked", hours)
            .withColumn("expected_earnings", clock.rounded_pay(F.col("hours_worked"), F.col("hourly_rate")))
            .withColumn("unrounded_pay", clock.unrounded_pay(F.col("hours_worked"), F.col("hourly_rate"))))


def latest_first():
    return [F.col("shift_date").desc(), F.col("clock_in").desc(), F.col("id").desc()]


def shift_earnings(shifts: DataFrame, jobs: DataFrame, month: str) -> DataFrame:
    """The month's shifts with job name, rate, hours and expected earnings,
    latest first per user."""
    rows = priced_shifts(shifts_in_month(shifts, month), jobs).select(
        "id", "user_id", "job_id", "job_name", "hourly_rate", "shift_date", "clock_in", "clock_out",
        "created_at", "updated_at", "hours_worked", "expected_earnings")
    # Numbered per (user, day): a user with very many shifts is split by day.
    return bucketed_row_number(rows, ["user_id"], F.col("shift_date"), latest_first(), descending_buckets=True)


def payout_estimate(users: DataFrame, shifts: DataFrame, jobs: DataFrame, month: str) -> DataFrame:
    """Earnings of days 1-7, 8-15 and 16-end, the payout on the 16th (first two
    buckets) and on the 1st of next month (third), rounded once per figure."""
    year, mon = cal.parse_month(month)
    start, end = cal.month_bounds(month)
    day = F.dayofmonth("shift_date")
    pay = F.col("unrounded_pay")

    def bucket(cond):
        return F.sum(F.when(cond, pay).otherwise(F.lit(0)))

    sums = (priced_shifts(shifts_in_month(shifts, month), jobs)
            .groupBy("user_id")
            .agg(bucket(day <= 7).alias("b1"), bucket((day >= 8) & (day <= 15)).alias("b2"),
                 bucket(day >= 16).alias("b3")))
    zero = F.lit(0).cast("decimal(25,4)")
    b1, b2, b3 = (F.coalesce(F.col(c), zero) for c in ("b1", "b2", "b3"))

    def money(c):
        return F.round(c, 2).cast("decimal(25,2)")

    return (users.select(F.col("uid").alias("user_id")).join(sums, "user_id", "left")
            .select("user_id", F.lit(year).alias("year"), F.lit(mon).alias("month"),
                    F.lit(end.day).alias("days_in_month"),
                    money(b1).alias("days_1_to_7"), money(b2).alias("days_8_to_15"),
                    money(b3).alias("days_16_to_end"), money(b1 + b2).alias("payout_on_16th"),
                    money(b3).alias("payout_on_1st_next_month")))


def work_stats(users: DataFrame, shifts: DataFrame, jobs: DataFrame, month: str, as_of) -> DataFrame:
    """Hours, distinct days and hours per day over the current half-month (when
    ``month`` holds ``as_of``) or the whole month, plus the month's shift count."""
    as_of = cal.as_date(as_of)
    start, end = cal.month_bounds(month)
    if (as_of.year, as_of.month) == (start.year, start.month):
        lo, hi = (start, start.replace(day=15)) if as_of.day <= 15 else (start.replace(day=16), end)
    else:
        lo, hi = start, end
    in_period = F.col("shift_date").between(F.lit(lo), F.lit(hi))
    stats = (priced_shifts(shifts_in_month(shifts, month), jobs)
             .groupBy("user_id")
             .agg(F.sum(F.when(in_period, F.col("hours_worked"))).alias("total_hours"),
                  F.count_distinct(F.when(in_period, F.col("shift_date"))).alias("days_worked"),
                  F.count(F.lit(1)).alias("shift_count")))
    total = F.coalesce("total_hours", F.lit(0).cast("decimal(14,2)"))
    days = F.coalesce("days_worked", F.lit(0).cast("bigint"))
    return (users.select(F.col("uid").alias("user_id")).join(stats, "user_id", "left")
            .select("user_id", total.cast("decimal(14,2)").alias("total_hours"), days.alias("days_worked"),
                    F.when(days > 0, total.cast("double") / days).otherwise(F.lit(0.0)).alias("hours_per_day"),
                    F.coalesce("shift_count", F.lit(0).cast("bigint")).alias("shift_count")))


def _latest_per_job(rows: DataFrame, *extra: str) -> DataFrame:
    """Per job, the first row in (shift_date, clock_in, id) descending order, by
    a max over a struct: partial aggregation, no window."""
    key = F.struct("shift_date", "clock_in", "id", *extra)
    return rows.groupBy("job_id").agg(F.max(key).alias("s"))


def open_shifts(shifts: DataFrame, jobs: DataFrame, month: str) -> DataFrame:
    """For each job, its latest shift of the month that is still open."""
    rows = (shifts_in_month(shifts, month).filter(F.col("clock_out").isNull())
            .join(jobs.select(F.col("id").alias("job_id")), "job_id", "left_semi"))
    return _latest_per_job(rows, "user_id").select(
        "job_id", F.col("s.user_id").alias("user_id"), F.col("s.id").alias("shift_id"),
        F.col("s.shift_date").alias("shift_date"), F.col("s.clock_in").alias("clock_in"))


def latest_shifts(jobs: DataFrame, shifts: DataFrame, month: str) -> DataFrame:
    """For every job, the month's latest shift (open or closed), or nulls."""
    rows = shifts_in_month(shifts, month)
    latest = _latest_per_job(rows, "clock_out")
    return (jobs.select(F.col("id").alias("job_id"), "user_id")
            .join(latest, "job_id", "left")
            .select("job_id", "user_id", F.col("s.id").alias("shift_id"),
                    F.col("s.shift_date").alias("shift_date"), F.col("s.clock_in").alias("clock_in"),
                    F.col("s.clock_out").alias("clock_out"),
                    F.when(F.col("s").isNotNull(), F.col("s.clock_out").isNull()).alias("is_open")))


def salary_descriptions(month: str) -> list[str]:
    """What the salaries of both halves of ``month`` are called in the ledger."""
    start, end = cal.month_bounds(month)
    return [f"Salary received {EM_DASH} {start:%b} {days} {start.year}" for days in (f"1{EN_DASH}15", f"16{EN_DASH}{end.day}")]


def salary_entries(payouts: DataFrame, month: str, as_of) -> DataFrame:
    """Each positive payout of ``month`` as an uncategorised income entry dated
    ``as_of``, labelled with the payout's own month, with a rerun-safe key."""
    first, second = salary_descriptions(month)
    halves = payouts.select(
        "user_id",
        F.explode(F.array(
            F.struct(F.lit(1).alias("half"), F.col("payout_on_16th").alias("amount"),
                     F.lit(first).alias("description")),
            F.struct(F.lit(2).alias("half"), F.col("payout_on_1st_next_month").alias("amount"),
                     F.lit(second).alias("description")))).alias("p"))
    return (halves.filter(F.col("p.amount") > 0)
            .select(F.concat_ws("|", F.col("user_id"), F.lit(month), F.col("p.half").cast("string"))
                    .alias("dedupe_key"),
                    "user_id", F.col("p.half").alias("half"), F.col("p.amount").alias("amount"),
                    F.lit("income").alias("type"), F.lit(None).cast("bigint").alias("category_id"),
                    cal.date_lit(as_of).alias("transaction_date"),
                    F.col("p.description").alias("description")))


def unposted_salary(entries: DataFrame, ledger: DataFrame, month: str) -> DataFrame:
    """Salary entries of ``month`` not yet in the ledger: same user, type income
    and the exact same description means it was posted before."""
    posted = (ledger.filter((F.col("type") == "income") & F.col("description").isin(salary_descriptions(month)))
              .select("user_id", "description").distinct())
    return entries.join(posted, ["user_id", "description"], "left_anti")


def stale_open_shifts(shifts: DataFrame, as_of, stale_days: int = 2) -> DataFrame:
    """Open shifts dated on or before ``as_of`` with their age in days and the
    number of open shifts of the same job (any date)."""
    open_rows = shifts.filter(F.col("clock_out").isNull())
    per_job = open_rows.groupBy("job_id").agg(F.count(F.lit(1)).alias("open_on_job"))
    age = F.datediff(cal.date_lit(as_of), F.col("shift_date"))
    return (open_rows.filter(F.col("shift_date") <= cal.date_lit(as_of))
            .join(per_job, "job_id", "left")
            .select("id", "user_id", "job_id", "shift_date", age.alias("open_days"),
                    "open_on_job", (age >= stale_days).alias("stale")))


def overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Pairs of one user's closed shifts whose worked time overlaps.

    A range self-join done as an equi-join on (user, hour): the shift that
    starts first (by id if they start together) is listed under every clock
    hour it touches (at most 25, as a shift lasts under a day), the other one
    only under the hour of its start.  Every overlapping pair meets exactly
    once, and shifts of different hours are never compared.
    """
    in_m = clock.clock_minute(F.col("clock_in"))
    length = clock.span_minutes(in_m, clock.clock_minute(F.col("clock_out")))
    base = (shifts.select("id", "user_id", "job_id",
                          (F.unix_date("shift_date").cast("bigint") * 1440 + in_m).alias("start"), length.alias("len"))
            .filter(F.col("len") > 0).withColumn("end", F.col("start") + F.col("len")).drop("len"))
    first = (base.select("user_id", *[F.col(c).alias(f"a_{c}") for c in ("id", "job_id", "start", "end")])
             .withColumn("hour", F.explode(F.sequence(F.floor(F.col("a_start") / 60), F.floor((F.col("a_end") - 1) / 60)))))
    second = base.select("user_id", *[F.col(c).alias(f"b_{c}") for c in ("id", "job_id", "start", "end")],
                         F.floor(F.col("start") / 60).alias("hour"))
    pairs = (first.join(second, ["user_id", "hour"])
             .filter((F.struct("a_start", "a_id") < F.struct(F.col("b_start").alias("a_start"), F.col("b_id").alias("a_id")))
                     & (F.col("b_start") < F.col("a_end"))))
    return pairs.select(F.least("a_id", "b_id").alias("shift_id"), F.greatest("a_id", "b_id").alias("other_shift_id"),
                        "user_id", (F.col("a_job_id") == F.col("b_job_id")).alias("same_job"),
                        (F.least("a_end", "b_end") - F.col("b_start")).cast("int").alias("overlap_minutes"))
