"""Spending analytics: straight-line forecasts, budget risk, unusual entries
(exact and approximate), category spikes and approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions.joins import join_null_safe, with_group_values
from ledgerloom.functions.medians import exact_median
from ledgerloom.functions.text import normalize_name

EXPENSE = "expense"
MAD_SCALE = 0.6745  # makes the median absolute deviation comparable to a standard deviation


def _expenses(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("type") == EXPENSE)


def spend_forecast(ledger: DataFrame, target_month: str) -> DataFrame:
    """Least-squares line over the six monthly expense totals before
    ``target_month`` per (user, category), evaluated one month ahead.

    With x fixed at 0..5 the fit reduces to two sums: slope =
    sum((x - 2.5) * y) / 17.5 and intercept = mean(y) - 2.5 * slope, so the
    whole fit is one grouped aggregation.
    """
    start, _ = cal.month_bounds(target_month)
    first = cal.add_months(start, -6)
    monthly = (_expenses(ledger)
               .filter(F.col("category_id").isNotNull()
                       & (F.col("created_at") >= cal.day_start(first))
                       & (F.col("created_at") < cal.day_start(start)))
               .groupBy("user_id", "category_id",
                        F.months_between(cal.month_start("created_at"), F.lit(first)).cast("int").alias("x"))
               .agg(F.sum("amount").alias("y")))
    fit = (monthly.groupBy("user_id", "category_id")
           .agg(F.sum((F.col("x") - F.lit(2.5).cast("decimal(2,1)")) * F.col("y")).alias("sxy"),
                F.sum("y").alias("sy"), F.count(F.lit(1)).cast("int").alias("months_with_spend")))
    slope = F.col("sxy").cast("double") / F.lit(17.5)
    intercept = F.col("sy").cast("double") / F.lit(6.0) - F.col("slope") * F.lit(2.5)
    return (fit.withColumn("slope", slope).withColumn("intercept", intercept)
            .select("user_id", "category_id", "slope", "intercept",
                    F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.lit(6.0)).alias("forecast"),
                    "months_with_spend"))


def forecast_backtest(ledger: DataFrame) -> DataFrame:
    """How far ``spend_forecast`` was off in every month of the history, next
    to simply repeating the month before.

    The monthly totals of a user and category are read in order, each with the
    six before it.  From a month with spending on, up to the next one, these are all
    that a forecast may use, so none sees its own month or a later one.
    """
    spent = _expenses(ledger).filter(F.col("created_at").isNotNull())
    first, last = spent.agg(cal.month_start(F.min("created_at")), cal.month_start(F.max("created_at"))).first()
    # Months are numbered from the first one.
    number = F.months_between(cal.month_start("created_at"), F.lit(first)).cast("int")
    monthly = (spent.filter(F.col("category_id").isNotNull())
               .groupBy("user_id", "category_id", number.alias("_month")).agg(F.sum("amount").alias("y")))
    along = Window.partitionBy("user_id", "category_id").orderBy("_month")
    final = F.months_between(F.lit(last), F.lit(first)).cast("int")
    used = (monthly.select("_month", F.collect_list(F.struct("_month", "y")).over(along.rowsBetween(-6, 0)).alias("_recent"),
                           F.least(F.col("_month") + 6, F.lead("_month").over(along) - 1, final).alias("_until"))
            .withColumn("_from", F.greatest("_month", F.lit(6))).filter(F.col("_from") <= F.col("_until"))
            .select("_recent", F.explode(F.sequence("_from", "_until")).alias("_target")))

    def total(least: int, most: int, weight=lambda ahead: F.lit(1)) -> Column:
        """Weighted sum of the totals from ``least`` to ``most`` months before the target."""
        def add(found: Column, one: Column) -> Column:
            ahead = F.col("_target") - one["_month"]
            return F.when(ahead.between(least, most), found + weight(ahead) * one["y"]).otherwise(found).cast("decimal(32,3)")
        return F.aggregate("_recent", F.lit(0).cast("decimal(32,3)"), add)

    fits = (used.filter(F.exists("_recent", lambda one: (F.col("_target") - one["_month"]).between(1, 6)))
            .select(F.add_months(F.lit(first), F.col("_target")).alias("month_start"),
                    total(1, 6, lambda ahead: F.lit(3.5).cast("decimal(2,1)") - ahead).alias("sxy"), total(1, 6).alias("sy"),
                    total(0, 0).cast("decimal(22,2)").alias("actual"), total(1, 1).cast("decimal(22,2)").alias("previous")))
    slope = F.col("sxy").cast("double") / 17.5
    forecast = F.greatest(F.lit(0.0), F.col("sy").cast("double") / 6.0 - slope * 2.5 + slope * 6.0)
    tested = fits.select("month_start", "actual", "previous", forecast.alias("forecast"))
    actual = F.col("actual").cast("double")
    errors = tested.select("month_start", F.explode(F.array(
        F.struct(F.lit(False).alias("naive"), F.abs(F.col("forecast") - actual).alias("error")),
        F.struct(F.lit(True).alias("naive"), F.abs(F.col("previous") - F.col("actual")).cast("double").alias("error")))).alias("e")).select("month_start", "e.*")
    medians = exact_median(errors, ["month_start", "naive"], "error").groupBy("month_start").agg(
        F.max(F.when(~F.col("naive"), F.col("median"))).alias("median_error"),
        F.max(F.when(F.col("naive"), F.col("median"))).alias("naive_median_error"))
    return (tested.groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.sum("forecast").alias("forecast_total"),
                 F.sum("actual").cast("decimal(32,2)").alias("actual_total"))
            .join(medians, "month_start"))


def forecast_budget_risk(budgets: DataFrame, forecast: DataFrame, target_month: str) -> DataFrame:
    """Budgets of ``target_month`` (exact text) with the forecast spend."""
    f = forecast.select("user_id", "category_id", "forecast")
    target = F.col("amount").cast("double")
    fc = F.coalesce(F.col("forecast"), F.lit(0.0))
    return (budgets.filter(F.col("month") == target_month)
            .join(f, ["user_id", "category_id"], "left")
            .select("id", "user_id", "category_id", target.alias("target"), fc.alias("forecast"),
                    (target - fc).alias("headroom"), (fc > target).alias("at_risk")))


def _exact_median(whole: Column) -> Column:
    """Median of whole numbers that are even: the mean of the two middle ones is whole, too."""
    return F.percentile(whole, 0.5).cast("long")


def _groups(ledger: DataFrame) -> DataFrame:
    return _expenses(ledger).select("id", "user_id", "category_id", "amount")


def unusual_transactions(ledger: DataFrame, min_group: int = 5) -> DataFrame:
    """Expense entries whose robust z-score 0.6745 * (x - median) / MAD
    exceeds 3.5 in absolute value, per (user, category) of at least
    ``min_group`` entries; exact medians.  Null categories form one group
    per user (grouping treats nulls as equal).

    Amounts count in quarters of a cent, in which both medians are whole.  A
    group's state holds a count for each of its different amounts, not its rows.
    """
    keys = ["user_id", "category_id"]
    quarters = 400
    entries = _groups(ledger).withColumn("x", (F.col("amount") * quarters).cast("long"))
    middle = (entries.groupBy(*keys).agg(_exact_median(F.col("x")).alias("m"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= min_group).drop("n"))
    spread = (join_null_safe(entries, middle, keys).groupBy(*keys)
              .agg(F.first("m").alias("m"), _exact_median(F.abs(F.col("x") - F.col("m"))).alias("mad"))
              .filter(F.col("mad") != 0))
    median, mad = F.col("m") / quarters, F.col("mad") / quarters
    score = F.lit(MAD_SCALE) * ((F.col("x") - F.col("m")) / quarters) / mad
    return (join_null_safe(entries, spread, keys)
            .select("id", *keys, "amount", median.alias("median"), mad.alias("mad"), score.alias("score"))
            .filter(F.abs("score") > 3.5))


def _approx_median(col: Column, accuracy: int) -> Column:
    """Mean of the approximate lower and upper middle values (exact while the
    sketch holds every value of a small group)."""
    mids = F.percentile_approx(col, [0.5, 0.5 + 1e-9], accuracy)
    return (mids.getItem(0) + mids.getItem(1)) / 2


def approx_unusual_transactions(ledger: DataFrame, min_group: int = 5, accuracy: int = 10000) -> DataFrame:
    """The unusual-entry scan with median and MAD from mergeable quantile
    sketches (bounded memory per group, partial aggregation before the
    shuffle) instead of exact ranks."""
    entries = _groups(ledger)
    keys = ["user_id", "category_id"]
    amount = F.col("amount").cast("double")
    med = entries.groupBy(*keys).agg(_approx_median(amount, accuracy).alias("m"),
                                     F.count(F.lit(1)).alias("n"))
    devs = join_null_safe(entries, med.filter(F.col("n") >= min_group), keys).select(
        *keys, "m", "n", F.abs(amount - F.col("m")).alias("dev"))
    stats = devs.groupBy(*keys).agg(F.first("m").alias("m"), F.first("n").alias("n"),
                                    _approx_median(F.col("dev"), accuracy).alias("mad"))
    entries = entries.withColumn("amount_d", amount)
    score = F.lit(MAD_SCALE) * (F.col("amount_d") - F.col("m")) / F.col("mad")
    return (join_null_safe(entries, stats, keys)
            .filter(F.col("mad") != 0)
            .filter(F.abs(score) > 3.5)
            .select("id", "user_id", "category_id", "amount"))


def category_spikes(ledger: DataFrame, window: int = 3, sigmas: float = 2.0) -> DataFrame:
    """Months where a (user, category)'s spend exceeds the mean plus two
    population standard deviations of the previous three months (zero-filled
    between the pair's first and last month)."""
    monthly = (_expenses(ledger).filter(F.col("created_at").isNotNull() & F.col("category_id").isNotNull())
               .groupBy("user_id", "category_id", cal.month_start("created_at").alias("month_start"))
               .agg(F.sum("amount").alias("amount")))
    keys = ["user_id", "category_id"]
    months = (monthly.groupBy(*keys).agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
              .select(*keys, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")))
    filled = months.join(monthly, keys + ["month_start"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0).cast("decimal(22,2)")))
    prev = Window.partitionBy(*keys).orderBy("month_start").rowsBetween(-window, -1)
    x = F.col("amount").cast("double")
    # Compared in whole cents, multiplied out, as means and roots of doubles are inexact.
    cents = (F.col("amount") * 100).cast("decimal(18,0)")
    total = F.sum(cents).over(prev).cast("decimal(18,0)")
    above = (cents * window - total).cast("decimal(18,0)")
    spread = (F.sum(cents * cents).over(prev) * window - total * total).cast("decimal(38,0)")
    stats = filled.select("*", F.count(F.lit(1)).over(prev).alias("k"), F.avg(x).over(prev).alias("trailing_mean"),
                          F.stddev_pop(x).over(prev).alias("trailing_std"),
                          ((above > 0) & (above * above * 100 > spread * int(100 * sigmas * sigmas))).alias("spike"))
    return (stats.filter((F.col("k") == window) & (F.col("amount") > 0) & F.col("spike"))
            .select("user_id", "category_id", "month_start", "amount", "trailing_mean", "trailing_std"))


def approx_amount_quantiles(ledger: DataFrame, categories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentile of expense amounts per normalised
    category name, from mergeable quantile sketches (rank error about
    1/accuracy of the group size)."""
    names = categories.select(F.col("id").alias("category_id"), normalize_name(F.col("name")).alias("name"))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (_expenses(ledger).join(names, "category_id", "inner")
            .groupBy("name").agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("name", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_active_users(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per month from HyperLogLog++ sketches."""
    return (ledger.filter(F.col("created_at").isNotNull())
            .groupBy(cal.month_start("created_at").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.approx_count_distinct("user_id", rsd).alias("active_users")))


def approx_top_descriptions(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised descriptions.  Counting is a plain
    grouped count (map-side combined, so a frequent description costs one
    partial row per partition) and the top-k is taken per partition before
    the final merge; the counts are therefore exact, well inside the allowed
    error."""
    desc = normalize_name(F.col("description"))
    return (ledger.select(desc.alias("description")).filter(F.length("description") > 0)
            .groupBy("description").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("description")).limit(k))
