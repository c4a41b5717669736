"""Row history: every version a row has had, from its snapshot and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import clock
from ledgerloom.operators.changes import distinct_changes


def row_versions(snapshot: DataFrame, change_log: DataFrame, source_table: str) -> DataFrame:
    """One row per version of each row of ``snapshot``, or made by the feed.

    Adds version (from 1 per id), change_id and valid_from (the change that
    began it, null for snapshot rows) and valid_to (when the next change ended
    it, null if none did) to the snapshot's columns, which have the values of that
    time.  Every INSERT or UPDATE begins a version and every DELETE ends one;
    after a DELETE nothing of the old row is kept.  The versions that haven't
    ended are the table after the whole feed.

    Rows that no change names pass by the sort: only the changed ids and their
    snapshot rows are put in order.  Both kinds of rows are told apart by joins over
    the same rows and columns, so that Spark sends the snapshot only once.
    """
    changes = distinct_changes(change_log, source_table)
    columns = [field for field in snapshot.schema.fields if field.name != "id"]
    changed = (change_log.filter(F.col("source_table") == source_table)
               .select(F.col("source_id").cast("bigint").alias("id")).filter("id is not null").distinct())
    named = snapshot.filter("id is not null")
    nothing = {"version": F.lit(1), "change_id": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp_ntz"),
               "valid_to": F.lit(None).cast("timestamp_ntz")}
    names = ["id", *nothing, *[field.name for field in columns]]
    unchanged = (named.join(changed, "id", "left_anti").unionByName(snapshot.filter("id is null"))
                 .withColumns(nothing).select(*names))

    def given(field) -> F.Column:
        """The value a change sets, in a struct that is null when the change doesn't name the column."""
        path = f"$.{field.name}"
        value = F.expr(f"try_variant_get(v, '{path}', '{field.dataType.simpleString()}')")
        return F.when(F.expr(f"variant_get(v, '{path}')").isNotNull(), F.struct(value.alias("value")))

    began = named.join(changed, "id").select(
        "id", nothing["change_id"].alias("change_id"), nothing["valid_from"].alias("valid_from"), F.lit(False).alias("_ends"),
        *[F.struct(F.col(field.name).alias("value")).alias(field.name) for field in columns])
    later = changes.select(
        F.col("key").alias("id"), F.col("id").alias("change_id"), F.col("ts").alias("valid_from"), (F.col("op") == "DELETE").alias("_ends"),
        *[F.when(F.col("op") != "DELETE", given(field)).alias(field.name) for field in columns])
    order = [F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    along = Window.partitionBy("id").orderBy(*order)
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_life = Window.partitionBy("id", "_life").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = (began.unionByName(later)
                .withColumns({"version": F.sum((~F.col("_ends")).cast("int")).over(so_far).cast("int"),
                              "_life": F.sum(F.col("_ends").cast("int")).over(so_far),
                              "valid_to": F.lead("valid_from").over(along)})
                .withColumns({field.name: F.last(field.name, ignorenulls=True).over(in_life)["value"] for field in columns})
                .filter(~F.col("_ends")).select(*names))
    return unchanged.unionByName(versions)


def earnings_at_past_rates(shifts: DataFrame, job_versions: DataFrame) -> DataFrame:
    """Every shift priced at its job's rate when it began, and at the job's rate now.

    ``job_versions`` comes from :func:`row_versions`.  A shift begins on its
    date at its clock-in, or at midnight if that can't be read.  At most one version
    of a job holds at a time, so the join keeps one row per shift.
    """
    begins = F.concat_ws(" ", F.col("shift_date").cast("string"),
                         F.when(clock.is_valid_time(F.col("clock_in")), F.col("clock_in")).otherwise("00:00"))
    priced = shifts.select("id", "user_id", "job_id", "shift_date", clock.shift_hours(F.col("clock_in"), F.col("clock_out")).alias("hours_worked"),
                           F.when(F.col("shift_date").isNotNull(), begins).cast("timestamp_ntz").alias("_begins"))
    then = job_versions.select(F.col("id").alias("_job"), "valid_from", "valid_to", F.col("hourly_rate").alias("rate_then"))
    now = job_versions.filter(F.col("valid_to").isNull()).select(F.col("id").alias("job_id"), F.col("hourly_rate").alias("rate_now"))
    held = ((F.col("job_id") == F.col("_job")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_begins")))
            & (F.col("valid_to").isNull() | (F.col("_begins") < F.col("valid_to"))))
    return (priced.join(then, held, "left").join(now, "job_id", "left")
            .select("id", "user_id", "job_id", "shift_date", "hours_worked", "rate_then", "rate_now",
                    clock.rounded_pay(F.col("hours_worked"), F.col("rate_then")).alias("earned"),
                    clock.rounded_pay(F.col("hours_worked"), F.col("rate_now")).alias("repriced")))
