"""Values that only nearly fit are refused; a table may be a file or a folder of parts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import calendar, clock
from ledgerloom.operators import analytics
from ledgerloom.streaming.common import file_stream, run_until_caught_up


def test_a_final_newline_is_no_part_of_a_time_or_month(spark):
    row = spark.range(1).select(F.lit("09:00\n").rlike(clock.TIME_PATTERN), F.lit("09:00").rlike(clock.TIME_PATTERN),
                                F.lit("2024-03\n").rlike(calendar.MONTH_TEXT_PATTERN),
                                F.lit("2024-03").rlike(calendar.MONTH_TEXT_PATTERN)).first()
    assert tuple(row) == (False, True, False, True)


def test_constant_spending_has_no_spike(spark):
    rows = [("u", user, Decimal("1.40") if month < 7 or user == 1 else Decimal("1.41"), "expense", dt.datetime(2024, month, 3))
            for user in (1, 2) for month in range(1, 8)]
    ledger = spark.createDataFrame(rows, "user_id string, category_id long, amount decimal(12,2), type string, created_at timestamp_ntz")
    assert [(row.category_id, row.month_start.month) for row in analytics.category_spikes(ledger).collect()] == [(2, 7)]


def test_streams_read_a_folder_like_a_file(spark, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/change_log.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source.repartition(3).write.parquet(f"{folder}/tables/change_log.parquet")
    for number, tables in enumerate((f"{data_root}/sf0.001", f"{folder}/tables")):
        query = (file_stream(spark, tables, "change_log").writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/state{number}").start(f"{folder}/out{number}"))
        run_until_caught_up(query)
        assert spark.read.parquet(f"{folder}/out{number}").count() == source.count()
