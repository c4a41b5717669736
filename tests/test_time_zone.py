"""Results do not depend on the session time zone: timestamps are wall-clock
values without a zone, and all arithmetic on them avoids zone conversion."""

from __future__ import annotations

import pytest

from ledgerloom.plans import jobs
from tests.compare import normalize_rows
from tests.helpers import folder

QUERIES = ["activity_feed", "double_posted_entries", "pay_cycle_calendar", "running_balance", "month_summary",
           "monthly_trend", "mart_pay_cycle", "live_totals_stream"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_another_zone(spark, data_root, name):
    path = folder(data_root, "odd")
    job = getattr(jobs, name)
    utc = normalize_rows(tuple(r) for r in job(spark, path).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = normalize_rows(tuple(r) for r in job(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
