"""The backtest equals forecasts made month by month, and exact medians equal plain ones."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from ledgerloom.functions.calendar import add_months
from ledgerloom.functions.medians import exact_median
from ledgerloom.operators import analytics
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import read_table
from tests.helpers import folder


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_monthly_forecasts(spark, data_root, name):
    ledger = read_table(spark, folder(data_root, name), "ledger_entries").cache()
    totals, months = defaultdict(int), set()
    for row in ledger.filter("type = 'expense' AND created_at IS NOT NULL").collect():
        month = row.created_at.date().replace(day=1)
        totals[row.user_id, row.category_id, month] += row.amount
        months.add(month)
    got = {row.month_start: row for row in analytics.forecast_backtest(ledger).collect()}
    month, tested = add_months(min(months), 6), 0
    while month <= max(months):
        forecasts = analytics.spend_forecast(ledger, f"{month:%Y-%m}").collect()
        if forecasts:
            actual = [totals.get((f.user_id, f.category_id, month), 0) for f in forecasts]
            before = [totals.get((f.user_id, f.category_id, add_months(month, -1)), 0) for f in forecasts]
            row = got[month]
            assert (row.forecasts, row.actual_total) == (len(forecasts), sum(actual))
            assert row.forecast_total == pytest.approx(sum(f.forecast for f in forecasts))
            assert row.median_error == pytest.approx(statistics.median(abs(f.forecast - float(a)) for f, a in zip(forecasts, actual)))
            assert row.naive_median_error == pytest.approx(float(statistics.median(abs(b - a) for a, b in zip(actual, before))))
            tested += 1
        month = add_months(month, 1)
    assert tested == len(got) > 10


def test_empty_ledger(spark):
    assert analytics.forecast_backtest(spark.createDataFrame([], SCHEMAS["ledger_entries"])).count() == 0


def test_exact_medians(spark):
    chance = random.Random(1)
    groups = {key: [round(chance.choice([0.0, 1.0, 5.5, chance.random() * 20]), chance.randrange(4)) for _ in range(size)]
              for key, size in enumerate([1, 2, 3, 4, 50, 51, 500])}
    rows = spark.createDataFrame([(key, value) for key, values in groups.items() for value in values], "k int, x double")
    assert {r.k: r.median for r in exact_median(rows, ["k"], "x").collect()} == pytest.approx(
        {key: statistics.median(values) for key, values in groups.items()})
