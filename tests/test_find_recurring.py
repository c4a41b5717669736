"""Planted series are found with their cadence, irregular spending isn't (all entries are made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerloom.functions.calendar import add_months
from ledgerloom.operators.recurring import find_recurring
from ledgerloom.sources.schemas import SCHEMAS

AS_OF = dt.date(2024, 12, 31)


def series(start, days=0, months=0, leave_out=(), late=()):
    dates, k = [], 0
    while True:
        day = start + dt.timedelta(days=k * days) if days else add_months(start, k * months)
        if day > AS_OF:
            return dates
        if k not in leave_out:
            dates.append(day + dt.timedelta(days=2 if k in late else 0))
        k += 1


def find(spark, planted, known=()):
    """planted: description, type, category, amount, dates."""
    rows, number = [], 0
    for text, kind, category, amount, dates in planted:
        for k, day in enumerate(dates):
            number += 1
            rows.append((number, "u", category, Decimal(amount) + k % 3 * (text is not None), text and f"{text} {k}".title() if k % 2 else text, kind, day, None))
    ledger = spark.createDataFrame(rows + rows[:5], SCHEMAS["ledger_entries"])
    recurring = spark.createDataFrame([(i, "u", None, Decimal(1), "monthly", AS_OF, text, "expense", False) for i, text in enumerate(known)],
                                      SCHEMAS["recurring_txns"])
    return find_recurring(ledger, recurring, AS_OF).collect()


def test_planted_series_are_found(spark):
    chance = random.Random(1)
    scattered = [("coffee", "expense", 1, 3, sorted({dt.date(2024, 1, 1) + dt.timedelta(days=chance.randrange(360)) for _ in range(60)})),
                 ("books", "expense", 1, 30, sorted(dt.date(2023, 1, 1) + dt.timedelta(days=chance.randrange(700)) for _ in range(9))),
                 ("every day", "expense", 1, 3, [dt.date(2024, 6, 1) + dt.timedelta(days=k) for k in range(200)])]
    planted = [("gym", "expense", 1, 10, series(dt.date(2024, 7, 1), days=7, leave_out=[4])),
               ("cleaner", "expense", 1, 40, series(dt.date(2024, 5, 3), days=14)),
               ("rent", "expense", 2, 800, series(dt.date(2023, 12, 31), months=1, leave_out=[5])),
               ("loan", "expense", 2, 55, series(dt.date(2024, 1, 6), months=1, late=[2, 7])),
               ("water", "expense", 2, 90, series(dt.date(2023, 2, 10), months=3)),
               ("insurance", "expense", None, 300, series(dt.date(2021, 3, 1), months=12)),
               ("pay", "income", None, 2000, series(dt.date(2024, 3, 28), months=1)),
               (None, "expense", 7, 15, series(dt.date(2024, 2, 29), months=1)),
               ("old club", "expense", 1, 20, series(dt.date(2023, 1, 5), months=1)[:12]),
               ("phone plan", "expense", 1, 25, series(dt.date(2024, 1, 20), months=1))]
    found = {(row.description or "").lower().rstrip("0123456789 "): row for row in find(spark, planted + scattered, known=["Phone  PLAN #4"])}
    assert {text: (row.cadence, row.missed, row.next_due_date) for text, row in found.items()} == {
        "gym": ("weekly", 1, dt.date(2025, 1, 6)), "cleaner": ("biweekly", 0, dt.date(2025, 1, 10)), "rent": ("monthly", 1, dt.date(2025, 1, 31)),
        "loan": ("monthly", 0, dt.date(2025, 1, 6)), "water": ("quarterly", 0, dt.date(2025, 2, 10)), "insurance": ("yearly", 0, dt.date(2025, 3, 1)),
        "pay": ("monthly", 0, dt.date(2025, 1, 28)), "": ("monthly", 0, dt.date(2025, 1, 29))}
    assert found["rent"].on_time == 1.0 and found["rent"].occurrences == 12


def test_empty_tables(spark):
    assert find(spark, []) == []
