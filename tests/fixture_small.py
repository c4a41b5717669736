"""A small hand-built set of tables with known answers (made up for the tests).

as_of = 2024-03-20, selected month 2024-03; users u1, u2, u3 (u3 has no rows).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerloom.sources.schemas import SCHEMAS

AS_OF = dt.date(2024, 3, 20)
MONTH = "2024-03"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def tables(spark) -> dict:
    users = [("u1", "u1@example.test", "One", ts("2023-01-01 00:00:00")),
             ("u2", "u2@example.test", None, ts("2023-01-01 00:00:00")),
             ("u3", "u3@example.test", "  ", None)]
    categories = [(1, "u1", "Food", "expense", "#111111", None), (2, "u1", "Bills", "expense", None, None),
                  (3, "u1", "Salary", "income", "#333333", None), (4, "u1", "Food", "expense", "#444444", None),
                  (5, "u2", "Food", "expense", "#555555", None)]
    ledger = [
        (1, "u1", 3, D("1000.00"), "pay", "income", day("2024-01-05"), ts("2024-01-05 09:00:00")),
        (2, "u1", 1, D("40.00"), None, "expense", day("2024-02-15"), ts("2024-02-15 23:59:59")),
        (3, "u1", 2, D("60.00"), "power", "expense", day("2024-02-16"), ts("2024-02-16 00:00:00")),
        (4, "u1", 1, D("25.50"), "groceries", "expense", day("2024-02-28"), ts("2024-03-01 08:00:00")),
        (5, "u1", None, D("10.00"), "", "expense", day("2024-03-02"), ts("2024-03-02 12:00:00")),
        (6, "u1", 3, D("800.00"), "pay", "income", day("2024-03-15"), ts("2024-03-15 12:00:00")),
        (7, "u1", 4, D("4.50"), "snack", "expense", day("2024-03-18"), ts("2024-03-18 12:00:00")),
        (8, "u2", 5, D("20.00"), "lunch", "expense", day("2024-01-31"), ts("2024-01-31 10:00:00")),
        (9, "u2", None, D("50.00"), None, "income", day("2024-03-10"), ts("2024-03-10 12:00:00")),
    ]
    budgets = [(1, "u1", 1, D("100"), "2024-03", None), (2, "u1", 1, D("30"), "2024-02", None),
               (3, "u1", 2, D("80"), "2024-03", None), (4, "u1", 2, D("80"), "2024-2", None)]
    jobs = [(1, "u1", "Cafe", D("10.35"), True, ts("2023-05-01 00:00:00")),
            (2, "u1", "Depot", D("20.00"), False, ts("2023-06-01 00:00:00"))]
    shifts = [(1, "u1", 1, day("2024-03-07"), "09:00:00", "09:30:59", None, None),
              (2, "u1", 1, day("2024-03-08"), "09:00:00", "09:30:00", None, None),
              (3, "u1", 2, day("2024-03-15"), "22:00:00", "06:00:00", None, None),
              (4, "u1", 2, day("2024-03-16"), "09:00:00", "09:20:00", None, None),
              (5, "u1", 2, day("2024-03-16"), "12:00:00", "12:00:00", None, None),
              (6, "u1", 1, day("2024-03-19"), "08:00:00", None, None, None)]
    templates = [(i + 1, n, t, c, "default") for i, (n, t, c) in enumerate(
        [("Food", "expense", "#000001"), ("Transport", "expense", "#000002"), ("Salary", "income", "#000003")])]
    templates += [(4, "Takeouts", None, None, "preset"), (5, "Luxury", None, None, "preset")]
    rows = {"users": users, "categories": categories, "ledger_entries": ledger, "budgets": budgets,
            "jobs": jobs, "shifts": shifts, "category_templates": templates}
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
