"""Explicit schemas of every input table.  Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.DateType(), T.TimestampNTZType())

SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(("uid", S), ("email", S), ("display_name", S), ("created_at", TS)),
    "categories": _struct(("id", L), ("user_id", S), ("name", S), ("type", S),
                          ("color", S), ("created_at", TS)),
    "ledger_entries": _struct(("id", L), ("user_id", S), ("category_id", L), ("amount", MONEY),
                              ("description", S), ("type", S), ("transaction_date", D),
                              ("created_at", TS)),
    "budgets": _struct(("id", L), ("user_id", S), ("category_id", L), ("amount", MONEY),
                       ("month", S), ("created_at", TS)),
    "jobs": _struct(("id", L), ("user_id", S), ("name", S), ("hourly_rate", RATE),
                    ("is_active", B), ("created_at", TS)),
    "shifts": _struct(("id", L), ("user_id", S), ("job_id", L), ("shift_date", D),
                      ("clock_in", S), ("clock_out", S), ("created_at", TS), ("updated_at", TS)),
    "category_templates": _struct(("ordinal", I), ("name", S), ("type", S), ("color", S),
                                  ("kind", S)),
    "api_requests": _struct(("seq", L), ("request_ts", TS), ("method", S), ("path", S),
                            ("user_id", S), ("body", S)),
    "recurring_txns": _struct(("id", L), ("user_id", S), ("category_id", L), ("amount", MONEY),
                              ("cadence", S), ("next_due_date", D), ("description", S),
                              ("type", S), ("active", B)),
    "change_log": _struct(("id", L), ("source_table", S), ("source_id", S), ("op", S),
                          ("payload", S), ("ts", TS)),
}

# The six tables of the application database, in dependency order.
APP_TABLES = ("users", "categories", "ledger_entries", "budgets", "jobs", "shifts")

# Key column of each application table.
KEYS = {"users": "uid", "categories": "id", "ledger_entries": "id", "budgets": "id",
        "jobs": "id", "shifts": "id"}
