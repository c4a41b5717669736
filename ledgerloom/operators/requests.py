"""Raw API request feed: de-duplicate, name routes, parse bodies, and the
field tests that every bulk write shares.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON numbers
as exact decimals and tells an absent key from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import clock
from ledgerloom.functions.text import strip_ws

# Routes of the write API: (method, path pattern, route name); {id} is one path segment.
ROUTES = [
    ("POST", r"^/api/transactions\z", "add_transaction"),
    ("POST", r"^/api/categories\z", "add_category"),
    ("POST", r"^/api/budgets\z", "upsert_budget"),
    ("POST", r"^/api/auth/register\z", "register"),
    ("POST", r"^/api/jobs\z", "add_job"),
    ("PATCH", r"^/api/jobs/([^/]+)\z", "patch_job"),
    ("POST", r"^/api/shifts/clock-in\z", "clock_in"),
    ("PATCH", r"^/api/shifts/([^/]+)/clock-out\z", "clock_out"),
    ("PATCH", r"^/api/shifts/([^/]+)\z", "patch_shift"),
    ("DELETE", r"^/api/shifts/([^/]+)\z", "delete_shift"),
]
NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ID_TEXT = r"^[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_requests(api_requests: DataFrame) -> DataFrame:
    """One row per distinct seq with route, path id, parsed body and flags.

    Redeliveries are identical rows, so any copy stands for the request.
    ``v`` holds the body as VARIANT (null when it does not parse).
    """
    route = F.lit("unknown")
    target = F.lit(None).cast("string")
    for method, pattern, name in reversed(ROUTES):
        hit = (F.col("method") == method) & F.col("path").rlike(pattern)
        route = F.when(hit, F.lit(name)).otherwise(route)
        if "(" in pattern:
            target = F.when(hit, F.regexp_extract("path", pattern, 1)).otherwise(target)
    v = F.expr("try_parse_json(body)")
    is_object = F.coalesce(F.expr("schema_of_variant(try_parse_json(body))").startswith("OBJECT"), F.lit(False))
    deduped = api_requests.dropDuplicates(["seq"])
    parsed = deduped.select("seq", "request_ts", route.alias("route"), "user_id", target.alias("_t"),
                            "body", v.alias("v"), is_object.alias("is_object"))
    return (parsed
            .withColumn("target_id", F.when(F.col("_t").rlike(ID_TEXT), F.expr("try_cast(_t AS BIGINT)")))
            .withColumn("body_ok", F.col("is_object") | ((F.col("route") == "delete_shift") & F.col("body").isNull()))
            .withColumn("body_keys", F.when(F.col("is_object"), F.sort_array(F.expr("json_object_keys(body)")))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("has_token", F.col("user_id").isNotNull())
            .drop("_t", "is_object"))


def parsed_view(parsed: DataFrame) -> DataFrame:
    return parsed.select("seq", "request_ts", "route", "user_id", "target_id", "body_ok", "body_keys", "has_token")


# Field tests.  ``with_fields`` extracts each body field once into plain
# columns (JSON type, text, exact decimal, boolean); the tests below read those
# columns, which keeps the generated code small.

def with_fields(df: DataFrame, *keys: str) -> DataFrame:
    cols = []
    if "_obj" not in df.columns:
        cols.append(F.coalesce(F.expr("schema_of_variant(v)").startswith("OBJECT"), F.lit(False)).alias("_obj"))
    for k in keys:
        if f"_{k}_t" in df.columns:
            continue
        get = f"variant_get(v, '$.{k}')"
        cols += [F.expr(f"schema_of_variant({get})").alias(f"_{k}_t"),
                 F.expr(f"try_variant_get(v, '$.{k}', 'string')").alias(f"_{k}_s"),
                 F.expr(f"try_variant_get(v, '$.{k}', 'decimal(38,10)')").alias(f"_{k}_d"),
                 F.expr(f"try_variant_get(v, '$.{k}', 'boolean')").alias(f"_{k}_b")]
    return df.select("*", *cols)


def is_object() -> Column:
    return F.col("_obj")


def present(key: str) -> Column:
    return F.col(f"_{key}_t").isNotNull()


def is_null(key: str) -> Column:
    return F.coalesce(F.col(f"_{key}_t") == "VOID", F.lit(False))


def vtype(key: str) -> Column:
    return F.col(f"_{key}_t")


def is_string(key: str) -> Column:
    return F.coalesce(vtype(key) == "STRING", F.lit(False))


def is_number(key: str) -> Column:
    return F.coalesce(vtype(key).rlike(NUMERIC_TYPES), F.lit(False))


def is_bool(key: str) -> Column:
    return F.coalesce(vtype(key) == "BOOLEAN", F.lit(False))


def text(key: str) -> Column:
    """The value as text: strings as they are, numbers and booleans printed."""
    return F.col(f"_{key}_s")


def string_value(key: str) -> Column:
    return F.when(is_string(key), text(key))


def number_value(key: str) -> Column:
    """Exact decimal of a JSON number (null for other types)."""
    return F.when(is_number(key), F.col(f"_{key}_d"))


def bool_value(key: str) -> Column:
    return F.when(is_bool(key), F.col(f"_{key}_b"))


def falsy(key: str) -> Column:
    """Absent, null, empty string, false or numeric zero."""
    return (~present(key) | is_null(key) | (is_string(key) & (text(key) == ""))
            | (is_bool(key) & ~F.coalesce(bool_value(key), F.lit(True)))
            | (is_number(key) & (F.coalesce(number_value(key), F.lit(1)) == 0)))


def blank(key: str) -> Column:
    """Absent, null or the empty string."""
    return ~present(key) | is_null(key) | (is_string(key) & (text(key) == ""))


def decimal_of(key: str, allow_space: bool = False, blank_is_zero: bool = False) -> Column:
    """A JSON number, or a string holding a plain decimal number, as an exact
    decimal; null when it is neither."""
    s = string_value(key)
    if allow_space:
        s = strip_ws(s)
    from_text = F.when(F.coalesce(s.rlike(DECIMAL_TEXT), F.lit(False)), s.try_cast("decimal(38,10)"))
    if blank_is_zero:
        from_text = F.when(s == "", F.lit(0).cast("decimal(38,10)")).otherwise(from_text)
    return F.coalesce(number_value(key), from_text)


def cents(value: Column, precision: int = 12) -> Column:
    """Round half away from zero to cents; null when it does not fit."""
    return F.round(value, 2).try_cast(f"decimal({precision},2)")


def id_of(key: str) -> Column:
    """An id given as a whole JSON number or a string of digits; null otherwise."""
    number = number_value(key)
    return F.coalesce(F.when(number == F.floor(number), number.try_cast("bigint")),
                      F.when(F.coalesce(string_value(key).rlike(ID_TEXT), F.lit(False)), string_value(key).try_cast("bigint")))


def date_of(key: str) -> Column:
    """A 'yyyy-MM-dd' string that names a real date, as a date."""
    s = string_value(key)
    return F.when(F.coalesce(s.rlike(DATE_TEXT), F.lit(False)), F.try_to_date(s, "yyyy-MM-dd"))


def time_of(key: str) -> Column:
    """A valid 'HH:mm' or 'HH:mm:ss' string in stored form 'HH:mm:ss'."""
    return clock.to_hhmmss(string_value(key))


def request_date(col: str = "request_ts") -> Column:
    return F.to_date(col)


def request_hhmm(col: str = "request_ts") -> Column:
    """The request clock's 'HH:mm' in stored form."""
    return F.concat(F.date_format(col, "HH:mm"), F.lit(":00"))


def first_failure(*checks: tuple[str, Column]) -> Column:
    """Reason of the first failing check, in order; null when all pass."""
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in checks])


def auth_checks(owner_key: str = "user_id") -> list[tuple[str, Column]]:
    """Token present, body scope matches the token, body is a JSON object."""
    body_owner = text(owner_key)
    foreign = ~falsy(owner_key) & (~is_string(owner_key) | (body_owner != F.col("user_id")))
    return [("unauthorized", F.col("user_id").isNull()),
            ("forbidden", is_object() & foreign),
            ("malformed", ~is_object())]


def outcome(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
