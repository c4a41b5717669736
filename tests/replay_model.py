"""A one-request-at-a-time model of the write routes, in plain Python.

It applies requests in seq order to dictionaries, exactly as a server
handling them one by one would, and serves as the brute-force reference for
the bulk Spark operators.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

# Unicode White_Space characters, as Python code points.
WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TIME_TEXT = re.compile(r"^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$")
DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
ABSENT = object()


def parse(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get(b, k):
    return b.get(k, ABSENT) if b is not None else ABSENT


def is_num(x):
    return isinstance(x, (int, Decimal)) and not isinstance(x, bool)


def falsy(x):
    return x is ABSENT or x is None or x == "" or x is False or (is_num(x) and x == 0)


def blank(x):
    return x is ABSENT or x is None or x == ""


def text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return json.dumps(x)
    return None if x is ABSENT or x is None else str(x)


def decimal_of(x, allow_space=False, blank_zero=False):
    if is_num(x):
        return Decimal(x)
    if isinstance(x, str):
        s = x.strip(WS) if allow_space else x
        if blank_zero and s == "":
            return Decimal(0)
        if DECIMAL_TEXT.match(s):
            return Decimal(s)
    return None


def cents(d, digits=12):
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** (digits - 2) else None


def date_of(x):
    if isinstance(x, str) and DATE_TEXT.match(x):
        try:
            return dt.date.fromisoformat(x)
        except ValueError:
            return None
    return None


def time_of(x):
    if isinstance(x, str) and TIME_TEXT.match(x):
        return x if len(x) == 8 else x + ":00"
    return None


def id_of(x):
    if is_num(x) and Decimal(x) == int(x):
        return int(x)
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x):
        return int(x)
    return None


def auth(r, b, owner="user_id"):
    if r["user_id"] is None:
        return "unauthorized"
    o = get(b, owner)
    if b is not None and not falsy(o) and (not isinstance(o, str) or o != r["user_id"]):
        return "forbidden"
    if b is None:
        return "malformed"
    return None


def add_transaction(r, b, category_ids):
    reason = auth(r, b)
    amount = decimal_of(get(b, "amount"))
    typ = get(b, "type")
    cat = get(b, "category_id")
    cat_id = None if falsy(cat) else (id_of(cat) if id_of(cat) is not None else -1)
    if reason:
        return reason, None
    if falsy(get(b, "amount")) or falsy(typ):
        return "missing_field", None
    if amount is None or amount == 0 or cents(amount) is None:
        return "invalid_amount", None
    if typ not in ("income", "expense"):
        return "invalid_type", None
    if cat_id is not None and cat_id not in category_ids:
        return "unknown_category", None
    td = get(b, "transaction_date")
    if not blank(td) and date_of(td) is None:
        return "invalid_date", None
    desc = get(b, "description")
    return None, dict(user_id=r["user_id"], category_id=cat_id, amount=cents(amount),
                      description=None if blank(desc) else text(desc), type=typ,
                      transaction_date=r["request_ts"].date() if blank(td) else date_of(td))


def route_of(method: str, path: str) -> str:
    seg = path.split("/")
    if method == "POST":
        return {"/api/transactions": "add_transaction", "/api/categories": "add_category",
                "/api/budgets": "upsert_budget", "/api/auth/register": "register", "/api/jobs": "add_job",
                "/api/shifts/clock-in": "clock_in"}.get(path, "unknown")
    if method == "PATCH" and len(seg) == 4 and seg[:3] == ["", "api", "jobs"]:
        return "patch_job"
    if method == "PATCH" and len(seg) == 5 and seg[:3] == ["", "api", "shifts"] and seg[4] == "clock-out":
        return "clock_out"
    if method == "PATCH" and len(seg) == 4 and seg[:3] == ["", "api", "shifts"]:
        return "patch_shift"
    if method == "DELETE" and len(seg) == 4 and seg[:3] == ["", "api", "shifts"]:
        return "delete_shift"
    return "unknown"


def run(requests: list[dict], tables: dict, only: str | None = None) -> dict:
    """Replay in seq order (only one route's requests when ``only`` is given,
    each route starting from the given tables); outcomes per route by seq."""
    if only is not None:
        requests = [r for r in requests if route_of(r["method"], r["path"]) == only]
    reqs = sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"])
    category_ids = {c["id"] for c in tables["categories"]}
    jobs = {j["id"]: dict(j) for j in tables["jobs"]}
    shifts = {s["id"]: dict(s) for s in tables["shifts"]}
    users = {u["uid"]: dict(u) for u in tables["users"]}
    emails = {u["email"] for u in tables["users"]}
    budget_keys = {(b["user_id"], b["category_id"], b["month"]) for b in tables["budgets"]}
    out = {k: {} for k in ("add_transaction", "add_category", "upsert_budget", "register", "add_job",
                           "patch_job", "clock_in", "clock_out", "patch_shift", "delete_shift")}
    open_jobs = {s["job_id"] for s in tables["shifts"] if s["clock_out"] is None}
    deleted = set()
    for r in reqs:
        m, p = r["method"], r["path"]
        b = parse(r["body"])
        seg = p.split("/")
        if m == "POST" and p == "/api/transactions":
            out["add_transaction"][r["seq"]] = add_transaction(r, b, category_ids)
        elif m == "POST" and p == "/api/categories":
            reason = auth(r, b)
            if not reason:
                if blank(get(b, "name")) or blank(get(b, "type")):
                    reason = "missing_field"
                elif get(b, "type") not in ("income", "expense"):
                    reason = "invalid_type"
                elif len(text(get(b, "name"))) > 100 or (not blank(get(b, "color")) and len(text(get(b, "color"))) > 7):
                    reason = "too_long"
            val = None if reason else dict(name=text(get(b, "name")), type=get(b, "type"),
                                           color="#5B8FF9" if blank(get(b, "color")) else text(get(b, "color")))
            out["add_category"][r["seq"]] = (reason, val)
        elif m == "POST" and p == "/api/budgets":
            reason = auth(r, b)
            amount = decimal_of(get(b, "amount"))
            cat = id_of(get(b, "category_id"))
            month = text(get(b, "month"))
            if not reason:
                if falsy(get(b, "category_id")) or falsy(get(b, "amount")) or falsy(get(b, "month")):
                    reason = "missing_field"
                elif amount is None or amount == 0 or cents(amount) is None:
                    reason = "invalid_amount"
                elif cat not in category_ids:
                    reason = "unknown_category"
                elif len(month) > 7:
                    reason = "too_long"
            val = None
            if not reason:
                key = (r["user_id"], cat, month)
                val = dict(amount=cents(amount), effect="updated" if key in budget_keys else "inserted")
                budget_keys.add(key)
            out["upsert_budget"][r["seq"]] = (reason, val)
        elif m == "POST" and p == "/api/auth/register":
            reason = auth(r, b, "uid")
            email = text(get(b, "email"))
            if not reason:
                if blank(get(b, "email")):
                    reason = "missing_field"
                elif len(email) > 255:
                    reason = "too_long"
            val = None
            if not reason:
                name = get(b, "displayName")
                name = None if blank(name) else text(name)
                uid = r["user_id"]
                if uid in users:
                    users[uid]["display_name"] = name
                    val = dict(email=users[uid]["email"], display_name=name, is_new=False)
                elif email in emails:
                    reason = "email_taken"
                else:
                    users[uid] = dict(uid=uid, email=email, display_name=name)
                    emails.add(email)
                    val = dict(email=email, display_name=name, is_new=True)
            out["register"][r["seq"]] = (reason, val)
        elif m == "POST" and p == "/api/jobs":
            reason = auth(r, b)
            name, rate_raw = get(b, "name"), get(b, "hourly_rate")
            rate = decimal_of(rate_raw, True, True)
            if not reason:
                if blank(name) or not isinstance(name, str) or rate_raw is ABSENT or rate_raw is None:
                    reason = "missing_field"
                elif rate is None or rate < 0 or cents(rate, 10) is None:
                    reason = "invalid_rate"
                elif len(name.strip(WS)) > 150:
                    reason = "too_long"
            val = None if reason else dict(name=name.strip(WS), hourly_rate=cents(rate, 10), is_active=True)
            out["add_job"][r["seq"]] = (reason, val)
        elif m == "PATCH" and len(seg) == 4 and seg[2] == "jobs":
            tid = int(seg[3]) if seg[3].isdigit() else None
            reason = auth(r, b)
            job = jobs.get(tid)
            rate_raw = get(b, "hourly_rate")
            rate = decimal_of(rate_raw, True, True)
            if not reason:
                if job is None or job["user_id"] != r["user_id"]:
                    reason = "not_found"
                elif rate_raw is not ABSENT and rate_raw is not None and (
                        rate is None or rate < 0 or cents(rate, 10) is None):
                    reason = "invalid_rate"
            val = None
            if not reason:
                name = get(b, "name")
                if isinstance(name, str) and name.strip(WS):
                    job["name"] = name.strip(WS)
                if rate_raw is not ABSENT and rate_raw is not None:
                    job["hourly_rate"] = cents(rate, 10)
                if isinstance(get(b, "is_active"), bool):
                    job["is_active"] = get(b, "is_active")
                val = dict(name=job["name"], hourly_rate=job["hourly_rate"], is_active=job["is_active"])
            out["patch_job"][r["seq"]] = (reason, val)
        elif m == "POST" and p == "/api/shifts/clock-in":
            reason = auth(r, b)
            jid = id_of(get(b, "job_id"))
            if not reason:
                if falsy(get(b, "job_id")):
                    reason = "missing_field"
                elif jid not in jobs or jobs[jid]["user_id"] != r["user_id"]:
                    reason = "not_found"
                elif jid in open_jobs:
                    reason = "conflict"
            d = r["request_ts"].date() if blank(get(b, "shift_date")) else date_of(get(b, "shift_date"))
            t = r["request_ts"].strftime("%H:%M") + ":00" if blank(get(b, "clock_in")) else time_of(get(b, "clock_in"))
            if not reason and (d is None or t is None):
                reason = "invalid_value"
            val = None
            if not reason:
                open_jobs.add(jid)
                val = dict(job_id=jid, shift_date=d, clock_in=t)
            out["clock_in"][r["seq"]] = (reason, val)
        elif m == "PATCH" and len(seg) == 5 and seg[2] == "shifts" and seg[4] == "clock-out":
            tid = int(seg[3]) if seg[3].isdigit() else None
            reason = auth(r, b)
            s = shifts.get(tid)
            t = r["request_ts"].strftime("%H:%M") + ":00" if blank(get(b, "clock_out")) else time_of(get(b, "clock_out"))
            if not reason:
                if s is None or s["user_id"] != r["user_id"]:
                    reason = "not_found"
                elif t is None:
                    reason = "invalid_value"
            val = None
            if not reason:
                s["clock_out"], s["updated_at"] = t, r["request_ts"]
                val = dict(clock_out=t, updated_at=r["request_ts"])
            out["clock_out"][r["seq"]] = (reason, val)
        elif m == "PATCH" and len(seg) == 4 and seg[2] == "shifts":
            tid = int(seg[3]) if seg[3].isdigit() else None
            reason = auth(r, b)
            s = shifts.get(tid)
            sd, ci, co = get(b, "shift_date"), get(b, "clock_in"), get(b, "clock_out")
            if not reason:
                if s is None or s["user_id"] != r["user_id"]:
                    reason = "not_found"
                elif (not blank(sd) and date_of(sd) is None) or (not blank(ci) and time_of(ci) is None) or (
                        co is not ABSENT and co is not None and time_of(co) is None):
                    reason = "invalid_value"
            val = None
            if not reason:
                if not blank(sd):
                    s["shift_date"] = date_of(sd)
                if not blank(ci):
                    s["clock_in"] = time_of(ci)
                if co is not ABSENT:
                    s["clock_out"] = None if co is None else time_of(co)
                s["updated_at"] = r["request_ts"]
                val = dict(shift_date=s["shift_date"], clock_in=s["clock_in"], clock_out=s["clock_out"],
                           updated_at=s["updated_at"])
            out["patch_shift"][r["seq"]] = (reason, val)
        elif m == "DELETE" and len(seg) == 4 and seg[2] == "shifts":
            tid = int(seg[3]) if seg[3].isdigit() else None
            s = shifts.get(tid)
            if r["user_id"] is None:
                reason = "unauthorized"
            elif s is None or s["user_id"] != r["user_id"] or tid in deleted:
                reason = "not_found"
            else:
                reason = None
                deleted.add(tid)
            out["delete_shift"][r["seq"]] = (reason, None)
    return out


def resolve(requests: list[dict], categories: list[dict]) -> dict:
    """Category-name resolution per request: seq -> (action, matched_id, name_key)."""
    reqs = sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"])
    own = {}
    for c in sorted(categories, key=lambda c: (c["name"].encode("utf-8"), c["id"])):
        if c["type"] == "expense":
            own.setdefault((c["user_id"], c["name"].lower()), c["id"])
    made = set()
    out = {}
    for r in reqs:
        if route_of(r["method"], r["path"]) != "add_transaction" or r["user_id"] is None:
            continue
        b = parse(r["body"])
        if b is None or not isinstance(get(b, "category_name"), str):
            continue
        typed = b["category_name"].strip(WS)
        key = (r["user_id"], typed.lower())
        if get(b, "type") != "expense":
            out[r["seq"]] = ("none", None, key)
        elif typed == "":
            out[r["seq"]] = ("rejected", None, key)
        elif key in own:
            out[r["seq"]] = ("matched", own[key], key)
        elif key in made:
            out[r["seq"]] = ("reused", None, key)
        else:
            made.add(key)
            out[r["seq"]] = ("created", None, key)
    return out


def record(requests: list[dict], categories: list[dict]) -> dict:
    """The record-an-entry flow: seq -> (reason, category_created)."""
    res = resolve(requests, categories)
    new_ids = {}
    known = {c["id"] for c in categories}
    for seq, (action, _, key) in res.items():
        if action == "created":
            new_ids[key] = -seq
            known.add(-seq)
    out = {}
    for r in sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"]):
        if route_of(r["method"], r["path"]) != "add_transaction":
            continue
        b = parse(r["body"])
        action, matched, key = res.get(r["seq"], (None, None, None))
        reason = auth(r, b)
        if not reason and action == "rejected":
            reason = "blank_category"
        if not reason:
            body = dict(b)
            if action == "matched":
                body["category_id"] = matched
            elif action in ("created", "reused"):
                body["category_id"] = new_ids[key]
            elif action == "none":
                body["category_id"] = None
            cat = body.get("category_id")
            cat_id = None if falsy(cat if "category_id" in body else ABSENT) else (
                cat if isinstance(cat, int) and cat < 0 else (id_of(cat) if id_of(cat) is not None else -1))
            reason, _ = add_transaction(r, {**body, "category_id": None}, known)
            if not reason and cat_id is not None and cat_id not in known:
                reason = "unknown_category"
            if not reason:
                td = body.get("transaction_date", ABSENT)
                if not blank(td) and date_of(td) is None:
                    reason = "invalid_date"
        out[r["seq"]] = (reason, None if reason else action in ("created", "reused"))
    return out


def parse_request(r: dict) -> dict:
    """Route, path id, body check and sorted keys of one raw request."""
    route = route_of(r["method"], r["path"])
    seg = r["path"].split("/")
    target = None
    if route in ("patch_job", "patch_shift", "delete_shift", "clock_out"):
        raw = seg[3]
        target = int(raw) if re.fullmatch(r"[0-9]+", raw) and int(raw) < 2**63 else None
    b = parse(r["body"])
    ok = b is not None or (route == "delete_shift" and r["body"] is None)
    return dict(route=route, target_id=target, body_ok=ok, body_keys=sorted(b) if b is not None else [],
                has_token=r["user_id"] is not None)
