"""The whole feed, applied in bulk, equals handling one request after the other (all requests are made up)."""

from __future__ import annotations

import datetime as dt
import json
import random
from ledgerloom.plans import jobs
from tests import fixture_small
from tests import replay_model as model

SCHEMA = "seq long, request_ts timestamp_ntz, method string, path string, user_id string, body string"


def made_up_feed(chance, size, known_ids):
    """Requests of a few users; ids are of old rows, or of rows that the feed makes sooner or later."""
    users = ["u1", "u2", "new1", "new2"]
    names = ["Food", "food", "Bills", "Pets", "pets ", "Zoo"]
    feed = []
    for seq in range(100, 100 + size):
        user = chance.choice(users)
        category, job = chance.choice(known_ids["categories"](seq)), chance.choice(known_ids["jobs"](seq))
        method, path, body = chance.choice([
            ("POST", "/api/auth/register", {"uid": user, "email": f"{chance.choice(users)}@example.test"}),
            ("POST", "/api/categories", {"name": chance.choice(names), "type": chance.choice(["expense", "income"])}),
            ("POST", "/api/transactions", {"amount": chance.choice([5, 0]), "type": "expense", "category_id": category}),
            ("POST", "/api/transactions", {"amount": 5, "type": "expense", "category_name": chance.choice(names)}),
            ("POST", "/api/budgets", {"amount": 5, "category_id": category, "month": "2024-05"}),
            ("POST", "/api/jobs", {"name": "Bar", "hourly_rate": 12}),
            ("PATCH", f"/api/jobs/{job}", {"name": "Pub"}),
            ("POST", "/api/shifts/clock-in", {"job_id": job}),
            ("PATCH", f"/api/shifts/{chance.randrange(1, 8)}/clock-out", {}),
            ("PATCH", f"/api/shifts/{chance.randrange(1, 8)}", {"clock_out": None}),
            ("DELETE", f"/api/shifts/{chance.randrange(1, 8)}", None),
            ("GET", "/api/jobs", {})])
        feed.append({"seq": seq, "request_ts": dt.datetime(2024, 5, 1) + dt.timedelta(seconds=seq), "method": method, "path": path,
                     "user_id": user, "body": None if body is None else json.dumps(body)})
    return feed


def one_by_one(feed, tables, defaults, new_id):
    """Reason per request, each one seeing the tables that the last one left."""
    reasons = {}
    for request in feed:
        seq, user = request["seq"], request["user_id"]
        route = model.route_of(request["method"], request["path"])
        if route == "unknown":
            reasons[seq] = "unknown_route"
            continue
        if route == "add_transaction":
            found = model.resolve([request], tables["categories"]).get(seq)
            reasons[seq] = model.record([request], tables["categories"])[seq][0]
            if found and found[0] == "created":
                name = json.loads(request["body"])["category_name"].strip()
                tables["categories"].append({"id": new_id("named", seq), "user_id": user, "name": name, "type": "expense"})
            continue
        reason, value = model.run([request], tables)[route][seq]
        reasons[seq] = reason
        if reason is not None:
            continue
        body = json.loads(request["body"] or "{}")
        if route == "register" and value["is_new"]:
            tables["users"].append({"uid": user, "email": value["email"], "display_name": None})
            tables["categories"] += [{"id": new_id("seeded", seq, ordinal), "user_id": user, "name": name, "type": kind} for ordinal, name, kind in defaults]
        elif route == "add_category":
            tables["categories"].append({"id": new_id("category", seq), "user_id": user, "name": body["name"], "type": body["type"]})
        elif route == "add_job":
            tables["jobs"].append({"id": new_id("job", seq), "user_id": user, "name": "", "hourly_rate": 0, "is_active": True})
        elif route == "clock_in":
            tables["shifts"].append({"id": -seq, "user_id": user, "job_id": value["job_id"], "clock_out": None})
        elif route in ("clock_out", "patch_shift", "delete_shift"):
            shift = next(s for s in tables["shifts"] if s["id"] == int(request["path"].split("/")[3]))
            tables["shifts"].remove(shift)
            if route != "delete_shift":
                tables["shifts"].append({**shift, "clock_out": value["clock_out"]})
    return reasons


def test_equals_one_by_one(spark, tmp_path, seed=1):
    small = fixture_small.tables(spark)
    state = {name: [row.asDict() for row in small[name].collect()] for name in ("users", "categories", "jobs", "shifts", "budgets")}
    defaults = [(row.ordinal, row.name, row.type) for row in small["category_templates"].filter("kind = 'default'").collect()]
    size = 160
    # Ids follow the largest one that was there: first seeded categories, then added ones, then those named in entries.
    seeded, added, per_account = 5, 5 + size * 4, 4

    def new_id(kind, seq, ordinal=0):
        place = seq - 100
        return {"seeded": seeded + place * per_account + ordinal + 1, "category": bounds[0] + place + 1, "named": bounds[1] + place + 1, "job": 2 + place + 1}[kind]

    def ids(kinds, old):
        return lambda seq: [*old, *[new_id(kind, at, 1) for kind in kinds for at in range(max(100, seq - 12), seq + 6)]]

    bounds = [added, added + size]
    feed = made_up_feed(random.Random(seed), size, {"categories": lambda seq: [1, 2, 5, 99], "jobs": ids(["job"], [1, 2])})
    # The bounds depend on which requests make rows, which no id changes.
    fresh = {name: [dict(row) for row in rows] for name, rows in state.items()}
    makers = [r for r in feed if r["path"] in ("/api/auth/register", "/api/categories")]
    one_by_one(makers, fresh, defaults, new_id)
    bounds[0] = max(c["id"] for c in fresh["categories"] if c["id"] <= added)
    accepted = [r["seq"] for r in makers if r["path"] == "/api/categories"]
    bounds[1] = max(new_id("category", seq) for seq in accepted)
    chance = random.Random(seed)
    for request in feed:
        body = json.loads(request["body"] or "{}")
        if "category_id" in body:
            body["category_id"] = chance.choice(ids(["seeded", "category", "named"], [1, 5, 10 ** 6])(request["seq"]))
            request["body"] = json.dumps(body)

    want = one_by_one(feed, {name: [dict(row) for row in rows] for name, rows in state.items()}, defaults, new_id)
    for name, rows in small.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [tuple(request.values()) for request in feed]
    random.Random(seed).shuffle(rows)
    spark.createDataFrame(rows + rows[:9], SCHEMA).write.parquet(f"{tmp_path}/api_requests.parquet")
    got = {row.seq: row.reason for row in jobs.apply_api_requests(spark, str(tmp_path)).collect()}
    assert got == want
    assert {"unknown_category", "not_found", "conflict", "email_taken", None} <= set(got.values())
