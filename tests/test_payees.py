"""Payees are the groups that a comparison of every two texts gives."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

from ledgerloom.operators.payees import payee_spend


def _one_edit(one: str, other: str) -> bool:
    one, other = sorted((one, other), key=len)
    if len(other) - len(one) > 1 or one == other:
        return False
    at = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one[at + (len(one) == len(other)):] == other[at + 1:]


def _plain(rows: list[tuple]) -> set[tuple]:
    texts = [" ".join(re.findall(r"[^\W\d_]+", (row[3] or "").lower())) if row[2] == "expense" else "" for row in rows]
    total = Counter(text for text in texts if text)
    root = {text: text for text in total}
    changed = True
    while changed:
        changed = False
        for one in total:
            for other in total:
                if min(len(one), len(other)) >= 6 and root[other] < root[one] and _one_edit(one, other):
                    root[one], changed = root[other], True
    groups = defaultdict(list)
    for text in total:
        groups[root[text]].append(text)
    payee = {text: min(group, key=lambda t: (-total[t], t)) for group in groups.values() for text in group}
    out = defaultdict(list)
    for row, text in zip(rows, texts):
        if text:
            out[row[0], payee[text]].append((row[1], text, row[4]))
    return {(*key, sum(r[0] for r in found), len(found), len({r[1] for r in found}), min(r[2] for r in found), max(r[2] for r in found))
            for key, found in out.items()}


def test_payees_equal_a_plain_comparison(spark):
    rng = random.Random(4)
    # Shop names made up for the test, then misspelled.
    names = ["corner bakery", "city gas", "cafe", "cafes", "market", "markets", "ångström café"]
    rows = []
    for i in range(400):
        text = list(rng.choice(names))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "ab"[:1]])
        written = rng.choice(["{}", " {} 12", "{}-7/8", "#{}"]).format("".join(text))
        rows.append((f"u{rng.randrange(4)}", Decimal(rng.randrange(100)), rng.choice(["expense"] * 9 + ["income"]),
                     written.upper() if rng.random() < 0.3 else written, dt.date(2024, 1, 1) + dt.timedelta(days=i)))
    rows += [("u1", Decimal(5), "expense", text, dt.date(2024, 5, 5)) for text in (None, "", "12 / 3", "long note " * 300, "long note " * 299 + "long mote")]
    schema = "user_id string, amount decimal(12,2), type string, description string, transaction_date date"
    assert {tuple(row) for row in payee_spend(spark.createDataFrame(rows, schema)).collect()} == _plain(rows)
    assert payee_spend(spark.createDataFrame([], schema)).count() == 0
