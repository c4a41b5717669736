"""Fingerprints keep their anchors under edits; successors follow a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerloom.llm import syncmers


def test_likeness(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(900)]
    base, other = " ".join(words[:400]), " ".join(words[400:800])
    moved = " ".join(words[800:830]) + "\n" + base
    pairs = [(base, base, 1, 1), (base, other, 0, 0.02), (base, moved, 0.8, 0.99), (base, " ".join(words[:200] + words[500:700]), 0.25, 0.42),
             (None, "", 1, 1), ("", base, 0, 0), ("one", "one", 1, 1), ("one two", "one", 0, 0), ("a b c d e", "a b c d f", 0.2, 0.9),
             ("a b c " * 60_000, "a b c " * 60_000, 1, 1)]
    pairs = [(one, other, float(low), float(high)) for one, other, low, high in pairs]
    rows = spark.createDataFrame(pairs, "one string, other string, low double, high double")
    both = syncmers.with_anchors(syncmers.with_anchors(rows, "one", "a"), "other", "b")
    for row in both.select("low", "high", syncmers.likeness(F.col("a"), F.col("b")).alias("like"), syncmers.as_text(F.col("a")).alias("t"), "a").collect():
        assert row.low <= row.like <= row.high, row
        assert len(row.t.split()) == len(row.a)


def test_places_count(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    blocks = [words[at:at + 200] for at in range(0, 2000, 200)]
    shuffled = [word for at in (7, 2, 9, 4, 0, 5, 8, 1, 6, 3) for word in blocks[at]]
    added = words[:900] + words[:60][::-1] + words[900:]
    pairs = [(words, shuffled), (words, added), (words[:40], words), (words, words[1000:])]
    rows = spark.createDataFrame([(i, " ".join(one), " ".join(other)) for i, (one, other) in enumerate(pairs)], "i int, one string, other string")
    both = syncmers.with_anchors(syncmers.with_anchors(rows, "one", "a"), "other", "b")
    found = both.select("i", "a", "b", syncmers.likeness(F.col("a"), F.col("b")).alias("like")).orderBy("i").collect()
    for row in found:
        # The same count, anchor by anchor.
        shifts = sorted(row.b.index(anchor) - at for at, anchor in enumerate(row.a) if anchor in row.b)
        room = int(max(len(row.a), len(row.b)) * syncmers.PLACE_SHARE) + syncmers.PLACE_LEAST
        shared = sum(abs(shift - shifts[len(shifts) // 2]) <= room for shift in shifts)
        assert row.like == shared / (len(row.a) + len(row.b) - shared)
    assert found[0].like < 0.3 and found[1].like > 0.9 and 0.4 < found[3].like < 0.55


def test_next_rows(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-10_000, 10_000), 500)
    rows = [(i, f"text {i}", "x") for i in ids] + [(None, "no id", "x")]
    for parts, some in ((7, rows), (1, rows[:3]), (5, rows[:1]), (3, [])):
        docs = spark.createDataFrame(some, "doc_id long, text string, next string")
        order = sorted(some, key=lambda row: (row[0] is not None, row[0]), reverse=True)
        expected = {row[1]: order[(i + 1) % len(order)][1] for i, row in enumerate(order)}
        assert {row.text: row.next_text for row in syncmers.with_next(docs, ["text"], parts).collect()} == expected
