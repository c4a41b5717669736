"""Fingerprints by their definition, groups against all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm import simhash
from ledgerloom.functions.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values: list[int], near) -> list[int]:
    """Index of the first value that each can reach, by comparing all pairs."""
    own = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(values):
            for j, other in enumerate(values):
                if own[j] < own[i] and near(one, other):
                    own[i], changed = own[j], True
    return own


def test_fingerprints_follow_the_definition(spark):
    texts = [None, "", " \n", "One", "one TWO", "É É é\x85x a b c", "a b a b a b a b", "x y z " * 60_000, "x y z w", "\x1cx\x1d y z q"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    bits = [row.h & (1 << 64) - 1 for row in docs.select(simhash.fingerprint(F.col("text")).alias("h")).collect()]
    assert bits == [plain_fingerprint(text) for text in texts]


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  "]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 40, 300]))
        for _ in range(5):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i + 10, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, bits string")
    prints = [plain_fingerprint(text) for text in texts]
    expected = [first + 10 for first in groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)]
    rows = sorted(simhash.near_duplicates(docs).collect())
    assert [(row.doc_id, row.fingerprint, row.component_id) for row in rows] == [
        (i + 10, f"{prints[i]:016x}", expected[i]) for i in range(len(texts))]
    assert len(set(expected)) < len(set(prints))


def test_large_postings_link_like_small_ones():
    rng = random.Random(1)
    free = 0xFFFF << 24
    members = [7 | value << 24 for value in rng.sample(range(1 << 16), 900)]
    links = simhash.posting_links(simhash.np.array(members, simhash.np.uint64), free, 2)
    order = sorted(members)
    own = {value: value for value in order}

    def root(value: int) -> int:
        while own[value] != value:
            value = own[value]
        return value

    for one, other in links:
        assert (one ^ other).bit_count() <= 2
        own[max(root(one), root(other))] = min(root(one), root(other))
    assert [order.index(root(value)) for value in order] == groups(order, lambda a, b: (a ^ b).bit_count() <= 2)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "other words here now"), (3, "A B C")],
                                 "doc_id long, text string")
    rows = [(row.doc_id, row.component_id) for row in simhash.near_duplicates(docs).collect()]
    assert sorted(rows, key=str) == sorted([(5, 3), (5, 3), (None, 3), (None, None), (3, 3)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.keep_one_of_each(docs.where("doc_id is not null or text like 'other%'")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, "A B C"), (None, "other words here now")], key=str)
    assert simhash.keep_one_of_each(docs.where("doc_id = 5")).count() == 1


def test_long_chains_connect(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001), (7, 7), (1001, 1000)]
    random.Random(2).shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(rows) == {i: 0 for i in range(1, 201)} | {1001: 1000}
