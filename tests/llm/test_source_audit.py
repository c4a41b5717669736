"""Source audits equal plain arithmetic over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerloom.llm import source_audit


def plain_audit(docs, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    rows = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]
        own = {source: found for (other, source), found in counts.items() if other == lang}
        whole = sum(own.values(), Counter())

        def share(found, term):
            return 1 + 10 ** 9 * (found[term] + 2) // (sum(found[one] for one in kept) + 2 * len(kept))

        def differ(one, other, term):
            p, q = share(one, term), share(other, term)
            return (p - q) * (p - q) // (p + q)

        for source, found in own.items():
            others = [(-sum(differ(found, own[other], term) for term in kept), other.encode(), other) for other in own if other != source]
            marks = [(-differ(found, whole, term), term.encode(), term) for term in kept
                     if found[term] and share(found, term) > share(whole, term)]
            for part, items in (("pair", sorted(others)), ("term", sorted(marks)[:top])):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return rows


def test_equals_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PART_TERMS", 7)
    chance = random.Random(3)
    words = ["Ähre", "straße", "ǅ", "don't", "A1b", "the", "THE", "of", "日本", "é", "x_y", "Üb", "üb", *"abcdefghij"]
    docs = [(" ".join(chance.choices(words, k=chance.randrange(12))), chance.choice(["de", "en", None]),
             chance.choice(["one", "two", "three", None])) for _ in range(300)]
    docs += [(None, "fr", "one"), ("", "fr", "two"), ("rare words", "es", "one"), *docs[:40], ("the " * 50_000, "en", "one")]
    table = spark.createDataFrame([(*row, "x") for row in docs], "text string, lang string, source string, term string")
    got = {tuple(row) for row in source_audit.audit(table, 4, 5).select("lang", "source", "part", "item", "value", "rank").collect()}
    assert got == plain_audit(docs, 4, 5)


def test_empty_table(spark):
    assert source_audit.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 3 * 10 ** 14]), 4 * 10 ** 15
    assert source_audit.shares(counts, np.array(total), 5).tolist() == [1 + 10 ** 9 * (n + 2) // (total + 10) for n in counts.tolist()]
