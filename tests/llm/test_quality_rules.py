"""Measures against a plain count, and shared lines of hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import quality_rules


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b", "a a a", "a a a a", "x\x1cy \x85 é🙂\n\nx\n x\nx", "# ** <a> | $5 %&"]
    texts += ["".join(rng.choices(["a", "bb", "c", "é", "#"], k=1)[0] + rng.choice([" ", "\n", "  ", "\t", "\r\n"])
                      for _ in range(rng.randrange(90))) for _ in range(60)]
    texts += ["one two three four " * 20_000, " ".join(map(str, range(70_000)))]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    rows = sorted(quality_rules.measure(docs).drop("text", "word").collect())
    for row, text in zip(rows, texts, strict=True):
        assert tuple(row)[1:] == plain_measures(text), repr(text)[:80]


def test_documents_of_shared_lines_are_rejected(spark):
    rng = random.Random(2)

    def prose(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))

    menu = [prose(12) for _ in range(8)]
    rows = [(i, "\n".join([*menu, prose(200)]), "a", "x") for i in range(60)]
    rows += [(100 + i, "\n".join([*menu, prose(13)]), "a", "x") for i in range(5)]
    copy = "\n".join(prose(30) for _ in range(4))
    rows += [(200 + i, copy + f"\n{i}", "a", "x") for i in range(50)]
    rows += [(300, "\n".join([*menu, prose(13)]), "b", "x"), (301, None, None, "x"), (302, "too short", None, None),
             (None, prose(80), None, None), (None, prose(80), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
    told = quality_rules.judge(docs).collect()
    assert len(told) == len(rows)
    assert {row.doc_id for row in told if not row.kept} == {100, 101, 102, 103, 104, 301, 302}
    assert {row.doc_id for row in told if row.base_failed} == {301, 302}
    texts = {row[0]: row[1] for row in rows}
    for row in told:
        if row.doc_id is not None:
            assert row.own_text == (texts[row.doc_id].split("\n")[-1] if row.doc_id < 200 else texts[row.doc_id])
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_the_longest_line_can_be_the_shared_one(spark):
    rng = random.Random(6)

    def prose(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))

    notice = prose(43)
    rows = [(i, "\n".join([notice, prose(12), prose(12)]), "a") for i in range(60)]
    # Near copies: each has another word replaced in one of its lines.
    page = [prose(30) for _ in range(5)]
    for i in range(60):
        words = [line.split(" ") for line in page]
        words[i % 5][i // 5 + 8] = prose(1)
        rows.append((100 + i, "\n".join(map(" ".join, words)), "b"))
    rows += [(200 + i, prose(80), "b") for i in range(60)]
    told = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # Of pages with little but shared lines, and of near copies, the first one stays, whole.
    assert {row.doc_id for row in told if not row.kept} == {*range(1, 60), *range(101, 160)}
    texts = {row[0]: row[1] for row in rows}
    assert all(row.own_text == texts[row.doc_id] for row in told if row.kept)


@pytest.mark.parametrize("own_words", [0, 1, 4, 8, 13])
def test_pages_of_menu_are_rejected_however_little_they_add(spark, own_words):
    rng = random.Random(own_words)

    def prose(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))

    menu = [prose(12) for _ in range(8)]
    rows = [(i, "\n".join([*menu, prose(own_words)]), "a") for i in range(200)] + [(1000 + i, prose(80), "a") for i in range(200)]
    told = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    kept = {row.doc_id for row in told if row.kept}
    # Pages without words of their own are copies of each other, which count as one document.
    assert kept - set(range(200)) == set(range(1000, 1200)) and (kept & set(range(200)) == {0} or own_words == 0)


def test_shared_lines_equal_a_plain_count(spark):
    rng = random.Random(7)
    lines = [f"Line {word}" for word in "abcdefghijklmnopqrst"]
    rows = [(i, "\n".join([*rng.choices(lines, rng.choices([1, 30], k=20), k=rng.randrange(1, 6)), rng.choice(["", f"own {i * 7}", "own x" * (i % 9)])]),
             rng.choice(["a", "b", None])) for i in range(400)]
    found = quality_rules.shared_lines(spark.createDataFrame(rows + rows[:50], "doc_id long, text string, source string"), 0.1, 5)
    hosts: dict[str, dict] = {}
    for doc_id, text, host in rows:
        kept = tuple(line.strip().lower().translate(str.maketrans("", "", "0123456789")).strip() for line in text.split("\n") if line.strip())
        documents = hosts.setdefault(host or "", {})
        documents[kept] = min(doc_id, documents.get(kept, doc_id))
    want = {}
    for host, documents in hosts.items():
        for line in {line for kept in documents for line in kept}:
            having = [first for kept, first in documents.items() if line in kept]
            if len(having) > max(5, 0.1 * len(documents)):
                want[host, line] = min(having)
    names = {line for _, line in want}
    hashed = {row[1]: row[0] for row in spark.createDataFrame([(name,) for name in names], "line string").select("line", F.xxhash64("line")).collect()}
    assert {(row.host, hashed.get(one.line)): one.first for row in found.collect() for one in row.shared} == want
