"""Personal data in made-up texts: all addresses, cards and numbers are invented."""

from __future__ import annotations

import random
import re

import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 if place % 2 else 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_base(text):
    spans = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            if (kind == "email" or kind == "ip" and max(map(int, found[0].split("."))) <= 255
                    or kind == "card" and 16 <= len(digits) <= 19 and plain_luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                spans.append((number, *found.span()))
    return sorted(spans)


def card(chance, size=16):
    digits = "4" + "".join(chance.choices("0123456789", k=size - 2))
    return next(digits + last for last in "0123456789" if plain_luhn(digits + last))


def test_base_spans_equal_the_plain_patterns():
    chance = random.Random(1)
    parts = ["@", ".", "a", "b_c", "é", "+", "1", "12", "255", "256", " ", "-", "(", ")", "1.2.3.4", "a@b.c", "\n", "x@y", "+49 30 1234567",
             "4111 1111 1111 1111", "4111111111111111", "007", "5.", "日"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randrange(14)))
        assert pd_.base_spans(text) == plain_base(text), text


def made_up(chance, rows):
    """Texts with personal data, some of it next to other numbers, and with decoys; and the true spans the base rules miss."""
    words = "alpha bravo charlie delta echo foxtrot golf hotel".split()
    texts = []
    for _ in range(rows):
        ip = ".".join(str(chance.randrange(1, 255)) for _ in range(4))
        phone = f"+1 ({chance.randrange(200, 999)}) 555-{chance.randrange(1000, 9999)}"
        decoy = chance.choice([f"token = {chance.getrandbits(160):040x}", f"order {chance.randrange(10 ** 11):011d}x", "12:30:45", "1 000 000"])
        pieces = [chance.choice(words), f"{chance.choice(words)}.{chance.randrange(99)}@mail.example.com", chance.choice(words), phone, card(chance), "and",
                  ip, chance.choice(words), decoy, chance.choice(words), card(chance), chance.choice(words)]
        if chance.random() < 0.7:
            pieces.insert(4, "then")
        texts.append((" ".join(pieces), phone, pieces[4] if pieces[4] != "then" else pieces[5]))
    return texts


def test_finds_what_the_base_rules_miss_and_no_decoys(spark):
    texts = made_up(random.Random(2), 400)
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _, _) in enumerate(texts)], "doc_id long, text string, spans string")
    model = pd_.train(docs.where("doc_id % 2 = 0"))
    found = {row.doc_id: row.spans for row in pd_.find(docs.where("doc_id % 2 = 1"), model).collect()}
    missed = added = 0
    for number, spans in found.items():
        text, phone, number_after = texts[number]
        assert [(s.kind, s.start, s.end) for s in spans if s.base] == plain_base(text)
        new = {(pd_.KINDS[s.kind], text[s.start:s.end]) for s in spans if not s.base}
        due = {("phone", phone), ("card", number_after)} if f"{phone} {number_after}" in text else set()
        assert new <= due, text
        missed += len(due - new)
        added += len(new)
    assert added > 80 and missed == 0


def test_other_forms(spark):
    texts = made_up(random.Random(3), 200)
    odd = ["Write to jane.doe (at) mail (dot) example (dot) com today", "Our host is 2001:db8:0:0:0:0:0:17 now", "Meet at 12:30:45 (at) noon"]
    docs = spark.createDataFrame([(text,) for text, _, _ in texts] + [(text,) for text in odd], "text string")
    found = {row.text: [(pd_.KINDS[s.kind], row.text[s.start:s.end]) for s in row.spans] for row in pd_.find(docs, pd_.train(docs)).collect()}
    assert found[odd[0]] == [("email", "jane.doe (at) mail (dot) example (dot) com")]
    assert found[odd[1]] == [("ip", "2001:db8:0:0:0:0:0:17")]
    assert found[odd[2]] == []


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "text string")
    model = pd_.train(empty)
    assert pd_.find(empty, model).count() == 0
    rows = [(None,), ("",), ("a@b.co",), ("a@b.co",), ("9" * 100_000,), ("a" * 100_000,), ("+1" * 50_000,), ("x@" * 50_000,), (" 123 4567" * 20_000,)]
    found = [[(s.kind, s.start, s.end) for s in row.spans] for row in pd_.find(spark.createDataFrame(rows, "text string"), model).collect()]
    assert found[:4] == [[], [], [(0, 0, 6)], [(0, 0, 6)]]


def test_job_counts_spans_by_kind(spark, tmp_path):
    texts = ["4111 1111 1111 1111", "a@b.co and c@d.co", "from 10.0.0.1", "+49 30 1234567, +49 30 7654321, x@y.co", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_email, row.n_ip, row.n_card, row.n_phone) for row in found] == [(0, 0, 1, 0), (2, 0, 0, 0), (0, 1, 0, 0), (1, 0, 0, 2), (0, 0, 0, 0)]


@pytest.mark.parametrize("flip", [0.05, 0.2])
def test_reliabilities_are_recovered(flip):
    chance = random.Random(4)
    votes = {}
    for _ in range(20_000):
        true = chance.random() < 0.6
        pattern = "".join("+" if true != (chance.random() < (flip if i else 0.4)) else "-" for i in range(len(pd_.LABELERS)))
        votes[pattern] = votes.get(pattern, 0) + 1
    import numpy as np
    reliability, _ = pd_.estimate(list(votes), np.array(list(votes.values()), float))
    assert abs(reliability[0][1][2] - 0.6) < 0.03 and abs(reliability[1][1][2] - (1 - flip)) < 0.03
