"""Scores against a plain model in Python; probabilities after each word add up to one."""

from __future__ import annotations

import math
import random
import re
import tempfile
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm import katz


def test_scores_equal_a_plain_model(spark, monkeypatch):
    rng = random.Random(7)
    vocabulary = ["The", "the", "cat", "é", "sat", "on", "mat", "dog", "Ran", "x\x1cy"]
    texts = [" ".join(rng.choices(vocabulary, [9, 5, 5, 4, 3, 3, 2, 2, 1, 1], k=rng.randrange(12))) for _ in range(80)] + [None, ""]
    asked = texts[:20] + ["new words on the\tmat", None, "mat mat mat"]
    cut = lambda text: ["\n", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]
    pairs = Counter(pair for text in texts for pair in zip(cut(text), cut(text)[1:]))
    words = Counter()
    for (_, word), n in pairs.items():
        words[word] += n
    total, factors = sum(words.values()), katz.discounts(Counter(pairs.values()))
    base = lambda word: (words[word] + 0.1) / (total + 0.1 * (len(words) + 1))

    def p(before: str, word: str) -> float:
        after = {w: n for (b, w), n in pairs.items() if b == before}
        kept = {w: n * factors.get(n, 1 - 0.5 / n) / sum(after.values()) for w, n in after.items()}
        return kept[word] if word in kept else base(word) * (1 - sum(kept.values())) / (1 - sum(map(base, after)))

    for before in {before for before, _ in pairs}:
        assert math.isclose(sum(p(before, word) for word in [*words, "unknown"]), 1)
    # Small blocks and shares, so that several of each take part.
    monkeypatch.setattr(katz, "SHARE_KEYS", 16)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(-1, text, "clash", True) for text in texts] + [(i, text, "clash", None) for i, text in enumerate(asked)],
                                 "doc_id long, text string, score string, learn boolean")
    out = katz.score(docs, F.col("learn"), f"{folder}/model").collect()
    rows = {row.doc_id: row for row in out}
    assert len(out) == len(texts) + len(asked)
    for i, text in enumerate(asked):
        tokens = cut(text)
        row = rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens) - 1, sum(t in words for t in tokens[1:]), total)
        assert math.isclose(row.base_score, sum(math.log10(base(t)) for t in tokens[1:]), rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(p(b, w)) for b, w in zip(tokens, tokens[1:])), rel_tol=1e-9)
    assert katz.score(docs.limit(0), F.lit(True), f"{folder}/empty").count() == 0
    assert all(row.n_known == 0 for row in katz.score(docs, F.lit(False), f"{folder}/nothing").collect())


def test_blocks_of_few_tokens_hold_every_document(monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 5)
    monkeypatch.setattr(katz.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3))
    texts = ["a b", "c", None, "A b c d e f g", "", "b"]
    docs = pa.array([{"learn": True, "c0": i} for i in range(6)])
    batch = pa.RecordBatch.from_arrays([docs, pa.array(texts)], ["doc", "text"])
    blocks = [row for out in katz._blocks(iter([batch.slice(0, 4), batch.slice(4)])) for row in out.to_pylist()]
    assert [[doc["c0"] for doc in row["docs"]] for row in blocks] == [[0, 1], [2, 3], [4, 5]]
    assert [katz.unpack(row["lengths"]).tolist() for row in blocks] == [[3, 2], [1, 8], [1, 2]]
    assert len({row["block"] for row in blocks}) == 3
