"""Encoding equals the libraries' own on whole texts, decoding gives the bytes back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import byte_bpe, packing
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " ", "\n\n", "don't we'll  go\t\t now", "naïve café 漢字 🙂 12,345", "<|endoftext|> plain",
             "a" * 3000, " 　 x", "tab\tnewline\n \n  end  ", "\x1c\x85 y"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks()


def long_texts() -> list[str]:
    rng = random.Random(3)
    pieces = ["word", " and", " 12", "\n\n", " " * 12_000, "don't", " ", "...", "é漢", "　" * 11_000, "x" * 9_000]
    texts = ["".join(rng.choices(pieces, weights=[9, 9, 5, 3, 1, 5, 5, 3, 3, 1, 1], k=400)) for _ in range(4)]
    return [*texts, " " * 70_000, "a" + " " * 70_000 + "b", "word " * 30_000]


def test_cut_texts_give_the_ids_of_whole_texts(ranks):
    bpe = byte_bpe.shared_bpe(ranks)
    for text in long_texts():
        assert bpe.encode(text).tolist() == bpe._splitting.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text).tolist()) == text.encode()


def test_ids_equal_those_of_the_tokenizers_library(ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    bpe = byte_bpe.shared_bpe(ranks)
    for text in [text or "" for text in ODD_TEXTS] + long_texts()[:2]:
        assert bpe.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_very_long_run_of_white_space(ranks):
    bpe = byte_bpe.shared_bpe(ranks)
    text = "a" + " " * 2_000_000 + "b"
    assert bpe.decode(bpe.encode(text).tolist()) == text.encode()


def test_round_trip_in_spark(spark, ranks):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    encoded = docs.select("*", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    rows = encoded.select("*", byte_bpe.decode(F.col("ids"), ranks).alias("raw")).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(bytes(row.raw) == (row.text or "").encode() for row in rows)
    digests = docs.select("doc_id", byte_bpe.round_trip_digests(F.col("text"), ranks).alias("d")).select("doc_id", "d.*")
    expected = encoded.select("doc_id", F.size("ids").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256),
                              F.sha2(F.coalesce("text", F.lit("")), 256))
    assert sorted(map(tuple, digests.collect())) == sorted(map(tuple, expected.collect()))
    assert docs.limit(0).select(byte_bpe.encode(F.col("text"), ranks)).count() == 0


def test_pieces_are_powers_of_two_and_rebuild_the_documents(spark, ranks):
    texts = [*ODD_TEXTS, "some words to pack " * 700, "some words to pack " * 700]
    docs = spark.createDataFrame([(i // 2 if i else None, text, 5) for i, text in enumerate(texts)],
                                 "doc_id long, text string, length int")
    rows = packing.pack(docs, ranks, longest=64).collect()
    assert all(row.length & (row.length - 1) == 0 and row.length <= 64 and row.offset == 0 for row in rows)
    assert len({row.sequence_id for row in rows}) == len(rows)
    bpe = byte_bpe.shared_bpe(ranks)
    # Pieces lie by length, so each document's are told by their places in it.
    expected = []
    for i, text in enumerate(texts):
        ids, start = [*bpe.encode(text).tolist(), 1], 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            expected.append((i // 2 if i else -1, len(ids), start, ids[start:start + length]))
            start += length
    assert sorted(expected) == sorted((-1 if row.doc_id is None else row.doc_id, row.doc_tokens, row.start, np.frombuffer(row.ids, "<u4").tolist())
                                      for row in rows)
    assert packing.pack(docs.limit(0), ranks).count() == 0
