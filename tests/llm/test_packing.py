"""Pieces give the documents back, and equal lengths lie together."""

from __future__ import annotations

import os
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, packing


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pieces_are_bucketed_by_length(spark):
    texts = [None, "", "one", "two words", "many words " * 900] + [f"text {i} " * i for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ranks = byte_bpe.read_ranks()
    rows = packing.pack(docs, ranks, longest=256).withColumn("part", F.spark_partition_id()).orderBy("sequence_id").collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for part, found in groupby(rows, key=lambda row: row.part):
        lengths = [length for length, _ in groupby(found, key=lambda row: row.length)]
        assert len(lengths) == len(set(lengths)), part
    bpe = byte_bpe.shared_bpe(ranks)
    for doc_id, text in enumerate(texts):
        pieces = sorted((row.start, row.length, row.ids) for row in rows if row.doc_id == doc_id)
        assert all(length & (length - 1) == 0 and len(ids) == 4 * length for _, length, ids in pieces)
        assert np.frombuffer(b"".join(ids for *_, ids in pieces), "<u4").tolist() == [*bpe.encode(text), 1]
