"""Packing by power-of-two decomposition.

A document's token list, closed by an end id, is cut into pieces whose lengths
are powers of two: as many of the longest allowed length as fit, then the
binary digits of the rest.  Each piece is a training sequence of its own, so
no sequence crosses documents and none needs padding.  Sequences of equal
length lie together in every partition, and so in every file written from it:
training batches read one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import shared_bpe

PIECES = "doc_id string, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``; ``longest`` is a power of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, rank_file: bytes, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens (with the end
    id), sequence_id and offset (always 0: a piece fills its sequence).  In each
    partition the pieces are bucketed by length, and sequence_id follows them.

    A null text counts as empty and gives the end id alone.  Repeated rows are
    packed once each; a null doc_id stays null.  Columns besides doc_id and
    text are ignored.  An empty table gives no pieces.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = shared_bpe(rank_file)
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.concatenate([bpe.encode(text), end]).astype("<u4", copy=False)
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids)))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(cut, PIECES)
            .withColumn("doc_id", F.col("doc_id").cast("long"))
            .sortWithinPartitions("length")
            .select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
