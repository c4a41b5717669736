"""Byte-level BPE encoding and decoding with a local rank file.

Texts are split by ``SPLIT_PATTERN`` and each match is merged by rank, without
special tokens.  Long texts are first cut where the pattern always has a
boundary, so that no single call works on a text of unbounded length; the ids
are the same as for the uncut text.  Null texts count as empty.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts above this many characters are cut before encoding.
LONG_TEXT = 50_000

# A space between two visible characters always opens a new match.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# Unicode white space, as \s of the split pattern sees it.
_WHITE_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, or ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._splitting = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        if len(text) <= LONG_TEXT:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([encoder.encode_to_numpy(part, disallowed_special=())
                               for encoder, part in self._parts(text)])

    def decode(self, ids) -> bytes:
        return self._splitting.decode_bytes(ids)

    def _parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Cut ``text`` at boundaries of the pattern.  A very long run of white
        space is one match, less its last character if more text follows."""
        start = 0
        for run in _WHITE_RUN.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            yield from self._cut(text, start, run.start())
            yield self._whole, text[run.start():end]
            start = end
        yield from self._cut(text, start, len(text))

    def _cut(self, text: str, start: int, end: int) -> Iterator[tuple[tiktoken.Encoding, str]]:
        while start < end:
            found = _WORD_START.search(text, start + LONG_TEXT, end) if end - start > LONG_TEXT else None
            stop = found.start() if found else end
            yield self._splitting, text[start:stop]
            start = stop


@lru_cache(maxsize=2)
def shared_bpe(rank_file: bytes) -> ByteBpe:
    """One encoder per Python worker and rank file."""
    return ByteBpe(rank_file)


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column, ``array<int>``."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = shared_bpe(rank_file)
        for texts in batches:
            yield pd.Series([bpe.encode(text).view(np.int32) for text in texts], dtype=object)

    return ids(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The raw bytes that the ids stand for; they need not be valid UTF-8."""

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = shared_bpe(rank_file)
        for lists in batches:
            yield pd.Series([None if one is None else bpe.decode(one.tolist()) for one in lists], dtype=object)

    return raw(ids)


def round_trip_digests(text: Column, rank_file: bytes) -> Column:
    """Encode each text, decode the ids, and keep digests of both.

    Returns a struct of n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded bytes).  One document's ids are
    held at a time, so a batch needs little more memory than its texts.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = shared_bpe(rank_file)

        def row(one: str | None) -> tuple[int, str, str]:
            ids = bpe.encode(one).tolist()
            return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids)).hexdigest())

        for texts in batches:
            yield pd.DataFrame([row(one) for one in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
