"""Removal of passages of whole lines that repeat across a corpus.

Two kinds of passages are looked up by their digests.  Windows: from every
line, the fewest lines onwards, and backwards, that have ``PASSAGE_WORDS``
words; they cover each repeated passage of that size from its first line to
its last.  Chunks, for shorter passages: texts are cut between lines where a
rolling hash over the hashes of the last two lines says so, and around long
lines.  What has equal digests is then compared character by character.  Of all
equal passages, only the first stays.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

#: A line of so many words is a passage by itself.
LONG_LINE = 30
#: Lines that together have so many words are looked up wherever they start.
PASSAGE_WORDS = 50
#: A part of a text and the place that it repeats, in characters.
PART = (StructType().add("_start", IntegerType()).add("_length", IntegerType())
        .add("_from_id", LongType()).add("_from_row", LongType()).add("_from", IntegerType()))


def chunks_of(text: str, mean_lines: int = 3) -> list[str]:
    """Cut a text; joined by newlines, the chunks give it back."""
    lines = text.split("\n")
    chunks, start, before, after_long = [], 0, 0, False
    for at, line in enumerate(lines):
        long = line.count(" ") + 1 >= LONG_LINE
        if at > start and (long or after_long or rolled % mean_lines == 0):
            chunks.append("\n".join(lines[start:at]))
            start = at
        own = zlib.crc32(line.encode())
        rolled = (before * 0x9E3779B1 + own) >> 7
        before, after_long = own, long
    chunks.append("\n".join(lines[start:]))
    return chunks


def _repeatable(chunk: str) -> bool:
    """Several lines with some words, or a long line."""
    spaces = chunk.count(" ")
    return ("\n" in chunk and spaces >= 8) or spaces + 1 >= LONG_LINE


def passages_of(text: str, digest_bytes: int = 16) -> list[tuple[bytes, int, int]]:
    """Digest, start and end of all passages to look up; every line counts with the newline after it."""
    lines = text.split("\n")
    spans, at = set(), 0
    for chunk in chunks_of(text):
        end = at + chunk.count("\n") + 1
        if _repeatable(chunk):
            spans.add((at, end))
        at = end
    words = [len(line.split()) for line in lines]
    filled = [at for at, count in enumerate(words) if count]
    before = list(accumulate((words[at] for at in filled), initial=0))
    for place in range(len(filled)):
        end = bisect_left(before, before[place] + PASSAGE_WORDS)
        if end < len(before):
            spans.add((filled[place], filled[end - 1] + 1))
        if before[place + 1] >= PASSAGE_WORDS:
            start = bisect_right(before, before[place + 1] - PASSAGE_WORDS) - 1
            spans.add((filled[start], filled[place] + 1))
    digests = [blake2b(line.encode(), digest_size=16).digest() for line in lines]
    starts = list(accumulate((len(line) + 1 for line in lines), initial=0))
    return [(blake2b(b"".join(digests[start:end]), digest_size=digest_bytes).digest(), starts[start], starts[end])
            for start, end in sorted(spans)]


@F.pandas_udf(ArrayType(PART))
def _copied_parts(spans: pd.Series) -> pd.Series:
    """The parts of a text that its repeated passages cover, none twice, each with the place it repeats."""
    def parts(found: list) -> list[dict]:
        runs: list[list] = []
        # Passages that follow each other here and at their first place are compared as one.
        for source, start, end in sorted(((one["_from_id"], one["_from_row"], one["_start"] - one["_from"]), one["_start"], one["_end"])
                                         for one in found):
            if runs and runs[-1][2] == source and start <= runs[-1][1]:
                runs[-1][1] = max(end, runs[-1][1])
            else:
                runs.append([start, end, source])
        kept, at = [], 0
        for start, end, (doc, row, shift) in sorted(runs):
            start = max(start, at)
            if start < end:
                kept.append({"_start": start, "_length": end - start, "_from_id": doc, "_from_row": row, "_from": start - shift})
                at = end
        return kept

    return pd.Series([parts(found) for found in spans], dtype=object)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, copies: pd.Series) -> pd.Series:
    """Texts without the parts that equal what stands at their first place; null where there are none."""
    def cut(text: str, found: list) -> str:
        lines, kept, at = text + "\n", [], 0
        for start, first in sorted((copy["_start"], copy["_text"]) for copy in found):
            if lines.startswith(first, start):
                kept.append(lines[at:start])
                at = start + len(first)
        return "".join([*kept, lines[at:]])[:-1]

    return pd.Series([None if text is None else cut(text, found) for text, found in zip(texts, copies)], dtype=object)


def remove_repeated_chunks(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """The rows of ``docs`` without passages that stand earlier in the corpus.

    The first place of a passage is that with the smallest doc_id; a later one
    in the same text counts if it doesn't overlap the first.  Digests of
    ``digest_bytes`` only find passages; one is removed if its text equals that
    at the first place, so no line leaves the corpus.
    Single short lines between lines of the text's own always stay.  ``docs``
    has doc_id and text; its other columns are kept.  removed_chars is added
    (and replaces a column of that name).  A text of which nothing is left is
    empty; a null text stays null.  Of rows with the same doc_id and text, one
    stays.
    """
    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, copy, start, end, digest) for doc, copy, text in zip(batch["_id"], batch["_row"], batch["text"])
                    for digest, start, end in passages_of(text, digest_bytes)]
            yield pd.DataFrame(rows, columns=["_id", "_row", "_start", "_end", "_digest"])

    columns = [name for name in docs.columns if name != "removed_chars"]
    # The hash tells a null doc_id from the number that stands for it.
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"), F.xxhash64("text", "doc_id").alias("_row"),
                        F.struct(*columns).alias("_doc"))
    found = (keyed.select("_id", "_row", F.col("_doc.text").alias("text")).where("text is not null")
             .mapInPandas(passages, "_id long, _row long, _start int, _end int, _digest binary"))
    place = F.struct("_id", "_row", "_start", "_end")
    # Written out, so that the join sees plain tables and can split a passage that very many texts have.
    found = found.checkpoint()
    first = (found.groupBy("_digest").agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").select("_digest", "_first").checkpoint())
    later = (found.join(first, "_digest")
             .where("_id != _first._id or _row != _first._row or _start >= _first._end")
             .groupBy("_id", "_row").agg(F.collect_list(F.struct(
                 "_start", "_end", F.col("_first._id").alias("_from_id"), F.col("_first._row").alias("_from_row"),
                 F.col("_first._start").alias("_from"))).alias("_spans")))
    copies = later.select("_id", "_row", F.inline(_copied_parts("_spans"))).checkpoint()

    # Both joins below read the same shuffled texts.
    whole = keyed.groupBy("_id", "_row").agg(F.first("_doc").alias("_doc"))
    source = ["_from_id", "_from_row", "_from", "_length"]
    firsts = (copies.select(*source).distinct()
              .join(whole.select(F.col("_id").alias("_from_id"), F.col("_row").alias("_from_row"), "_doc"), source[:2])
              .select(*source, F.substring(F.concat("_doc.text", F.lit("\n")), F.col("_from") + 1, F.col("_length")).alias("_text")))
    compared = copies.join(firsts, source).groupBy("_id", "_row").agg(F.collect_list(F.struct("_start", "_text")).alias("_copies"))
    old = F.col("_doc.text")
    cut = (whole.join(compared, ["_id", "_row"], "left")
           .select("_doc", _without(F.when(F.col("_copies").isNotNull(), old), F.col("_copies")).alias("_left")))
    text = F.coalesce("_left", old)
    return cut.select(*[(text if name == "text" else F.col("_doc")[name]).alias(name) for name in columns],
                      F.coalesce(F.length(old) - F.length(text), F.lit(0)).cast("long").alias("removed_chars"))
