"""SimHash near-duplicate detection with an inverted index of byte positions.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d
of their 8 positional bytes.  The index has a posting for every choice of that
many positions and the bytes found there, so two fingerprints meet in a
posting exactly when their count of shared positional bytes reaches the
guaranteed minimum; pairs that share fewer are never formed.  Members of a
posting are then verified bit by bit.

A posting leaves d bytes free, so it holds at most 256 ** d different
fingerprints, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.components import connected_components

SEED = 42
#: Postings up to this size are verified pair by pair, larger ones by looking up all near values.
SMALL_POSTING = 128


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z alone, ASCII white space
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    view = memoryview(joined)
    hashes = np.array([xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    return hashed(text)


def near_masks(free: int, max_bits: int) -> np.ndarray:
    """All values of at most ``max_bits`` bits within the bits of ``free``, but 0."""
    bits = [1 << bit for bit in range(64) if free >> bit & 1]
    return np.array([sum(chosen) for size in range(1, max_bits + 1) for chosen in combinations(bits, size)], np.uint64)


def posting_links(members: np.ndarray, free: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join those members of a posting which near ones connect: one
    for each member that joins a group, however many are near it."""
    if len(members) <= SMALL_POSTING:
        near = np.bitwise_count(members[:, None] ^ members[None, :]) <= max_bits
        pairs = np.argwhere(np.triu(near, 1))
    else:
        members = np.sort(members)
        found = []
        for mask in near_masks(free, max_bits):
            wanted = members ^ mask
            at = np.searchsorted(members, wanted).clip(max=len(members) - 1)
            hit = np.flatnonzero((members[at] == wanted) & (members < wanted))
            found.append(np.stack([hit, at[hit]], axis=1))
        pairs = np.concatenate(found)
    parent, links = list(range(len(members))), []

    def root(one: int) -> int:
        while parent[one] != one:
            parent[one] = one = parent[parent[one]]
        return one

    for one, other in pairs.tolist():
        one_root, other_root = root(one), root(other)
        if one_root != other_root:
            parent[other_root] = one_root
            links.append((one, other))
    signed = members.view(np.int64).tolist()
    return [(signed[one], signed[other]) for one, other in links]


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one column, distinct longs.
    """
    masks = [sum(0xFF << 8 * place for place in places) for places in combinations(range(8), 8 - max_bits)]
    full = (1 << 64) - 1
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    own = F.col(fingerprints.columns[0])
    postings = (fingerprints
                .select(own.alias("member"), F.posexplode(F.array(*[own.bitwiseAND(F.lit(mask)) for mask in signed])))
                .groupBy("pos", "col").agg(F.collect_list("member").alias("members"))
                .where(F.size("members") > 1).select("pos", "members"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for pos, members in zip(batch["pos"], batch["members"])
                     for link in posting_links(np.asarray(members, np.int64).view(np.uint64), full ^ masks[pos], max_bits)]
            yield pd.DataFrame(links, columns=["one", "other"], dtype=np.int64)

    return postings.mapInPandas(linked, "one long, other long")


def _roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Add root, the same for all connected fingerprints, to rows with distinct ``bits``."""
    roots = connected_components(near_links(distinct.select("bits"), max_bits))
    return (distinct.join(roots, F.col("bits") == F.col("node"), "left")
            .select(*distinct.columns, F.coalesce("root", "bits").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits``.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group.  One row per row of ``docs``; columns besides doc_id
    and text are ignored.  Null and wordless texts have fingerprint 0, which is
    linked like any other.  A null doc_id names no group; where a group has no
    other, its component_id is null.
    """
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("bits")).checkpoint()
    # Copies share a fingerprint: from here on each counts once.
    grouped = _roots(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), max_bits)
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps that with the smallest doc_id.

    Groups are those of ``near_duplicates``.  A null doc_id counts as smallest;
    of rows with equal ids, that with the smallest hash of its text stays, and
    of repeated rows one.  All columns are kept.
    """
    key = [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"), F.xxhash64("text").alias("_copy")]
    marked = docs.select(*key, fingerprint(F.col("text"), shingle_words).alias("bits"))
    distinct = marked.groupBy("bits").agg(F.min(F.struct("_id", "_copy")).alias("first")).checkpoint()
    first = _roots(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    return docs.select("*", *key).join(first, ["_id", "_copy"], "left_semi").dropDuplicates(["_id", "_copy"]).select(*docs.columns)
