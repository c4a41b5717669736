"""Language-model scores by Katz backoff over word pairs.

A pair seen in training has its Good-Turing discounted relative frequency.
Any other word takes a share of what the discounts left over for its
predecessor, in proportion to its own frequency; the weights are such that the
probabilities after each word add up to one.

Most word pairs of a corpus are rare, so a row for each token would make the
shuffles several times as large as the texts.  Documents are therefore put
into blocks.  A block asks once for each of its words and pairs, in packed
arrays dealt by key, and gets the totals of the whole corpus back.  These
answers are the model: Parquet tables of counts and of what the backoff
weights need, of which a task holds one block or one share of the keys.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counts up to this one are discounted by Good-Turing; from larger ones half a count is held back.
DISCOUNTED = 5
#: Added to every word's count; one more such share is for unknown words.
ADDED = 0.1
#: Stands before the first word and after the last; no word has white space.
MARK = b"\n"
#: A block is closed at this many tokens; a share of the keys has about SHARE_KEYS of them.
BLOCK_TOKENS, SHARE_KEYS = 1 << 21, 1 << 20
#: Odd, so that a pair's key depends on every bit of both words' hashes.
SPREAD = np.int64(-7046029254386353131)
ASKED = "kind string, share long, block long, keys binary, amounts binary"
ANSWERED = "kind string, share long, block long, totals binary, tally array<long>"


def pack(values: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers; bytes of equal weight lie together, as most are zero."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpack(data: bytes, width: int = 1) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8 * width, -1)
    values = np.ascontiguousarray(planes.T).view(np.int64)
    return values[:, 0] if width == 1 else values


def discounts(often: dict[int, int]) -> dict[int, float]:
    """Factor for each count up to DISCOUNTED, from the number of pairs with each count.

    Where the numbers are too small for a factor between 0 and 1, half a count is held back.
    """
    factors = {}
    above = (DISCOUNTED + 1) * often.get(DISCOUNTED + 1, 0) / max(1, often.get(1, 0))
    for n in range(1, DISCOUNTED + 1):
        turing = (n + 1) * often.get(n + 1, 0) / max(1, often.get(n, 0)) / n
        factor = (turing - above) / (1 - above) if above < 1 else 0
        factors[n] = factor if 0 < factor < 1 else 1 - 0.5 / n
    return factors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each block from 1 (0 is the mark) and write its texts as one row of such numbers."""
    numbers = count(TaskContext.get().partitionId() << 32)

    def start() -> tuple[defaultdict, list, list]:
        codes = defaultdict(count().__next__)
        codes[MARK]
        return codes, [], []

    def block() -> pa.RecordBatch:
        docs = pa.concat_arrays(rows)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, codes), np.uint64, len(codes))
        return pa.RecordBatch.from_pydict({
            "block": pa.array([next(numbers)], pa.int64()), "n_tokens": pa.array([sum(map(len, texts))], pa.int64()),
            "docs": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
            "learn": [pack(np.array(docs.field("learn").to_pylist(), np.int64))],
            "lengths": [pack(np.fromiter(map(len, texts), np.int64, len(texts)))],
            "hashes": [pack(hashes)], "tokens": [pack(np.concatenate(texts))]})

    (codes, texts, rows), size = start(), 0
    for batch in batches:
        begin, docs = 0, batch.column("doc")
        for at, text in enumerate(batch.column("text").cast(pa.binary())):
            # On bytes, lower and split know only ASCII letters and white space.
            words = [*(text.as_py() or b"").lower().split(), MARK]
            texts.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= BLOCK_TOKENS:
                rows.append(docs.slice(begin, at + 1 - begin))
                yield block()
                (codes, texts, rows), size, begin = start(), 0, at + 1
        if begin < len(docs):
            rows.append(docs.slice(begin))
    if texts:
        yield block()


class _Block:
    """A block's tokens, its different pairs, and the keys of both."""

    def __init__(self, row: dict):
        self.number, self.words, self.tokens = row["block"], unpack(row["hashes"]), unpack(row["tokens"])
        self.lengths = unpack(row["lengths"])
        self.learn = np.repeat(unpack(row["learn"]), self.lengths)
        # The mark that ends a text also stands before the next one.
        before = np.concatenate([[0], self.tokens[:-1]])
        pairs, self.pair_of = np.unique(before << 32 | self.tokens, return_inverse=True)
        self.before, self.word = pairs >> 32, pairs & 0xFFFFFFFF
        self.pairs = self.words[self.before] * SPREAD + self.words[self.word]

    def ask(self, kind: str, keys: np.ndarray, amounts: np.ndarray, bits: int) -> list[dict]:
        """Rows that add ``amounts`` to the totals of ``keys``, one for each share of the keys."""
        order = np.argsort(keys, kind="stable")
        keys, amounts = keys[order], amounts[order]
        shares = keys >> (64 - bits)
        cuts = [0, *(np.flatnonzero(np.diff(shares)) + 1), len(keys)]
        return [{"kind": kind, "share": int(shares[a]), "block": self.number, "keys": pack(keys[a:b]), "amounts": pack(amounts[a:b])}
                for a, b in zip(cuts, cuts[1:])]

    def answer(self, kind: str, keys: np.ndarray, answers: pa.Table, width: int) -> np.ndarray:
        """For each key, 1 if this block is to count it, else 0; then its totals."""
        rows = sorted((row["share"], row["totals"]) for row in answers.to_pylist() if row["kind"] == kind)
        found = np.empty((len(keys), width), np.int64)
        found[np.argsort(keys, kind="stable")] = np.concatenate([unpack(totals, width) for _, totals in rows])
        return found


def _add_up(width: int):
    """Total the amounts of each key of a share and answer every block that asked.

    The first row also has the tally: the sum, then how many keys have a total of 1, 2 and so on; the last number is for all above.
    """
    def add_up(share: pa.Table) -> pa.Table:
        rows = share.to_pylist()
        keys = [unpack(row["keys"]) for row in rows]
        amounts = np.concatenate([unpack(row["amounts"], width).reshape(-1, width) for row in rows])
        _, first, key_of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.stack([np.bincount(key_of, column).astype(np.int64) for column in amounts.T], axis=1)
        answers = np.column_stack([np.zeros(len(key_of), np.int64), totals[key_of]])
        answers[first, 0] = 1
        tally = np.bincount(np.minimum(totals[:, 0], DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        tally[0] = totals[:, 0].sum()
        parts = np.split(answers, np.cumsum([len(part) for part in keys])[:-1])
        return pa.Table.from_pydict({
            "kind": share["kind"], "share": share["share"], "block": share["block"], "totals": [pack(part) for part in parts],
            "tally": pa.array([tally.tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})
    return add_up


def _ask_counts(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                words = np.bincount(block.tokens, block.learn, len(block.words)).astype(np.int64)
                pairs = np.bincount(block.pair_of, block.learn).astype(np.int64)
                yield pa.RecordBatch.from_pylist(block.ask("word", block.words, words, bits) + block.ask("pair", block.pairs, pairs, bits))
    return ask


def _ask_successors(bits: int):
    """For each word, over the different pairs it begins: the sum of the second words' counts, and how many pairs have each count."""
    def ask(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        block = _Block(blocks.to_pylist()[0])
        known = block.answer("word", block.words, counts, 2)[:, 1]
        mine, n = block.answer("pair", block.pairs, counts, 2).T
        seen = (mine == 1) & (n > 0)
        before, n = block.before[seen], np.minimum(n[seen], DISCOUNTED + 1)
        amounts = [np.bincount(before, known[block.word[seen]], len(block.words))]
        amounts += [np.bincount(before[n == k], minlength=len(block.words)) for k in range(1, DISCOUNTED + 2)]
        return pa.Table.from_pylist(block.ask("successors", block.words, np.stack(amounts, axis=1).astype(np.int64), bits))
    return ask


def _score(tokens: int, distinct: int, often: dict[int, int]):
    # What is held back from a pair, by its count; the last is for all larger counts.
    held = np.array([0, *(n * (1 - factor) for n, factor in discounts(often).items()), 0.5])
    mass = tokens + ADDED * (distinct + 1)

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(blocks.drop_columns(["docs"]).to_pylist()[0])
        known = block.answer("word", block.words, answers, 2)[:, 1]
        n = block.answer("pair", block.pairs, answers, 2)[:, 1]
        successors = block.answer("successors", block.words, answers, DISCOUNTED + 3)[:, 1:]
        word_p = np.log10((known + ADDED) / mass)
        left = successors[:, 1:] @ held[1:] / np.maximum(known, 1)
        unseen = 1 - (successors[:, 0] + ADDED * successors[:, 1:].sum(axis=1)) / mass
        weight = np.log10(np.where(known > 0, left / unseen, 1))
        kept = np.where(n > 0, n - held[np.minimum(n, DISCOUNTED + 1)], 1)
        pair_p = np.where(n > 0, np.log10(kept / np.maximum(known[block.before], 1)), weight[block.before] + word_p[block.word])
        starts = np.cumsum(block.lengths) - block.lengths
        return pa.table({
            "doc": blocks["docs"].combine_chunks().flatten(), "n_tokens": block.lengths,
            "n_known": np.add.reduceat((known > 0).astype(np.int64)[block.tokens], starts),
            "base_score": np.add.reduceat(word_p[block.tokens], starts), "score": np.add.reduceat(pair_p[block.pair_of], starts)})
    return score


def score(docs: DataFrame, learn: Column, folder: str) -> DataFrame:
    """Log10 probability of every text, its end mark included, by a model of the texts for which ``learn`` holds.

    The model's tables are written below ``folder``, a new one.  Adds to the
    columns of ``docs`` but text: n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (by word frequencies alone) and score; columns of
    these names are replaced.  A null text is the end mark alone, and a null
    ``learn`` is false.  Repeated rows are scored each.  After an empty
    training set, all words are unknown.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    own = [name for name in docs.columns if name != "text" and name not in added]

    def table(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.struct(F.coalesce(learn, F.lit(False)).alias("learn"), *[F.col(name).alias(f"c{i}") for i, name in enumerate(own)]).alias("doc"), "text")
    doc_type = rows.schema["doc"].dataType.simpleString()
    blocks = table(rows.mapInArrow(_blocks, f"block long, n_tokens long, docs array<{doc_type}>, learn binary, lengths binary, hashes binary, tokens binary"), "blocks")
    bits = max(1, math.ceil(math.log2((blocks.agg(F.sum("n_tokens")).first()[0] or 1) / SHARE_KEYS)))
    packed = blocks.drop("docs", "n_tokens")
    counts = table(packed.mapInArrow(_ask_counts(bits), ASKED).groupBy("kind", "share").applyInArrow(_add_up(1), ANSWERED), "counts")
    tallies = {row.kind: row[1:] for row in counts.groupBy("kind").agg(*[F.sum(F.col("tally")[i]) for i in range(DISCOUNTED + 3)]).collect()}
    tokens, *words = tallies.get("word", [0])
    often = dict(enumerate(tallies.get("pair", [0])[1:], 1))
    successors = table(packed.groupBy("block").cogroup(counts.drop("tally").groupBy("block")).applyInArrow(_ask_successors(bits), ASKED)
                       .groupBy("kind", "share").applyInArrow(_add_up(DISCOUNTED + 2), ANSWERED), "successors")
    scored = (blocks.drop("n_tokens").groupBy("block").cogroup(counts.union(successors).drop("tally").groupBy("block"))
              .applyInArrow(_score(tokens, sum(words), often), f"doc {doc_type}, n_tokens long, n_known long, base_score double, score double"))
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long")).select(*[F.col("doc")[f"c{i}"].alias(name) for i, name in enumerate(own)], *added)
