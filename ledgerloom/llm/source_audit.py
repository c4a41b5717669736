"""Divergence of sources: how the wording of a language differs from source to source.

Texts are split by a translate table: one pass lowers letters and blanks what
separates words, and a split gives the terms.  A counter of each document adds
to the counts of its source and to the number of documents with a term, so
only terms that occur take up rows.

Every source gets a smoothed share of each kept term, in billionths.  Two
sources differ in a term by the squared difference of their shares over the
sum of both.  All arithmetic is done in whole numbers, so results are the same
however the work is split.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters are lowered; bytes above ASCII stay, as they belong to letters; all others separate.
TABLE = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 97 <= byte <= 122 else 32 for byte in range(256))
#: Shares are counted in parts of one billion.
WHOLE = 10 ** 9
#: A task hands on its counts when it holds this many, and compares about this many numbers at a time.
HELD_TERMS, HELD_SHARES = 500_000, 1 << 21
#: Kept terms of a language are compared in parts of about this many.
PART_TERMS = 50_000

COUNTED = "lang string, source string, term string, count long, documents long"
COMPARED = "lang string, source string, part string, item string, value long"


def terms(text: bytes) -> list[bytes]:
    return text.translate(TABLE).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            n = len(found)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * n, pa.string()), "source": pa.array([source] * n, pa.string()),
                "term": pa.array(found, pa.binary()).cast(pa.string()), "count": pa.array(found.values(), pa.int64()),
                "documents": pa.array(map(documents[lang, source].__getitem__, found), pa.int64())})
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
            document = Counter(terms(text.as_py()))
            counts[lang, source].update(document.elements())
            documents[lang, source].update(iter(document))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from held()
    yield from held()


def count_terms(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Terms in at least ``min_documents`` documents of a language: lang, term and sources, an array of source and count."""
    return (docs.mapInArrow(_count, COUNTED)
            .repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("sources"))
            .where(F.col("documents") >= min_documents).drop("documents"))


def shares(counts: np.ndarray, totals: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * kept)), by long division so that no product overflows."""
    below = totals + 2 * kept
    left, found = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        more, left = np.divmod(left * 1000, below)
        found = found * 1000 + more
    return found + 1


def difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one - other) ** 2 // (one + other)


def _compare(top: int):
    def compare(words: pa.Table, groups: pa.Table) -> pa.Table:
        """Differences of all sources over some of a language's terms, and each source's ``top`` terms among them."""
        lang, kept = groups["lang"][0].as_py(), groups["kept"][0].as_py()
        sources = groups["source"].to_pylist()
        totals = groups["total"].to_numpy().astype(np.int64)
        place = {source: i for i, source in enumerate(sources)}
        pairs, rows = np.zeros((len(sources), len(sources)), np.int64), []
        best: list[list[tuple]] = [[] for _ in sources]
        step = max(1, HELD_SHARES // max(1, len(sources)))
        for start in range(0, len(words), step):
            part = words.slice(start, step)
            names, found = part["term"].to_pylist(), part["sources"].combine_chunks()
            counts = np.zeros((len(sources), len(names)), np.int64)
            flat = found.flatten()
            at = np.repeat(np.arange(len(names)), np.diff(found.offsets.to_numpy()))
            counts[[place[source] for source in flat.field("source").to_pylist()], at] = flat.field("count").to_numpy()
            own, whole = shares(counts, totals[:, None], kept), shares(counts.sum(axis=0), totals.sum(), kept)
            for i in range(len(sources)):
                pairs[i, i + 1:] += difference(own[i + 1:], own[i]).sum(axis=1)
                more = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
                value = difference(own[i, more], whole[more])
                if len(value) > top:
                    # The least of the best values may be shared by many terms; the names decide.
                    more, value = (kept_ones[value >= np.partition(value, -top)[-top]] for kept_ones in (more, value))
                best[i] = sorted([*best[i], *((-int(v), names[m].encode(), names[m]) for v, m in zip(value, more))])[:top]
        pairs += pairs.T
        for i, source in enumerate(sources):
            rows += [(source, "pair", other, int(pairs[i, j])) for j, other in enumerate(sources) if j != i]
            rows += [(source, "term", name, -value) for value, _, name in best[i]]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table({"lang": pa.array([lang] * len(rows), pa.string()), **{
            name: pa.array(column, pa.int64() if name == "value" else pa.string())
            for name, column in zip(("source", "part", "item", "value"), columns)}})
    return compare


def audit(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How far each source of a language lies from the others, and which terms mark it.

    ``docs`` has text, lang and source; other columns are left out.  Nulls count
    as empty, and repeated rows are documents of their own.  Returns lang,
    source, part, item, value and rank.  Part ``pair`` ranks all other sources
    of the language by their difference summed over the kept terms.  Part
    ``term`` ranks the ``top`` terms that the source uses more than the whole
    language does.  Equal values are ranked by item.  Without kept terms,
    sources differ by 0.  An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    words = count_terms(docs, min_documents).checkpoint()
    parts = F.lit(max(1, -(-words.count() // PART_TERMS)))
    totals = (words.select("lang", F.explode("sources").alias("one")).groupBy("lang", F.col("one.source").alias("source"))
              .agg(F.sum("one.count").alias("total")))
    kept = words.groupBy("lang").agg(F.count("*").alias("kept"))
    zero = F.lit(0).cast("long")
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
              .select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("kept", zero).alias("kept"),
                      F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    compared = (words.withColumn("part", F.pmod(F.hash("term"), parts)).groupBy("lang", "part")
                .cogroup(groups.groupBy("lang", "part")).applyInArrow(_compare(top), COMPARED))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return (pairs.unionByName(compared.where("part = 'term'")).withColumn("rank", F.row_number().over(ranked))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
