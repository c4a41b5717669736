"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors, each permuted by its place (a rotation), by multiplication;
a text's vector bundles (adds) those of its n-grams.  A language's prototype
bundles the vectors of labelled texts; a text gets the language whose
prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
GRAM = 3
UNKNOWN = "und"

_SPACE = ord(" ")


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The same random vector for a code point on every machine."""
    return np.random.default_rng([7, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of the lower-cased text and their counts.

    Other characters count as one space between words.  No letter: no grams.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    letters, codes = np.append(letters, False), np.append(codes, _SPACE)
    after_letter = np.append(False, letters[:-1])
    codes = np.where(letters, codes, _SPACE)[letters | after_letter]  # each word and one space
    codes = np.insert(codes, 0, _SPACE).astype(np.uint64)
    packed = np.zeros(len(codes) - GRAM + 1, np.uint64)
    for place in range(GRAM):
        packed = packed << np.uint64(21) | codes[place:len(codes) - GRAM + 1 + place]
    return np.unique(packed, return_counts=True)


class GramVectors:
    """Vectors of n-grams, kept while they fit in ``limit`` rows and made anew otherwise."""

    def __init__(self, limit: int = 40_000):
        self._limit, self._rows = limit, {}
        self._table = np.empty((limit, DIMENSIONS), np.int8)

    def __call__(self, packed: np.ndarray) -> np.ndarray:
        keys = packed.tolist()
        new = [key for key in keys if key not in self._rows]
        if len(self._rows) + len(new) > self._limit:
            self._rows, new = {}, keys
        if len(new) > self._limit:
            return np.stack([self._bind(key) for key in keys])
        for key in new:
            self._table[len(self._rows)] = self._bind(key)
            self._rows[key] = len(self._rows)
        return self._table[[self._rows[key] for key in keys]]

    @staticmethod
    def _bind(key: int) -> np.ndarray:
        bound = np.ones(DIMENSIONS, np.int8)
        for place in range(GRAM):
            bound *= np.roll(letter_vector(key >> 21 * place & 0x1FFFFF), place)
        return bound


@lru_cache(maxsize=1)
def _gram_vectors() -> GramVectors:
    return GramVectors()


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a text; None if it has no letter."""
    packed, counts = grams(text or "")
    if not len(packed):
        return None
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(packed), 4096):
        part = slice(start, start + 4096)
        total += counts[part].astype(np.float32) @ _gram_vectors()(packed[part]).astype(np.float32)
    norm = np.linalg.norm(total)
    return total / norm if norm else total


def train(labelled: DataFrame, texts_per_language: int = 2000) -> dict[str, np.ndarray]:
    """Prototype per language from columns text and lang.

    Rows without text or lang are passed over.  About ``texts_per_language``
    texts of each language are used, chosen by a hash of the text, so training
    costs the same for every size of table.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    shares = labelled.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    # One row per language.
    chosen = (labelled.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
              .select("lang", "text").repartition(8))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if (vector := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())}, dtype=object)

    prototypes: dict[str, np.ndarray] = {}
    for row in chosen.mapInPandas(bundle, "lang string, vector array<double>").collect():
        prototypes[row.lang] = prototypes.get(row.lang, 0) + np.array(row.vector)
    return {lang: (vector / np.linalg.norm(vector)).astype(np.float32) for lang, vector in sorted(prototypes.items())}


def predict(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of lang_pred and score (the cosine, 0 at least).

    Null texts, texts without a letter, and every text if no language was
    learned get ``und`` and 0.  Equal cosines go to the first name.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[name] for name in names]) if names else None

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def row(one: str | None) -> tuple[str, float]:
            vector = text_vector(one) if names else None
            if vector is None:
                return UNKNOWN, 0.0
            cosines = matrix @ vector
            best = int(cosines.argmax())
            return names[best], float(min(max(cosines[best], 0), 1))

        for texts in batches:
            yield pd.DataFrame([row(one) for one in texts], columns=["lang_pred", "score"])

    return nearest(text)
