"""Category suggestions equal a plain naive Bayes model."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_ws
from ledgerloom.operators import categorize
from ledgerloom.sources.schemas import SCHEMAS


def plain_predict(labelled, text):
    def features(text):
        words = text.split()
        return words + [" ".join(pair) for pair in zip(words, words[1:])]

    words, entries = defaultdict(Counter), Counter()
    for label, one in labelled:
        words[label].update(features(one))
        entries[label] += 1
    vocabulary = set().union(*words.values())
    known = [word for word in features(text) if word in vocabulary]
    if not known:
        label = max(entries, key=lambda label: (entries[label], label))
        return label, entries[label] / len(labelled)
    scores = {label: math.log(entries[label] / len(labelled)) + sum(
        math.log((found[word] + 0.5) / (sum(found.values()) + 0.5 * len(vocabulary))) for word in known)
        for label, found in words.items() if any(word in found for word in known)}
    best = max(sorted(scores), key=scores.get)
    return best, 1 / sum(math.exp(score - scores[best]) for score in scores.values())


def test_equals_plain_model(spark):
    chance = random.Random(1)
    texts = [" ".join(chance.choices("bus tram ticket lunch café soup card 12".split(), k=chance.randrange(1, 5))) for _ in range(80)]
    labelled = [(chance.choice(["food", "travel", "fun"]), text) for text in texts]
    model = categorize.train(spark.createDataFrame(labelled, "label string, text string"))
    asked = texts[:20] + ["unheard of", "bus unheard", "soup soup soup"]
    rows = categorize.predict(model, spark.createDataFrame(list(enumerate(asked)), "id long, text string")).collect()
    assert len(rows) == len(asked)
    for row in rows:
        label, confidence = plain_predict(labelled, asked[row.id])
        assert row.confidence == pytest.approx(confidence)
        assert row.predicted == label


def test_without_training(spark):
    model = categorize.train(spark.createDataFrame([], "label string, text string"))
    entries = spark.createDataFrame([(1, "bus")], "id long, text string")
    assert [tuple(row) for row in categorize.predict(model, entries).collect()] == [(1, None, 0.0)]
    assert categorize.entries_to_score(spark.createDataFrame([], SCHEMAS["ledger_entries"])).isEmpty()


def test_long_descriptions_are_split_once(spark):
    texts = spark.createDataFrame([("word " * 20_000,)], "text string")
    began = time.monotonic()
    assert texts.select(F.size(categorize.words_and_pairs(F.col("text")))).first()[0] == 39_999
    assert time.monotonic() - began < 8


def test_white_space_is_trimmed_from_edges_only(spark):
    spaces = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
    every = spark.createDataFrame([(chr(i),) for i in range(1, 0x3100)], "c string")
    trimmed = every.filter(strip_ws(F.concat("c", F.lit("a b"), "c")) == "a b").collect()
    assert {row.c for row in trimmed} == set(spaces)
    assert spark.createDataFrame([(spaces,)], "c string").select(strip_ws(F.col("c"))).first()[0] == ""
