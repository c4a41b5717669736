"""The stages over the odd and the regular tables: every decision takes effect."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    extra = spark.createDataFrame([(None, None, None, None, None), (None, "x", None, None, 1)], docs.schema)
    docs = docs.union(extra)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables).checkpoint()
        counts.append(out.count())
        if name != "packing":
            assert out.columns == docs.columns
            assert out.where(F.coalesce(F.length("text"), F.lit(0)) != F.col("n_chars")).count() == 0
            docs = out
    assert counts[0] > counts[1] > counts[3] > 0.5 * counts[0] and counts[3] == counts[4] < counts[5]
    assert docs.where(F.col("text").rlike("AKIA[A-Z0-9]{14}")).count() == 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))


def test_menus_are_taken_out_of_kept_documents(spark):
    rng = random.Random(3)
    menu, own = _prose(rng, 9), [_prose(rng, 60) for _ in range(40)]
    docs = spark.createDataFrame([(i, f"{menu}\n{text}", "a", 0) for i, text in enumerate(own)],
                                 "doc_id long, text string, source string, n_chars long")
    out = corpus_pipeline.reject_poor_documents(spark, docs, "").collect()
    assert {(row.doc_id, row.text, row.n_chars) for row in out} == {(i, text, len(text)) for i, text in enumerate(own)}


def test_what_a_mostly_copied_document_adds_is_kept(spark):
    rng = random.Random(5)
    copied, added = "\n".join(_prose(rng, 60) for _ in range(9)), _prose(rng, 60)
    texts = [copied, f"{copied}\n{added}", f"{_prose(rng, 60)}\n{added}", copied]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {row.doc_id: row.text for row in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert out == {0: copied, 1: added, 2: texts[2].split("\n")[0]}
