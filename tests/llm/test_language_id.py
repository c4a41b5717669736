"""Held-out accuracy on the test tables, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.llm import jobs, language_id


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    told = jobs.identify_languages(spark, tables).where("held_out")
    truth = jobs.documents(spark, tables).where("lang is not null").select("doc_id", "lang")
    right, total = told.join(truth, "doc_id").agg(F.sum(F.expr("int(lang = lang_pred)")), F.count("*")).first()
    assert total > 200 and right / total > 0.95


def test_odd_texts(spark):
    rows = [("ab ba " * 50, "aa"), ("ab ba " * 50, "aa"), ("xy yx " * 50, "xx"), (None, "aa"), ("ab", None), ("12 3", "xx")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("score", F.lit("clash"))
    prototypes = language_id.train(docs)
    assert list(prototypes) == ["aa", "xx"]
    asked = spark.createDataFrame([(None,), ("",), ("123 !",), ("ab ba",), ("XY",), ("ab ba " * 100_000,)], "text string")
    told = [row.p.lang_pred for row in asked.select(language_id.predict(F.col("text"), prototypes).alias("p")).collect()]
    assert told == ["und", "und", "und", "aa", "xx", "aa"]
    assert language_id.train(docs.limit(0)) == {}
    assert asked.select(language_id.predict(F.col("text"), {}).alias("p")).where("p.lang_pred != 'und'").count() == 0


def test_profiles_are_bundles_of_bound_letters():
    vector = language_id.text_vector("ab")
    letters = [language_id.letter_vector(ord(c)).astype(int) for c in " ab "]
    bundle = sum(language_id.np.roll(letters[i], 2) * language_id.np.roll(letters[i + 1], 1) * letters[i + 2] for i in range(2))
    assert language_id.np.allclose(vector, bundle / language_id.np.linalg.norm(bundle))
