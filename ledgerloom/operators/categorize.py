"""Suggest categories for uncategorised expenses from their descriptions.

A naive Bayes model over the words and word pairs of descriptions, trained
on expense entries whose category belongs to the same user and is an expense
category; the label is the category's normalised name.  The model is two
tables, of words with their count under each label and of labels, and scoring
joins them; nothing of it is held by the driver, however many labels
users type.  Descriptions are trimmed and lower-cased first, so case and
surrounding white space never change a prediction.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import normalize_name

HOLDOUT_BUCKETS = 5  # one bucket in five is held out for evaluation
SMOOTHING = 0.5  # added to the count of every word under every label


class Model(NamedTuple):
    """words: word and labels, an array of label and count; labels: label,
    entries (that have it) and words (in their descriptions)."""

    words: DataFrame
    labels: DataFrame


def labelled_entries(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.filter(F.col("type") == "expense").select(
        F.col("id").alias("category_id"), F.col("user_id").alias("_owner"),
        normalize_name(F.col("name")).alias("label"))
    return (ledger.filter((F.col("type") == "expense") & (F.length("description") > 0))
            .join(cats, "category_id", "inner").filter(F.col("_owner") == F.col("user_id"))
            .select("id", normalize_name(F.col("description")).alias("text"), "label"))


def entries_to_score(ledger: DataFrame) -> DataFrame:
    return (ledger.filter((F.col("type") == "expense") & F.col("category_id").isNull()
                          & (F.length("description") > 0))
            .select("id", normalize_name(F.col("description")).alias("text")))


def is_holdout(id_col: str = "id"):
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HOLDOUT_BUCKETS)) == 0


def words_and_pairs(text: Column) -> Column:
    split = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def with_pairs(words: Column) -> Column:
        pairs = F.transform(words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1)))
        return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))

    # As the variable of a function, the text is split once and not again for every word.
    return F.transform(F.array(split), with_pairs)[0]


def train(labelled: DataFrame) -> Model:
    """Count the words of ``labelled`` (text, label) under each label."""
    texts = labelled.groupBy("label", "text").agg(F.count(F.lit(1)).alias("n"))
    counts = (texts.select("label", "n", F.explode(words_and_pairs(F.col("text"))).alias("word"))
              .groupBy("word", "label").agg(F.sum("n").alias("count")))
    labels = texts.groupBy("label").agg(F.sum("n").alias("entries"), F.sum(F.col("n") * F.size(words_and_pairs(F.col("text")))).alias("words"))
    return Model(counts.groupBy("word").agg(F.collect_list(F.struct("label", "count")).alias("labels")), labels)


def predict(model: Model, entries: DataFrame) -> DataFrame:
    """id, predicted and confidence for ``entries`` (id, text).

    The likeliest of the labels that share a word with the description is
    taken, equal ones by name, and its confidence is its share among them.  A
    description without a known word gets the most frequent label.  Equal
    descriptions are scored once.
    """
    entries = entries.withColumn("_text", F.md5("text"))
    vocabulary = model.words.count()
    total = model.labels.agg(F.sum("entries")).first()[0] or 0
    texts = entries.groupBy("_text").agg(F.first("text").alias("text"))
    known = (texts.select("_text", F.explode(words_and_pairs(F.col("text"))).alias("word")).groupBy("_text", "word")
             .agg(F.count(F.lit(1)).alias("n")).join(model.words, "word"))
    seen = known.groupBy("_text").agg(F.sum("n").alias("_seen"))
    shared = (known.select("_text", "n", F.explode("labels").alias("one"))
              .groupBy("_text", F.col("one.label").alias("label"))
              .agg(F.sum(F.col("n") * F.log(F.col("one.count") / SMOOTHING + 1)).alias("_gain")))
    # Words that a label lacks count as SMOOTHING; those it has gain by their count.
    # Rounded, as the order of a sum must not decide between equal labels.
    score = (F.log(F.col("entries") / F.lit(total)) + F.col("_gain")
             + F.col("_seen") * F.log(F.lit(SMOOTHING) / (F.col("words") + F.lit(SMOOTHING * vocabulary))))
    scored = shared.join(seen, "_text").join(model.labels, "label").select("_text", "label", F.round(score, 9).alias("score"))
    best = (scored.groupBy("_text")
            .agg(F.min_by("label", F.struct(-F.col("score"), "label")).alias("predicted"), F.max("score").alias("_top"),
                 F.collect_list("score").alias("_scores"))
            .select("_text", "predicted", (1 / F.aggregate("_scores", F.lit(0.0), lambda total, score: total + F.exp(score - F.col("_top"))))
                    .alias("confidence")))
    usual = model.labels.agg(F.max_by("label", F.struct("entries", "label")).alias("label"), F.max("entries").alias("entries")).first()
    return (entries.join(best, "_text", "left")
            .select("id", F.coalesce("predicted", F.lit(usual["label"])).alias("predicted"),
                    F.coalesce("confidence", F.lit((usual["entries"] or 0) / max(total, 1))).alias("confidence")))


def holdout_accuracy(model: Model, held: DataFrame) -> float:
    """Share of the entries ``held`` out of training that get their own label."""
    right = predict(model, held).join(held.select("id", "label"), "id").agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    return float(right or 0.0)
