"""Payees behind differently written descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.components import connected_components
from ledgerloom.functions.text import letters_only
from ledgerloom.operators.ledger import EXPENSE

#: Shorter texts are only equal, never alike: one letter would change their meaning.
SHORTEST_ALIKE = 6


def _twice(*parts) -> Column:
    """128 bits of hashes, which stand for the parts in a join."""
    return F.struct(F.xxhash64(*parts).alias("one"), F.xxhash64(F.lit(1), *parts).alias("two"))


def near_some_half(texts: DataFrame) -> DataFrame:
    """Those texts of which one half may equal another text's.

    An edit changes only one half of the shorter of two texts, so all others,
    long notes above all, have no alike text and needn't be taken apart.
    """
    size = F.length("text")
    halves = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        halves += [_twice(shorter, F.lit("first"), F.left("text", half)), _twice(shorter, F.lit("last"), F.right("text", shorter - half))]
    listed = texts.select("text", F.explode(F.array(*halves)).alias("half"))
    shared = listed.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1")
    return listed.join(shared, "half", "left_semi").select("text").distinct()


def alike_links(texts: DataFrame) -> DataFrame:
    """Links (text, other) that join all texts one edit apart.

    ``texts`` has one column of distinct texts.  Those that differ in one
    letter agree in what stands before and after it, so each text is listed
    under every such pair of surroundings.  All texts in a list are alike, and
    a link from each to the least of them joins them however many there are.
    A text that lacks a letter of another is found by what the other leaves
    without it.
    """
    near = near_some_half(texts.toDF("text").filter(F.length("text") >= SHORTEST_ALIKE)).checkpoint()
    before, after = F.left("text", F.col("at") - 1), F.substring("text", F.col("at") + 1, F.length("text"))
    cut = (near.select("text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("at"))
           .select("text", _twice("at", before, after).alias("around"), _twice(F.concat(before, after)).alias("left")))
    least = cut.groupBy("around").agg(F.min("text").alias("other"), F.count("*").alias("n")).filter("n > 1").drop("n")
    replaced = cut.join(least, "around").select("text", "other")
    shorter = cut.join(near.select(_twice("text").alias("left"), F.col("text").alias("other")), "left").select("text", "other")
    return replaced.unionByName(shorter).filter("text != other").distinct()


def payee_spend(ledger: DataFrame) -> DataFrame:
    """What each user spent at each payee.

    Descriptions that agree in their letters are one text; texts joined by a
    chain of single edits, over all users, are one payee, named by its most
    frequent text (ties: the smallest).  Entries without a letter in their
    description are left out.
    """
    spent = (ledger.filter(F.col("type") == EXPENSE)
             .withColumn("text", letters_only(F.col("description"))).filter(F.length("text") > 0)
             .groupBy("user_id", "text")
             .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"),
                  F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
             .checkpoint())
    texts = spent.groupBy("text").agg(F.sum("entries").alias("entries"))
    roots = connected_components(alike_links(texts.select("text"))).select(F.col("node").alias("text"), "root")
    known = texts.join(roots, "text", "left").withColumn("root", F.coalesce("root", "text"))
    names = known.groupBy("root").agg(F.min_by("text", F.struct(-F.col("entries"), "text")).alias("payee"))
    # Only texts that go by another name are looked up.
    renamed = known.join(names, "root").filter("text != payee").select("text", "payee")
    return (spent.join(renamed, "text", "left")
            .groupBy("user_id", F.coalesce("payee", "text").alias("payee"))
            .agg(F.sum("amount").cast("decimal(22,2)").alias("amount"), F.sum("entries").alias("entries"),
                 F.count(F.lit(1)).alias("texts"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
