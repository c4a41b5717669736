"""Corpus jobs: each applies one operator of this package to a whole table.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars) as a
Parquet file or folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (byte_bpe, katz, language_id, line_chunks, packing, personal_data, quality_rules, secret_scan,
                            simhash, source_audit, syncmers)
from ledgerloom.session import new_run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _count(spans: str, kind: int) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def encode_documents(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and report digests of both, so that
    a corpus can be compared with another encoder's output without its texts."""
    ranks = byte_bpe.read_ranks(rank_path)
    return (documents(spark, tables_dir)
            .select("doc_id", byte_bpe.round_trip_digests(F.col("text"), ranks).alias("digests"))
            .select("doc_id", "digests.*"))


def pack_documents(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens; ids are given by their checksum."""
    packed = packing.pack(documents(spark, tables_dir), byte_bpe.read_ranks(rank_path))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every text; a quarter of the documents, chosen
    by a checksum of doc_id, is held out of training to measure accuracy."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = language_id.train(docs.where(~F.coalesce(held_out, F.lit(False))))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), prototypes).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints of 3-word shingles are within 2 bits."""
    return simhash.near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=2)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether it passes the quality rules, and its text without its host's shared lines."""
    return quality_rules.judge(documents(spark, tables_dir).select("doc_id", "text", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left", "own_text")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the chunks of lines that an earlier document has."""
    return line_chunks.remove_repeated_chunks(documents(spark, tables_dir).select("doc_id", "text"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with a half-replaced text and with the next document.

    The edited text ends in the beginning of the next document, so its
    likeness shows how well fingerprints survive the loss of half a text.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    followed = syncmers.with_next(syncmers.with_anchors(docs, "text", "anchors"), ["text", "anchors"],
                                  int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    marked = syncmers.with_anchors(followed.select("doc_id", "anchors", "next_anchors", size.cast("long").alias("n_chars"),
                                                   edited.alias("edited")), "edited", "edited_anchors")
    own = F.col("anchors")
    return marked.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), syncmers.as_text(own).alias("fingerprint"),
                         syncmers.as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
                         syncmers.likeness(own, F.col("edited_anchors")).alias("near_edited"),
                         syncmers.likeness(own, F.col("next_anchors")).alias("near_next"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document: counts by known form, and all spans as text."""
    found = secret_scan.scan(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [_count("known", i).alias(f"n_{kind}") for i, kind in enumerate(secret_scan.KNOWN)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.told(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.told(F.col("spans")).alias("spans"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text by a backoff model, and by word frequencies alone; a
    tenth of the documents, chosen by a checksum of doc_id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = documents(spark, tables_dir).select("doc_id", "text", held_out.alias("held_out"))
    return katz.score(docs, ~F.coalesce("held_out", F.lit(False)), new_run_dir(spark, "katz"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their wording, and the terms that mark each source."""
    return source_audit.audit(documents(spark, tables_dir), min_documents=10, top=10)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document: counts by base rule, and all spans as text."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs)).withColumn("base", F.filter("spans", lambda span: span["base"]))
    counts = [_count("base", i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.told(F.col("base")), 256).alias("base_sha256"),
                        personal_data.told(F.col("spans")).alias("spans"))
