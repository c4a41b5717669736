"""From raw documents to training sequences.

``run`` applies the stages in order.  Each result is written below the
cluster's shared checkpoint folder and read again, so a stage never repeats
the work of those before it, also when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, line_chunks, packing, quality_rules, secret_scan, simhash
from ledgerloom.session import new_run_dir


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``; n_chars, where there is one, counts the new text."""
    chars = F.coalesce(F.length("text").cast("long"), F.lit(0).cast("long"))
    return docs.select(*[chars.alias(name) if name == "n_chars" else name for name in columns])


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, without the lines that their host's documents share."""
    return _with_text(quality_rules.judge(docs).where("kept").withColumn("text", F.col("own_text")), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which no word is left."""
    left = line_chunks.remove_repeated_chunks(docs)
    all_copied = (F.col("removed_chars") > 0) & ~F.col("text").rlike(quality_rules.A_WORD)
    return _with_text(left.where(~F.coalesce(all_copied, F.lit(False))), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return _with_text(secret_scan.scan(docs).withColumn("text", F.col("redacted")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none across documents."""
    return packing.pack(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
