"""Quality rules: measures of single texts, and lines that recur across a host's documents.

Lines that too many distinct documents of one host share (menus, notices) are
taken out; a document that little is left of is rejected, unless it is the
first to have these lines.  All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
A_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Low bits of a sort key that hold a word's place in its text.
PLACE_BITS = (1 << 26) - 1
#: Shared lines of all hosts together are broadcast up to this number (16 bytes each); beyond it, each host is dealt in so many parts.
BROADCAST_LINES, HOST_PARTS = 250_000, 64


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(A_WORD))


def _normalised(line: Column) -> Column:
    """Hash of a line without case, digits and outer white space."""
    return F.xxhash64(F.lower(F.trim(F.translate(line, "0123456789\t\r", ""))))


def measure(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to rows with ``text``.

    A null text counts as empty.  Words stand between ASCII white space.
    n_dup_lines counts lines with a word that equal an earlier line.
    n_repeat_words counts the words within 3-word windows that occur twice or
    more in the text.
    """
    own = docs.columns
    text = F.coalesce("text", F.lit(""))
    words = docs.select("*", F.array_remove(F.split(text, WHITE_SPACE), "").alias("_words"), _lines(text).alias("_lines"))
    hashed = words.select(
        *own, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_words"))
    kept = [*own, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    windows = hashed.select(*kept, F.slice(
        F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))),
        1, F.greatest(F.size("_words") - 2, F.lit(0))).alias("_windows"))
    # Sorting by hash and place brings equal windows together.
    keys = windows.select(*kept, "_windows", F.sort_array(F.transform(
        "_windows", lambda window, i: window.bitwiseAND(F.lit(~PLACE_BITS)).bitwiseOR(i.cast("long")))).alias("_keys"))

    def place(key: Column) -> Column:
        return key.bitwiseAND(F.lit(PLACE_BITS))

    def equal(key: Column, other: Column) -> Column:
        return (key.bitwiseXOR(other).bitwiseAND(F.lit(~PLACE_BITS)) == 0) & (
            F.get("_windows", place(key).cast("int")) == F.get("_windows", place(other).cast("int")))

    repeated = keys.select(*kept, F.sort_array(F.transform(F.filter(
        "_keys", lambda key, i: F.coalesce(equal(key, F.get("_keys", i + 1)), F.lit(False))
        | ((i > 0) & equal(key, F.get("_keys", F.greatest(i - 1, F.lit(0)))))), place)).alias("_places"))
    # Each repeated window covers three words, or those up to the next one.
    return repeated.select(*kept, F.aggregate(
        F.transform("_places", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, step: total + step).alias("n_repeat_words"))


def _chars(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["size"])


def shared_lines(docs: DataFrame, max_share: float = 0.05, min_documents: int = 20) -> DataFrame:
    """Lines found in over ``max_share`` of a host's distinct documents, and in over ``min_documents``.

    ``docs`` has doc_id, text and source (the host).  Returns host and shared,
    an array of line (a hash) and first (the smallest doc_id that has it); a host has
    at most its mean number of lines a document, divided by ``max_share``.
    Documents whose lines are all equal but for case, digits and outer white
    space count once.
    """
    lines = docs.select(F.coalesce("source", F.lit("")).alias("host"), "doc_id", F.transform(_lines(F.col("text")), _normalised).alias("lines"))
    marked = lines.withColumn("document", F.xxhash64("lines"))
    found = (marked.select("host", "document", "doc_id", F.explode(F.array_distinct("lines")).alias("line"))
             .groupBy("host", "line", "document").agg(F.min("doc_id").alias("first"))
             .groupBy("host", "line").agg(F.count("*").alias("n"), F.min("first").alias("first")).where(F.col("n") > min_documents))
    sizes = marked.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    return (found.join(sizes, "host").where(F.col("n") > max_share * F.col("documents"))
            .groupBy("host").agg(F.collect_list(F.struct("line", "first")).alias("shared")))


def judge(docs: DataFrame, max_share: float = 0.05, min_documents: int = 20, min_left: float = 0.5,
          min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with their measures, left, own_text, base_failed and kept.

    ``docs`` has doc_id, text and source; its other columns are kept, unless
    they are named like a measure, which replaces them.  base_failed: fewer than
    ``min_words`` words, or over ``max_repeated`` of them in repeated windows.
    left: the share of characters outside the host's shared lines (1 for an
    empty text).  own_text: the text without these lines.  kept: not failed, and
    left is at least ``min_left``.  Where less is left, lines that no document
    with a smaller doc_id has count as the document's own, so one of many near
    copies stays.  Repeated rows are judged alike; a null source is a host of its own.
    """
    shared = shared_lines(docs, max_share, min_documents).checkpoint()
    small = (shared.agg(F.sum(F.size("shared"))).first()[0] or 0) <= BROADCAST_LINES
    parts = 1 if small else HOST_PARTS
    spread = shared.select(F.col("host").alias("_host"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"), "shared")
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "left", "own_text", "base_failed", "kept"]
    own = [name for name in docs.columns if name not in added]
    measured = (measure(docs.select(*own, F.coalesce("source", F.lit("")).alias("_host")))
                .withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")))
    joined = measured.join(F.broadcast(spread) if small else spread, ["_host", "_part"], "left")

    def hashes(shared: Column) -> Column:
        return F.transform(shared, lambda one: one["line"])

    found = joined.select(*own, *added[:5], hashes(F.col("shared")).alias("_shared"), hashes(F.filter(
        "shared", lambda one: ~one["first"].eqNullSafe(F.col("doc_id")))).alias("_earlier"))

    def share_outside(taken: str) -> Column:
        lines = F.transform(_lines(F.col("text")), lambda line: F.struct(
            F.length(line).alias("size"), F.array_contains(taken, _normalised(line)).alias("shared")))
        return F.when(F.col(taken).isNull() | F.col("text").isNull(), 1.0).otherwise(
            F.coalesce(F.try_divide(_chars(F.filter(lines, lambda line: ~line["shared"])), _chars(lines)), F.lit(1.0)))

    def without(taken: Column) -> Column:
        return F.when(F.col("_shared").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
            F.split("text", "\n"), lambda line: ~(line.rlike(A_WORD) & F.array_contains(taken, _normalised(line)))), "\n"))

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = (found.withColumn("left", share_outside("_shared"))
              .withColumn("_first", (F.col("left") < min_left) & (share_outside("_earlier") >= min_left)))
    # No filter can pass the row numbers: else one on ``kept`` would move down and
    # work out the measures and shared lines anew for every word and line.
    return (judged.select(*own, *added[:5], "left", without(F.when(F.col("_first"), F.col("_earlier")).otherwise(F.col("_shared"))).alias("own_text"),
                          failed.alias("base_failed"), "_first", F.monotonically_increasing_id().alias("_row"))
            .withColumn("kept", ~F.col("base_failed") & ((F.col("left") >= min_left) | F.col("_first")) & (F.col("_row") >= 0)).drop("_first", "_row"))
