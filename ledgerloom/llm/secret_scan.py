r"""Secret scans: known forms, and strings that look random.

Known forms are found by pattern.  Other long strings of letters and digits
are tested against random text of their inferred encoding: by a chi-squared
test of uniform symbols, by the number of runs above and below the middle of
the alphabet, and by the correlation of neighbours.  Ordinary identifiers fail
these tests, but short strings seldom fail any; so for each class of length
the threshold is set from all documents such that the estimated share of false
discoveries stays low.  All work is done by built-in functions.

A text is cut into pieces where no string of interest can lie across, so the
work grows in proportion to the text, however many strings it holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind: pattern, group that is measured, and its least length.
KNOWN = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*KNOWN, "random"]
#: Strings with a letter and a digit that may be encoded random bytes.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BINS = 20
#: At least so many characters, up to one that no pattern above has, or a space that isn't next to a colon, an equals sign or a space.
PIECE_CHARS = 1000
PIECE = (r"""(?s).{%d}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![:=\x20])\x20(?![:=\x20]))|.+""" % PIECE_CHARS)
SPAN = "struct<start:int,kind:int,end:int>"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, kind number, end and value of each match whose ``group`` has ``least`` characters."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    # What stands between the matches gives their places.
    parts = F.arrays_zip(F.transform(F.split(text, pattern), F.length).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(found)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step,
                                                   lambda state: state["found"])).otherwise(none)


def randomness(value: Column) -> Column:
    """Probability that random text of the value's encoding deviates as much in the three tests together."""

    def of(text: Column, alphabet: str) -> Column:
        size, n = len(alphabet), F.length(text)
        squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0), lambda total, symbol: total + F.pow(
            n - F.length(F.replace(text, symbol, F.lit(""))), F.lit(2)))
        uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        places = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
        start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("changes"), F.lit(0.0).alias("products"))
        pairs = F.aggregate(places, start, lambda state, place: F.struct(
            place.cast("double").alias("last"),
            (state["changes"] + F.when(state["last"] * place < 0, 1.0).otherwise(0.0)).alias("changes"),
            (state["products"] + F.coalesce(state["last"] * place, F.lit(0.0))).alias("products")))

        def together(pairs: Column) -> Column:
            runs = (pairs["changes"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = pairs["products"] / ((size ** 2 - 1) / 12) / F.sqrt(n - 1)
            total = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2)) + runs * runs + serial * serial
            # The tail of chi-squared with 3 degrees, through the normal distribution.
            z = (F.pow(total / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / math.sqrt(2 / 27)
            return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(500.0))))

        return F.transform(F.array(pairs), together)[0]

    one_case = (F.lower(value) == value) | (F.upper(value) == value)
    return (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), of(F.lower(value), ALPHABETS["hex"]))
            .when(one_case & value.rlike("^[A-Za-z0-9]+$"), of(F.lower(value), ALPHABETS["base36"]))
            .otherwise(of(F.translate(value, "-_", "+/"), ALPHABETS["base64"])))


def _length_class(size: Column) -> Column:
    return F.floor(F.log2(size) * 2).cast("int")


def _once(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def candidates(docs: DataFrame) -> DataFrame:
    """Add _pieces: text, offset, known (all spans of known form in it) and tested, other strings with their randomness.

    Places are counted from the start of the piece.
    """
    def scanned(piece: Column) -> Column:
        known = F.concat(*[_matches(piece, kind, *rule) for kind, rule in KNOWN.items()])
        found = F.struct(F.array_sort(F.transform(known, lambda span: F.struct(span["start"], span["kind"], span["end"]))).alias("known"),
                         _matches(piece, "random", CANDIDATE, 0, 20).alias("other"))

        def tested(found: Column) -> Column:
            apart = F.filter(found["other"], lambda one: ~F.exists(found["known"], lambda span: (
                span["start"] < one["end"]) & (one["start"] < span["end"])))
            return F.struct(piece.alias("text"), found["known"].alias("known"), F.transform(apart, lambda one: F.struct(
                one["start"], one["kind"], one["end"], randomness(one["value"]).alias("random"))).alias("tested"))
        return _once(found, tested)

    return docs.withColumn("_pieces", F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECE), F.lit(0)), scanned))


def thresholds(tested: DataFrame, max_false: float = 0.1) -> dict[int, float]:
    """Least randomness to accept, by class of length, from ``candidates``' rows.

    The measure is spread evenly for random strings and lies near 0 for
    others.  Twice the number above one half therefore estimates the random
    strings of a class; what a threshold accepts beyond their share is false.
    """
    one = tested.select(F.explode(F.flatten("_pieces.tested")).alias("one")).select("one.*")
    rows = one.groupBy(_length_class(F.col("end") - F.col("start")).alias("length"),
                       F.least(F.floor(F.col("random") * BINS), F.lit(BINS - 1)).cast("int").alias("bin")).count().collect()
    counts: dict[int, list[int]] = {}
    for row in rows:  # at most some 60 classes of 20 bins
        counts.setdefault(row["length"], [0] * BINS)[row["bin"]] = row["count"]
    accepted = {}
    for length, bins in counts.items():
        random = 2 * sum(bins[BINS // 2:])
        for start in range(1, BINS // 2 + 1):
            total = sum(bins[start:])
            if total and total - random * (1 - start / BINS) <= max_false * total:
                accepted[length] = start / BINS
                break
    return accepted


def scan(docs: DataFrame, max_false: float = 0.1, mark: str = "[secret]") -> DataFrame:
    """Add known, spans and redacted to the rows of ``docs``.

    ``known`` has the spans of known form; ``spans`` also those that look
    random, outside the known ones.  Both are sorted arrays of start, kind and
    end.  Places count code points, from 0, end exclusive; kind is a place in
    ``KINDS``.  ``redacted`` is the text with ``mark`` in place of each span, or
    of spans that overlap.  A null text has no spans and stays null.  Columns of
    these names are replaced; other columns and repeated rows stay.
    """
    docs = docs.drop("known", "spans", "redacted")
    limits = thresholds(candidates(docs.select("text")), max_false)
    size = lambda one: _length_class(one["end"] - one["start"])

    def decided(piece: Column) -> Column:
        chosen = F.filter(piece["tested"], lambda one: one["random"] >= sum(
            (F.when(size(one) == length, F.lit(least - 2.0)).otherwise(0.0) for length, least in sorted(limits.items())), F.lit(2.0)))
        spans = F.array_sort(F.concat(piece["known"], F.transform(chosen, lambda one: F.struct(one["start"], one["kind"], one["end"]))))
        return _once(spans, lambda spans: F.struct(F.length(piece["text"]).alias("size"), piece["known"].alias("known"), spans.alias("spans"),
                                                   redact(piece["text"], spans, mark).alias("redacted")))

    def whole(done: Column) -> Column:
        ends = F.aggregate(done, F.array(F.lit(0)), lambda ends, piece: F.concat(ends, F.array(F.element_at(ends, -1) + piece["size"])))

        def placed(name: str, ends: Column) -> Column:
            return F.flatten(F.transform(done, lambda piece, i: _once(F.get(ends, i), lambda at: F.transform(piece[name], lambda span: F.struct(
                (span["start"] + at).alias("start"), span["kind"].alias("kind"), (span["end"] + at).alias("end"))))))

        return _once(ends, lambda ends: F.struct(placed("known", ends).alias("known"), placed("spans", ends).alias("spans"),
                                                 F.array_join(F.transform(done, lambda piece: piece["redacted"]), "").alias("redacted")))

    return (candidates(docs).withColumn("_whole", _once(F.transform("_pieces", decided), whole))
            .select(*docs.columns, "_whole.known", "_whole.spans", F.when(F.col("text").isNotNull(), F.col("_whole.redacted")).alias("redacted")))


def told(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str) -> Column:
    """A piece of text with ``mark`` in place of each span, or of spans that overlap."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            (span["start"] >= state["at"]), F.concat(state["parts"], F.array(before, F.lit(mark)))).otherwise(state["parts"]).alias("parts"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))))
