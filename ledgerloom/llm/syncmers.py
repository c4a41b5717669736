"""Document fingerprints of closed syncmers over words.

A run of ``RUN`` words is chosen when the smallest of their hashes belongs to
its first or last word.  The choice depends on the run alone, so an edit
elsewhere changes no anchor, and equal passages have equal anchors in equal
order.  All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
RUN = 6
#: Marks before the first word, smaller than any hash: the first runs are always anchors.
MARKS = 3
#: How far a shared anchor may be shifted: a share of the longer fingerprint, and some anchors more.
PLACE_SHARE, PLACE_LEAST = 0.1, 3
_SMALLEST = -(1 << 63)


def with_anchors(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the anchors of column ``text``, distinct and in order, as ``array<int>``.

    A text of fewer than ``RUN - MARKS`` words has one anchor for all of them;
    one without a word, or null, has none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
    hashed = rows.select("*", F.transform(words, lambda word: F.xxhash64(word)).alias("_words"))
    marked = hashed.select("*", F.concat(F.array_repeat(F.lit(_SMALLEST), MARKS), "_words").alias("_run"))

    def anchor(first: Column, at: Column) -> Column:
        rest = [F.get("_run", at + place) for place in range(1, RUN)]
        least = F.least(*rest)
        return F.when(rest[-1].isNotNull() & ((first <= least) | (rest[-1] <= F.least(first, least))),
                      F.xxhash64(first, *rest).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))

    short = F.when(F.size("_words") > 0, F.array(F.xxhash64("_words").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")))
    anchors = F.when(F.size("_words") >= RUN - MARKS, F.array_distinct(F.array_compact(F.transform("_run", anchor))))
    return marked.select(*rows.columns, F.coalesce(anchors, short, F.array().cast("array<int>")).alias(name))


def as_text(anchors: Column) -> Column:
    """The fingerprint as text: its anchors in hexadecimal."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def _in_place(one: Column, other: Column) -> Column:
    """How many anchors two fingerprints share at the same place.

    A shared anchor's shift is its place in ``other`` less that in ``one``.
    Text put in at the front shifts all anchors alike, so shifts are held
    against their median.
    """
    def listed(anchors: Column, side: int) -> Column:
        return F.transform(anchors, lambda anchor, at: F.shiftleft(anchor.cast("long"), 32) + side * (1 << 31) + at)

    def shifts(both: Column) -> Column:
        # Anchors are distinct within a fingerprint: a shared one has its two places side by side.
        return F.array_compact(F.zip_with(both, F.slice(both, 2, F.greatest(F.size(both), F.lit(1))), lambda a, b: F.when(
            F.shiftright(a, 32) == F.shiftright(b, 32), b.bitwiseAND(F.lit((1 << 31) - 1)) - a.bitwiseAND(F.lit((1 << 31) - 1)))))

    def near_median(found: Column) -> Column:
        return F.size(F.filter(found["shifts"], lambda shift: F.abs(shift - found["median"]) <= found["room"]))

    # Each step binds its value once, for all elements that the next one looks at.
    both = F.array(F.sort_array(F.concat(listed(one, 0), listed(other, 1))))
    ordered = F.transform(both, lambda places: F.sort_array(shifts(places)))
    room = F.floor(F.greatest(F.size(one), F.size(other)) * PLACE_SHARE) + PLACE_LEAST
    measured = F.transform(ordered, lambda found: F.struct(
        found.alias("shifts"), F.get(found, F.floor(F.size(found) / 2).cast("int")).alias("median"), room.alias("room")))
    return F.get(F.transform(measured, near_median), 0)


def likeness(one: Column, other: Column) -> Column:
    """Anchors that two fingerprints share at the same place, over all their
    anchors; 1 if neither has any.  The same passages in another order are
    not alike: a shared anchor counts if it is shifted against the others by
    no more than ``PLACE_SHARE`` of the longer fingerprint and ``PLACE_LEAST``."""
    shared = _in_place(one, other)
    return F.coalesce(F.try_divide(shared, F.size(one) + F.size(other) - shared), F.lit(1.0))


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Add next_<column>: the values of the row that follows by descending doc_id.

    After the last row comes the first.  Null ids come last; rows with equal
    ids are ordered by a hash of ``columns``.  Rows are dealt into ``parts``
    ranges of doc_id, and the first rows of a range also go to the one before,
    so each range finds its successors alone.  doc_id should have few repeats.
    """
    rows = docs.select("*", F.coalesce("doc_id", F.lit(_SMALLEST)).alias("_key"))
    cuts = rows.select(F.percentile_approx("_key", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    # One number per range.
    cuts = sorted(set(cuts or []))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut < F.col("_key")))
    heads = dict(rows.groupBy(bucket.alias("bucket")).agg(F.max("_key")).collect())
    order = sorted(heads, reverse=True)
    before = {bucket: order[i - 1] for i, bucket in enumerate(order)}
    every = range(len(cuts) + 1)
    head = F.array(*[F.lit(heads.get(i)).cast("long") for i in every])
    target = F.array(*[F.lit(before.get(i)).cast("int") for i in every])
    placed = rows.select("*", bucket.alias("_bucket"))
    guest = F.when(F.get(head, F.col("_bucket")) == F.col("_key"), F.get(target, F.col("_bucket")))
    dealt = placed.select(*docs.columns, "_key", F.posexplode(F.array_compact(F.array("_bucket", guest))).alias("_guest", "_part"))
    window = Window.partitionBy("_part").orderBy("_guest", F.desc("_key"), F.xxhash64(*columns))
    return (dealt.select("*", *[F.lead(name).over(window).alias(f"next_{name}") for name in columns])
            .where("_guest = 0").drop("_key", "_guest", "_part"))
