"""Text cleaning: Unicode white space, case folding and emptiness tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is unchanged.
    (Spark's ``trim`` only removes the ASCII space.)"""
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalize_name(col: Column) -> Column:
    """Trimmed of Unicode white space and lower-cased: the key that groups
    case and spacing variants such as ``groceries`` and `` Groceries ``."""
    return F.lower(strip_ws(col))


def non_empty(col: Column) -> Column:
    """True for a non-null string of length > 0 (white space alone counts)."""
    return col.isNotNull() & (F.length(col) > 0)


def empty_to_null(col: Column) -> Column:
    return F.when(non_empty(col), col)


def letters_only(col: Column) -> Column:
    """Lower-cased words of Unicode letters, joined by one space: the same for
    descriptions that differ in case, numbers and punctuation."""
    return F.trim(F.regexp_replace(F.lower(col), r"\P{L}+", " "))
