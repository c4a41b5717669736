r"""Personal data by weak supervision: labelers vote on spans, and their votes train a classifier.

Base rules find plain e-mail addresses, IP addresses, payment cards and phone
numbers.  They miss those that run into a neighbouring number or are written
another way, so looser patterns propose more spans.  On every span, base ones
included, several labelers vote yes, no or nothing: patterns, lists of known
prefixes, and the words and characters around it.  Nobody has marked any span by
hand; expectation-maximisation estimates from the agreement of the votes
how reliable each labeler is, and so how likely each span is personal data.
These likelihoods train a classifier of single spans, which decides on the
proposed ones.

The corpus is only counted: one row for each combination of votes and length.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:int,start:int,end:int,base:boolean>>"
VOTED = "array<struct<kind:int,votes:string,size:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: All numbers below lie within such a stretch.
_NUMBERS = re.compile(r"[+(0-9][0-9+ ().-]{6,}")
_BASE = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_PROPOSED = {
    "card": re.compile(r"(?<![0-9])(?:[0-9]{15,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"),
}
_SPELLED_AT = re.compile(r" ?[(\[{] ?(?:at|AT|@) ?[)\]}] ?")
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[(\[{] ?(?:dot|DOT|\.) ?[)\]}] ?)[A-Za-z0-9-]+)+")
_IP6 = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")

#: Frequent top-level domains.
TOP_DOMAINS = frozenset("com org net edu gov info biz io de fr es it nl uk us ch at be eu pl pt se".split())
#: First digits of card numbers by issuer: American Express, Diners Club, JCB, Visa, Mastercard, Discover, UnionPay.
CARD_PREFIXES = ("34", "37", "30", "36", "38", "35", "4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "60", "64", "65", "62")
#: Calling codes of world zones 1 and 7, and the two-digit codes.
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "51",
                 "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86", "90", "91", "92",
                 "93", "94", "95", "98")
#: Words that announce each kind in English, German, French and Spanish, and words that announce other numbers.
CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|kontakt|courriel|correo|contacto)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|client|adresse|serveur|servidor)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|karte|kreditkarte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|anruf|mobil|appel|portable|llamar|m[oó]vil)\b", re.I),
}
OTHER_NUMBERS = re.compile(r"\b(?:order|invoice|isbn|issn|version|release|token|hash|serial|rechnung|facture|factura|pedido)\b", re.I)
CUE_CHARS = 40


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def follows_rule(kind: str, value: str) -> bool:
    """Whether the value of a base pattern also passes the check of its kind."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    digits = _digits(value)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @; going back from it takes time in proportion to the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all spans that follow the base rules, sorted."""
    spans = [(0, *span) for span in _emails(text)]
    for stretch in _NUMBERS.finditer(text):
        for kind, pattern in _BASE.items():
            spans += [(KINDS.index(kind), *found.span()) for found in pattern.finditer(text, *stretch.span())
                      if follows_rule(kind, found[0])]
    return sorted(spans)


def proposed_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Kind, start and end of further spans, none over those in ``taken``; they may overlap each other."""
    spans = []
    for stretch in _NUMBERS.finditer(text):
        for kind, pattern in _PROPOSED.items():
            spans += [(KINDS.index(kind), *found.span()) for found in pattern.finditer(text, *stretch.span())]
    for at in _SPELLED_AT.finditer(text):
        start = at.start()
        while start > 0 and at.start() - start < 64 and text[start - 1] in _LOCAL:
            start -= 1
        domain = _SPELLED_DOMAIN.match(text, at.end())
        if domain and start < at.start():
            spans.append((0, start, domain.end()))
    if text.count(":") > 1:
        spans += [(1, *found.span()) for found in _IP6.finditer(text)]
    return _apart(sorted(spans, key=lambda span: span[1]), taken)


def _apart(spans: list[tuple], taken: list[tuple]) -> list[tuple]:
    """Those of ``spans`` that overlap none of ``taken``; ``spans`` are sorted by start."""
    others, place, reach, free = sorted(taken, key=lambda span: span[1]), 0, 0, []
    for span in spans:
        # ``reach``: how far the taken spans go that start before this one ends.
        while place < len(others) and others[place][1] < span[2]:
            reach = max(reach, others[place][2])
            place += 1
        if reach <= span[1]:
            free.append(span)
    return free


def by_pattern(kind: str, value: str, before: str, after: str) -> int:
    """The value alone follows the base rule."""
    if kind == "email":
        whole = "@" in value and next(_emails(value), None) == (0, len(value))
    else:
        whole = bool(_BASE[kind].fullmatch(value)) and follows_rule(kind, value)
    return 1 if whole else -1


def by_layout(kind: str, value: str, before: str, after: str) -> int:
    """Grouped as such data usually are."""
    if kind == "email":
        return 1 if value[-2:].isalpha() else -1
    if kind == "ip":
        try:
            ipaddress.ip_address(value)
        except ValueError:
            return -1
        return 1
    if kind == "card":
        return 1 if re.fullmatch(r"[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([ -]?)[0-9]{6}\2[0-9]{5}", value) else -1
    return 1 if re.fullmatch(r"\+[0-9]{1,3}[ .-].*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}", value) else -1


def by_list(kind: str, value: str, before: str, after: str) -> int:
    """Begins or ends as a list of known values says."""
    if kind == "email":
        return 1 if re.split(r"[^A-Za-z0-9-]+", value)[-1].lower() in TOP_DOMAINS else 0
    if kind == "ip":
        return -1 if value.startswith(("0.", "127.", "255.")) else 0
    if kind == "card":
        return 1 if value.startswith(CARD_PREFIXES) else -1
    return 0 if value[0] != "+" else 1 if value[1:].startswith(CALLING_CODES) else -1


def by_words(kind: str, value: str, before: str, after: str) -> int:
    """A word just before announces this kind, or another number."""
    return 1 if CUES[kind].search(before) else -1 if OTHER_NUMBERS.search(before) else 0


def by_edges(kind: str, value: str, before: str, after: str) -> int:
    """Part of a longer string."""
    return -1 if before[-1:].isalnum() or after[:1].isalnum() or before[-1:] in ("_", "/", "=") else 0


LABELERS: tuple[Callable[[str, str, str, str], int], ...] = (by_pattern, by_layout, by_list, by_words, by_edges)


def votes(text: str, span: tuple[int, int, int]) -> tuple[str, int]:
    """One of ``-0+`` for each labeler, and the class of the span's length."""
    kind, start, end = span
    given = KINDS[kind], text[start:end], text[max(0, start - CUE_CHARS):start], text[end:end + 1]
    return "".join("0+-"[labeler(*given)] for labeler in LABELERS), min(end - start, 31) // 8


class Model(NamedTuple):
    """reliability: for each kind, of each labeler, how likely its votes -, 0 and + are on other
    text and on personal data; weights: of the classifier, for each kind."""

    reliability: np.ndarray
    weights: np.ndarray

    def probability(self, kind: int, given: str, size: int) -> float:
        return float(1 / (1 + np.exp(-_features(given, size) @ self.weights[kind])))


def _features(given: str, size: int) -> np.ndarray:
    return np.array([1.0, *(vote == "+" for vote in given), *(vote == "-" for vote in given), *(size == n for n in range(4))])


def estimate(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Reliability of each labeler, and how likely each pattern of votes means personal data.

    Starts from the majority of votes.  A few imagined votes of labelers that
    are mostly right keep rare votes from counting as certain.
    """
    cast = np.array([["-0+".index(vote) for vote in pattern] for pattern in patterns], int).reshape(len(patterns), len(LABELERS))
    likely = 1 / (1 + np.exp(-2.0 * (cast - 1).sum(axis=1)))
    imagined = 5 * np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]])
    for _ in range(rounds):
        both = np.stack([1 - likely, likely]) * counts
        share = (both.sum(axis=1) + 1) / (counts.sum() + 2)
        seen = np.stack([[np.bincount(column, weight, 3) for weight in both] for column in cast.T]) + imagined
        reliability = seen / seen.sum(axis=2, keepdims=True)
        logs = np.log(share)[:, None] + sum(np.log(reliability[i][:, column]) for i, column in enumerate(cast.T))
        likely = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return reliability, likely


def fit(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, rounds: int = 30, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression on likelihoods, by Newton's method with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        found = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (found - likely)) + penalty * weights
        bend = (features * (counts * found * (1 - found))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def _over_texts(result: Callable[[str], list], kind: str):
    """A column function that applies ``result`` to each text; a null text counts as empty."""
    keys = [field.split(":")[0] for field in kind[len("array<struct<"):-2].split(",")]

    @F.arrow_udf(kind)
    def apply(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(keys, found)) for found in result(text or "")] for text in texts.to_pylist()]
        types = [(key, {"votes": pa.string(), "base": pa.bool_()}.get(key, pa.int32())) for key in keys]
        return pa.array(rows, pa.list_(pa.struct(types)))
    return apply


def _voted(text: str) -> list[tuple[int, str, int]]:
    base = base_spans(text)
    return [(span[0], *votes(text, span)) for span in base + proposed_spans(text, base)]


def train(docs: DataFrame) -> Model:
    """Reliabilities and classifier from the spans of all texts of ``docs``, counted by votes and length."""
    counted = (docs.select(F.explode(_over_texts(_voted, VOTED)(F.col("text"))).alias("one"))
               .groupBy("one.kind", "one.votes", "one.size").count().collect())  # at most 3 ** 5 votes of 4 kinds and 4 lengths
    # The classifier also learns what two votes against a span mean, should this corpus have no such spans.
    unseen = {("".join("-" if i in pair else "0" for i in range(len(LABELERS))), size): 0
              for pair in combinations(range(len(LABELERS)), 2) for size in range(4)}
    reliability, weights = [], []
    for kind in range(len(KINDS)):
        seen = unseen | {(row["votes"], row["size"]): row["count"] for row in counted if row["kind"] == kind}
        counts = np.array([seen[key] for key in sorted(seen)], float)
        found, likely = estimate([given for given, _ in sorted(seen)], counts)
        reliability.append(found)
        # By the logarithm, so that rare combinations have a say beside very frequent ones.
        weights.append(fit(np.array([_features(*key) for key in sorted(seen)]), likely, 0.1 + np.log1p(counts)))
    return Model(np.array(reliability), np.array(weights))


def find(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """Add spans to the rows of ``docs``: an array of kind, start, end and base, sorted.

    Has the spans of the base rules (base is true), and of the proposed ones
    those that the classifier finds more likely than ``least``; of several
    that overlap, the likeliest.  kind is a place in ``KINDS``; places count code
    points from 0, end exclusive.  A null text has no spans.  A column of this
    name is replaced; other columns and repeated rows stay.
    """
    def all_spans(text: str) -> list[tuple[int, int, int, bool]]:
        base = base_spans(text)
        scored = [(model.probability(span[0], *votes(text, span)), span) for span in proposed_spans(text, base)]
        chosen: list[tuple[int, int, int]] = []
        for group in _touching([one for one in scored if one[0] > least]):
            picked: list[tuple[int, int, int]] = []
            for _, span in sorted(group, key=lambda one: (-one[0], one[1])):
                if all(span[2] <= other[1] or other[2] <= span[1] for other in picked):
                    picked.append(span)
            chosen += picked
        return sorted([(*span, True) for span in base] + [(*span, False) for span in chosen])

    return docs.withColumn("spans", _over_texts(all_spans, SPANS)(F.col("text")))


def _touching(scored: list[tuple]) -> Iterator[list[tuple]]:
    """Groups of scored spans that overlap in a chain; ``scored`` is sorted by start."""
    group, reach = [], 0
    for one in scored:
        if group and one[1][1] >= reach:
            yield group
            group = []
        group.append(one)
        reach = max(reach, one[1][2])
    if group:
        yield group


def told(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")
