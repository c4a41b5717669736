r"""Repair of broken conversations by an auction for the cheapest edits.

A conversation should have an optional system turn, then user and assistant
turns in pairs.  Blank turns, repeats and cut-off replies break it.  The edits
that mend it form a lattice: a node is a turn together with the role that was
written last, and an arc is an edit with its cost.

The cheapest way through the lattice is found by an auction.  Every node has a
price, at first too low.  A path grows along the arc that its last node finds
cheapest (cost plus price of the next node); a node whose price is below that
raises it and leaves the path.  Once prices have settled, each equals the cost
of the way ahead, and the arcs on cheapest ways are those whose cost equals the
fall in price.  Among these, the edits that come first by letter are taken.

Turns are priced from the last to the first and edited from the first to the
last, so a task holds one turn at a time, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

A_WORD = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
#: What was written last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A conversation may end after these.
COMPLETE = (START, ASSISTANT)
AFTER_USER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, RELABEL = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, RELABEL: 1}
CUT_OFF_COST = 5

PRICED = "conv_id string, turn long, role string, text string, place long, fault string, ahead array<long>"
EDITS = ("conv_id string, place long, turn long, fault string, old_role string, edit string, role string, text string,"
         " cost long")
REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " repaired_sha256 string")


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    """``rows`` with the names and types of ``columns``, which are long or string."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (column.split() for column in columns.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)],
                                      schema=schema)


def _arcs(role: str | None, fault: str | None, last: int) -> list[tuple[str, int, bool, int]]:
    """Edits possible after ``last``: letter, cost, whether the turn is used up, and what was written last then.

    Without a role there is no turn left, only room for new ones.
    """
    following = AFTER_USER[last]
    arcs = [(INSERT, COSTS[INSERT], False, following)]
    if role is None:
        return arcs
    arcs.append((DELETE, COSTS[DELETE], True, last))
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF_COST if fault == "truncated" else 0
        arcs.append((RELABEL, COSTS[RELABEL] + extra, True, following))
        if role[:1] == ROLES[following][0]:
            arcs.append((KEEP, extra, True, following))
        elif role[:1] == "s" and last == START:
            arcs.append((KEEP, extra, True, SYSTEM))
    return sorted(arcs)


@lru_cache(maxsize=1 << 14)
def settle(role: str | None, fault: str | None, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Settled prices of a turn's four nodes, from those of the next turn's.

    After the last turn, ``ahead`` is the cost of ending there.
    """
    prices, settled = [0] * 4, set()
    for origin in range(4):
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            offers = [(cost + (ahead[to] if used else prices[to]), used, to) for _, cost, used, to in _arcs(role, fault, node)]
            if role is None:
                offers.append((ahead[node], True, node))
            best, used, to = min(offers)
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            elif used:
                break
            else:
                path.append(to)
        settled.update(path)
    return tuple(prices)


@lru_cache(maxsize=1 << 14)
def trace(role: str | None, fault: str | None, ahead: tuple[int, ...], last: int) -> tuple[str, int]:
    """Letters of the cheapest edits up to the next turn, the first by letter, and what was written last then."""
    prices, letters, used = settle(role, fault, ahead), "", False
    while not used:
        if role is None and prices[last] == ahead[last]:
            break
        letter, _, used, last = next(arc for arc in _arcs(role, fault, last)
                                     if prices[last] == arc[1] + (ahead[arc[3]] if arc[2] else prices[arc[3]]))
        letters += letter
    return letters, last


#: Ending costs nothing after a complete conversation; elsewhere, more than any insertions.
END = tuple(0 if last in COMPLETE else 99 for last in range(4))


def mark_faults(turns: DataFrame) -> DataFrame:
    """Rows of ``turns`` with place (from 1 in each conversation) and fault.

    fault is the first that holds of: blank (no word), duplicate (role and
    text stand earlier in the conversation), truncated (the text doesn't end
    in a full stop, exclamation or question mark); else null.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    return (turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("place", F.row_number().over(in_order).cast("long"))
            .withColumn("fault", F.when(~F.col("text").rlike(A_WORD), "blank")
                        .when(F.row_number().over(alike) > 1, "duplicate")
                        .when(~F.col("text").rlike(ENDED), "truncated")))


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the prices ahead of every turn, of turns in falling order."""
    current, prices = object(), END
    for batch in batches:
        ahead = []
        for conv_id, role, fault in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "role", "fault")]):
            if conv_id != current:
                current, prices = conv_id, settle(None, None, END)
            # Only differences matter, so few kinds of turns have to be settled.
            least = min(prices)
            prices = tuple(price - least for price in prices)
            ahead.append(prices)
            prices = settle(role[:1], fault, prices)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ahead, pa.list_(pa.int64()))],
                                         [*batch.schema.names, "ahead"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trace the edits of turns in rising order."""
    current, last, place, begun = None, START, 0, False

    def insert(letters: str) -> list[tuple]:
        nonlocal last, place
        rows = []
        for _ in letters:
            last, place = AFTER_USER[last], place + 1
            rows.append((current, place, None, None, None, INSERT, ROLES[last], "", COSTS[INSERT]))
        return rows

    for batch in batches:
        rows = []
        for turn in batch.to_pylist():
            if not begun or turn["conv_id"] != current:
                rows += insert(trace(None, None, END, last)[0])
                current, last, place, begun = turn["conv_id"], START, 0, True
            old, fault = turn["role"], turn["fault"]
            letters, after = trace(old[:1], fault, tuple(turn["ahead"]), last)
            rows += insert(letters[:-1])
            edit, last, place = letters[-1], after, place + 1
            kept = edit != DELETE
            rows.append((current, place, turn["turn"], fault, old, edit,
                         (ROLES[last] if edit == RELABEL else old) if kept else None, turn["text"] if kept else None,
                         COSTS[edit] + (CUT_OFF_COST if kept and fault == "truncated" else 0)))
        yield _batch(rows, EDITS)
    yield _batch(insert(trace(None, None, END, last)[0]), EDITS)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a proper order of roles, one row per edit.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Returns conv_id, place (of the edit, from 1), turn, fault, old_role, edit
    (K keep, R give the role that is due, D delete, I insert an empty turn),
    role and text (null where deleted) and cost.  The rows that have a role are
    the repaired conversation.  Conversations stay together and in order.

    Turns are taken by turn number, null first, then role and text.  Null roles
    and texts count as empty, and rows without conv_id form one conversation.
    Blank turns and repeats are always deleted.  An empty table gives no rows.
    """
    return (mark_faults(turns).sortWithinPartitions(F.col("conv_id"), F.col("place").desc())
            .mapInArrow(_price, PRICED)
            .sortWithinPartitions("conv_id", "place")
            .mapInArrow(_edit, EDITS))


class _Report:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.cost, self.gaps, self.illegal = conv_id, 0, 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.letters, self.hash, self.written = [], hashlib.sha256(), False
        self.turn = self.initial = None

    def add(self, edit: dict) -> None:
        self.letters.append(edit["edit"])
        self.cost += edit["cost"]
        if edit["fault"]:
            self.faults[edit["fault"]] += 1
        if edit["edit"] != INSERT:
            initial, turn = edit["old_role"][:1], edit["turn"]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if self.turn is not None:
                self.gaps += max(0, turn - self.turn - 1)
            self.turn = turn
        if edit["edit"] != DELETE:
            self.hash.update(f"{chr(10) * self.written}{edit['role']}:{edit['text']}".encode())
            self.written = True

    def row(self) -> tuple:
        return (self.conv_id, self.gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.hash.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        rows = []
        for edit in batch.to_pylist():
            if current is None or current.conv_id != edit["conv_id"]:
                if current is not None:
                    rows.append(current.row())
                current = _Report(edit["conv_id"])
            current.add(edit)
        yield _batch(rows, REPORT)
    if current is not None:
        yield _batch([current.row()], REPORT)


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation from ``repair``'s edits, read in the order in which it gives them.

    Returns conv_id; gaps (missing turn numbers); the numbers of blank,
    duplicate and truncated turns and of illegal neighbours (roles that don't
    follow each other); cost; audit, the letters of the edits; and the digest
    of the repaired turns, written ``role:text`` and joined by newlines.
    """
    return edits.mapInArrow(_report, REPORT)
