"""Cheapest edits of conversations.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from ledgerloom.llm import conversation_repair as repair

COLUMNS = "conv_id long, turn long, role string, text string, conv_id_2 string, ahead int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS)


def plain_repair(turns):
    """Try every edit of every turn, with up to two insertions before each and at the end."""
    seen, faults = set(), []
    for _, role, text in turns:
        word = re.search(r"[^\x20\x09-\x0D]", text)
        last = text.rstrip("\t\n\x0b\x0c\r ")[-1:]
        faults.append("blank" if not word else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    rooms = [["", "u", "a", "ua", "au"]] * (len(turns) + 1)
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for fault in faults]
    for edits in itertools.product(*choices):
        for added in itertools.product(*rooms):
            written, letters, cost = [], "", 0
            for i in range(len(turns) + 1):
                for role in added[i]:
                    written.append((role, {"u": "user", "a": "assistant"}[role] + ":"))
                    letters += "I"
                    cost += 5
                if i == len(turns):
                    break
                letters += edits[i][0]
                if edits[i] == "D":
                    cost += 2
                    continue
                role = turns[i][1] if edits[i] == "K" else {"u": "user", "a": "assistant"}[edits[i][1]]
                cost += (edits[i] != "K") + 5 * (faults[i] == "truncated")
                written.append((role[:1], f"{role}:{turns[i][2]}"))
            if re.fullmatch("(s?(ua)+)?", "".join(one[0] or "-" for one in written)):
                text = "\n".join(one[1] for one in written)
                best = min(best or (cost, letters, text), (cost, letters, text))
    return faults, *best


def test_equals_trying_all_edits(spark):
    chance = random.Random(5)
    conversations = {}
    for number in range(150):
        rows = [(chance.choice([None, 0, 1, 2, 5, 9]), chance.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]),
                 chance.choice(["Yes.", "No!", "Well", " \t", "", "Why?\n", "So. "])) for _ in range(chance.randrange(1, 4))]
        conversations[number] = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    rows = [(number, *turn) for number, turns in conversations.items() for turn in turns]
    chance.shuffle(rows)
    got = {row.conv_id: row for row in repair.report(repair.repair(table(spark, rows))).collect()}
    assert len(got) == len(conversations)
    for number, turns in conversations.items():
        faults, cost, letters, text = plain_repair(turns)
        row = got[str(number)]
        numbers = [turn[0] for turn in turns if turn[0] is not None]
        initials = [turn[1][:1] for turn in turns]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, letters, hashlib.sha256(text.encode()).hexdigest()), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_repaired_turns_are_given(spark):
    rows = [(1, 1, "user", "What?"), (1, 2, "user", "What?"), (1, 4, "tool", "That."), (2, 1, "assistant", "Hello there.")]
    edits = repair.repair(table(spark, rows)).collect()
    assert [(e.conv_id, e.edit, e.role, e.text) for e in sorted(edits, key=lambda e: (e.conv_id, e.place))] == [
        ("1", "K", "user", "What?"), ("1", "D", None, None), ("1", "R", "assistant", "That."), ("2", "D", None, None)]


def test_odd_rows(spark):
    assert repair.report(repair.repair(table(spark, []))).count() == 0
    rows = [(None, None, None, None), (None, 3, "user", "x" * 200_000 + "."), (None, 4, "assistant", "Fine.")]
    row = repair.report(repair.repair(table(spark, rows))).first()
    assert (row.conv_id, row.audit, row.blank, row.cost, row.gaps, row.illegal) == (None, "DKK", 1, 2, 0, 1)


def test_long_conversation(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000)]
    del turns[5_000]
    row = repair.report(repair.repair(table(spark, turns))).first()
    assert (len(row.audit), row.cost, row.gaps, row.audit.count("D")) == (19_999, 2, 1, 1)
