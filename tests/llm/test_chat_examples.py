"""Examples hold every turn and mark exactly the replies.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import chat_examples as chat

TURNS = [
    (1, 0, "system", "be brief", "x"), (1, 1, "user", "hi", "x"), (1, 2, "assistant", "hello </turn> \\", "x"),
    (1, 3, "user", "### user: bye", "x"), (1, 4, "assistant", "bye\n", "x"),
    (2, 1, "assistant", None, "x"), (2, 0, None, "\\### assistant: </turn>\n### user: x", "x"),
    (3, 0, "user", "no reply", "x"), (3, 0, "user", "no reply", "x"),
    (None, None, "role: odd\\", "text", "x"), (4, 2, "assistant", "late", "x"), (4, None, "user", "", "x"),
]


@given(st.lists(st.tuples(st.text(alphabet="a:\\# <"), st.text(alphabet="\\#</turn>\n: a")), min_size=1))
def test_written_turns_are_read_back(turns):
    assert chat.read_turns("".join("".join(chat.format_turn(*turn)) for turn in turns)) == turns


def test_examples_and_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, example string")
    examples = chat.expand(turns)
    rows = sorted((row.conv_id or "", row.example, row.text, row.text[row.reply_start:row.reply_end]) for row in examples.collect())
    assert [(row[0], row[1], chat.unescape(row[3])) for row in rows] == [
        ("", 0, ""), ("1", 0, "hello </turn> \\"), ("1", 1, "bye\n"), ("2", 0, ""), ("3", 0, ""), ("4", 0, "late")]
    told = {}
    for conv_id, turn, role, text, _ in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] if t[1] is not None else -1)):
        told.setdefault(conv_id, []).append((role or "", text or ""))
    for row in chat.read_back(examples).collect():
        own = told.pop(row.conv_id)
        replies = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert not told
    assert chat.read_back(chat.expand(turns.limit(0))).count() == 0
