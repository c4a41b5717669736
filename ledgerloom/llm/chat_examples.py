r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all preceding
turns are its context, and only that reply is trainable.  A turn is written as

    ### assistant: the text </turn>

and a newline.  Control strings inside a text get a backslash, so formatted
text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = "conv_id string, example long, text string, reply_start long, reply_end long"
READ_BACK = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
             " formatted_chars long")

#: Examples are handed on in batches of about this many characters.
BATCH_CHARS = 4_000_000

TURN_END = " </turn>\n"
_CONTROL = re.compile(r"\\|#{3,}|</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_HEAD = re.compile(r"### ((?:\\.|[^\\:])*): ", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Head, text and end of a written turn."""
    return f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text), TURN_END


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted example."""
    turns = []
    for written in formatted.split(TURN_END)[:-1]:
        head = _HEAD.match(written)
        turns.append((unescape(head[1]), unescape(written[head.end():])))
    return turns


def expand(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One example per turn of ``target_role``, conversations together and in order.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id (as text),
    example (from 0), text, and reply_start and reply_end, which bound the
    trainable part of the text.  A conversation that ends otherwise than with
    a reply gives one more example without a trainable part, so that no turn
    is lost; drop it where reply_start = reply_end.

    Null roles and texts count as empty; null turn numbers come first; equal
    turn numbers are ordered by role and text; repeated rows are repeated
    turns; rows without conv_id form one conversation.  Turns are streamed in
    order, so a task holds one example at a time, however long the table.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, context, number, pending = None, "", 0, False
        rows, size = [], 0
        for batch in batches:
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_id != current:
                    if pending:
                        rows.append((current or None, number, context, len(context), len(context)))
                    current, context, number, pending = conv_id, "", 0, False
                head, body, end = format_turn(role, text)
                start = len(context) + len(head)
                context = "".join((context, head, body, end))
                pending = role != target_role
                if not pending:
                    rows.append((conv_id or None, number, context, start, start + len(body)))
                    number += 1
                    size += len(context)
                if size > BATCH_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        if pending:
            rows.append((current or None, number, context, len(context), len(context)))
        yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "example", "text", "reply_start", "reply_end"]
    return (turns
            .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(examples, EXAMPLES))


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of the turns and of the trainable text, read from ``expand``'s examples.

    Returns per conversation: conv_id, n_turns, turns_sha256 (role, newline,
    text, newline per turn), loss_chars and loss_sha256 (all trainable text,
    unescaped), formatted_chars (characters of all its examples).
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = last = None
        loss, loss_chars, chars = hashlib.sha256(), 0, 0

        def row() -> tuple:
            turns = read_turns(last)
            told = "".join(f"{role}\n{text}\n" for role, text in turns)
            return (current, len(turns), hashlib.sha256(told.encode()).hexdigest(), loss_chars, loss.hexdigest(), chars)

        for batch in batches:
            rows = []
            for conv_id, number, text, start, end in batch.itertuples(index=False):
                if number == 0:
                    if last is not None:
                        rows.append(row())
                    current, loss, loss_chars, chars = conv_id, hashlib.sha256(), 0, 0
                reply = unescape(text[start:end])
                loss.update(reply.encode())
                loss_chars += len(reply)
                chars += len(text)
                last = text
            yield pd.DataFrame(rows, columns=columns)
        if last is not None:
            yield pd.DataFrame([row()], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return examples.mapInPandas(digests, READ_BACK).withColumn("conv_id", F.col("conv_id").cast("long"))
