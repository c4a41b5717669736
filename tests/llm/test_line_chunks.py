"""Repeated passages go, wherever they stand; everything else stays."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import line_chunks


@given(st.text(alphabet="ab \n"), st.integers(1, 4))
def test_chunks_give_the_text_back(text, mean_lines):
    assert "\n".join(line_chunks.chunks_of(text, mean_lines)) == text


def test_repeated_passages_are_removed(spark):
    rng = random.Random(8)

    def lines(number: int, words: int) -> list[str]:
        return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words)) for _ in range(number)]

    passage, long_line = lines(12, 7), lines(1, 55)
    texts = {1: lines(9, 6), 2: lines(3, 6) + passage + lines(4, 6), 3: lines(5, 6) + passage + lines(2, 6),
             4: lines(1, 40) + long_line + lines(2, 6), 5: lines(3, 6) + long_line + lines(1, 6),
             6: ["All rights reserved."] + lines(2, 45), 7: lines(1, 45) + ["All rights reserved."]}
    rows = [(i, "\n".join(text), f"s{i}", 1) for i, text in texts.items()]
    rows += [(8, rows[0][1], "copy", 1), (9, None, "null", 1), (10, "", None, 1), (None, "no id here", None, 1), (1, rows[0][1], "s1", 1),
             (11, "word " * 300_000, "long", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_chars int")
    out = {row.doc_id: row for row in line_chunks.remove_repeated_chunks(docs).collect()}
    assert len(out) == len(rows) - 1
    for doc_id, text, source, _ in rows[:-1]:
        if doc_id not in (3, 5, 8):
            assert (out[doc_id].text, out[doc_id].source, out[doc_id].removed_chars) == (text, source, 0)
    # Of a copy, single short lines may stay.
    assert out[8].removed_chars > 0.7 * len(rows[0][1]) and set(out[8].text.split("\n")) <= {"", *texts[1]}
    left = out[3].text.split("\n")
    assert set(texts[3]) - set(passage) <= set(left) and len(set(left) & set(passage)) <= 6
    assert out[5].text.split("\n") == [line for line in texts[5] if line not in long_line]
    assert line_chunks.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_passages_of_few_short_lines_are_removed_whole(spark):
    rng = random.Random(9)

    def lines(number: int, words: int) -> list[str]:
        return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words)) for _ in range(number)]

    own, rows = {}, []
    for i in range(0, 80, 2):
        passage = lines(2, 27) if i % 4 else lines(11, 5)
        for doc_id in (i, i + 1):
            before, after = lines(2, 6), lines(2, 6)
            own[doc_id] = before + (passage if doc_id == i else []) + after
            rows.append((doc_id, "\n".join(before + passage + after)))
    out = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.text.split("\n") for row in out} == own


def test_only_equal_text_is_removed(spark):
    rng = random.Random(10)

    def words(number: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(number))

    # With digests of one byte, most of these different texts seem to be repeated.
    different = spark.createDataFrame([(i, f"{words(40)}\n{words(40)}") for i in range(300)], "doc_id long, text string")
    assert line_chunks.remove_repeated_chunks(different, digest_bytes=1).where("removed_chars > 0").isEmpty()

    # These differ in a line of blanks alone, which stands nowhere else.
    one, two = words(28), words(28)
    spaced = spark.createDataFrame([(1, f"{one}\n\n{two}"), (2, f"{one}\n   \n{two}"), (3, f"{one}\n   \n{two}\n\U0001f600 own")],
                                   "doc_id long, text string")
    left = {row.doc_id: row.text for row in line_chunks.remove_repeated_chunks(spaced).collect()}
    assert left == {1: f"{one}\n\n{two}", 2: f"{one}\n   \n{two}", 3: "\U0001f600 own"}
