"""Removal of repeated text against a count of every window, on texts made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from nightdesk.llm.repeated_text import repeated_windows, sorted_suffixes, without_repeated_text

SCHEMA = "doc_id bigint, text string, a string, content string"
LENGTH, GRAM = 40, 16


def by_counting(texts: list[bytes]) -> list[tuple]:
    """``(n_bytes, n_removed, n_spans, kept)`` of each text, from counts of all its windows."""
    seen = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def random_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("abcdé ") for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    passage = random_text(rng, 70)
    texts = [random_text(rng, rng.randint(0, 400)) for _ in range(40)]
    texts += [random_text(rng, rng.randint(0, 50)) + passage[rng.randint(0, 9):] + random_text(rng, 60) for _ in range(30)]
    texts += [texts[3], texts[3][:200] + "x" + texts[3][201:], "a" * 300, "ab" * 90 + "é" * 50, passage * 3, "short", "", None]
    texts += ["\x00" * 90, random_text(rng, 3_000), "b" * (LENGTH + 1), "c" * LENGTH]
    return [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (5, "another text of the same id"), (None, texts[7])]


@pytest.mark.parametrize("crowd", [2048, 4])
def test_removes_every_repeated_window(spark, rows, crowd):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(3)
    got = without_repeated_text(docs, LENGTH, GRAM, crowd).collect()
    expected = by_counting([(t or "").encode() for _, t in rows])
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r[0], *r[1:4], bytes(r[4])) for r in got), key=key) == sorted(
        ((i, *e) for (i, _), e in zip(rows, expected)), key=key)


def test_cuts_long_texts_between_tasks_without_loss(spark, monkeypatch):
    monkeypatch.setattr("nightdesk.llm.repeated_text.SLICE", 256)
    rng = random.Random(4)
    long_text = random_text(rng, 2_000)
    texts = [long_text, random_text(rng, 77) + long_text[500:1_500], random_text(rng, 500)]
    got = without_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), LENGTH, GRAM).collect()
    assert [(*r[1:4], bytes(r[4])) for r in sorted(got)] == by_counting([t.encode() for t in texts])


def test_empty_table(spark):
    assert without_repeated_text(spark.createDataFrame([], SCHEMA), LENGTH, GRAM).count() == 0


def test_suffixes_are_sorted():
    rng = random.Random(5)
    for text in [b"a", b"aaaa", b"banana\xff", *(bytes(rng.choice(b"ab\xff") for _ in range(200)) for _ in range(20))]:
        assert sorted_suffixes(text, len(text)) == sorted(range(len(text)), key=lambda p: text[p:])


def test_windows_do_not_reach_into_the_next_text():
    again = repeated_windows([b"xabcd", b"abcdabc", b"dabc"], 4)
    assert [a.astype(int).tolist() for a in again] == [[0, 1, 0, 0, 0], [1, 0, 0, 1, 0, 0, 0], [1, 0, 0, 0]]
