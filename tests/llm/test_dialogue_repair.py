"""Repair of conversations against a search through all edits from left to right; all turns are made up here."""

from __future__ import annotations

import random

import pytest

from nightdesk.llm import dialogue_repair
from nightdesk.llm.dialogue_repair import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, at string, conv string"
ROLES = {"u": "user", "a": "assistant"}
#: What may follow the start, a system turn, a user's and an assistant's.
NEXT = {"": "sua"[:2], "s": "u", "u": "a", "a": "u"}


def insertions(best: dict) -> dict:
    while True:
        more = dict(best)
        for last, (cost, edits, turns) in best.items():
            for role in NEXT[last].replace("s", ""):
                found = (cost + 5, edits + "I", [*turns, (ROLES[role], "")])
                more[role] = min(more.get(role, found), found)
        if more == best:
            return best
        best = more


def cheapest(turns: list[tuple]) -> tuple:
    """``(cost, edits, repaired turns)`` of ordered ``(role, text)`` turns."""
    seen, best = set(), insertions({"": (0, "", [])})
    for role, text in turns:
        must_go = not text.strip() or (role, text) in seen
        extra = 0 if text.rstrip()[-1:] in tuple(".!?") else 5
        seen.add((role, text))
        after: dict = {}
        for last, (cost, edits, done) in best.items():
            choices = [(last, (cost + 2, edits + "D", done))]
            if not must_go:
                choices += [(r, (cost + 1 + extra, edits + "R", [*done, (ROLES[r], text)])) for r in NEXT[last] if r != "s"]
                if role[:1] and role[:1] in NEXT[last]:
                    choices.append((role[0], (cost + extra, edits + "K", [*done, (role, text)])))
            for kind, found in choices:
                after[kind] = min(after.get(kind, found), found)
        best = insertions(after)
    return min(best[k] for k in ("", "a") if k in best)


@pytest.mark.parametrize("bits", [10, 1])
def test_finds_the_cheapest_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogue_repair, "BLOCK_BITS", bits)
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Well. ", "So. Then"]
    conversations = {
        c: [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(texts) if rng.random() < 0.4 else f"Turn {t}.")
            for t in range(rng.choice([1, 2, 3, 5, 8, 30]))] for c in range(60)}
    rows = [(c, t, role, text, "clash", "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    fixed = repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    report = {r["conv_id"]: r for r in fixed.report.collect()}
    turns: dict = {c: [] for c in conversations}
    for r in sorted(fixed.turns.collect()):
        assert r["position"] == len(turns[r["conv_id"]])
        turns[r["conv_id"]].append((r["role"], r["text"]))
    assert {c: (r["cost"], r["audit"], turns[c]) for c, r in report.items()} == {c: cheapest(t) for c, t in conversations.items()}


@pytest.mark.parametrize("bits", [10, 0])
def test_reports_faults(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogue_repair, "BLOCK_BITS", bits)
    rows = [
        (1, None, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "user", "cut off"), (1, 7, "assistant", None),
        (2, None, None, None), (None, 3, "user", "Lost id?"), (None, 4, "assistant", "Yes."),
    ]
    fixed = repair(spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA))
    got = {r[0]: tuple(r[1:]) for r in fixed.report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got == {1: (3, 1, 1, 1, 2, 8, "RRDDD"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert sorted((r["role"], r["text"], r["edit"]) for r in fixed.turns.where("conv_id = 1").collect()) == [
        ("assistant", "Hi.", "R"), ("user", "Be kind.", "R")]


def test_empty_table(spark):
    fixed = repair(spark.createDataFrame([], SCHEMA))
    assert fixed.report.count() == fixed.turns.count() == 0
