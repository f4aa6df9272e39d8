"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn.
Turns can be kept, given another role or deleted, and empty turns inserted.  A weighted parse finds the cheapest
edits: each span of turns has a cell for every kind of role sequence that its turns can become, with the least
``(cost, edits)``; spans of one turn are closed under insertions, longer ones combine two shorter ones.

Kinds are named by their first and last role, which is all that decides what may stand beside them.  Any way of
bracketing derives the same sequences, so each span needs one split only: spans double in length from 1 to 2, 4
and so on.  For the same reason blocks of a very long conversation are parsed in tasks of their own.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightdesk.llm.tables import stored

#: Costs of the edits, and what an undeleted turn without an end of sentence adds.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Roles that may follow each other, by their initials, and the kinds of a sound conversation.
LEGAL = ("su", "ua", "au")
SOUND = ("", "ua", "sa")
#: Bits of a turn's place within its block: a block holds up to 1024 turns.
BLOCK_BITS = 10

Cell = dict[str, tuple[int, str]]


class Repaired(NamedTuple):
    turns: DataFrame
    report: DataFrame


def followed(first: str, second: str) -> str | None:
    """The kind of one sequence followed by another, or None if their roles may not meet."""
    if not first or not second:
        return first or second
    return first[0] + second[1] if first[1] + second[0] in LEGAL else None


def _offer(cell: Cell, kind: str | None, cost: int, edits: str) -> bool:
    if kind is None or kind in cell and cell[kind] <= (cost, edits):
        return False
    cell[kind] = (cost, edits)
    return True


@lru_cache(maxsize=None)
def _turn(role: str, fault: str) -> Cell:
    """What one turn can become, with insertions on both sides."""
    cell: Cell = {"": (DELETE, "D")}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for other in "ua":
            _offer(cell, 2 * other, RENAME + extra, "R")
        if role in "sua":
            _offer(cell, 2 * role, extra, "K")
    open_kinds = list(cell)
    while open_kinds:
        kind = open_kinds.pop()
        cost, edits = cell[kind]
        for role in ("uu", "aa"):
            for wider, text in ((followed(role, kind), "I" + edits), (followed(kind, role), edits + "I")):
                if _offer(cell, wider, cost + INSERT, text):
                    open_kinds.append(wider)
    return cell


def combined(cells: list[Cell]) -> Cell:
    """The cell of a span from those of its parts, joined two by two."""
    while len(cells) > 1:
        wider = []
        for left, right in zip(cells[::2], cells[1::2]):
            cell: Cell = {}
            for a, (cost, edits) in left.items():
                for b, (more, rest) in right.items():
                    _offer(cell, followed(a, b), cost + more, edits + rest)
            wider.append(cell)
        cells = wider + cells[len(wider) * 2:]
    return cells[0]


@lru_cache(maxsize=4096)
def _short_span(roles: str, faults: str) -> Cell:
    return combined([_turn(*turn) for turn in zip(roles, faults)])


def span_cell(roles: str, faults: str) -> list[tuple[str, int, str]]:
    """Cell of a span; a turn's role is its initial, and its fault ``b``, ``d``, ``t`` or ``.`` for none."""
    parse = _short_span if len(roles) <= 16 else _short_span.__wrapped__
    return [(kind, *best) for kind, best in parse(roles, faults).items()]


def cheapest_repair(blocks: list) -> dict:
    """Join the blocks of one conversation: its cost, edits, gaps, illegal neighbours and each block's share of the edits."""
    cell = combined([{c["kind"]: (c["cost"], c["edits"]) for c in b["cell"]} for b in blocks])
    cost, edits = min(cell[kind] for kind in SOUND if kind in cell)
    roles = "".join(b["roles"] for b in blocks)
    illegal = sum(roles[i:i + 2] not in LEGAL for i in range(len(roles) - 1))
    numbered = [b for b in blocks if b["lowest"] is not None]
    different = sum(b["turns"] for b in numbered) - sum(a["highest"] == b["lowest"] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered[-1]["highest"] - numbered[0]["lowest"] + 1 - different if numbered else 0
    shares, at, placed = [], 0, 0
    first_kept = len(edits) - len(edits.lstrip("D"))
    system = edits[first_kept:first_kept + 1] == "K" and roles[first_kept] == "s"
    for block in blocks:
        start, left = at, len(block["roles"])
        while left:
            left -= edits[at] != "I"
            at += 1
        at = len(edits) if block is blocks[-1] else at
        shares.append((block["at"], edits[start:at], placed, int(system)))
        placed += at - start - edits.count("D", start, at)
    return {"gaps": gaps, "illegal": illegal, "cost": cost, "audit": edits, "shares": shares}


CELL = "array<struct<kind:string,cost:bigint,edits:string>>"
REPAIR = """struct<gaps:bigint,illegal:bigint,cost:bigint,audit:string,
    shares:array<struct<at:bigint,edits:string,placed:bigint,system:int>>>"""


def repair(conversations: DataFrame, conv: str = "conv_id") -> Repaired:
    """Repair every conversation of a table with ``conv``, ``turn``, ``role`` and ``text``.

    ``turns`` holds the repaired ones: ``conv``, ``position`` from 0, ``role``, ``text`` and ``edit`` (K kept,
    R given another role, I inserted).  ``report`` has a row for each conversation: ``gaps`` in its turn numbers;
    turns that are ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (no end of sentence), by
    their first fault; ``illegal`` neighbours; ``cost`` and ``audit``, the initials of the cheapest edits, of equally
    cheap ones the least in ASCII order.

    Turns are ordered by number (nulls first), then role and text.  A null role or text counts as one space, null
    ids as one conversation.  A conversation may become empty; it then has a report but no turns.  An empty table
    gives none of either; other columns are ignored.
    """
    blank_chars = r"\x20\x09-\x0D"
    ordered = (
        conversations.select(
            F.col(conv).alias("conv"), "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
        .repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
        .withColumn("at", F.monotonically_increasing_id())
    )
    ordered = stored(ordered, "ordered_turns")
    initial = F.substring("role", 1, 1)
    turns = ordered.select(
        "at", "conv", "turn", F.when(initial.isin(*"sua"), initial).otherwise("-").alias("initial"),
        F.when(~F.col("text").rlike(f"[^{blank_chars}]"), "b")
        .when(~F.col("text").rlike(rf"[.!?][{blank_chars}]*\z"), "t").otherwise(".").alias("fault"),
        F.md5(F.to_json(F.struct("conv", "role", "text"))).alias("content"))
    repeated = turns.groupBy("content").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    turns = turns.join(repeated, "content", "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & (F.col("at") > F.col("first")), "d").otherwise(F.col("fault")))

    def text_of(name: str):
        return F.array_join(F.transform("row", lambda r: r[name]), "")

    cell = F.udf(span_cell, CELL, useArrow=True)
    blocks = turns.groupBy("conv", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("row"), F.min("at").alias("at"),
        F.min("turn").alias("lowest"), F.max("turn").alias("highest"), F.size(F.collect_set("turn")).alias("turns"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
    ).withColumns({"roles": text_of("initial"), "cell": cell(text_of("initial"), text_of("fault"))})
    whole = blocks.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("at", "lowest", "highest", "turns", "roles", "cell"))).alias("blocks"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    repairs = stored(whole.select(
        "conv", "blank", "duplicate", "truncated", F.udf(cheapest_repair, REPAIR, useArrow=True)("blocks").alias("r")), "repairs")
    report = repairs.select(F.col("conv").alias(conv), "r.gaps", "blank", "duplicate", "truncated", "r.illegal", "r.cost", "r.audit")

    shares = repairs.select("conv", F.explode("r.shares").alias("s")).select("conv", "s.*")
    letters = shares.withColumn("i", F.explode(F.expr("sequence(1, length(edits))"))).select(
        "conv", F.expr("substring(edits, i, 1)").alias("edit"), "system",
        (F.col("placed") + F.expr("length(replace(substring(edits, 1, i - 1), 'D', ''))")).alias("position"),
        (F.col("at") + F.expr("length(replace(substring(edits, 1, i - 1), 'I', ''))")).alias("at"))
    new_role = F.when((F.col("position") - F.col("system")) % 2 == 0, "user").otherwise("assistant")
    inserted = letters.where("edit = 'I'").select("conv", "position", new_role.alias("role"), F.lit("").alias("text"), "edit")
    left = letters.where("edit in ('K', 'R')").withColumn("new_role", F.when(F.col("edit") == "R", new_role)).drop("conv")
    own = ordered.join(left, "at").select("conv", "position", F.coalesce("new_role", "role").alias("role"), "text", "edit")
    return Repaired(own.unionByName(inserted).withColumnRenamed("conv", conv), report)
