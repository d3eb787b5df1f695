"""Damaged conversations: what is wrong with them, and the cheapest way to mend them.

A sound conversation may begin with a system turn; then user and assistant take
turns, and the assistant has the last word. A search over the rows finds the
cheapest edits that lead there. It remembers, for each place in that pattern,
the cost and the history of edits (:mod:`tarmac.llm.audit_strings`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.audit_strings import Histories
from tarmac.llm.turns import Conversation, each_conversation, in_order, results

#: Costs of the edits, by initial: Delete, Insert an empty turn, Keep, Rerole.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Added for a row that breaks off and is not deleted.
TRUNCATED_COST = 5
_BLANKS = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}

# Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"system": {_START: _SYSTEM}, "user": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "assistant": {_USER: _ASSISTANT}}


def row_faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each row: blank, duplicate or truncated, else ''."""
    seen, faults = set(), []
    for row in zip(roles, texts):
        text = row[1].rstrip(_BLANKS)
        faults.append("blank" if not text else "duplicate" if row in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(row)
    return faults


def cheapest_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that mend a conversation; of equals, the first in ASCII order.

    Two histories of equal cost never differ by inserts at the end alone, so the
    first of two at one place stays first whatever follows.
    """
    histories = Histories()
    best: dict[int, tuple[int, int]] = {_START: (0, 0)}

    def offer(found: dict, place: int, before: tuple[int, int], letter: str, more: int = 0) -> None:
        cost = before[0] + COSTS[letter] + more
        if place not in found or cost <= found[place][0]:
            node = histories.append(before[1], letter)
            if place not in found or cost < found[place][0] or histories.less(node, found[place][1]):
                found[place] = cost, node

    def insert(found: dict) -> None:
        for role in ("user", "assistant"):
            for place, after in _NEXT[role].items():
                if place in found:
                    offer(found, after, found[place], "I")

    insert(best)
    for role, fault in zip(roles, faults):
        found: dict[int, tuple[int, int]] = {}
        more = TRUNCATED_COST if fault == "truncated" else 0
        for place, before in best.items():
            offer(found, place, before, "D")
            if fault in ("blank", "duplicate"):
                continue
            if place in _NEXT.get(role, {}):
                offer(found, _NEXT[role][place], before, "K", more)
            offer(found, _ASSISTANT if place == _USER else _USER, before, "R", more)
        insert(found)
        best = found
    ends = [best[place] for place in (_START, _ASSISTANT) if place in best]
    cost, node = ends[0]
    for other in ends[1:]:
        if other[0] < cost or other[0] == cost and histories.less(other[1], node):
            cost, node = other
    return cost, histories.text(node)


def apply_edits(edits: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The turns (role, text) that the edits leave; a new role is the one that is due."""
    rows, out = iter(zip(roles, texts)), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        due = "assistant" if out and out[-1][0] == "user" else "user"
        out.append((role if edit == "K" else due, text))
    return out


def _repair(one: Conversation) -> dict:
    roles, texts = [r or "" for r in one.roles], [t or "" for t in one.texts]
    faults = row_faults(roles, texts)
    numbers = {t for t in one.turns if t is not None}
    cost, edits = cheapest_edits(roles, faults)
    return {
        "conv_id": one.conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[:1] + b[:1] not in _LEGAL for a, b in zip(roles, roles[1:])), "cost": cost, "audit": edits,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(edits, roles, texts)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and mended turns of every conversation.

    ``turns`` has conv_id, turn, role and text; rows count by turn, then role,
    then text, nulls first. Returns conv_id; gaps, the turn numbers missing
    between the first and the last; blank, duplicate and truncated, rows by
    their first fault; illegal, neighbours whose roles may not follow each other;
    cost and audit, the edits' initials in order; and repaired (role, text).
    Null roles and texts are empty, a repeated row is a duplicate, and other
    columns are ignored.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired", pa.list_(turn))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return results(each_conversation(batches), _repair, schema)

    columns = ", ".join(f"{c} bigint" for c in ("conv_id", *counts))
    return in_order(turns).mapInArrow(run, f"{columns}, audit string, repaired array<struct<role: string, text: string>>")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_conversations` with a digest of the mended turns, for every conv_id of ``conversations``.

    A conversation of which no rows are left has nothing to mend.
    """
    text = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_conversations(turns).withColumn("repaired_sha256", F.sha2(text, 256)).drop("repaired")
    every = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    return every.fillna(0).fillna("", ["audit"]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
