"""Repairing conversations whose turns were lost, repeated, cut short or given to the wrong speaker.

A sound conversation is a system turn or none, then pairs of a user and an assistant turn.  Each row is
kept, given to another speaker or deleted, and empty turns may be inserted.  A depth-first search over
these edits finds the cheapest repair and, of equally cheap ones, the one whose audit comes first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.arrow import small_batches

_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where the order of speakers stands: nothing yet, after the system turn, after a user, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: What user or assistant turn may come next from each, and where it leads.
_NEXT = [("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER)]
_COMPLETE = (_START, _ASSISTANT)
_FAR = 1 << 60

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def first_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, found = set(), []
    for turn in turns:
        body = turn[1].strip(_SPACE)
        found.append("blank" if not body else "duplicate" if turn in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _moves(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int, str]]:
    """(audit letter, cost, next state, role) of each way to settle a row, in the order of the letters."""
    yield "D", DELETE, state, ""
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault else 0
    speaker, after = _NEXT[state]
    if role[:1] == speaker[0]:
        yield "K", extra, after, role
    elif role[:1] == "s" and state == _START:
        yield "K", extra, _SYSTEM, role
    yield "R", REROLE + extra, after, speaker


def _bounds(turns: list[tuple[str, str]], faults: list[str]) -> list[list[int]]:
    """For each row and state, a cost that no way of settling the row and all after it goes below."""
    bounds = [[0 if state in _COMPLETE else _FAR for state in range(4)]]
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            below = bounds[-1]
            bounds.append([min(cost + below[after] for _, cost, after, _ in _moves(turns[i][0], faults[i], state)) for state in range(4)])
        now = bounds[-1]
        for _ in range(2):  # two insertions lead from any state to any that insertions reach
            for state in range(4):
                now[state] = min(now[state], INSERT + now[_NEXT[state][1]])
    return bounds[::-1]


def cheapest_repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[tuple[str, str]]]:
    """(cost, audit, repaired turns) of the cheapest repair with the first audit.

    The stack holds one open prefix of edits per entry and takes them in the order of their audits.  A
    prefix is dropped if its cost and the bound of what follows reach the best repair found so far, or if
    the same row and state were reached before at no higher cost: that prefix had an earlier audit too.
    When the stack is empty, no repair is better than the one found.
    """
    bounds = _bounds(turns, faults)
    best, found = bounds[0][_START] + 1, None
    reached: dict[tuple[int, int], int] = {}
    # (row, state, cost, letter, turn that the edit leaves, entry of the prefix before it)
    stack: list[tuple] = [(0, _START, 0, "", None, None)]
    while stack:
        entry = stack.pop()
        i, state, cost = entry[:3]
        if cost + bounds[i][state] >= best or reached.get((i, state), _FAR) <= cost:
            continue
        reached[i, state] = cost
        if i == len(turns) and state in _COMPLETE:
            best, found = cost, entry
            continue
        speaker, after = _NEXT[state]
        edits = [("I", i, after, INSERT, (speaker, ""))]
        if i < len(turns):
            role, text = turns[i]
            edits += [(letter, i + 1, to, price, (by, text) if by else None) for letter, price, to, by in _moves(role, faults[i], state)]
        for letter, row, to, price, turn in sorted(edits, key=lambda e: e[0], reverse=True):
            stack.append((row, to, cost + price, letter, turn, entry))
    letters, kept = [], []
    while found[5] is not None:
        letters.append(found[3])
        if found[4] is not None:
            kept.append(found[4])
        found = found[5]
    return best, "".join(reversed(letters)), kept[::-1]


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``rows`` (conv_id, turn, role, text).

    Rows are taken by turn, NULL first; those that share a turn by role and text, so repeated rows stay side
    by side.  A NULL role or text counts as one space.  A row whose turn, role and text are all NULL only
    names its conversation, which then appears even without turns: all counts 0, the audit empty and the
    hash that of an empty text.  Other columns are ignored, and a table without rows gives none.

    Returns conv_id; gaps, the turn numbers missing between the lowest and the highest; blank, duplicate and
    truncated, the rows whose first fault it is; illegal, the neighbours whose speakers do not follow each
    other; cost and audit of the repair (K kept, R given to another speaker, D deleted, I inserted); and
    the SHA-256 of the repaired ``role:text`` lines.  A conversation is one unit of work, since its hash
    runs over all of its text in order.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    there = F.expr("turn IS NOT NULL OR role IS NOT NULL OR text IS NOT NULL")
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(there, turn))).alias("turns"))
    return lists.mapInArrow(_repair_batches, SCHEMA)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    for batch in small_batches(batches, "turns", 100_000):
        out = [_report(key, turns) for key, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist())]
        yield pa.record_batch([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names)


_LEGAL = re.compile("su|ua|au")


def _report(key: int | None, rows: list[dict]) -> tuple:
    turns = [(r["role"], r["text"]) for r in rows]
    numbers = {r["turn"] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = first_faults(turns)
    illegal = sum(not _LEGAL.fullmatch(a[:1] + b[:1]) for (a, _), (b, _) in zip(turns, turns[1:]))
    cost, audit, repaired = cheapest_repair(turns, faults)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    return key, gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest
