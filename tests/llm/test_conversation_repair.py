"""The search for the cheapest repair against all repairs, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re

from lendwatch.llm.conversation_repair import cheapest_repair, first_faults, repair_conversations


def all_repairs(turns, faults, most):
    """(cost, audit, result) of every sequence of edits up to cost ``most``."""
    out = []

    def go(i, cost, audit, kept):
        if cost > most:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in kept)):
            out.append((cost, audit, kept))
        for role in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*kept, (role, "")])
        if i == len(turns):
            return
        go(i + 1, cost + 4, audit + "D", kept)
        if faults[i] in ("blank", "duplicate"):
            return
        extra = 3 if faults[i] else 0
        go(i + 1, cost + extra, audit + "K", [*kept, turns[i]])
        for role in ("user", "assistant"):
            go(i + 1, cost + extra + 3, audit + "R", [*kept, (role, turns[i][1])])

    go(0, 0, "", [])
    return out


def test_cheapest_repair_equals_exhaustive_search():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "a.\n", "b"]
    for _ in range(150):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(5))]
        faults = first_faults(turns)
        got = cheapest_repair(turns, faults)
        want = min(all_repairs(turns, faults, got[0]), key=lambda x: x[:2])
        assert got == want, turns


def test_long_conversation_is_searched_in_one_pass():
    turns = [(("user", "assistant", "user")[i % 3], f"Turn {i}.") for i in range(20_001)]
    cost, audit, kept = cheapest_repair(turns, first_faults(turns))
    # Every second user turn lacks its answer: one insertion for each of the 6667.
    assert cost == 3 * 6667 and audit.count("I") + audit.count("R") == 6667
    assert re.fullmatch("(ua)*", "".join(r[0] for r, _ in kept))


def test_faults_and_odd_rows(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [
        (1, 0, "user", "Hi.", "x"),
        (1, 3, "assistant", "Hello.", "x"),
        (1, 3, "assistant", "Hello.", "x"),
        (1, 5, "user", "Bye", "x"),
        (2, None, None, None, "x"),
        (3, None, "user", None, "x"),
        (None, 1, "system", "S.", "x"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df).collect()}
    assert got == {
        # The repeated answer goes, and so does the last turn, which would need more of its text and an answer.
        1: (3, 0, 1, 1, 1, 8, "KKDD", digest("user:Hi.\nassistant:Hello.")),
        2: (0, 0, 0, 0, 0, 0, "", digest("")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        None: (0, 0, 0, 0, 0, 4, "D", digest("")),
    }
    assert repair_conversations(df.limit(0)).count() == 0
