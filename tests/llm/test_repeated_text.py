"""Repeated passages against every pair of positions, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lendwatch.llm import repeated_text as R


def removed(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghé", k=rng.randrange(1, 8))) for _ in range(n))


@pytest.mark.parametrize("length", [64, 400])
def test_removed_bytes_equal_brute_force(spark, length):
    rng = random.Random(length)
    passages = [words(rng, n) for n in (30, 60, 90, 120, 200)]
    texts = [None, "", "short", "a" * 3000, "ab" * 900, passages[2], passages[2], passages[3] * 3]
    copy = words(rng, 300)
    for _ in range(25):  # near copies, each with a letter changed
        at = rng.randrange(len(copy))
        copy = copy[:at] + "#" + copy[at + 1 :] if rng.random() < 0.7 else copy
        texts.append(copy[rng.randrange(9) :])
    for _ in range(60):
        texts.append(" ".join(rng.choice([words(rng, rng.randrange(60)), rng.choice(passages), rng.choice(passages)[rng.randrange(80) :]]) for _ in range(4)))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(6)
    got = sorted(R.without_repeats(df, length).collect())
    assert [(r.doc_id, (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))) for r in got] == list(enumerate(removed(texts, length)))


def test_repeated_rows_and_no_rows(spark):
    text = words(random.Random(3), 100)
    rows = spark.createDataFrame([(1, text), (1, text), (None, "once " * 3)], "doc_id long, text string")
    assert sorted(((r.doc_id, r.n_removed) for r in R.without_repeats(rows, 64).collect()), key=str) == [(1, len(text.encode()))] * 2 + [(None, 0)]
    assert R.without_repeats(rows.limit(0)).count() == 0


def test_loser_tree_gives_sorted_order_and_shared_bytes():
    rng = random.Random(8)
    for count in (1, 2, 3, 7):
        runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randrange(9))) for _ in range(rng.randrange(40))) for _ in range(count)]
        coded = []
        for run in runs:
            shared, rest = R.front_coded(run)
            coded.append(R._decoded(np.array(shared, int), np.array([len(s) for s in run], int), rest))
        at, last = [0] * count, b""
        out = []
        for run, shared in R.merged(coded):
            suffix = runs[run][at[run]]
            at[run] += 1
            assert shared == next((i for i, (a, b) in enumerate(zip(last, suffix)) if a != b), min(len(last), len(suffix)))
            out.append(suffix)
            last = suffix
        assert out == sorted(s for run in runs for s in run)
