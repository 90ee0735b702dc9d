"""Ranked search against scores computed one by one, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from lendwatch.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(items, docs, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 25 + (75 * sum(bag.values()) * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * bag[t]) // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "日本", "A", "a"]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 900]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, " \t.,"), (2002, "w1,W1_w1\x7fw1"), (None, "w299 w298"), (3, "w5 w5")]
    items = [(i, text(12)) for i in range(20)] + [(50, None), (51, "unheard of"), (52, "w299 w299 w298 日本"), (None, "w0 w1 w2")]
    rows = lambda data, key: spark.createDataFrame([(*r, 1) for r in data], f"{key} long, text string, rank int").repartition(5)
    for width, block in ((4096, 500), (16, 7)):  # a narrow sketch overstates more scores but changes none
        monkeypatch.setattr(lexical_search, "_BLOCK_ITEMS", block)
        got = lexical_search.search(rows(items, "item_id"), rows(docs, "doc_id"), 10, width)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(ranked(items, docs, 10), key=str)


def test_search_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], none.schema)
    for items, docs in ((none, none), (one, none), (none, one)):
        assert lexical_search.search(items, docs).count() == 0
