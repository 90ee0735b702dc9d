"""Archives, URL verdicts and vector searches against exact answers. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pytest

from lendwatch.llm import hamming_search, multi_index, url_filter, warc
from lendwatch.llm.vectors import usable_vectors
from lendwatch.sources.tables import shared_dir


@pytest.mark.parametrize("split", ["128m", "5000b"])
def test_archive_round_trip(spark, split):
    fake = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [fake, "", None, "\r\n\r\n", "\r", "\r\n\r\r\n\r\n", "é" * 300, "é" * 300, "z" * 99, "z" * 99, "WARC/1.1\r\nContent-Length: 9\r\n\r\n", fake * 300]
    rows = [(i, f"http://a b/{i}" + "/WARC/1.1/spec" * (i % 3), x) for i, x in enumerate(html)]
    path = f"{shared_dir(spark)}/test-{uuid.uuid4().hex}"
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path)
        found = {r.page_id: r for r in warc.archived_payloads(warc.read_archive(spark, path)).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(found) == list(range(len(html)))
    for i, x in enumerate(html):
        raw = (x or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 6) if i == 7 else ("response", None))


def test_url_rules_and_reputation(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    urls = ["http://WWW.Example.com/en/1?q", "http://m.example.com/en/1", "http://m.example.com/fr/", "http://notexample.org", None, "no address", "x://bad.net/a#b", "x://new.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    urls += ["x://new.bad.net/", "x://a.co.uk/", "x://new.b.co.uk/", "x://good.org/", "x://good.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = {"x://bad.net/": (40, 0), "x://good.org/": (0, 40), "x://c.net": (0, 90), "x://a.co.uk/": (0, 40), "x://b.co.uk/": (40, 0), "x://good.com": (0, 90)}
    outcomes = spark.createDataFrame([(u, b) for u, (n, m) in known.items() for b in [1] * n + [0] * m], "url string, bad int")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, outcomes, rules).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("m.example.com", "/en/1", "example.com/en/", "block"),
        ("m.example.com", "/fr/", "com/", "allow"),
        ("notexample.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("bad.net", "/a", None, "block"),
        ("new.net", "/", None, "allow"),
        ("new.bad.net", "/", None, "block"),
        ("a.co.uk", "/", None, "allow"),
        ("new.b.co.uk", "/", None, "block"),
        ("good.org", "/", None, "allow"),
        ("good.org", "/", None, "allow"),
    ]
    assert url_filter.judge_urls(pages.limit(0), outcomes.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, outcomes.limit(0), []).collect()} == {"allow"}


def test_searches_without_rows_and_with_odd_ones(spark):
    rng = np.random.default_rng(6)
    rows = [(i, x.tolist()) for i, x in enumerate(rng.normal(size=(60, 32)))] + [(100 + i, [1.0] * i) for i in range(1, 9)]
    table = usable_vectors(spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>"))
    found = multi_index.approximate_neighbours(table, table.filter("id = 0"), share=1.0).collect()
    far = np.sqrt(((np.array([x for _, x in rows[:60]]) - rows[0][1]) ** 2).sum(1))
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == np.argsort(far)[1:11].tolist()
    assert multi_index.approximate_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_searches_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 64))
    vectors[300:350] = vectors[300]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 64), (1002, [float("nan")] * 64), (None, [1.0] * 64)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = table.filter("id % 50 = 0")

    codes = hamming_search.sign_codes(table)
    found = hamming_search.nearest_codes(codes, codes.filter("id % 50 = 0"), entry_rows=200, query_rows=5).toPandas()
    bits = vectors > 0
    for q in range(0, 600, 50):
        far = (bits != bits[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(600), far)) if i != q][:10]
        mine = found[found.query_id == q].sort_values("rank")
        assert (list(mine.vec_id), list(mine.score)) == (best, list(far[best]))

    near = multi_index.approximate_neighbours(table, queries, entry_rows=200).toPandas()
    hits = 0
    for q in range(0, 600, 50):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(600), far)) if i != q][:10]
        hits += len(set(near[near.query_id == q].vec_id) & set(best))
    assert hits >= 0.9 * 120
