"""Operators on texts against brute force, exact round trips and held-out labels.

All rows are made up for the tests, personal data and chat turns included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from lendwatch.llm import byte_bpe, chat_format, ngram_join, perplexity, personal_data, source_mix
from lendwatch.llm.tables import read_corpus, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= percent * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, k, percent):
    rng = random.Random(k)
    base = [rng.choice("alpha beta gamma delta eps zeta eta theta".split()) + str(rng.randrange(40)) for _ in range(120)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "x\x0by", "x y", "é É", "é É"]
    for _ in range(60):  # a chain of near copies, each edited further, and others from the start
        words = (texts[-1].split() if len(texts) > 12 and rng.random() < 0.7 else list(base))
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(words))
    texts += [" ".join(base)] * 5 + [" ".join(rng.choices(base, k=50)) for _ in range(20)]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, n string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(df, k, percent, bits=16).collect()}
    sets = {i: shingles(t, k) for i, t in rows}
    linked = components(sets, percent)
    assert got == {i: (len(sets[i]), linked[i]) for i in sets}


def test_similar_documents_without_rows_or_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_documents(empty, bits=12).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    rows = sorted(map(tuple, ngram_join.similar_documents(odd, bits=12).collect()), key=str)
    assert rows == [(7, 1, 7), (7, 1, 7), (None, 1, None)]


def test_bpe_equals_public_library_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = byte_bpe.default_ranks()
    with open(path, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "'s", "é", "日本", "1", "!", "<|endoftext|>", "\0", "\r\n", "😀"]
    texts = [None, "", "ab" * 50_000, "aaaaaaa" * 99] + ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("old"))
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(df, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == known.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_formats_of_personal_data_equal_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda x: re.sub("[^0-9]", "", x)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    good = {
        "email": lambda x: True,
        "ip": lambda x: all(int(p) <= 255 for p in x.split(".")),
        "card": lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x)),
        "phone": lambda x: 9 <= len(digits(x)) <= 15,
    }
    rng, parts = random.Random(2), list("01234567890123456789.. -+@ab()") + ["4111111111111111", "1.2.3.4", "+1 (", "a@b.c", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        found = [(m.start(), personal_data.KINDS.index(k), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if good[k](m[0])]
        assert personal_data.format_spans(text) == [(personal_data.KINDS[k], a, b) for a, k, b in sorted(found)]


def test_patterns_find_further_identifiers(spark):
    rows = [(i, f"blah {i} phone: +1 (555) 123-{4000 + i} ok the") for i in range(20)]
    rows += [(100, "phone: 555-123-4567 now"), (101, None), (102, ""), (103, "the 555-123-4567 now")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert found[100].spans == "phone:7:19" and found[100].n_phone == 0
    assert found[101].spans == found[102].spans == found[103].spans == ""
    assert found[101].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert {r.doc_id: r.text for r in personal_data.redact(df).collect()}[100] == "phone: [PHONE] now"


def test_common_words_give_nothing_away(spark):
    """A word that precedes 40,000 phone numbers and 160,000 other words is no sign of one. All texts are made up for the test."""
    rows = [(i, "".join(f"the +1 (555) {100 + i}-{1000 + j} the so the so the so the so " for j in range(1000))) for i in range(40)]
    df = spark.createDataFrame([*rows, (100, "the 555-123-4567 now")], "doc_id long, text string")
    assert personal_data.find_personal_data(df).filter("doc_id = 100").first().spans == ""


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, " w" * rng.choice([1, 5, 80, 900]), rng.choice(["a", "b", "b", "b", None])) for i in range(900)] + [(900, None, "c"), (901, "", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = lambda: sorted(map(tuple, source_mix.mix_sources(df, [5, 2, 1], 1.5).select("doc_id", "copies", "size", "source", "target").collect()))
    first = mix()
    assert len(first) == len(rows) and first == mix() and all(0 <= copies <= 2 for _, copies, *_ in first)
    for source in ("a", "b", None):
        own = [r for r in first if r[3] == source]
        assert sum(r[1] * r[2] for r in own) == pytest.approx(own[0][4], abs=1, rel=0.01)
    assert sum({r[3]: r[4] for r in first}.values()) == pytest.approx(1.5 * sum(r[2] for r in first))


def test_mix_makes_up_for_a_long_document(spark):
    """Thousands of short documents, some without an id, close the gap that rounding one long document leaves."""
    rows = [(0, "w " * 100_000, "a")] + [(i if i % 2 else None, "w " * 10, "a") for i in range(1, 20_001)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = source_mix.mix_sources(df, [1], 1.15).agg(F.sum("taken"), F.first("target")).first()
    assert total[0] == pytest.approx(total[1], abs=10)
    again = source_mix.mixed_documents(df, [1], 1.15)
    assert again.columns == df.columns
    assert again.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0] == pytest.approx(total[1], abs=10)


def test_quality_separates_held_out_labels(spark, sf001):
    docs, labels = read_corpus(spark, sf001, "documents"), read_corpus(spark, sf001, "labels")
    trained = labels.filter("doc_id % 2 = 0")
    judged = perplexity.judge_quality(docs, trained).join(labels.filter("doc_id % 2 = 1 AND toxic = 0"), "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5


def test_quality_depends_on_the_order_of_words(spark):
    """Repeated or shuffled words of trusted text are unusual. All texts are made up for the test."""
    rng = random.Random(5)
    after = {i: rng.sample(range(60), 3) for i in range(60)}

    def text():
        words = [rng.randrange(60)]
        while len(words) < 120:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(f"word{x}" for x in words)

    rows = [(i, text(), "en") for i in range(420)]
    bad = [(1000 + i, " ".join(rng.sample(t.split(), 120)), "en") for i, t, _ in rows[:20]] + [(1100, "word7 " * 120, "en")]
    docs = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in perplexity.judge_quality(docs, labels).filter("keep").collect()}
    assert not [i for i in kept if i >= 1000] and len(kept) > 410


def test_quality_counts_rare_words_like_frequent_ones(spark, sf0001, monkeypatch):
    """Scores do not depend on which words and pairs the tasks hold, also for texts with copies."""
    docs, labels = read_corpus(spark, sf0001, "documents"), read_corpus(spark, sf0001, "labels")
    docs = docs.unionByName(docs.filter("doc_id % 3 = 0").withColumn("doc_id", -F.col("doc_id")))
    held = {r.doc_id: r.perplexity for r in perplexity.judge_quality(docs, labels).collect()}
    monkeypatch.setattr(perplexity, "_FREQUENT", 10)
    joined = {r.doc_id: r.perplexity for r in perplexity.judge_quality(docs, labels).collect()}
    assert joined == pytest.approx(held, rel=1e-6)


def test_vocabulary_keeps_only_repeated_pairs(spark):
    texts = spark.createDataFrame([(1, "a b c"), (2, "a b"), (3, "d a b"), (4, None)], "doc_id long, text string")
    rows = perplexity.vocabulary(texts).collect()
    words = {bytes(r.word): (r.after, r.n0 + r.n1) for r in rows if r.word is not None}
    assert {k: n for k, (_, n) in words.items()} == {b"": 3, b"a": 3, b"b": 3, b"c": 1, b"d": 1}
    pairs = {(r.before, r.after): r.n0 + r.n1 for r in rows if r.before is not None}
    named = {k: i for k, (i, _) in words.items()}
    assert pairs == {(named[a], named[b]): n for a, b, n in [(b"", b"a", 2), (b"a", b"b", 3), (b"b", b"", 2)]}


def test_usual_documents_keeps_texts_without_words_and_repeated_rows(spark):
    good = "the cat sat on the mat and the dog ran to the door. It was late."
    rows = [(i, good, "en", "x") for i in range(40)] + [(None, good, None, "x"), (50, None, "en", "x"), (51, " \n", "en", None), (52, "#@%}{ " * 40, "en", "x"), (52, "#@%}{ " * 40, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, keep string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    kept = perplexity.usual_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:-2], key=str)
    assert perplexity.usual_documents(docs, labels.limit(0)).count() == len(rows)


def test_chat_masks_cover_each_learned_text_once(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_sep|>", " \n x", "😀é", None, ""]
    rows = [(i % 3, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(odd * 4)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in chat_format.conversation_digests(df, path).collect():
        turns = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_stored_rows_leave_no_shuffle_files(spark):
    """Once rows are written, nothing needs what was shuffled for them, and the session's settings are as before."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before, setting = shuffled(), spark.conf.get(name)
    rows = stored(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 1000 and spark.conf.get(name) == setting


def _jobs(spark, work) -> int:
    """How many Spark jobs ``work`` runs."""
    group = f"counted-{time.time_ns()}"
    spark.sparkContext.setJobGroup(group, "counted by a test")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_steps_towards_the_targets_run_no_jobs(spark):
    sizes = spark.range(3000).selectExpr("concat('s', id % 5) AS source", "1 + id * id % 997 AS size")
    targets = stored(source_mix.source_targets(sizes, [5, 2, 1], 1.0, 2.0), "targets")
    found = []
    assert _jobs(spark, lambda: found.extend(source_mix.balance(sizes, targets, 2.0).collect())) <= 6
    table = spark.createDataFrame([(r.source, r.k) for r in found], "of string, k double")
    words = sizes.join(table, F.col("source") == F.col("of")).withColumn("words", F.col("size") * source_mix._rate(F.col("size"), F.col("k"), 2.0))
    reached = {r[0]: r[1] for r in words.groupBy("source").agg(F.sum("words")).collect()}
    assert len(found) == 5 and all(abs(reached[r.source] - r.target) <= 2e-6 * r.source_size for r in found)


def test_spelling_models_are_fitted_in_few_jobs(spark):
    counts = spark.createDataFrame([(0, 1, 2, 3, 5), (0, 1, 2, 4, 1), (1, 1, 2, 3, 2), (1, 7, 2, 9, 4)], "half int, a int, b int, c int, n long")
    models = []
    assert _jobs(spark, lambda: models.extend(perplexity.train(counts))) <= 3
    for logs, average in models:
        sums = np.exp(logs.astype(np.float64)).reshape(-1, 128).sum(axis=1)
        assert np.allclose(sums, 1, atol=1e-5) and average > 0
    assert [average for _, average in perplexity.train(counts.limit(0))] == [0.0] * 3
