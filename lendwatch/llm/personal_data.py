"""Personal data in texts: fixed formats, and identifiers that their context gives away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by format.  These seeds
teach lexical patterns: a kind of identifier and the word before it.  Patterns and the identifiers
they introduce form a graph.  A pattern's score is the share of its word's occurrences in the whole
corpus that introduce a known identifier; an identifier's score is that of its best pattern, or 1
for seeds.  After a few rounds, reliable patterns mark further identifiers that no format covers,
such as a phone number without a country code after a word that nearly always precedes one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.arrow import small_batches
from lendwatch.llm.shingles import mix, text_words
from lendwatch.llm.sketches import membership
from lendwatch.llm.tables import read_corpus, stored

KINDS = ("email", "ip", "card", "phone")

# Digit runs are entered at their first digit only: a later one could not match where the first fails.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What could be an identifier of a kind in another notation.
_LOOSE_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![\w-])")
_LOOSE_EMAIL = re.compile(r"(?<!\S)[^\s@]{1,64}(?:@|\x20?[\[(]at[\])]\x20?)[^\s@]{1,64}(?!\S)")
_DIGIT = re.compile(r"[0-9]")

_ROUNDS, _SURE, _SUPPORT = 3, 0.5, 3

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def format_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything that has the format of a kind, by start, then kind.

    Matches of a kind are leftmost and do not overlap; those of different kinds may.
    """
    found: list[tuple[int, int, int]] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def loose_spans(text: str, known: list[Span]) -> list[Span]:
    """Further places that could be an e-mail address, a card or a phone number, apart from ``known``."""
    if not (_DIGIT.search(text) or "@" in text or "at" in text):
        return []
    taken = [(start, end) for _, start, end in known]
    found = [("email", m.start(), m.end()) for m in _LOOSE_EMAIL.finditer(text)] if "@" in text or "(at)" in text or "[at]" in text else []
    for m in _LOOSE_NUMBER.finditer(text):
        found.append(("card" if len(_digits(m[0])) >= 12 else "phone", m.start(), m.end()))
    return [x for x in found if not any(x[1] < end and start < x[2] for start, end in taken)]


def _word_before(text: str, start: int) -> str:
    """The word before a place, or nothing if the place begins the text or continues a word."""
    before = text[max(0, start - 100) : start]
    return before.split()[-1] if before[-1:].isspace() and before.strip() else ""


def _patterns(kinds: list[str], words: list[str]) -> np.ndarray:
    """A number for each pair of kind and word before."""
    hashes = text_words(pa.array(words, pa.string()))[0]
    return mix(hashes + np.array([KINDS.index(k) + 1 for k in kinds], np.uint64))


def _occurrences(docs: DataFrame) -> DataFrame:
    """(pattern, word, value, seed, n): each identifier after each pattern, and the hash of the pattern's word."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kinds, words, values, seeds = [], [], [], []
            for text in batch["text"].to_pylist():
                known = format_spans(text or "")
                for seed, spans in ((True, known), (False, loose_spans(text or "", known))):
                    for kind, start, end in spans:
                        if word := _word_before(text, start):
                            kinds.append(kind)
                            words.append(word)
                            values.append(text[start:end].lower())
                            seeds.append(seed)
            yield pa.record_batch(
                {
                    "pattern": pa.array(_patterns(kinds, words).view(np.int64)),
                    "word": pa.array(text_words(pa.array(words, pa.string()))[0].view(np.int64)),
                    "value": pa.array(values, pa.string()),
                    "seed": pa.array(seeds, pa.bool_()),
                }
            )

    found = docs.mapInArrow(look, "pattern long, word long, value string, seed boolean")
    return found.groupBy("pattern", "word", "value").agg(F.max("seed").alias("seed"), F.count("seed").alias("n"))


def _uses(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(word, uses): how often each of the hashed ``words`` occurs in all texts; some other words may be counted too."""
    known = membership(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = text_words(batch["text"])[0].view(np.int64)
            found, uses = np.unique(found[known(found)], return_counts=True)
            yield pa.record_batch({"word": pa.array(found), "uses": pa.array(uses.astype(np.int64))})

    return docs.mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def learn_patterns(docs: DataFrame) -> DataFrame:
    """(pattern) of the reliable patterns: after their word, mostly identifiers come, of which some are seeds."""
    texts = docs.select("text")
    edges = stored(_occurrences(texts), "identifiers")
    supported = edges.groupBy("pattern", "word").agg(F.count_if("seed").alias("support")).filter(F.col("support") >= _SUPPORT)
    supported = stored(supported.select("pattern", "word"), "supported")
    uses = supported.join(_uses(texts, supported.select("word").distinct()), "word").select("pattern", "uses")
    uses = stored(uses, "uses")
    seeds = edges.filter("seed").select("value").distinct().withColumn("score", F.lit(1.0))
    scores = seeds
    for _ in range(_ROUNDS):
        sums = edges.join(scores, "value", "left").groupBy("pattern").agg(F.sum(F.col("n") * F.coalesce("score", F.lit(0.0))).alias("told"))
        sure = sums.join(uses, "pattern").select("pattern", (F.col("told") / F.col("uses")).alias("sure"))
        good = stored(sure.filter(F.col("sure") >= _SURE), "patterns")
        told = edges.filter("NOT seed").join(good, "pattern").groupBy("value").agg(F.max("sure").alias("score"))
        scores = seeds.unionByName(told.join(seeds, "value", "left_anti"))
    return good.select("pattern")


def span_finder(patterns: DataFrame) -> Callable[[list[str]], list[tuple[list[Span], list[Span]]]]:
    """A function, for use in tasks, that gives the format spans and the further spans of each text."""
    known = membership(patterns)

    def find(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        out, owners, further = [], [], []
        for i, text in enumerate(texts):
            base = format_spans(text)
            out.append((base, []))
            for span in loose_spans(text, base):
                if word := _word_before(text, span[1]):
                    owners.append((i, word))
                    further.append(span)
        if further:
            sure = known(_patterns([x[0] for x in further], [word for _, word in owners]))
            for (i, _), span, good in zip(owners, further, sure.tolist()):
                if good:
                    out[i][1].append(span)
        return out

    return find


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the whole texts of ``docs`` (doc_id, text), one row per row.

    Returns doc_id; n_email, n_ip, n_card and n_phone of the format spans; base_sha256, the digest of
    their list ``kind:start:end`` by start and kind, joined by commas; and spans, the list of these
    and the further spans.  Places count code points, ends are exclusive.  Null and empty texts have
    no spans.  Other columns are ignored.
    """
    find = span_finder(learn_patterns(docs))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = find([x or "" for x in batch["text"].to_pylist()])
            counts = {f"n_{k}": pa.array([sum(x[0] == k for x in base) for base, _ in found], pa.int64()) for k in KINDS}
            digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found]
            spans = [_listed(_ordered(base + more)) for base, more in found]
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts, "base_sha256": pa.array(digests, pa.string()), "spans": pa.array(spans, pa.string())})

    columns = ", ".join(f"n_{k} long" for k in KINDS)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(report, f"doc_id long, {columns}, base_sha256 string, spans string")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping pieces become one, named for the first.  Other columns stay; null texts stay null.
    """
    find = span_finder(learn_patterns(docs))
    place = docs.columns.index("text")

    def clean(text: str, spans: list[Span]) -> str:
        out, at = [], 0
        for kind, start, end in _ordered(spans):
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join(out) + text[at:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(place).to_pylist()
            found = find([x or "" for x in texts])
            new = [x if x is None else clean(x, base + more) for x, (base, more) in zip(texts, found)]
            columns = list(batch.columns)
            columns[place] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_corpus(spark, sf_dir, "documents"))
