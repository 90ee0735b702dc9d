"""Writing web pages to WARC archives and reading archives of any size in parallel.

An archive is cut for reading wherever a block of its file happens to end, and a page may itself hold
text that looks like a record.  So tasks first list every place that could begin a record, with the
place where the next one would follow.  Pointer jumping from the start of each file then keeps only the
places that the file's own chain of records reaches.  With these, each task reads the records that
begin in its part; a record that runs on into the next part is put together from its pieces.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.tables import left_join_small, read_corpus, stored
from lendwatch.sources.tables import shared_dir

_BREAK = b"\r\n\r\n"
#: What each record begins with.
_MAGIC = b"WARC/1."
#: Where archives are cut.  No line of a header but its first begins so, which keeps headers whole; and no
#: end of it equals its beginning, so a file has one way to be cut at it.
_CUT = b"\n" + _MAGIC
_LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*(?=\r\n|$)")
#: Payloads of fewer bytes are always written in full.
_LEAST_SHARED = 100


def _lines(*lines: Column | str) -> Column:
    return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines])


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as uncompressed WARC 1.1 files to the new folder ``path``.

    Each row becomes one record.  Of the rows with equal payloads of 100 bytes or more, the one with the
    smallest page_id is a response and the others are revisits of it, without payload.  Null html is an
    empty payload; control characters and spaces in urls are percent-encoded.  Rows that repeat that
    page_id with that payload are all responses; a row without page_id is a response.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    size = F.octet_length("html")
    named = rows.filter((size >= _LEAST_SHARED) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = named.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("uses")).filter("uses > 1")
    later = stored(named.join(first, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    again = later.select(F.concat_ws(" ", "page_id", "digest").alias("key"), "refers_to")
    marked = left_join_small(rows.withColumn("key", F.concat_ws(" ", "page_id", "digest")), again, "key", "revisits")

    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), F.lit("about:blank"))
    http = F.concat(
        _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), size)), F.lit("\r\n\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("page_id"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        f"WARC-Date: {date}",
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # The line separator of the text writer is what ends a record.
    marked.select(F.concat(head, F.lit("\r\n\r\n"), block)).write.option("lineSep", "\r\n\r\n").text(path)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut at each line that begins with ``WARC/1.``: file, the split's start, and the bytes between two cuts."""
    lines = spark.read.option("lineSep", _CUT.decode()).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value"))


def _opened(value: bytes, at: int) -> tuple[bytes, int]:
    """The first piece of a file and its place, without the start of the first record, which no line break precedes."""
    return (value[len(_MAGIC) :], at + len(_MAGIC)) if value.startswith(_MAGIC) else (value, at)


def _content_end(value: bytes, at: int) -> int | None:
    """Where the content of a record ends whose header goes on with ``value`` at ``at``; None if it is no header."""
    head, found, _ = value.partition(_BREAK)
    length = _LENGTH.search(head) if found else None
    return at + len(head) + len(_BREAK) + int(length[1]) if length else None


def _candidates(parts: DataFrame) -> DataFrame:
    """(file, split, place, next): possible records by their place in the split, and one row with the split's size.

    ``next`` is where the following record would begin; the row of the size has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes: dict[tuple[str, int], int] = {}
        for batch in batches:
            out = []
            for file, split, value in zip(*(batch[c].to_pylist() for c in ("file", "split", "value"))):
                at = sizes.get((file, split), 0)
                if split == at == 0:
                    value, at = _opened(value, at)
                if (end := _content_end(value, at)) is not None:
                    out.append((file, split, at - len(_MAGIC), end + len(_BREAK)))
                sizes[file, split] = at + len(value) + len(_CUT)
            yield rows(out)
        yield rows([(file, split, size, None) for (file, split), size in sizes.items()])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = (("file", pa.string()), ("split", pa.int64()), ("place", pa.int64()), ("next", pa.int64()))
        return pa.record_batch({c: pa.array([x[i] for x in found], kind) for i, (c, kind) in enumerate(kinds)})

    return parts.mapInArrow(scan, "file string, split long, place long, next long")


def reachable(links: DataFrame) -> DataFrame:
    """(file, place) of the records that each file's chain reaches from its start at 0.

    ``links`` has file, place and next.  Each round doubles the length of the known jumps, so the rounds
    grow with the logarithm of the number of records in a file.
    """
    jumps = links.select("file", "place", "next")
    reached = links.filter("place = 0").select("file", "place")
    count = reached.count()
    while True:
        ahead = reached.join(jumps, ["file", "place"]).select("file", F.col("next").alias("place"))
        real = ahead.join(links.select("file", "place"), ["file", "place"])
        reached = stored(reached.unionByName(real).distinct(), "reached")
        before, count = count, reached.count()
        if count == before:
            return reached
        onward = jumps.select("file", F.col("place").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "place", F.col("after").alias("next")), "jumps")


def _record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields, by lower-case name, and the block of a record."""
    head, _, rest = raw.partition(_BREAK)
    fields = dict(x.split(":", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in x)
    found = {k.strip().lower(): v.strip() for k, v in fields.items()}
    return found, rest[: int(found["content-length"])]


def _records(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    parsed = [_record(raw) for _, _, raw in rows]
    return pa.record_batch(
        {
            "file": pa.array([x[0] for x in rows], pa.string()),
            "place": pa.array([x[1] for x in rows], pa.int64()),
            "fields": pa.array([list(x.items()) for x, _ in parsed], pa.map_(pa.string(), pa.string())),
            "block": pa.array([x for _, x in parsed], pa.binary()),
        }
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(file, place, fields, block) of every record of the uncompressed WARC files in ``path``.

    fields maps lower-case header names to values; place is the record's first byte in its file.  Bytes
    that no chain of records reaches from the start of a file are ignored.
    """
    parts = _parts(spark, path)
    found = stored(_candidates(parts), "candidates")
    order = Window.partitionBy("file").orderBy("split")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.filter("next IS NULL").select("file", "split", F.col("place").alias("size"))
    bases = stored(sizes.select("file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")), "splits")
    links = found.filter("next IS NOT NULL").join(bases, ["file", "split"]).select(
        "file", "split", (F.col("place") + F.col("base")).alias("place"), (F.col("next") + F.col("base")).alias("next")
    )
    links = stored(links, "links")
    kept = links.join(reachable(links), ["file", "place"])
    inside = kept.groupBy("file", "split").agg(F.min("place").alias("first"), F.max(F.struct("place", "next")).alias("last"))
    splits = bases.join(inside, ["file", "split"], "left").withColumn("open", F.last("last", ignorenulls=True).over(earlier))
    # One row for each part of the archive that a task reads.
    plan = {(r.file, r.split): (r.base, r.first, r.open) for r in splits.toLocalIterator()}
    shared = spark.sparkContext.broadcast(plan)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, at, due, start, began, end = None, 0, None, 0, 0, 0
        held: list[bytes] = []  # what there is of the record from start, whose content ends at end
        done: list[tuple[str, int, bytes]] = []
        pieces: list[tuple[str, int, int, bytes]] = []
        for batch in batches:
            for file, split, value in zip(*(batch[c].to_pylist() for c in ("file", "split", "value"))):
                if (file, split) != now:
                    if held:
                        pieces.append((now[0], start, began, b"".join(held)))
                    now, held = (file, split), []
                    at, due, last = shared.value[now]
                    start, end = (last.place, last.next - len(_BREAK)) if last else (0, -len(_CUT))
                if at == 0:
                    value, at = _opened(value, at)
                place = at - len(_MAGIC)
                if not held:
                    began = place
                if place == due and (found := _content_end(value, at)) is not None:
                    start, began, held = place, place, []
                    end = found
                    due = end + len(_BREAK)
                if place <= end:
                    held += [_MAGIC if place == start else _CUT, value]
                at += len(value) + len(_CUT)
                if held and at - len(_CUT) >= end:
                    if began == start:
                        done.append((file, start, b"".join(held)))
                    else:
                        pieces.append((file, start, began, b"".join(held)))
                    held = []
            yield out(done, pieces)
            done, pieces = [], []
        if held:
            pieces.append((now[0], start, began, b"".join(held)))
        yield out(done, pieces)

    def out(done: list, pieces: list) -> pa.RecordBatch:
        whole = _records(done)
        more = len(pieces)
        lists = {
            "file": whole["file"].to_pylist() + [x[0] for x in pieces],
            "place": whole["place"].to_pylist() + [x[1] for x in pieces],
        }
        return pa.record_batch(
            {
                "file": pa.array(lists["file"], pa.string()),
                "place": pa.array(lists["place"], pa.int64()),
                "fields": pa.concat_arrays([whole["fields"], pa.nulls(more, whole["fields"].type)]),
                "block": pa.concat_arrays([whole["block"], pa.array([x[3] for x in pieces], pa.binary())]),
                "piece": pa.array([None] * len(done) + [x[2] for x in pieces], pa.int64()),
            }
        )

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("file", "place", "pieces")))
            yield _records([(file, place, b"".join(x["block"] for x in pieces)) for file, place, pieces in rows])

    schema = "file string, place long, fields map<string,string>, block binary"
    # Whole records go on as they are read; only the pieces of cut ones are written.
    rows = parts.mapInArrow(read, schema + ", piece long")
    cut = stored(rows.filter("piece IS NOT NULL"), "pieces").groupBy("file", "place").agg(F.sort_array(F.collect_list(F.struct("piece", "block"))).alias("pieces"))
    return rows.filter("piece IS NULL").drop("piece").unionByName(cut.mapInArrow(join_up, schema))


def archived_payloads(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of records written by ``write_archive``."""
    page = lambda field: F.regexp_extract(F.col("fields")[field], r"^<urn:page:(-?[0-9]+)>$", 1)
    number = lambda field: F.when(page(field) != "", page(field)).cast("long")
    revisit = F.col("fields")["warc-type"] == "revisit"
    payload = F.expr("substring(block, instr(cast(block AS string), '\\r\\n\\r\\n') + 4)")
    stated = F.regexp_extract(F.col("block").cast("string"), r"(?i)\r\nContent-Length: ([0-9]+)\r\n", 1).cast("long")
    return records.select(
        number("warc-record-id").alias("page_id"),
        F.when(revisit, stated).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_extract(F.col("fields")["warc-payload-digest"], "([0-9a-f]+)$", 1)).otherwise(F.sha2(payload, 256)).alias("payload_digest"),
        F.col("fields")["warc-type"].alias("record_type"),
        number("warc-refers-to").alias("refers_to"),
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to an archive in the shared folder and read back from it."""
    path = f"{shared_dir(spark)}/lendwatch/archive-{uuid.uuid4().hex}"
    write_archive(read_corpus(spark, sf_dir, "pages"), path)
    return archived_payloads(read_archive(spark, path))
