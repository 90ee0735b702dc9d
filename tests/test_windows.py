"""Skew-split running windows against the plain window SQL on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lendwatch.functions.windows import ordered_running


def _rows():
    t0 = dt.datetime(2026, 6, 1)
    rows = []
    rid = 0
    # Key 1 holds most rows and a third of all rows share one time.
    for i in range(300):
        rid += 1
        rows.append((1, rid, t0, float(i % 7) if i % 11 else None))
    for i in range(200):
        rid += 1
        rows.append((1, rid, t0 + dt.timedelta(minutes=i % 40), float(i % 5)))
    for i in range(30):
        rid += 1
        rows.append((1, rid, None, float(i)))
    # A NULL key heavy enough to be split, with NULL values at its start.
    for i in range(120):
        rid += 1
        rows.append((None, rid, t0 + dt.timedelta(seconds=i // 3), None if i < 25 else 1.5))
    # Light keys, one with only NULL values.
    for k in range(2, 40):
        for i in range(k % 4 + 1):
            rid += 1
            rows.append((k, rid, t0 + dt.timedelta(hours=i), None if k == 7 else float(k)))
    return rows


@pytest.mark.parametrize("peers", [True, False])
def test_split_running_window_matches_plain_window(spark, peers):
    df = spark.createDataFrame(_rows(), "k long, rid long, ts timestamp_ntz, v double").repartition(7)
    got = ordered_running(
        df, "k", "ts", ["rid"], "v", peers_share_total=peers, partitions=9, total_type="double"
    )
    df.createOrReplaceTempView("running_input")
    frame = "RANGE" if peers else "ROWS"
    order_total = "ts ASC NULLS LAST" if peers else "ts ASC NULLS LAST, rid"
    want = spark.sql(
        f"""
        SELECT k, rid, ts, v,
               SUM(v) OVER (PARTITION BY k ORDER BY {order_total}
                            {frame} BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
               ROW_NUMBER() OVER (PARTITION BY k ORDER BY ts ASC NULLS LAST, rid) AS pos,
               COUNT(*) OVER (PARTITION BY k) AS key_rows,
               LAG(v) OVER (PARTITION BY k ORDER BY ts ASC NULLS LAST, rid) AS prev_value
        FROM running_input
        """
    )
    cols = ["k", "rid", "ts", "v", "running_total", "pos", "key_rows", "prev_value"]
    g = sorted((tuple(r) for r in got.select(*cols).collect()), key=lambda r: r[1])
    w = sorted((tuple(r) for r in want.select(*cols).collect()), key=lambda r: r[1])
    assert len(g) == len(w) == len(_rows())
    for a, b in zip(g, w):
        assert a[:4] == b[:4] and a[5:] == b[5:], (a, b)
        assert (a[4] is None and b[4] is None) or (a[4] is not None and b[4] is not None and abs(a[4] - b[4]) < 1e-6), (a, b)


def test_split_previous_row_matches_lag(spark):
    from lendwatch.functions.windows import ordered_previous

    t0 = dt.datetime(2026, 12, 30)
    rows = []
    # One server with two counters and a long history: each key is heavy.
    for i in range(400):
        for name in ("batch_requests", "page_reads"):
            rows.append(("srv-a", name, t0 + dt.timedelta(seconds=15 * i), float(i * 3 % 97)))
    # A NULL counter name is a key of its own; a repeated snapshot time appears twice.
    for i in range(90):
        rows.append(("srv-a", None, t0 + dt.timedelta(seconds=15 * (i // 2)), float(i)))
    # Light keys on another server.
    for i in range(5):
        rows.append(("srv-b", "batch_requests", t0 + dt.timedelta(minutes=i), float(i)))
    df = spark.createDataFrame(rows, "instance string, counter string, snapshot_ts timestamp_ntz, v double").repartition(5)
    got = ordered_previous(df, ["instance", "counter"], "snapshot_ts", ["v"], partitions=9)
    df.createOrReplaceTempView("previous_input")
    want = spark.sql(
        """
        SELECT instance, counter, snapshot_ts, v,
               LAG(snapshot_ts) OVER w AS _prev_snapshot_ts, LAG(v) OVER w AS _prev_v
        FROM previous_input
        WINDOW w AS (PARTITION BY instance, counter ORDER BY snapshot_ts ASC NULLS LAST, v)
        """
    )
    cols = ["instance", "counter", "snapshot_ts", "v", "_prev_snapshot_ts", "_prev_v"]

    def key(r):
        return tuple((x is None, x) for x in r)

    g = sorted((tuple(r) for r in got.select(*cols).collect()), key=key)
    w = sorted((tuple(r) for r in want.select(*cols).collect()), key=key)
    assert len(g) == len(rows) and g == w
