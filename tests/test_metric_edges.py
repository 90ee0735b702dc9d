"""Metric operators on small hand-built series: resets, gaps, range edges and threshold steps."""

from __future__ import annotations

import datetime as dt
import json
import math

from lendwatch.operators import metrics as M

T0 = dt.datetime(2026, 12, 30, 0, 0, 0)
START = "2026-12-30 00:01:00"
END = "2026-12-30 00:20:00"


def _samples(spark, rows):
    return spark.createDataFrame(
        [(m, json.dumps(lbl), T0 + dt.timedelta(seconds=s), v) for m, lbl, s, v in rows],
        "metric string, labels string, ts timestamp_ntz, value double",
    )


def _brute_rate(points, t_end, rng=60.0):
    """The counter-rate definition evaluated directly on (seconds, value) points in (t_end − rng, t_end]."""
    pts = sorted(p for p in points if t_end - rng < p[0] <= t_end and p[1] is not None)
    if len(pts) < 2:
        return None
    (t1, v1), (tn, vn) = pts[0], pts[-1]
    inc = vn - v1 + sum(pts[i - 1][1] for i in range(1, len(pts)) if pts[i][1] < pts[i - 1][1])
    span = tn - t1
    if span <= 0:
        return None
    a = span / (len(pts) - 1)
    ds = t1 - (t_end - rng)
    de = t_end - tn
    if inc > 0 and v1 >= 0:
        ds = min(ds, span * v1 / inc)
    ext = span + (ds if ds < 1.1 * a else a / 2) + (de if de < 1.1 * a else a / 2)
    return inc * ext / span / rng


def test_counter_rate_resets_gaps_and_edges(spark):
    lbl = {"instance": "a", "wait_type": "X"}
    # Made-up counter: steady rise, a reset at 250 s, a ten-minute gap, samples exactly on step times.
    pts = [(5, 10.0), (15, 20.0), (25, 30.0), (60, 65.0), (120, 100.0), (130, 110.0), (240, 200.0), (250, 5.0),
           (260, 15.0), (270, 30.0), (300, 40.0), (310, None), (900, 50.0), (905, 51.0), (960, 60.0)]
    rows = [("w_total", lbl, s, v) for s, v in pts]
    # The same samples again with the label entries in another order, plus one exact copy.
    rows += [("w_total", {"wait_type": "X", "instance": "a"}, 15, 20.0), ("w_total", lbl, 25, 30.0)]
    got = {r["step_ts"]: r["rate"] for r in M.counter_rate(_samples(spark, rows), START, END, 60, 60).collect()}
    points = sorted({(s, v) for s, v in pts})
    points.append((15, 20.0))  # the reordered-labels copy is a sample of its own
    want = {}
    for k in range(0, 20):
        t_end = 60.0 + 60 * k
        r = _brute_rate(points, t_end)
        if r is not None:
            want[T0 + dt.timedelta(seconds=t_end)] = r
    assert set(got) == set(want)
    for t, r in want.items():
        assert math.isclose(got[t], r, rel_tol=1e-9), (t, got[t], r)


def test_select_series_lookback_and_ties(spark):
    lbl = {"instance": "a"}
    rows = [("g", lbl, 30, 1.0), ("g", lbl, 30, 3.0), ("g", lbl, 61, 5.0), ("g", lbl, 120, None), ("g", lbl, 400, 7.0)]
    got = {r["step_ts"]: r["value"] for r in M.select_series(_samples(spark, rows), "g", START, END, 60, 300).collect()}
    def step(s):
        return T0 + dt.timedelta(seconds=s)

    # 00:01 sees the tie at 30 s (larger value wins); 00:02-00:06 see 61 s; 00:07 to 00:11 see 400 s.
    assert got[step(60)] == 3.0
    assert all(got[step(s)] == 5.0 for s in (120, 180, 240, 300, 360))
    assert all(got[step(s)] == 7.0 for s in (420, 480, 540, 600, 660))
    assert step(720) not in got  # 400 s fell out of the five-minute lookback


def test_threshold_steps_are_reached_by_equal_values(spark):
    rows = [
        ("sqlserver_processes_blocked", {"i": "a"}, 1, 5.0),
        ("sqlserver_processes_blocked", {"i": "b"}, 1, 0.99),
        ("sqlserver_page_life_expectancy_seconds", {"i": "a"}, 1, 300.0),
        ("sqlserver_page_life_expectancy_seconds", {"i": "b"}, 1, 599.9),
        ("sqlserver_page_life_expectancy_seconds", {"i": "c"}, 1, 600.0),
        ("sqlserver_page_life_expectancy_seconds", {"i": "c"}, 2, None),
        ("sqlserver_deadlock_rate_per_s", {"i": "a"}, 1, 0.1),
        ("sqlserver_memory_grants_pending_count", {"i": "a"}, 1, None),
    ]
    got = {(r["metric"], r["labels"]): r["state"] for r in M.classify_thresholds(_samples(spark, rows)).collect()}
    assert got == {
        ("sqlserver_processes_blocked", "i=a"): "red",
        ("sqlserver_processes_blocked", "i=b"): "green",
        ("sqlserver_page_life_expectancy_seconds", "i=a"): "yellow",
        ("sqlserver_page_life_expectancy_seconds", "i=b"): "yellow",
        ("sqlserver_page_life_expectancy_seconds", "i=c"): "green",
        ("sqlserver_deadlock_rate_per_s", "i=a"): "red",
    }
