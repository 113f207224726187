"""Operators checked against brute-force Python on small made-up inputs, including a
hot key holding most rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from edusignal.operators.graph import connected_components
from edusignal.operators.sequencing import sequence_within_groups
from edusignal.operators.sessions import active_dates, gap_sessions, longest_streaks
from edusignal.operators.sketches import heavy_hitters


def _events(seed: int = 3, n: int = 3000):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(n):
        code = "HOT" if rnd.random() < 0.6 else f"S{rnd.randint(1, 40):03d}"
        t = base + dt.timedelta(minutes=rnd.choice([rnd.randint(0, 60 * 24 * 20), rnd.randint(0, 600)]))
        rows.append((code, t, rnd.randint(0, 30)))
    rows.append(("S001", base, 5))
    rows.append(("S001", base, 5))  # exact copy
    return rows


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_key = {}
    for k, t, m in rows:
        by_key.setdefault(k, []).append((t, m))
    out = []
    for k, evs in by_key.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((k, cur[0][0], cur[-1][0], len(cur), sum(x[1] for x in cur)))
                cur = [e]
            else:
                cur.append(e)
        out.append((k, cur[0][0], cur[-1][0], len(cur), sum(x[1] for x in cur)))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "student_code string, event_time timestamp, duration_minutes int")
    got = sorted(tuple(r) for r in gap_sessions(df).collect())
    assert got == _brute_sessions(rows)


def test_streaks_match_brute_force(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, "student_code string, event_time timestamp, duration_minutes int")
    got = {r["student_code"]: (r["streak_days"], r["streak_start"], r["active_days"])
           for r in longest_streaks(active_dates(df)).collect()}
    days = {}
    for k, t, _ in rows:
        days.setdefault(k, set()).add(t.date())
    for k, ds in days.items():
        ordered = sorted(ds)
        best, best_start, run, start = 0, None, 0, None
        prev = None
        for d in ordered:
            if prev is not None and d - prev == dt.timedelta(days=1):
                run += 1
            else:
                run, start = 1, d
            if run > best:
                best, best_start = run, start
            prev = d
        assert got[k] == (best, best_start, len(ds))


def test_sequence_within_groups_matches_row_number(spark):
    rows = [(k, t, m) for k, t, m in _events(seed=7)]
    df = spark.createDataFrame(rows, "student_code string, event_time timestamp, duration_minutes int")
    got = sorted(tuple(r) for r in sequence_within_groups(
        df, "student_code", "event_time", [F.col("duration_minutes").asc()], bucket_seconds=600).collect())
    expected = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        for i, r in enumerate(sorted(rs, key=lambda x: (x[1], x[2])), start=1):
            expected.append((*r, i))
    assert got == sorted(expected)


def test_connected_components_follow_chains(spark):
    # made-up links: a-b share p1, b-c share p2 (chain), d alone, e-f share p3, hot phone p9 links many
    links = [("a", "p1"), ("b", "p1"), ("b", "p2"), ("c", "p2"), ("d", "p4"), ("e", "p3"), ("f", "p3")]
    links += [(f"h{i:02d}", "p9") for i in range(30)] + [("h05", "p1")]
    df = spark.createDataFrame(links, "student_code string, phone string")
    got = {r["student_code"]: r["component"] for r in connected_components(df, "student_code", "phone").collect()}
    assert got["a"] == got["b"] == got["c"] == got["h29"] == "a"
    assert got["d"] == "d" and got["e"] == got["f"] == "e"


def test_heavy_hitters_find_every_key_above_one_percent(spark):
    rnd = random.Random(11)
    codes = ["HOT"] * 3000 + [f"M{i}" for i in range(5) for _ in range(200)] + [f"T{rnd.randint(0, 5000)}"
                                                                                 for _ in range(6000)]
    rnd.shuffle(codes)
    df = spark.createDataFrame([(c,) for c in codes], "student_code string").repartition(6)
    n = len(codes)
    exact = {}
    for c in codes:
        exact[c] = exact.get(c, 0) + 1
    got = {r["student_code"]: r["approx_events"] for r in heavy_hitters(df, "student_code", top=100).collect()}
    assert len(got) <= 100
    for c, cnt in exact.items():
        if cnt > 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.001 * n
