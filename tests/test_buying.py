"""As-of joins, purchase curves, study paths, peak load and erasure on hand-made rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

from edusignal.operators.asof import nearest_event
from edusignal.plans import buying, erasure, gold, refresh
from edusignal.sources.layers import layer_path
from tests.golden_rows import LEADS, LEARNING, SALES
from tests.helpers import rows_of, ts, write_raw

START = dt.datetime(2024, 5, 1)


def minutes(n):
    return START + dt.timedelta(minutes=n)


def test_nearest_event_equals_a_search_through_all(spark):
    rng = random.Random(1)
    events = [(rng.choice("aaab"), minutes(rng.randrange(0, 9000, 30)), rng.choice([None, "x", "y", "Z"])) for _ in range(300)]
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *[minutes(m) for m in range(-60, 9100, 30)]])) for i in range(300)]
    found = spark.createDataFrame(events, "who string, time timestamp, name string")
    wanted = spark.createDataFrame(rows, "id int, who string, at timestamp")
    for later in (False, True):
        got = {r.id: r.event and (r.event.time, r.event.name) for r in nearest_event(
            wanted, found, "who", "at", "time", ("name",), later=later).collect()}
        want = {}
        for i, who, at in rows:
            fits = [(t, n) for w, t, n in events if at and w == who and (t > at if later else t < at)]
            best = (min if later else max)((t for t, _ in fits), default=None)
            want[i] = min(((t, n) for t, n in fits if t == best), key=lambda e: (e[1] is None, e[1] or ""), default=None)
        assert got == want


def event(student, time, name="login", duration="10"):
    return (student, time, name, "math", None, duration, "web")


def order(student, number, time, amount="100"):
    return (student, f"ORD{number:09d}", time, "Course", "full_course", amount, "paid")


def test_study_paths_take_the_earliest_of_the_furthest(spark, scratch):
    # Made-up paths: the first login of STU000001 finds no quiz within a week, the second buys.
    learning = [
        event("STU000001", "2024-05-01 08:00:00"), event("STU000001", "2024-05-02 08:00:00", "Video Play"),
        event("STU000001", "2024-05-07 08:00:00"), event("STU000001", "2024-05-07 09:00:00", "video play"),
        event("STU000001", "2024-05-09 08:00:00", "quiz_submit"),
        event("STU000002", "2024-05-01 08:00:00"), event("STU000002", "2024-05-01 08:00:00", "video play"),
        event("STU000003", "2024-05-01 08:00:00", "video play"),
    ]
    sales = [order("STU000001", 1, "2024-05-14 08:00:00"), order("STU000001", 2, "2024-05-14 08:00:01")]
    root = write_raw(spark, scratch, [], learning, sales)
    assert rows_of(buying.study_path_to_purchase(spark, root)) == [
        ("STU000001", 4, ts("2024-05-07 08:00:00"), ts("2024-05-14 08:00:00")),
        ("STU000002", 1, ts("2024-05-01 08:00:00"), ts("2024-05-01 08:00:00"))]


def test_peak_load_equals_a_count_at_every_instant(spark, scratch):
    rng = random.Random(3)
    times = [(minutes(rng.randrange(0, 6000, 20)), rng.choice([0, 0, 20, 40, 3000])) for _ in range(120)]
    times.append((minutes(60 * 24 * 9), 0))
    root = write_raw(spark, scratch, [], [event("STU000001", str(t), duration=str(d)) for t, d in times], [])
    want = []
    for day in sorted({t.date() for t, _ in times}):
        instants = [t for t in {t for t, _ in times} if t.date() == day] + [dt.datetime.combine(day, dt.time())]
        loads = {i: sum(t <= i < t + dt.timedelta(minutes=d) for t, d in times) for i in instants}
        peak = max(loads.values())
        want.append((day, peak, min(i for i, n in loads.items() if n == peak)))
    assert rows_of(buying.peak_study_load(spark, root)) == want


def test_first_purchase_curve_is_the_product_limit(spark, scratch):
    rng = random.Random(6)
    leads, sales = [], []
    for i in range(40):
        code, created = f"STU{i:06d}", START + dt.timedelta(days=rng.randrange(20))
        leads.append((code, "A", None, None, None, str(created), rng.choice(["Google", "referral", None])))
        if rng.random() < 0.6:
            sales.append(order(code, i, str(created + dt.timedelta(days=rng.randrange(-2, 12)))))
    root = write_raw(spark, scratch, leads, [event("STU000001", "2024-06-01 00:00:00")], sales)
    channels = collections.defaultdict(list)
    for r in gold.student_360(spark, root).collect():
        days = (r.first_purchase_at.date() - r.lead_created_at.date()).days if r.is_paying_student else r.lead_age_days
        channels[r.source_channel].append((max(0, days), r.is_paying_student))
    want = {}
    for channel, known in channels.items():
        share = 1.0
        for day in sorted({d for d, bought in known if bought}):
            risk, bought = sum(d >= day for d, _ in known), sum(d == day and b for d, b in known)
            share *= 1 - bought / risk
            want[channel, day] = (risk, bought, share)
    got = {(r.source_channel, r.days): r for r in buying.first_purchase_curve(spark, root).collect()}
    assert set(got) == set(want)
    for key, (risk, bought, share) in want.items():
        assert (got[key].at_risk, got[key].purchases) == (risk, bought)
        assert math.isclose(got[key].share_not_bought, share, abs_tol=1e-12)


def test_erasing_leaves_no_row_and_rebuilds_gold(spark, scratch):
    # A made-up badly typed code of the student to erase, and their latest of all events.
    learning = [*LEARNING, event("\tstu000001 ", "2024-12-30 10:00:00"), event("STU000001", "2024-12-31 10:00:00")]
    raw, layers = write_raw(spark, f"{scratch}/raw", LEADS, learning, SALES), f"{scratch}/layers"
    refresh.full_refresh(spark, raw, layers)
    refresh.learning_quarantine(spark, raw, layers)
    students = spark.createDataFrame([("STU000001",), ("STU000001",), (None,)], "student_code string")
    erased = erasure.erase_students(spark, layers, raw, students)
    assert erased["learning_activity_raw.parquet"] >= 2 and erased["quarantine/learning_activity"] >= 1 and erased["student_360"] == 1
    rest = [[r for r in rows if "000001" not in (r[0] or "")] for rows in (LEADS, LEARNING, SALES)]
    want = rows_of(gold.student_360(spark, write_raw(spark, f"{scratch}/rest", *rest)))
    assert rows_of(spark.read.parquet(layer_path(layers, "gold", "student_360"))) == want
    assert set(erasure.erase_students(spark, layers, raw, students).values()) == {0}
    import pathlib

    for file in [*pathlib.Path(layers).rglob("*.parquet"), *pathlib.Path(raw).rglob("*.parquet")]:
        if file.is_file():
            table = spark.read.parquet(str(file))
            assert "student_code" not in table.columns or table.where("student_code ilike '%stu000001%'").count() == 0, file


def test_peak_load_reads_the_events_once(spark, scratch):
    root = write_raw(spark, scratch, [], LEARNING, [])
    plan = buying.peak_study_load(spark, root)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
