"""Plan shape: built-in expressions only, pushed-down scans, lazy construction, and
results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from edusignal.operators.sequencing import sequence_within_groups
from edusignal.plans import buying, gold, journeys, silver
from edusignal.plans.gold import build_student_360
from edusignal.plans.silver import clean_leads, clean_learning, clean_sales
from edusignal.sources.raw import read_raw
from tests.golden_rows import LEADS, LEARNING, SALES
from tests.helpers import rows_of, write_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_uses_no_python_udfs(spark, data_dir):
    plan = _plan(gold.student_360(spark, str(data_dir / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_building_gold_from_tables_starts_no_job(spark, data_dir):
    # Reading Parquet infers the schema from file footers; the transforms after that
    # (cleaning, anchor, rollups, joins, scoring) must stay lazy.
    tracker = spark.sparkContext.statusTracker()
    root = str(data_dir / "sf0.001")
    raw = {d: read_raw(spark, root, d) for d in ("leads", "learning", "sales")}
    before = set(tracker.getJobIdsForGroup(None))
    build_student_360(clean_leads(raw["leads"]), clean_learning(raw["learning"]), clean_sales(raw["sales"]))
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_gold_scans_prune_columns_and_push_filters(spark, data_dir):
    plan = _plan(gold.student_360(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(product_type), Not(EqualTo(product_type,trial_course))]" in plan
    assert "ReadSchema: struct<student_code:string,event_time:string,event_name:string,duration_minutes:string>" in plan


def test_gold_does_not_depend_on_partitioning(spark, data_dir):
    root = str(data_dir / "odd")
    raw = {d: read_raw(spark, root, d) for d in ("leads", "learning", "sales")}
    base = build_student_360(clean_leads(raw["leads"]), clean_learning(raw["learning"]), clean_sales(raw["sales"]))
    shuffled = {d: df.repartition(13, F.rand(seed=1)) for d, df in raw.items()}
    other = build_student_360(clean_leads(shuffled["leads"]), clean_learning(shuffled["learning"]),
                              clean_sales(shuffled["sales"]))
    assert rows_of(base) == rows_of(other)


def test_gold_laws(spark, data_dir):
    root = str(data_dir / "odd")
    g = gold.student_360(spark, root)
    leads = silver.leads_silver(spark, root)
    assert g.count() == g.select("student_code").distinct().count() == leads.count()
    bad = g.where(
        ~((F.col("events_last_7d") <= F.col("events_last_30d"))
          & (F.col("events_last_30d") <= F.col("total_learning_events")))
        | (F.col("lead_priority_score") % 5 != 0)
        | ~F.col("lead_priority_score").between(0, 75)
    )
    assert bad.count() == 0


def test_recommendations_look_at_few_products_per_basket(spark, scratch):
    # Made-up orders: students with two of 60 products each, and one who has nearly all.
    pairs = [(i, p) for i in range(60) for p in (i, (i * 7 + 1) % 60)] + [(99, p) for p in range(58)]
    sales = [(f"STU{i:06d}", f"ORD{n:09d}", "2024-01-01", f"P{p:02d}", "full_course", "1", "paid") for n, (i, p) in enumerate(pairs)]
    root = write_raw(spark, scratch, [(f"STU{i:06d}", "A", None, None, None, None, None) for i in range(100)], [], sales)
    owned = {i: {p for j, p in pairs if j == i} for i, _ in pairs}
    buyers = {p: {i for i in owned if p in owned[i]} for p in range(60)}
    want = []
    for i, mine in owned.items():
        rates = {p: max(len(buyers[p] & buyers[q]) / len(buyers[q]) for q in mine) for p in range(60) if p not in mine}
        best = sorted((-rate, p) for p, rate in rates.items() if rate)[:3]
        want += [(f"STU{i:06d}", rank, f"P{p:02d}", round(-less, 9)) for rank, (less, p) in enumerate(best, 1)]
    got = journeys.course_recommendations(spark, root)
    assert rows_of(got) == sorted(want)
    # Per product owned, the followers are cut to the size of the basket and three more.
    assert "slice(followers" in _plan(got)


def test_study_paths_read_each_table_once(spark, scratch):
    root = write_raw(spark, scratch, LEADS, LEARNING, SALES)
    assert _plan(buying.study_path_to_purchase(spark, root)).count("FileScan parquet") == 2


def test_activity_change_sorts_the_events_once(spark, scratch):
    root = write_raw(spark, scratch, LEADS, LEARNING, SALES)
    plan = _plan(journeys.purchase_activity_change(spark, root))
    # The events, the orders, and the latest event of all.
    assert plan.count("FileScan parquet") <= 3
    assert "Join" not in plan


def test_numbering_within_groups_needs_no_join(spark):
    rows = spark.createDataFrame([("a", None), (None, None), (None, None)], "who string, at timestamp")
    numbered = sequence_within_groups(rows, "who", "at")
    assert "Join" not in _plan(numbered)
    assert rows_of(numbered.select("who", "seq")) == rows_of(
        spark.createDataFrame([("a", 1), (None, 1), (None, 2)], "who string, seq bigint"))
