"""Refresh jobs: writes, reruns, exports and rejected options."""

from __future__ import annotations

import os

import pytest

from edusignal.plans import refresh, silver
from edusignal.sources.layers import layer_path
from edusignal.sources.raw import read_raw_csv
from tests.golden_rows import LEADS, LEARNING, SALES
from tests.helpers import rows_of, write_raw


@pytest.fixture()
def raw_root(spark, scratch):
    return write_raw(spark, f"{scratch}/raw", LEADS, LEARNING, SALES)


def test_silver_refresh_equals_silver_query(spark, raw_root, scratch):
    layers = f"{scratch}/layers"
    report = {r["dataset"]: r["rows_written"] for r in refresh.silver_layer_refresh(spark, raw_root, layers).collect()}
    assert report == {"leads": 4, "learning": 8, "sales": 6}
    written = spark.read.parquet(layer_path(layers, "silver", "leads"))
    assert rows_of(written) == rows_of(silver.leads_silver(spark, raw_root))


def test_rerun_on_smaller_input_leaves_no_old_rows(spark, scratch):
    layers = f"{scratch}/layers"
    big = write_raw(spark, f"{scratch}/big", LEADS, LEARNING, SALES)
    small = write_raw(spark, f"{scratch}/small", LEADS[:3], LEARNING[:2], SALES[:1])
    refresh.full_refresh(spark, big, layers)
    report = {r["table_name"]: r["rows_written"] for r in refresh.full_refresh(spark, small, layers).collect()}
    assert report == {"leads": 2, "learning_activity": 2, "sales": 1, "student_360": 2}
    assert spark.read.parquet(layer_path(layers, "gold", "student_360")).count() == 2
    assert spark.read.parquet(layer_path(layers, "silver", "learning")).count() == 2


def test_unknown_format_or_dataset_is_rejected_before_writing(spark, raw_root, scratch):
    layers = f"{scratch}/layers"
    with pytest.raises(ValueError):
        refresh.silver_layer_refresh(spark, raw_root, layers, output_format="json")
    with pytest.raises(KeyError):
        refresh.silver_layer_refresh(spark, raw_root, layers, dataset="orders")
    assert not os.path.exists(layers)


def test_missing_raw_column_is_rejected_before_writing(spark, scratch):
    raw = write_raw(spark, f"{scratch}/raw", LEADS, LEARNING, SALES)
    spark.read.parquet(f"{raw}/sales_raw.parquet").drop("amount").write.mode("overwrite").parquet(
        f"{scratch}/bad/sales_raw.parquet")
    for t in ("leads_raw", "learning_activity_raw"):
        spark.read.parquet(f"{raw}/{t}.parquet").write.parquet(f"{scratch}/bad/{t}.parquet")
    with pytest.raises(ValueError):
        refresh.full_refresh(spark, f"{scratch}/bad", f"{scratch}/layers")
    assert not os.path.exists(f"{scratch}/layers")


def test_csv_exports_hold_the_silver_values_of_the_last_run(spark, raw_root, scratch):
    layers, export = f"{scratch}/layers", f"{scratch}/export"
    refresh.silver_layer_refresh(spark, raw_root, layers)
    queries = {"leads": silver.leads_silver, "learning_activity": silver.learning_silver, "sales": silver.sales_silver}
    before = {name: rows_of(spark.read.parquet(f"{layers}/{name}")) for name in queries}
    small = write_raw(spark, f"{scratch}/small", LEADS[:3], LEARNING[:2], SALES[:1])
    for source, counts in ((small, [2, 2, 1]), (raw_root, [4, 8, 6])):
        report = refresh.silver_csv_export(spark, source, export).collect()
        assert [r["rows_exported"] for r in report] == counts
        assert sorted(os.listdir(export)) == ["leads.csv", "learning_activity.csv", "sales.csv"]
        for name, query in queries.items():
            want = query(spark, source)
            back = spark.read.csv(f"{export}/{name}.csv", header=True, multiLine=True, escape='"')
            back = back.select(*[back[c].cast(kind) for c, kind in want.dtypes])
            assert rows_of(back) == rows_of(want)
    assert {name: rows_of(spark.read.parquet(f"{layers}/{name}")) for name in queries} == before


def test_header_csv_binds_by_name(spark, scratch):
    path = f"{scratch}/leads.csv"
    # made-up rows: reversed columns, an extra column, quoted spaces, an empty field
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"source_channel","note","lead_created_at","grade","school_name","mobile_phone",'
                 '"student_name","student_code"\n')
        fh.write('"LINE OA","x","2024-01-01 10:00:00","10"," North ","","Ann","STU000001"\n')
    rows = read_raw_csv(spark, path, "leads").collect()
    assert [tuple(r) for r in rows] == [
        ("STU000001", "Ann", None, " North ", "10", "2024-01-01 10:00:00", "LINE OA")]
    with pytest.raises(KeyError):
        from edusignal.sources.raw import read_raw

        read_raw(spark, scratch, "orders")


def test_quarantine_and_silver_cover_all_raw_rows(spark, raw_root, scratch):
    quarantine = refresh.learning_quarantine(spark, raw_root, f"{scratch}/layers")
    assert quarantine.count() + silver.learning_silver(spark, raw_root).count() == len(LEARNING)
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["invalid_duration", "invalid_duration", "invalid_event_time", "invalid_event_time"]


def test_full_refresh_with_no_learning_events(spark, scratch):
    raw = write_raw(spark, f"{scratch}/raw", LEADS, [], SALES)
    layers = f"{scratch}/layers"
    report = {r["table_name"]: r["rows_written"] for r in refresh.full_refresh(spark, raw, layers).collect()}
    assert report["learning_activity"] == 0 and report["student_360"] == 4
    gold = spark.read.parquet(layer_path(layers, "gold", "student_360")).collect()
    assert {r["engagement_segment"] for r in gold} == {"inactive"}
    assert all(r["lead_age_days"] is None and not r["risk_flag"] for r in gold)
