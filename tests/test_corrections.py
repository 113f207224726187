"""Gold from tables of other programs, reloaded months and replayed rejected events."""

from __future__ import annotations

import pytest

from edusignal.plans import corrections, refresh, silver
from edusignal.plans.gold import student_360
from edusignal.sources.layers import layer_path
from edusignal.sources.raw import read_raw
from tests.golden_rows import LEADS, LEARNING, SALES
from tests.helpers import raw_frame, rows_of, ts, write_raw

SILVER = {"leads": silver.leads_silver, "learning": silver.learning_silver, "sales": silver.sales_silver}


@pytest.fixture()
def raw_root(spark, scratch):
    return write_raw(spark, f"{scratch}/raw", LEADS, LEARNING, SALES)


def test_gold_reads_plain_folders_and_keeps_the_old_table_on_error(spark, raw_root, scratch):
    root, gold_root = f"{scratch}/silver", f"{scratch}/gold"
    for dataset, query in SILVER.items():
        table = query(spark, raw_root)
        table.select(*reversed(table.columns)).write.parquet(layer_path(root, "silver", dataset))
    refresh.refresh_gold(spark, root, gold_root=gold_root)
    want, gold_path = rows_of(student_360(spark, raw_root)), layer_path(gold_root, "gold", "student_360")
    assert rows_of(spark.read.parquet(gold_path)) == want
    silver.sales_silver(spark, raw_root).drop("product_name").write.parquet(f"{scratch}/bad/sales")
    for dataset in ("leads", "learning"):
        SILVER[dataset](spark, raw_root).write.parquet(layer_path(f"{scratch}/bad", "silver", dataset))
    with pytest.raises(ValueError, match="product_name"):
        refresh.refresh_gold(spark, f"{scratch}/bad", gold_root=gold_root)
    with pytest.raises(FileNotFoundError):
        refresh.refresh_gold(spark, f"{scratch}/nowhere", gold_root=gold_root)
    assert rows_of(spark.read.parquet(gold_path)) == want


def test_an_empty_folder_is_an_empty_table_but_an_unfinished_one_is_not(spark, scratch, tmp_path):
    (tmp_path / "learning_activity").mkdir()
    assert refresh.read_silver(spark, str(tmp_path / "learning_activity"), "learning").count() == 0
    unfinished = f"{scratch}/learning_activity"
    spark.range(1).write.parquet(f"{unfinished}/_temporary/0")
    with pytest.raises(FileNotFoundError):
        refresh.read_silver(spark, unfinished, "learning")


def test_gold_from_csv_with_a_root_of_its_own(spark, raw_root, scratch):
    for dataset, table in (("leads", "leads_raw"), ("learning", "learning_activity_raw"), ("sales", "sales_raw")):
        read_raw(spark, raw_root, dataset).write.csv(
            f"{scratch}/csv/{table}.csv", header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False)
    report = dict(refresh.run_full_refresh(spark, f"{scratch}/csv", f"{scratch}/s", raw_format="csv", gold_root=f"{scratch}/g"))
    assert report == {"leads": 4, "learning_activity": 8, "sales": 6, "student_360": 4}
    assert rows_of(spark.read.parquet(f"{scratch}/g/student_360")) == rows_of(student_360(spark, raw_root))


def test_a_reload_replaces_only_its_month(spark, scratch):
    # Made-up events: one in March, two in April, one of them doubled by mistake.
    def event(time, minutes="5"):
        return ("STU000001", time, "Quiz Submit", None, None, minutes, "web")

    march, april = event("2024-03-31 23:59:59"), event("2024-04-01 00:00:00")
    table = f"{scratch}/learning_activity"
    corrections.store_months(spark, table, silver.clean_learning_rows(raw_frame(spark, "learning", [march, april, april])))
    delivery = raw_frame(spark, "learning", [april, event("04/02/2024 10:00", "7"), event("2024-04-03 10:00:00", "-1"), march])
    assert corrections.reload_month(spark, table, "2024-04", delivery) == (2, 2)
    once = rows_of(corrections.read_months(spark, table))
    assert [r[1] for r in once] == [ts("2024-03-31 23:59:59"), ts("2024-04-01 00:00:00"), ts("2024-04-02 10:00:00")]
    assert corrections.reload_month(spark, table, "2024-04", delivery) == (2, 2)
    assert rows_of(corrections.read_months(spark, table)) == once
    # A month that was never there, and one that becomes empty.
    assert corrections.reload_month(spark, table, "2024-05", delivery) == (0, 0)
    assert corrections.reload_month(spark, table, "2024-03", raw_frame(spark, "learning", [])) == (1, 0)
    assert corrections.read_months(spark, table).count() == 2


def test_an_empty_table_has_no_months(spark, scratch):
    table = f"{scratch}/learning_activity"
    corrections.store_months(spark, table, silver.clean_learning_rows(raw_frame(spark, "learning", [])))
    assert corrections.read_months(spark, table).count() == 0


def test_replay_moves_repairable_events_once(spark, data_dir, scratch):
    raw = read_raw(spark, str(data_dir / "odd"), "learning")
    # Made-up defects of form: a tab, small letters, a no-break space, T and fractions.
    extra = [("\tstu000001 ", "2024-03-01T10:00:00.123", "a", None, None, "5", None),
             ("STU000001", " 2024-03-01 10:00:00.1 ", "b", None, None, "5", None),
             ("STU000001", "2024-03-01 10:00:00.", "left", None, None, "5", None),
             ("STU000001", "2024-03-01T10:00:00", "left", None, None, "-5", None)]
    raw = raw.union(raw_frame(spark, "learning", extra))
    corrections.split_learning(spark, scratch, raw)
    kept = corrections.read_kept(spark, scratch).count()
    corrections.read_rejected(spark, scratch).write.parquet(f"{scratch}/before")
    rejected = spark.read.parquet(f"{scratch}/before")
    before = rejected.count()
    assert kept + before == raw.count()
    corrections.replay_quarantine(spark, scratch).write.parquet(f"{scratch}/moved")
    moved = spark.read.parquet(f"{scratch}/moved")
    assert {"a", "b"} <= {r.event_name for r in moved.collect()}
    left = corrections.read_rejected(spark, scratch)
    assert left.columns == rejected.columns and left.exceptAll(rejected).count() == 0
    assert left.where("event_name = 'left'").count() == 2
    assert left.count() + moved.count() == before
    assert corrections.read_kept(spark, scratch).count() == kept + moved.count()
    assert corrections.replay_quarantine(spark, scratch).count() == 0
    assert corrections.read_kept(spark, scratch).count() == kept + moved.count()
