"""Batches that stop part-way, repeat or split the input differently give the same Gold."""

from __future__ import annotations

import pytest

from edusignal.operators.graph import connected_components
from edusignal.plans import gold, incremental, refresh, silver
from edusignal.sources.layers import layer_path
from edusignal.sources.raw import DATASETS, read_raw
from tests.golden_rows import LEADS, LEARNING, SALES
from tests.helpers import raw_frame, rows_of, write_raw


@pytest.fixture()
def raw_root(spark, scratch):
    return write_raw(spark, f"{scratch}/raw", LEADS, LEARNING, SALES)


def batch(spark, share_from, share_to):
    cut = lambda rows: rows[int(len(rows) * share_from):int(len(rows) * share_to)]
    return [raw_frame(spark, d, cut(rows)) for d, rows in zip(DATASETS, (LEADS, LEARNING, SALES), strict=True)]


def test_batch_stopped_before_any_write_can_be_applied_again(spark, raw_root, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    write, left = DataFrameWriter.parquet, [100]

    def stopping(writer, path, *args, **kwargs):
        left[0] -= 1
        if left[0] < 0:
            raise InterruptedError(path)
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    root = f"{scratch}/gold"
    incremental.apply_batch(spark, root, *batch(spark, 0, 0.5), batch_id="1")
    # Stopped while results are stored, while they are copied over and while copies are cleared.
    for writes in (0, 4, 8, 10, 14):
        left[0] = writes
        with pytest.raises(InterruptedError):
            incremental.apply_batch(spark, root, *batch(spark, 0.5, 1), batch_id="2")
    left[0] = 100
    for _ in range(2):
        incremental.apply_batch(spark, root, *batch(spark, 0.5, 1), batch_id="2")
    assert rows_of(incremental.read_gold(spark, root)) == rows_of(gold.student_360(spark, raw_root))
    assert rows_of(incremental.read_silver(spark, root, "learning_activity")) == rows_of(silver.learning_silver(spark, raw_root))
    assert rows_of(incremental.read_silver(spark, root, "sales")) == rows_of(silver.sales_silver(spark, raw_root))


def test_batch_that_leaves_the_anchor_updates_only_its_students(spark, raw_root, scratch):
    root = f"{scratch}/gold"
    late = [r for r in LEARNING if r != max(LEARNING, key=lambda r: r[1] or "")][:2]
    first = [raw_frame(spark, d, rows) for d, rows in zip(DATASETS, (LEADS, LEARNING, SALES[:2]), strict=True)]
    then = [raw_frame(spark, d, rows) for d, rows in zip(DATASETS, (LEADS[:1], late, SALES[2:]), strict=True)]
    incremental.apply_batch(spark, root, *first, batch_id="1")
    incremental.apply_batch(spark, root, *then, batch_id="2")
    both = write_raw(spark, f"{scratch}/both", LEADS + LEADS[:1], LEARNING + late, SALES)
    assert rows_of(incremental.read_gold(spark, root)) == rows_of(gold.student_360(spark, both))


def test_refresh_from_csv_equals_refresh_from_parquet(spark, raw_root, scratch):
    for d, table in zip(DATASETS, ("leads_raw", "learning_activity_raw", "sales_raw"), strict=True):
        read_raw(spark, raw_root, d).write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv/{table}.csv")
    layers = f"{scratch}/layers"
    refresh.full_refresh(spark, f"{scratch}/csv", layers, raw_format="csv")
    written = rows_of(spark.read.parquet(layer_path(layers, "gold", "student_360")))
    assert written == rows_of(gold.student_360(spark, raw_root))


def test_gold_waits_for_a_finished_silver_run_and_reads_plain_parquet(spark, raw_root, scratch, monkeypatch):
    layers = f"{scratch}/layers"
    refresh.full_refresh(spark, raw_root, layers)
    want = rows_of(gold.student_360(spark, raw_root))
    small = write_raw(spark, f"{scratch}/small", LEADS[:1], LEARNING[:1], SALES[:1])
    write = refresh.write_table

    def stopping(df, path, **metrics):
        if path.endswith("sales"):
            raise InterruptedError(path)
        return write(df, path, **metrics)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(refresh, "write_table", stopping)
        refresh.full_refresh(spark, small, layers)
    with pytest.raises(RuntimeError, match="sales"):
        refresh.full_refresh(spark, None, layers, stage="gold")
    refresh.full_refresh(spark, raw_root, layers, stage="silver")
    refresh.full_refresh(spark, None, layers, stage="gold")
    assert rows_of(spark.read.parquet(layer_path(layers, "gold", "student_360"))) == want
    plain = f"{scratch}/plain"
    for d, build in zip(DATASETS, (silver.leads_silver, silver.learning_silver, silver.sales_silver), strict=True):
        build(spark, raw_root).write.parquet(layer_path(plain, "silver", d))
    refresh.full_refresh(spark, None, plain, stage="gold")
    assert rows_of(spark.read.parquet(layer_path(plain, "gold", "student_360"))) == want


def test_long_chain_of_shared_phones_is_one_group(spark):
    order = [(i * 37) % 300 for i in range(300)]
    links = [(f"S{order[i]:03d}", f"P{k}") for i in range(300) for k in (i, i + 1)]
    got = connected_components(spark.createDataFrame(links, "student string, phone string"), "student", "phone").collect()
    assert len(got) == 300 and {r["component"] for r in got} == {"S000"}
