"""Layer publishing and raw readers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from edusignal.operators.rollups import paid_orders
from edusignal.plans.silver import clean_sales
from edusignal.sources.layers import replace_tables, write_table
from edusignal.sources.raw import read_raw_csv
from tests.helpers import raw_frame


def test_replaced_tables_hold_the_last_rows_only(spark, scratch):
    path = f"{scratch}/table"
    assert write_table(spark.range(3), path) == {"rows": 3}

    def build(keep):
        kept = keep(path, spark.read.parquet(path).where("id > 0"))
        keep(f"{scratch}/count", kept.groupBy().count())

    written = replace_tables(spark, f"{scratch}/work", build)
    assert [w["rows"] for w in written.values()] == [2, 1]
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]
    assert spark.read.parquet(f"{scratch}/count").first()[0] == 2
    assert spark.read.parquet(f"{scratch}/work/0").count() == 0


def test_priced_trial_with_other_case_counts_as_paid(spark):
    # made-up sales rows: 'Trial_Course' is not the trial type, so it keeps its price
    rows = [
        ("STU000001", "ORD000000001", "2024-03-01 10:00:00", "Taster", "Trial_Course", "499", "success"),
        ("STU000001", "ORD000000002", "2024-03-01 11:00:00", "Taster", "trial_course", "499", "success"),
    ]
    sales = clean_sales(raw_frame(spark, "sales", rows))
    got = {r["order_id"]: r["amount"] for r in sales.collect()}
    assert got == {"ORD000000001": Decimal("499.00"), "ORD000000002": Decimal("0.00")}
    assert [r["order_id"] for r in paid_orders(sales).collect()] == ["ORD000000001"]


def test_short_rows_and_empty_fields_read_as_null(spark, scratch):
    path = f"{scratch}/sales.csv"
    # made-up rows: a short row, an unquoted empty field and a quoted empty field
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("student_code,order_id,order_date,product_name,product_type,amount,payment_status\n")
        fh.write("STU000001,ORD000000001,2024-03-01\n")
        fh.write('STU000002,,2024-03-01,"",ebook,10,paid\n')
    rows = [tuple(r) for r in read_raw_csv(spark, path, "sales").orderBy("student_code").collect()]
    assert rows == [
        ("STU000001", "ORD000000001", "2024-03-01", None, None, None, None),
        ("STU000002", None, "2024-03-01", None, "ebook", "10", "paid"),
    ]
