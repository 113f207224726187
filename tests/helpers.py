"""Shared helpers for the tests: raw frames from Python rows, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from edusignal.sources.raw import raw_schema


def raw_frame(spark: SparkSession, dataset: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, raw_schema(dataset))


def write_raw(spark: SparkSession, root: str, leads: list[tuple], learning: list[tuple], sales: list[tuple]) -> str:
    """Write three raw tables as Parquet under ``root`` and return ``root``."""
    for dataset, table, rows in (
        ("leads", "leads_raw", leads),
        ("learning", "learning_activity_raw", learning),
        ("sales", "sales_raw", sales),
    ):
        raw_frame(spark, dataset, rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/{table}.parquet")
    return root


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
