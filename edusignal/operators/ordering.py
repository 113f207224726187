"""Keeping one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_break_order(primary: Sequence[Column], others: Sequence[str]) -> list[Column]:
    """``primary`` followed by ``others`` ascending, NULLs last (a total order on the
    listed columns, so the kept row does not depend on partitioning)."""
    return [*primary, *[F.col(c).asc_nulls_last() for c in others]]


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep each key's first row under ``order``.

    ``row_number() == 1`` lets Spark insert a group limit on both sides of the
    shuffle, so at most one row per key and input partition crosses the network even
    when one key holds a large share of the rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
