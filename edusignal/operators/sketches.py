"""Heavy hitters with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that a summary tracks; counts are off by at most a few rows in so many.
TRACKED = 10_000


def heavy_hitters(df: DataFrame, key: str, top: int = 100, tracked: int = TRACKED) -> DataFrame:
    """The ``top`` keys by count, with the count from a frequent-items summary.

    Columns: key, approx_events. Summaries of partitions are merged, so no task holds more
    than the tracked keys. Counts are exact while there are fewer keys than tracked ones.
    """
    found = df.agg(F.expr(f"approx_top_k(`{key}`, {top}, {tracked})").alias("top"))
    return found.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(key), F.col("t.count").cast("bigint").alias("approx_events"))
