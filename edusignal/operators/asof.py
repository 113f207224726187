"""As-of joins: for every row of one table, the nearest earlier or later event of its key.

Rows and events are put in order of time within blocks of a day, so the key with the most
events is spread over many tasks. A row whose block has no suitable event takes the nearest
one of another block, found over a table with one row per key and block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_HOURS = 24


def nearest_event(rows: DataFrame, events: DataFrame, key: str, at: str, time: str, ties: Sequence[str] = (),
                  later: bool = False, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Add ``event``: the last event strictly before ``at`` (the first one after, if ``later``).

    It is a struct of all columns of ``events``, or NULL where there is none or ``at`` is
    NULL. Of several events at that time, the one smallest in ``ties`` counts, NULLs last.
    One event may belong to many rows.
    """
    points = rows.select(F.col(key).alias("_key"), F.col(at).alias("_time"), F.struct(*rows.columns).alias("_row")).unionByName(
        events.where(F.col(time).isNotNull()).select(
            F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*events.columns).alias("_event")),
        allowMissingColumns=True)
    points = points.withColumn("_block", F.floor(F.unix_micros("_time") / F.lit(block_hours * 3_600_000_000)).cast("bigint"))

    def towards(column: str) -> Column:
        return F.col(column).desc() if later else F.col(column).asc()

    # A row stands before events at its own time, and the event wanted among several stands last.
    in_block = Window.partitionBy("_key", "_block").orderBy(
        towards("_time"), F.col("_event").isNotNull(), *[F.col("_event")[c].desc_nulls_first() for c in ties])
    seen = points.withColumn("_near", F.last("_event", ignorenulls=True).over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = seen.withColumn("_ends", F.lead(F.lit(1)).over(in_block).isNull()).where("_ends and _block is not null")
    passed = Window.partitionBy("_key").orderBy(towards("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_key", "_block", F.last("_near", ignorenulls=True).over(passed).alias("_far"))
    return seen.where("_row is not null").join(carried, ["_key", "_block"], "left").select(
        "_row.*", F.coalesce("_near", "_far").alias("event"))
