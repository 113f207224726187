"""Numbering rows 1, 2, ... within each group in time order, without putting a whole
group into one task.

``row_number().over(partitionBy(group))`` sends every row of a group to one task,
which fails when one group holds a large share of the data. Here each group is cut
into fixed time buckets: rows are numbered inside their (group, bucket), and each
bucket's offset is the number of rows in the group's earlier buckets, taken from a
small per-bucket counts table. A task then holds one bucket of one group (bounded by
the event rate, not by the group's size), and the counts table has one row per
non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edusignal.session import fresh_folder

BUCKET_SECONDS = 86_400


def sequence_within_groups(df: DataFrame, group: str, time_col: str, tie_breakers: Sequence[Column] = (),
                           seq_col: str = "seq", bucket_seconds: int = BUCKET_SECONDS,
                           needs: Column | None = None) -> DataFrame:
    """Add ``seq_col`` (1-based, bigint): each group's rows ordered by ``time_col``
    ascending (NULL times last), then ``tie_breakers``.

    With ``needs``, groups in which no row meets that condition are left out. The buckets'
    counts carry it, so no row is joined for it a second time.

    Rows tied on the group, the time and every tie breaker must be interchangeable
    (equal in every output column) for the numbering to be deterministic.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    bucketed = df.withColumn("_bucket", bucket)
    counts = bucketed.groupBy(group, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.lit(True) if needs is None else needs).alias("_met"))
    counts = counts.withColumn("_met", F.max("_met").over(Window.partitionBy(group)))
    before = Window.partitionBy(group).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.where("_met").select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # A bucket's offset stands before its rows as a row of its own, so that they need no join.
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(
        F.col("_offset").asc_nulls_last(), F.col(time_col).asc_nulls_last(), *tie_breakers)
    numbered = bucketed.unionByName(offsets, allowMissingColumns=True).withColumn(
        seq_col, (F.first("_offset").over(in_bucket) + F.row_number().over(in_bucket) - 1).cast("bigint"))
    return numbered.where(F.col("_offset").isNull() & F.col(seq_col).isNotNull()).select(*df.columns, seq_col)


def number_rows(df: DataFrame, order: Sequence[str], number_col: str) -> DataFrame:
    """Add ``number_col``: 1, 2, ... over the whole table in the order of the given columns,
    all ascending with NULLs first.

    The rows are spread over tasks by ranges of that order (copies of one row too), sorted
    there and written once; a row's number is its place in its range after the sizes of the
    ranges before it. Only those sizes, one per task, are ever in one place.
    """
    ranged = df.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*order, "_copy")
    path = fresh_folder(df.sparkSession, "numbered-rows")
    ranged.sortWithinPartitions(*order).drop("_copy").withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit(2**33 - 1))
    return rows.join(F.broadcast(sizes), "_range").select(
        *df.columns, (F.col("_before") + place + 1).cast("bigint").alias(number_col))
