"""Gap-based sessions and day streaks that stay cheap for very active keys.

Sessions: events closer than the gap belong together. Events in the same fixed
bucket of ``gap`` seconds are always less than ``gap`` apart, so each
(key, bucket) is first reduced to one summary row by an ordinary aggregate (partial
before the shuffle, so a key with billions of events costs one row per bucket and
partition). Sessions are then formed by a window over those summaries, whose number
per key is bounded by the time span divided by the gap, not by the event count.

Streaks: the same idea with calendar days: the distinct (key, date) pairs are
bounded by the number of days, and consecutive dates are found as islands of
``date - row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def session_buckets(events: DataFrame, key: str = "student_code", time_col: str = "event_time",
                    minutes_col: str | None = "duration_minutes", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One summary row per (key, bucket of ``gap_seconds``): first and last time,
    events and minutes. Summaries of disjoint parts of a stream can be merged by
    min / max / sum before ``sessions_from_buckets``."""
    micros = F.unix_micros(F.col(time_col))
    bucket = F.floor(micros / F.lit(gap_seconds * 1_000_000)).cast("bigint")
    minutes = F.col(minutes_col).cast("bigint") if minutes_col else F.lit(0).cast("bigint")
    return events.where(F.col(time_col).isNotNull()).groupBy(F.col(key), bucket.alias("bucket")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count(F.lit(1)).alias("events"),
        F.sum(minutes).alias("minutes"),
    )


def sessions_from_buckets(buckets: DataFrame, key: str = "student_code",
                          gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge consecutive bucket summaries whose gap is at most ``gap_seconds``."""
    w = Window.partitionBy(key).orderBy("first_at")
    prev_last = F.lag("last_at").over(w)
    gap = F.unix_micros(F.col("first_at")) - F.unix_micros(prev_last)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(key, "_session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("minutes").cast("bigint").alias("minutes"),
    ).drop("_session")


def gap_sessions(events: DataFrame, key: str = "student_code", time_col: str = "event_time",
                 minutes_col: str | None = "duration_minutes", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions per key: maximal runs where each event is at most the gap after the
    previous one. Columns: key, session_start, session_end, events, minutes."""
    buckets = session_buckets(events, key, time_col, minutes_col, gap_seconds)
    return sessions_from_buckets(buckets, key, gap_seconds)


def active_dates(events: DataFrame, key: str = "student_code", time_col: str = "event_time") -> DataFrame:
    """Distinct (key, UTC calendar date) pairs with their event counts."""
    return events.groupBy(F.col(key), F.to_date(time_col).alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events")
    )


def longest_streaks(dates: DataFrame, key: str = "student_code") -> DataFrame:
    """Longest run of consecutive active dates per key (earliest on ties), with the
    number of active dates."""
    w = Window.partitionBy(key).orderBy("activity_date")
    islands = dates.select(
        key, "activity_date",
        F.date_sub(F.col("activity_date"), F.row_number().over(w).cast("int")).alias("_island"),
    )
    runs = islands.groupBy(key, "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("activity_date").alias("_start")
    )
    best = runs.groupBy(key).agg(
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_best"),
        F.sum("_len").alias("active_days"),
    )
    return best.select(
        key,
        (-F.col("_best.neg_len")).cast("int").alias("streak_days"),
        F.col("_best.start").alias("streak_start"),
        F.col("active_days").cast("bigint").alias("active_days"),
    )
