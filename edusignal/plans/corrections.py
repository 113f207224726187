"""Corrections to Silver learning after the fact: months delivered again, and rejected
events whose only defect is one of form.

The tables are ordinary Parquet folders, parted by month or by replay. A job that stops
leaves its input in place and can simply start again; one such job may change a table at a
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import trim_spaces
from edusignal.plans.quality import quarantine_rows
from edusignal.plans.silver import LEARNING_COLUMNS, clean_learning_rows, learning_keep_condition, typed_learning
from edusignal.session import fresh_folder, use_utc
from edusignal.sources.layers import replace_tables, write_table
from edusignal.sources.raw import RAW_COLUMNS, raw_schema, read_raw

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# White space of every kind at either end, tabs and no-break spaces included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?\z"
KEPT, REJECTED = "learning_activity", "quarantine"


# ---------------------------------------------------------------- months

def read_nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], raw_schema("learning"))


def _month_of(time: str) -> Column:
    return F.date_format(time, "yyyy-MM")


def store_months(spark: SparkSession, table: str, events: DataFrame) -> None:
    """Replace the folder ``table`` by cleaned events, one part per month (UTC)."""
    use_utc(spark)
    by_month = events.withColumn("month", _month_of("event_time")).hint("rebalance", F.col("month"))
    by_month.write.partitionBy("month").mode("overwrite").parquet(table)


def reload_month(spark: SparkSession, table: str, month: str, raw: DataFrame) -> tuple[int, int]:
    """Replace one month (``yyyy-MM``) of a table by the cleaned rows of a delivery.

    Other months stay as stored, and delivered events of other months are left out. Spark
    swaps the month's files when the new ones are complete. Returns the rows replaced and the
    rows written.
    """
    use_utc(spark)
    replaced = read_months(spark, table).where(F.col("month") == month).count()
    delivered = clean_learning_rows(raw).where(_month_of("event_time") == month)
    seen = Observation()
    counted = delivered.observe(seen, F.count(F.lit(1)).alias("rows")).withColumn("month", F.lit(month))
    counted.write.partitionBy("month").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table)
    if seen.get["rows"] == 0 and replaced:
        # Without rows there is no part to swap in.
        write_table(delivered, f"{table}/month={month}")
    return replaced, seen.get["rows"]


def read_months(spark: SparkSession, table: str) -> DataFrame:
    """All events of a table written by ``store_months``, with their month."""
    columns = clean_learning_rows(read_nothing(spark)).withColumn("month", F.lit("")).schema
    return spark.read.schema(columns).parquet(table)


# ---------------------------------------------------------------- rejected events

def repaired(raw: DataFrame) -> DataFrame:
    """Raw learning rows with student codes stripped and in upper case, and ISO times with a
    ``T`` or a fraction of a second in the standard form. Durations stay as they are."""
    code = F.translate(F.regexp_replace("student_code", _OUTER_SPACE, ""), LOWER, UPPER)
    time = F.regexp_replace(trim_spaces("event_time"), _ISO_TIME, "$1 $2")
    return raw.withColumns({"student_code": code, "event_time": time})


def split_learning(spark: SparkSession, root: str, raw: DataFrame) -> None:
    """Write raw events to ``root``: cleaned ones to Silver, rejected ones to quarantine."""
    use_utc(spark)
    clean_learning_rows(raw).withColumn("replay", F.lit(0)).write.partitionBy("replay").mode("overwrite").parquet(
        f"{root}/{KEPT}")
    write_table(quarantine_rows(raw), f"{root}/{REJECTED}")


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Move quarantined events that pass every rule once repaired to Silver learning.

    Returns the moved events, as cleaned, with the reason for which they were rejected. The
    others stay in quarantine. A second replay finds nothing to move. Each replay adds one part
    to the Silver table, so what stands there is never written again.
    """
    use_utc(spark)
    raw = [f"_{c}" for c in RAW_COLUMNS["learning"]]

    def build(keep) -> None:
        number = (spark.read.parquet(f"{root}/{KEPT}").agg(F.max("replay")).first()[0] or 0) + 1
        rejected = spark.read.parquet(f"{root}/{REJECTED}")
        tried = typed_learning(repaired(rejected.withColumns({f"_{c}": F.col(c) for c in RAW_COLUMNS["learning"]})),
                               (*raw, "reason")).withColumn("moves", learning_keep_condition())
        # One pass decides for every row, so none is lost or doubled between the two tables.
        judged = keep(f"{root}/judged", tried)
        keep(f"{root}/{KEPT}/replay={number}", judged.where("moves").select(*LEARNING_COLUMNS))
        keep(f"{root}/{REJECTED}", judged.where("not moves").select(
            *[F.col(f"_{c}").alias(c) for c in RAW_COLUMNS["learning"]], "reason"))

    replace_tables(spark, f"{root}/replaying", build)
    return spark.read.parquet(f"{root}/judged").where("moves").select(*LEARNING_COLUMNS, "reason")


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    """Silver learning with all events moved to it so far."""
    return spark.read.parquet(f"{root}/{KEPT}").select(*LEARNING_COLUMNS)


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The events still in quarantine."""
    return spark.read.parquet(f"{root}/{REJECTED}")


def quarantine_replay(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reject unusable raw events, then repair those with defects of form and move them to
    Silver learning; returns the moved events."""
    root = fresh_folder(spark, "replay")
    split_learning(spark, root, read_raw(spark, raw_root, "learning"))
    return replay_quarantine(spark, root)
