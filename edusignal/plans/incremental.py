"""Incremental maintenance of Silver leads and Gold student_360.

Leads: the latest-lead order is total, so keeping the winner is a merge that does
not depend on batch order or size: the new table is the winner per student over
the current table plus the cleaned batch.

Gold: kept as compact state tables, each merged with the batch by an aggregate:

* lifetime totals per student (sums),
* revenue per student (sums, min, max),
* the anchor (a max),
* recent events, counted per (student, event time) and pruned to the 720 hours
  before the anchor. The anchor never moves back, so an event older than that can
  never enter a trailing window again.

While a batch leaves the anchor in place, only its students get a new Gold row. A moved
anchor may change every window, age and score, so all rows are built anew from these
per-student tables, without rereading the event history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.operators import rollups
from edusignal.plans.gold import ENGAGEMENT_COLUMNS, STUDENT_360_COLUMNS, attach_metrics, derive_scores
from edusignal.plans.silver import LEADS_COLUMNS, clean_learning_rows, clean_sales, latest_leads, valid_leads
from edusignal.session import use_utc
from edusignal.sources.layers import any_path, replace_tables


def _merge(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    return spark.read.parquet(path).unionByName(batch) if any_path(spark, path) else batch


def upsert_leads(spark: SparkSession, table_path: str, raw_batch: DataFrame) -> int:
    """Merge a raw lead batch into the Silver leads table at ``table_path``: new
    students are added, a student's row is replaced only by a winning lead."""
    use_utc(spark)

    def build(keep) -> None:
        keep(table_path, latest_leads(_merge(spark, table_path, valid_leads(raw_batch).select(*LEADS_COLUMNS))))

    return replace_tables(spark, f"{table_path.rstrip('/')}_merging", build)[table_path]["rows"]


def apply_batch(spark: SparkSession, root: str, raw_leads: DataFrame, raw_learning: DataFrame,
                raw_sales: DataFrame, batch_id: str) -> int:
    """Fold one batch of raw rows into Silver and Gold under ``root``; returns Gold rows.

    A batch that stopped at any point can be applied again under the same ``batch_id``, and
    one that is in already changes nothing. Silver learning and sales get one part per batch.
    """
    use_utc(spark)
    root = root.rstrip("/")
    work, gold_path = f"{root}/applying", f"{root}/student_360"

    def in_already() -> bool:
        return any_path(spark, f"{root}/batches") and bool(
            spark.read.parquet(f"{root}/batches").where(F.col("batch_id") == batch_id).head(1))

    def build(keep) -> None:
        if in_already():
            return

        def merged(name: str, batch: DataFrame, *totals: Column) -> DataFrame:
            both = _merge(spark, f"{root}/{name}", batch)
            return keep(f"{root}/{name}", both.groupBy("student_code").agg(*totals))

        def summed(*names: str) -> list[Column]:
            return [F.sum(c).cast("bigint").alias(c) for c in names]

        batches = _merge(spark, f"{root}/batches", spark.createDataFrame([(batch_id,)], "batch_id string"))
        number = keep(f"{root}/batches", batches).count()
        learning = keep(f"{root}/learning_activity/batch={number}", clean_learning_rows(raw_learning))
        sales = keep(f"{root}/sales/batch={number}", clean_sales(raw_sales))
        leads = keep(f"{root}/leads", latest_leads(_merge(spark, f"{root}/leads", valid_leads(raw_leads).select(*LEADS_COLUMNS))))

        before = spark.read.parquet(f"{root}/anchor").first()[0] if number > 1 else None
        anchors = _merge(spark, f"{root}/anchor", rollups.activity_anchor(learning)).agg(F.max("anchor").alias("anchor"))
        anchors = keep(f"{root}/anchor", anchors)
        anchor: Column = anchors.select(F.max("anchor")).scalar()

        lifetime = merged("lifetime", learning.groupBy("student_code").agg(*rollups.lifetime_metrics(), rollups.quiz_metric()),
                          *summed("total_learning_events", "total_learning_minutes", "quiz_submit_events"))
        recent = _merge(spark, f"{root}/recent_events",
                        learning.groupBy("student_code", "event_time").agg(F.count(F.lit(1)).alias("n")))
        window_start = anchor - F.make_dt_interval(hours=F.lit(rollups.WINDOW_30D_HOURS))
        recent = keep(f"{root}/recent_events", recent.where(F.col("event_time") > window_start)
                      .groupBy("student_code", "event_time").agg(*summed("n")))
        revenue = merged("revenue", rollups.revenue_rollup(rollups.paid_orders(sales)), *summed("total_paid_orders"),
                         F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
                         F.min("first_purchase_at").alias("first_purchase_at"),
                         F.max("last_purchase_at").alias("last_purchase_at"))

        touched = None
        if before is not None and before == anchors.first()[0]:
            touched = valid_leads(raw_leads).select("student_code").union(learning.select("student_code")).union(
                sales.select("student_code")).distinct()
            leads, lifetime, recent, revenue = (t.join(touched, "student_code", "left_semi") for t in (leads, lifetime, recent, revenue))
        trailing = rollups.with_window_flags(recent, anchor).groupBy("student_code").agg(
            F.sum(F.when(F.col("_in_7d"), F.col("n")).otherwise(0)).cast("bigint").alias("events_last_7d"),
            F.sum(F.when(F.col("_in_30d"), F.col("n")).otherwise(0)).cast("bigint").alias("events_last_30d"),
        )
        engagement = lifetime.join(trailing, "student_code", "left").select("student_code", *ENGAGEMENT_COLUMNS)
        gold = derive_scores(attach_metrics(leads, engagement, revenue), anchor).select(*STUDENT_360_COLUMNS)
        if touched is not None:
            gold = spark.read.parquet(gold_path).join(touched, "student_code", "left_anti").unionByName(gold)
        keep(gold_path, gold)

    written = replace_tables(spark, work, build)
    return written[gold_path]["rows"] if written else read_gold(spark, root).count()


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold student_360 after the last batch."""
    return spark.read.parquet(f"{root.rstrip('/')}/student_360")


def read_silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Silver table after the last batch: leads, learning_activity or sales."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}").drop("batch")
