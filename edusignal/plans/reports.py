"""Business reports over the Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edusignal.functions import is_valid_student_code, normalize_phone, trim_spaces
from edusignal.operators import rollups
from edusignal.operators.graph import connected_components
from edusignal.operators.ordering import first_per_key
from edusignal.operators.sequencing import sequence_within_groups
from edusignal.operators.sessions import active_dates, gap_sessions, longest_streaks
from edusignal.plans.gold import build_student_360
from edusignal.plans.silver import (
    clean_leads,
    clean_learning,
    clean_sales,
    first_lead_order,
    silver_tables,
    valid_leads,
)
from edusignal.session import use_utc
from edusignal.sources.raw import read_raw



def _gold(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_student_360(*silver_tables(spark, raw_root))


def _learning(spark: SparkSession, raw_root: str) -> DataFrame:
    use_utc(spark)
    return clean_learning(read_raw(spark, raw_root, "learning"))


# ---------------------------------------------------------------- Gold summaries

def channel_conversion(spark: SparkSession, raw_root: str) -> DataFrame:
    """Leads, active learners, payers, revenue and conversion rate per channel."""
    gold = _gold(spark, raw_root)
    return gold.groupBy("source_channel").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("total_learning_events") > 0).alias("active_leads"),
        F.count_if("is_paying_student").alias("paying_leads"),
        F.sum("total_revenue").alias("total_revenue"),
    ).withColumn("conversion_rate", F.col("paying_leads") / F.col("leads"))


def school_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Leads, payers, at-risk leads, revenue and mean priority per school."""
    gold = _gold(spark, raw_root)
    return gold.groupBy("school_name").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("is_paying_student").alias("paying_leads"),
        F.count_if("risk_flag").alias("at_risk_leads"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("lead_priority_score").alias("avg_priority_score"),
    )


def segment_band_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Students, payers, at-risk students, revenue and mean score per segment and band."""
    gold = _gold(spark, raw_root)
    return gold.groupBy("engagement_segment", "lead_priority_band").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if("is_paying_student").alias("paying_students"),
        F.count_if("risk_flag").alias("at_risk_students"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("lead_priority_score").alias("avg_priority_score"),
    )


def lead_to_first_purchase_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Calendar days from lead creation to first paid purchase, per paying lead."""
    gold = _gold(spark, raw_root)
    return gold.where(
        F.col("is_paying_student") & F.col("lead_created_at").isNotNull() & F.col("first_purchase_at").isNotNull()
    ).select(
        "student_code",
        F.datediff(F.to_date("first_purchase_at"), F.to_date("lead_created_at")).alias("days_to_first_purchase"),
    )


def top_priority_leads_per_school(spark: SparkSession, raw_root: str, top: int = 5) -> DataFrame:
    """Each school's ``top`` highest-priority leads (score desc, code asc)."""
    gold = _gold(spark, raw_root).where(F.col("school_name").isNotNull())
    w = Window.partitionBy("school_name").orderBy(F.col("lead_priority_score").desc(), F.col("student_code").asc())
    return (
        gold.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("school_name", "rank", "student_code", "lead_priority_score", "lead_priority_band")
    )


def paying_inactive_students(spark: SparkSession, raw_root: str) -> DataFrame:
    """Paying students with no event in the last 30 days, with their last event time."""
    leads, learning, sales = silver_tables(spark, raw_root)
    quiet_since = rollups.anchor_value(learning) - F.make_dt_interval(hours=F.lit(rollups.WINDOW_30D_HOURS))
    paying = leads.select("student_code").join(rollups.revenue_rollup(rollups.paid_orders(sales)), "student_code")
    last_event = learning.groupBy("student_code").agg(F.max("event_time").alias("last_event_at"))
    return paying.join(last_event, "student_code", "left").where(
        F.col("last_event_at").isNull() | (F.col("last_event_at") <= quiet_since)
    ).select(
        "student_code", F.coalesce("total_revenue", F.lit(0).cast("decimal(22,2)")).alias("total_revenue"),
        "last_purchase_at", "last_event_at",
    )


# ---------------------------------------------------------------- learning activity

def daily_active_students(spark: SparkSession, raw_root: str) -> DataFrame:
    """Active students, events and minutes per UTC calendar day.

    Distinct students are counted from (student, day) pairs, themselves a partial
    aggregate, so a very active student adds one row per day and partition.
    """
    learning = _learning(spark, raw_root)
    per_student = learning.groupBy(F.to_date("event_time").alias("activity_date"), "student_code").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("duration_minutes").cast("bigint")).alias("minutes")
    )
    return per_student.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_students"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("minutes").cast("bigint").alias("minutes"),
    )


def rolling_7d_active_students(spark: SparkSession, raw_root: str) -> DataFrame:
    """Distinct students and events in the seven days ending on each day, for every
    day from the first to the last event date."""
    learning = _learning(spark, raw_root)
    dates = active_dates(learning)
    spread = dates.select(
        "student_code", "events",
        F.explode(F.sequence(F.col("activity_date"), F.date_add("activity_date", 6))).alias("day"),
    )
    span = dates.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("activity_date")
    )
    rolled = spread.groupBy(F.col("day").alias("activity_date")).agg(
        F.count_distinct("student_code").alias("active_students_7d"),
        F.sum("events").cast("bigint").alias("events_7d"),
    )
    return calendar.join(rolled, "activity_date", "left").select(
        "activity_date",
        F.coalesce("active_students_7d", F.lit(0).cast("bigint")).alias("active_students_7d"),
        F.coalesce("events_7d", F.lit(0).cast("bigint")).alias("events_7d"),
    )


def subject_engagement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Events, distinct students, total and mean minutes per subject."""
    learning = _learning(spark, raw_root)
    per_student = learning.groupBy("subject", "student_code").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("duration_minutes").cast("bigint")).alias("minutes")
    )
    return per_student.groupBy("subject").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("students"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
    ).withColumn("avg_minutes", F.col("total_minutes") / F.col("events"))


def platform_monthly_mix(spark: SparkSession, raw_root: str) -> DataFrame:
    """Events and share of the month's events per platform and month."""
    learning = _learning(spark, raw_root)
    counts = learning.groupBy(F.trunc("event_time", "month").alias("month"), "platform").agg(
        F.count(F.lit(1)).alias("events")
    )
    month_total = F.sum("events").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("events") / month_total)


def hourly_activity_heatmap(spark: SparkSession, raw_root: str) -> DataFrame:
    """Events and distinct students per weekday (1 = Monday) and hour of day."""
    learning = _learning(spark, raw_root)
    dow = ((F.dayofweek("event_time") + 5) % 7 + 1).cast("int")
    per_student = learning.groupBy(
        dow.alias("day_of_week"), F.hour("event_time").cast("int").alias("hour_of_day"), "student_code"
    ).agg(F.count(F.lit(1)).alias("events"))
    return per_student.groupBy("day_of_week", "hour_of_day").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("students")
    )


def weekly_lead_cohort_activity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per weekly lead cohort (Monday of the lead's week) and week since, the cohort
    size and how many of its students were active."""
    use_utc(spark)
    leads = clean_leads(read_raw(spark, raw_root, "leads")).where(F.col("lead_created_at").isNotNull())
    cohorts = leads.select("student_code", F.date_trunc("week", "lead_created_at").cast("date").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    days = active_dates(_learning(spark, raw_root)).select("student_code", "activity_date")
    weeks = cohorts.join(days, "student_code").select(
        "cohort_week", "student_code",
        F.floor(F.datediff("activity_date", "cohort_week") / 7).cast("int").alias("weeks_since"),
    ).where(F.col("weeks_since") >= 0)
    active = weeks.groupBy("cohort_week", "weeks_since").agg(
        F.count_distinct("student_code").alias("active_students")
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "cohort_size", "active_students")


def longest_activity_streak(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each student's longest run of consecutive active days and its first date."""
    return longest_streaks(active_dates(_learning(spark, raw_root)))


def student_sessions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Study sessions per student, split by more than 30 minutes of silence."""
    return gap_sessions(_learning(spark, raw_root))


def heavy_activity_accounts(spark: SparkSession, raw_root: str, threshold: float = 0.05) -> DataFrame:
    """Codes with at least ``threshold`` of all cleaned events (shared or test accounts)."""
    use_utc(spark)
    leads, learning, _ = silver_tables(spark, raw_root)
    per_day = active_dates(learning)
    per_student = per_day.groupBy("student_code").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("active_days")
    )
    total = per_student.select(F.sum("events")).scalar()
    heavy = per_student.where(F.col("events") >= F.lit(threshold) * total).withColumn(
        "share", F.col("events") / total
    )
    lead_codes = leads.select("student_code", F.lit(True).alias("has_lead"))
    return heavy.join(lead_codes, "student_code", "left").select(
        "student_code", "events", "share", "active_days",
        F.coalesce("has_lead", F.lit(False)).alias("has_lead"),
    )


# ---------------------------------------------------------------- sales

def monthly_revenue_by_product_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders, revenue and distinct buyers per month and product type of Silver sales."""
    use_utc(spark)
    sales = clean_sales(read_raw(spark, raw_root, "sales"))
    per_buyer = sales.groupBy(F.trunc("order_date", "month").alias("month"), "product_type", "student_code").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )
    return per_buyer.groupBy("month", "product_type").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("buyers"),
    )


def daily_revenue_running_total(spark: SparkSession, raw_root: str) -> DataFrame:
    """Paid revenue per day and its running total.

    The running total is a window over the daily rows (one per calendar day), so the
    single ordered partition it needs stays small.
    """
    use_utc(spark)
    paid = rollups.paid_orders(clean_sales(read_raw(spark, raw_root, "sales")))
    daily = paid.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
    )
    running = F.sum("revenue").over(Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("running_revenue", running.cast("decimal(32,2)"))


def first_touch_channel_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Students, payers and revenue credited to the channel of each student's first lead."""
    use_utc(spark)
    raw_leads = read_raw(spark, raw_root, "leads")
    first = first_per_key(valid_leads(raw_leads), "student_code", first_lead_order()).select(
        "student_code", F.col("source_channel").alias("first_channel")
    )
    gold = _gold(spark, raw_root).select("student_code", "total_paid_orders", "total_revenue")
    return first.join(gold, "student_code", "left").groupBy("first_channel").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("total_paid_orders") > 0).alias("paying_students"),
        F.coalesce(F.sum("total_revenue"), F.lit(0).cast("decimal(32,2)")).cast("decimal(32,2)").alias("revenue"),
    )


# ---------------------------------------------------------------- per-student detail

def student_timeline(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's lead record, learning events and successful orders in time order."""
    leads, learning, sales = silver_tables(spark, raw_root)
    null_amount = F.lit(None).cast("decimal(12,2)")
    rows = (
        leads.select("student_code", F.lit("lead").alias("kind"), F.col("lead_created_at").alias("at"),
                     F.col("source_channel").alias("detail"), null_amount.alias("amount"))
        .unionByName(learning.select(
            "student_code", F.lit("learning").alias("kind"), F.col("event_time").alias("at"),
            F.col("event_name").alias("detail"), null_amount.alias("amount")))
        .unionByName(sales.select(
            "student_code", F.lit("sale").alias("kind"), F.col("order_date").alias("at"),
            F.col("product_name").alias("detail"), F.col("amount")))
    )
    kind_rank = F.when(F.col("kind") == "lead", 0).when(F.col("kind") == "learning", 1).otherwise(2)
    tie_breakers = [kind_rank.asc(), F.col("detail").asc_nulls_last(), F.col("amount").asc_nulls_last()]
    numbered = sequence_within_groups(rows, "student_code", "at", tie_breakers, needs=F.col("kind") == "lead")
    return numbered.select("student_code", "seq", "kind", "at", "detail", "amount")


def shared_phone_student_groups(spark: SparkSession, raw_root: str) -> DataFrame:
    """Student codes linked through shared normalised phone numbers (any of their
    lead rows), as connected components of two or more codes."""
    raw = read_raw(spark, raw_root, "leads")
    code = trim_spaces("student_code")
    links = raw.select(code.alias("student_code"), normalize_phone("mobile_phone").alias("phone")).where(
        is_valid_student_code("student_code") & F.col("phone").isNotNull()
    )
    components = connected_components(links, "student_code", "phone")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").where(F.col("group_size") >= 2).select(
        "student_code", F.col("component").alias("group_id"), "group_size"
    )
