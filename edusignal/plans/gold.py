"""Gold: ``student_360``, one scored profile per Silver lead.

Plan shape: two per-student rollups (engagement over learning events, revenue over
paid orders), each a partial + final aggregate, left-joined to the lead population
on ``student_code``. The leads window and both rollups are hash-partitioned on the
same key, so the joins reuse that partitioning instead of shuffling again. The
anchor ("now", the latest event) is a scalar subquery computed once per query and
reused by the trailing windows and the lead age. No join hint is given: Spark
broadcasts a rollup only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.operators import rollups
from edusignal.operators.scoring import (
    DEFAULT_SCORECARD,
    Scorecard,
    engagement_segment,
    lead_age_days,
    priority_band,
    risk_flag,
    score_terms,
)
from edusignal.plans.silver import LEADS_COLUMNS, silver_tables
from edusignal.session import use_utc

ENGAGEMENT_COLUMNS = (
    "total_learning_events", "total_learning_minutes", "events_last_7d",
    "events_last_30d", "quiz_submit_events",
)
REVENUE_COLUMNS = ("total_paid_orders", "total_revenue", "first_purchase_at", "last_purchase_at")
DERIVED_COLUMNS = (
    "engagement_segment", "is_paying_student", "lead_age_days", "risk_flag",
    "lead_priority_score", "lead_priority_band",
)
STUDENT_360_COLUMNS = LEADS_COLUMNS + ENGAGEMENT_COLUMNS + REVENUE_COLUMNS + DERIVED_COLUMNS
SCORE_TERM_COLUMNS = (
    "segment_points", "recent_points", "minutes_points", "quiz_points", "risk_points",
    "not_paying_points", "revenue_points", "new_lead_points",
)
DEFAULT_BACKDATED_ANCHOR = "2024-10-01 00:00:00"


def attach_metrics(leads: DataFrame, engagement: DataFrame, revenue: DataFrame) -> DataFrame:
    """Left-join both rollups to the leads and fill missing counts and sums with 0
    (purchase times stay NULL)."""
    joined = leads.join(engagement, "student_code", "left").join(revenue, "student_code", "left")
    zero_long = F.lit(0).cast("bigint")
    fills = {c: F.coalesce(F.col(c), zero_long) for c in ENGAGEMENT_COLUMNS}
    fills["total_paid_orders"] = F.coalesce(F.col("total_paid_orders"), zero_long)
    fills["total_revenue"] = F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(22,2)"))
    return joined.withColumns(fills)


def derive_scores(profile: DataFrame, anchor: Column, card: Scorecard = DEFAULT_SCORECARD,
                  with_terms: bool = False) -> DataFrame:
    """Segment, paying flag, lead age, risk, priority score and band, in that order."""
    out = profile.withColumn(
        "engagement_segment",
        engagement_segment(F.col("events_last_7d"), F.col("events_last_30d"), card),
    )
    out = out.withColumn("is_paying_student", F.col("total_paid_orders") > 0)
    out = out.withColumn("lead_age_days", lead_age_days(anchor, F.col("lead_created_at")))
    out = out.withColumn("risk_flag", risk_flag(F.col("engagement_segment"), F.col("lead_age_days"), card))
    terms = score_terms(
        {
            "segment": F.col("engagement_segment"),
            "events_last_7d": F.col("events_last_7d"),
            "total_learning_minutes": F.col("total_learning_minutes"),
            "quiz_submit_events": F.col("quiz_submit_events"),
            "risk_flag": F.col("risk_flag"),
            "is_paying_student": F.col("is_paying_student"),
            "total_revenue": F.col("total_revenue"),
            "lead_age_days": F.col("lead_age_days"),
        },
        card,
    )
    out = out.withColumns(terms)
    total = sum((F.col(c) for c in SCORE_TERM_COLUMNS[1:]), F.col(SCORE_TERM_COLUMNS[0]))
    out = out.withColumn("lead_priority_score", total.cast("int"))
    out = out.withColumn("lead_priority_band", priority_band(F.col("lead_priority_score"), card))
    return out if with_terms else out.drop(*SCORE_TERM_COLUMNS)


def build_student_360(
    leads: DataFrame,
    learning: DataFrame,
    sales: DataFrame,
    anchor: Column | str | None = None,
    card: Scorecard = DEFAULT_SCORECARD,
    with_terms: bool = False,
) -> DataFrame:
    """Gold profile from the three Silver tables.

    ``anchor`` replaces the latest event as "now" for the trailing windows and the
    lead age; lifetime totals and revenue always use every row.
    """
    a = rollups.as_anchor(anchor, learning)
    engagement = rollups.engagement_rollup(learning, a)
    revenue = rollups.revenue_rollup(rollups.paid_orders(sales))
    profile = attach_metrics(leads, engagement, revenue)
    scored = derive_scores(profile, a, card, with_terms)
    cols = STUDENT_360_COLUMNS + (SCORE_TERM_COLUMNS if with_terms else ())
    return scored.select(*cols)


# ---------------------------------------------------------------- queries

def student_360(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold profile: one scored row per Silver lead."""
    return build_student_360(*silver_tables(spark, raw_root))


def student_360_at_anchor(spark: SparkSession, raw_root: str,
                          anchor: str = DEFAULT_BACKDATED_ANCHOR) -> DataFrame:
    """Gold profile as of an explicit anchor time (back-dated reporting)."""
    return build_student_360(*silver_tables(spark, raw_root), anchor=anchor)


def priority_score_breakdown(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's priority score split into its eight scoring terms."""
    gold = build_student_360(*silver_tables(spark, raw_root), with_terms=True)
    return gold.select("student_code", *SCORE_TERM_COLUMNS, "lead_priority_score")


def activity_anchor(spark: SparkSession, raw_root: str) -> DataFrame:
    """The anchor: the latest cleaned learning event time (one row)."""
    _, learning, _ = silver_tables(spark, raw_root)
    return rollups.activity_anchor(learning)


def lifetime_activity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each student's cleaned event count and total minutes over all time."""
    _, learning, _ = silver_tables(spark, raw_root)
    return rollups.lifetime_activity(learning)


def trailing_activity_counts(spark: SparkSession, raw_root: str, anchor: str | None = None) -> DataFrame:
    """Each student's events in the 7 and 30 days (168 / 720 hours) ending at the anchor."""
    _, learning, _ = silver_tables(spark, raw_root)
    return rollups.trailing_activity_counts(learning, anchor)


def quiz_submit_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each student's events named exactly quiz_submit."""
    _, learning, _ = silver_tables(spark, raw_root)
    return rollups.quiz_submit_counts(learning)


def engagement_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """The per-student engagement metrics of Gold, in one pass."""
    _, learning, _ = silver_tables(spark, raw_root)
    return rollups.engagement_rollup(learning)


def revenue_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each student's paid, non-trial orders: count, revenue, first and last purchase."""
    _, _, sales = silver_tables(spark, raw_root)
    return rollups.revenue_rollup(rollups.paid_orders(sales))


def trimmed_quiz_submit_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Quiz submissions per student where the raw event name is first stripped of
    outer white space, so ' quiz submit' and a trailing tab also count."""
    from edusignal.functions import normalize_event_name
    from edusignal.plans.silver import clean_learning
    from edusignal.sources.raw import read_raw

    use_utc(spark)
    raw = read_raw(spark, raw_root, "learning").withColumn("_raw_event_name", F.col("event_name"))
    learning = clean_learning(raw, extra=("_raw_event_name",))
    return rollups.quiz_submit_counts(learning, normalize_event_name("_raw_event_name", trim_first=True))


def deduplicated_revenue_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue rollup counting each order id once: its row with the latest order
    date (NULL last), ties broken by amount and then the other columns."""
    from edusignal.operators.ordering import first_per_key, tie_break_order

    _, _, sales = silver_tables(spark, raw_root)
    paid = rollups.paid_orders(sales)
    order = tie_break_order(
        [F.col("order_date").desc_nulls_last()],
        ["amount", "student_code", "product_name", "product_type", "payment_status"],
    )
    return rollups.revenue_rollup(first_per_key(paid, "order_id", order))
