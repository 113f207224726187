"""Students followed through time: lead versions, onboarding, orders and their effect,
monthly snapshots, cohorts, and what to offer next.

Events and orders are reduced to one row per student and day, month or instant before
anything is joined or ordered by student, so no task holds a very active student's rows. Only
the activity around purchases orders single events, within blocks of 30 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edusignal.functions import parse_amount, parse_lenient_timestamp
from edusignal.operators import rollups
from edusignal.operators.ordering import first_per_key, tie_break_order
from edusignal.operators.scoring import engagement_segment
from edusignal.operators.sequencing import number_rows
from edusignal.plans.silver import (
    LEARNING_COLUMNS,
    TRIAL_TYPE,
    clean_learning_rows,
    clean_sales,
    key_format_filter,
    latest_lead_order,
    learning_silver,
    silver_tables,
    successful_payment,
    valid_leads,
)
from edusignal.session import use_utc
from edusignal.sources.raw import read_raw

KEY = "student_code"
LEAD_DETAILS = ("student_name", "mobile_phone", "school_name", "grade", "source_channel")
EFFECT_DAYS = 30


def _dated_leads(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cleaned lead rows with a readable time, older ones included."""
    use_utc(spark)
    return valid_leads(read_raw(spark, raw_root, "leads")).where(F.col("lead_created_at").isNotNull())


def _dated_orders(sales: DataFrame) -> DataFrame:
    return rollups.paid_orders(sales).where(F.col("order_date").isNotNull())


def _month(time: str | Column) -> Column:
    return F.trunc(time, "month")


def _month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date)


# ---------------------------------------------------------------- leads

def lead_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every version of a student's lead details with the time from and to which it held.

    A version goes on while later lead rows repeat its details. Of rows with one time, the
    one that Silver leads would keep counts.
    """
    rows = first_per_key(_dated_leads(spark, raw_root), [KEY, "lead_created_at"], tie_break_order([], LEAD_DETAILS))
    in_time = Window.partitionBy(KEY).orderBy("lead_created_at")
    details = F.struct(*LEAD_DETAILS)
    starts = rows.withColumn("_before", F.lag(details).over(in_time)).where(~details.eqNullSafe(F.col("_before")))
    until = F.lead("lead_created_at").over(in_time)
    return starts.withColumn("valid_to", until).select(
        KEY, F.col("lead_created_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *LEAD_DETAILS)


def lead_to_first_activity_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Days from each lead's creation to the student's first learning event, and their
    median over the lead's channel."""
    leads, learning, _ = silver_tables(spark, raw_root)
    first = learning.groupBy(KEY).agg(F.min("event_time").alias("first_at"))
    days = leads.join(first, KEY, "left").select(
        KEY, "source_channel",
        F.datediff(F.to_date("first_at"), F.to_date("lead_created_at")).alias("days_to_first_activity"))
    medians = days.groupBy(F.col("source_channel").alias("_channel")).agg(
        F.median("days_to_first_activity").alias("channel_median_days"))
    # Cleaned channels come from a short fixed list, so the medians are a few rows.
    return days.join(F.broadcast(medians), F.col("source_channel").eqNullSafe(F.col("_channel"))).drop("_channel")


# ---------------------------------------------------------------- orders

def trial_to_paid_conversion(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each trial student's first trial, first paid order after it and the days between."""
    use_utc(spark)
    sales = clean_sales(read_raw(spark, raw_root, "sales"))
    trials = sales.where(F.col("product_type") == TRIAL_TYPE).groupBy(KEY).agg(F.min("order_date").alias("first_trial_at"))
    paid_times = _dated_orders(sales).select(KEY, "order_date").distinct()
    first_paid = paid_times.join(trials, KEY).where(F.col("order_date") > F.col("first_trial_at")).groupBy(KEY).agg(
        F.min("order_date").alias("first_paid_at"))
    return trials.join(first_paid, KEY, "left").select(
        KEY, "first_trial_at", "first_paid_at",
        F.when(F.col("first_trial_at").isNotNull(), F.col("first_paid_at").isNotNull()).alias("converted"),
        F.datediff(F.to_date("first_paid_at"), F.to_date("first_trial_at")).alias("days_to_paid"))


def order_outcomes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each order's payment attempts and how they ended: paid at once, recovered after a
    failed attempt, or lost. Repeated rows are one attempt."""
    use_utc(spark)
    attempts = key_format_filter(spark, raw_root).distinct().select(
        KEY, "order_id", parse_lenient_timestamp("order_date").alias("at"), parse_amount("amount").alias("amount"),
        successful_payment(F.col("payment_status")).alias("ok"))
    orders = attempts.groupBy(KEY, "order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("ok")).alias("failed_attempts"),
        F.min("at").alias("first_attempt_at"),
        F.min(F.when(F.col("ok"), F.col("at"))).alias("paid_at"),
        F.max("amount").alias("amount"),
        F.min(F.when(~F.col("ok"), F.col("at"))).alias("_failed_at"),
    )
    outcome = (
        F.when(F.col("attempts") == F.col("failed_attempts"), "lost")
        .when(F.col("_failed_at") < F.col("paid_at"), "recovered")
        .otherwise("paid")
    )
    return orders.withColumn("outcome", outcome).drop("_failed_at")


def purchase_activity_change(spark: SparkSession, raw_root: str, days: int = EFFECT_DAYS) -> DataFrame:
    """Learning events and minutes in the ``days`` before and after each paid order.

    A student's events are added up in order of time within blocks of ``days``. The periods of
    an order begin and end at the same place of three successive blocks, so the sums up to
    there and those of whole blocks give both.
    """
    use_utc(spark)
    raw = read_raw(spark, raw_root, "learning")
    anchor = rollups.anchor_value(clean_learning_rows(raw, ("event_time",)))
    orders = _dated_orders(clean_sales(read_raw(spark, raw_root, "sales"))).groupBy(KEY, "order_id").agg(
        F.unix_micros(F.min("order_date")).alias("ordered_at"))
    period = F.lit(days * 86_400_000_000)

    events = clean_learning_rows(raw, (KEY, "event_time", "duration_minutes")).select(
        KEY, F.unix_micros("event_time").alias("at"), F.col("duration_minutes").cast("bigint").alias("minutes"))
    limits = orders.withColumn("limit", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(
        "at", F.col("ordered_at") + F.col("limit") * period)
    both = events.unionByName(limits, allowMissingColumns=True).withColumn("block", F.floor(F.col("at") / period).cast("bigint"))
    in_block = Window.partitionBy(KEY, "block").orderBy("at")
    earlier = in_block.rangeBetween(Window.unboundedPreceding, -1)
    whole = in_block.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    measures = {"events": F.count("minutes"), "minutes": F.sum("minutes")}
    sums = both.withColumns({
        f"{what}_{name}": F.coalesce(measure.over(frame), F.lit(0).cast("bigint"))
        for what, measure in measures.items() for name, frame in (("earlier", earlier), ("whole", whole))
    }).where("limit is not null")

    def between(what: str, begin: int, end: int) -> Column:
        up_to, whole_block = F.col(f"{what}_earlier"), F.col(f"{what}_whole")
        return F.sum(F.when(F.col("limit") == begin, whole_block - up_to).when(F.col("limit") == end, up_to))

    ordered_at = F.timestamp_micros("ordered_at")
    return sums.groupBy(KEY, "order_id", "ordered_at").agg(*[
        between(what, begin, begin + 1).alias(f"{what}_{name}")
        for name, begin in (("before", -1), ("after", 0)) for what in measures
    ]).withColumns({
        "ordered_at": ordered_at,
        "after_complete": F.coalesce(ordered_at + F.make_dt_interval(days=F.lit(days)) <= anchor, F.lit(False))})


# ---------------------------------------------------------------- months

def cohort_lifetime_value(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue that each monthly cohort of new students has brought in, month by month."""
    leads = _dated_leads(spark, raw_root)
    students = leads.groupBy(KEY).agg(_month(F.min("lead_created_at")).alias("cohort_month"))
    monthly = _dated_orders(clean_sales(read_raw(spark, raw_root, "sales"))).groupBy(
        KEY, _month("order_date").alias("order_month")).agg(F.sum("amount").alias("amount"))
    since = F.greatest(F.lit(0), _month_number("order_month") - _month_number("cohort_month"))
    per_student = monthly.join(students, KEY).withColumn("months_since", since).groupBy(
        "cohort_month", KEY, "months_since").agg(F.sum("amount").alias("amount"), F.max("order_month").alias("order_month"))
    first = F.min("months_since").over(Window.partitionBy("cohort_month", KEY))
    revenue = per_student.withColumn("_first", first).groupBy("cohort_month", "months_since").agg(
        F.count_if(F.col("_first") == F.col("months_since")).alias("new_payers"), F.sum("amount").alias("amount"),
        F.max("order_month").alias("order_month"))
    last = revenue.select(F.max(_month_number("order_month"))).scalar()
    ages = F.sequence(F.lit(0), F.greatest(F.lit(0), last - _month_number("cohort_month")))
    grid = students.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).withColumn(
        "months_since", F.explode(ages))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(32,2)")
    return grid.join(revenue, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size",
        F.coalesce(F.sum("new_payers").over(so_far), F.lit(0)).cast("bigint").alias("paying_students"),
        total.alias("cumulative_revenue"),
    ).withColumn("revenue_per_student", F.col("cumulative_revenue").cast("double") / F.col("cohort_size"))


def monthly_student_snapshots(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each student's engagement and revenue as known at the end of every month, with the
    segment of the month before. Data dated later never changes a row."""
    _, learning, sales = silver_tables(spark, raw_root)
    first_month = learning.select(_month(F.min("event_time"))).scalar()
    last_month = learning.select(_month(F.max("event_time"))).scalar()

    def known_from(time: str) -> Column:
        return F.greatest(_month(time), first_month)

    def month_end(months: int) -> Column:
        return F.add_months(_month("event_time"), months).cast("timestamp")

    def within(months: int, hours: int) -> Column:
        return F.count_if(F.col("event_time") >= month_end(months) - F.make_dt_interval(hours=F.lit(hours)))

    # The last 720 hours of a short month begin in the month before.
    events = learning.groupBy(KEY, _month("event_time").alias("snapshot_month")).agg(
        F.count(F.lit(1)).alias("events"),
        within(1, rollups.WINDOW_7D_HOURS).alias("events_last_7d"),
        within(1, rollups.WINDOW_30D_HOURS).alias("late"),
        within(2, rollups.WINDOW_30D_HOURS).alias("late_for_next"))
    orders = _dated_orders(sales).withColumn("snapshot_month", known_from("order_date")).groupBy(
        KEY, "snapshot_month").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    leads = first_per_key(_dated_leads(spark, raw_root).withColumn("snapshot_month", known_from("lead_created_at")),
                          [KEY, "snapshot_month"], latest_lead_order()).select(
        KEY, "snapshot_month", F.struct("source_channel").alias("lead"))

    months = F.sequence(first_month, last_month, F.expr("interval 1 month"))
    grid = leads.where(F.col("snapshot_month") <= last_month).select(KEY).distinct().withColumn(
        "snapshot_month", F.explode(months))
    on = [KEY, "snapshot_month"]
    rows = grid.join(leads, on, "left").join(events, on, "left").join(orders, on, "left")
    by_month = Window.partitionBy(KEY).orderBy("snapshot_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)

    def filled(value: Column, kind: str = "bigint") -> Column:
        return F.coalesce(value, F.lit(0)).cast(kind)

    known = rows.select(
        "snapshot_month", KEY, F.last("lead", ignorenulls=True).over(so_far).alias("lead"),
        filled(F.sum("events").over(so_far)).alias("total_learning_events"),
        filled(F.col("events_last_7d")).alias("events_last_7d"),
        (filled(F.col("late")) + filled(F.lag("late_for_next").over(by_month))).alias("events_last_30d"),
        filled(F.sum("orders").over(so_far)).alias("total_paid_orders"),
        filled(F.sum("amount").over(so_far), "decimal(22,2)").alias("total_revenue"),
    ).where(F.col("lead").isNotNull())
    scored = known.withColumn("engagement_segment", engagement_segment(F.col("events_last_7d"), F.col("events_last_30d")))
    return scored.select(
        "snapshot_month", KEY, "lead.source_channel", "total_learning_events", "events_last_7d", "events_last_30d",
        "total_paid_orders", "total_revenue", "engagement_segment",
        F.lag("engagement_segment").over(by_month).alias("previous_segment"))


# ---------------------------------------------------------------- offers and review

def course_recommendations(spark: SparkSession, raw_root: str, top: int = 3) -> DataFrame:
    """Up to ``top`` products for each paying lead, by how often buyers of a product the
    student has also bought them.

    Students who bought the same products get the same offers, so everything is worked out
    once per distinct basket. A basket of n products needs only the first n + ``top`` products
    that follow each of its own: at most n of them are in the basket already.
    """
    leads, _, sales = silver_tables(spark, raw_root)
    bought = rollups.paid_orders(sales).where(F.col("product_name").isNotNull())
    students = bought.groupBy(KEY).agg(F.array_sort(F.collect_set("product_name")).alias("products"))
    # A basket is named after one of its students.
    baskets = students.groupBy("products").agg(F.count(F.lit(1)).alias("n"), F.min(KEY).alias("basket"))
    owned = baskets.select("basket", "n", F.size("products").alias("size"), F.explode("products").alias("owned"))
    together = owned.select("basket", "n", "owned").join(owned.select("basket", F.col("owned").alias("product_name")), "basket").groupBy(
        "owned", "product_name").agg(F.sum("n").alias("n"))
    buyers = together.where(F.col("owned") == F.col("product_name")).select("owned", F.col("n").alias("buyers"))
    rate = F.col("n") / F.col("buyers")
    followers = together.where(F.col("owned") != F.col("product_name")).join(buyers, "owned").groupBy("owned").agg(
        F.array_sort(F.collect_list(F.struct((-rate).alias("less"), "product_name"))).alias("followers"))
    scores = owned.join(followers, "owned").select(
        "basket", F.inline(F.slice("followers", F.lit(1), F.col("size") + top))).groupBy("basket", "product_name").agg(
        (-F.min("less")).alias("score")).join(
        owned.select("basket", F.col("owned").alias("product_name")), ["basket", "product_name"], "left_anti")
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "product_name")
    offers = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    buyers_of = students.join(leads.select(KEY), KEY, "left_semi").join(baskets.select("products", "basket"), "products")
    return buyers_of.select(KEY, "basket").join(offers, "basket").select(KEY, "rank", "product_name", "score")


def ordered_learning_events(spark: SparkSession, raw_root: str) -> DataFrame:
    """All cleaned learning events, numbered by student, time and the other columns."""
    numbered = number_rows(learning_silver(spark, raw_root), LEARNING_COLUMNS, "position")
    return numbered.select("position", *LEARNING_COLUMNS)
