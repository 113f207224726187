"""What leads up to purchases, and how revenue divides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edusignal.functions import parse_lenient_timestamp
from edusignal.operators.asof import nearest_event
from edusignal.operators.rollups import paid_orders
from edusignal.plans.gold import student_360
from edusignal.plans.silver import clean_learning_rows, clean_sales, key_format_filter, silver_tables
from edusignal.session import use_utc
from edusignal.sources.raw import read_raw

PATH_EVENTS = ("login", "video_play", "quiz_submit")
PURCHASE = "purchase"
PATH_HOURS = 168
# Length of the stretches that are searched for paths, in times of PATH_HOURS.
PATH_STRETCH = 2
LOAD_BLOCK_SECONDS = 3600


def payment_last_activity(spark: SparkSession, raw_root: str) -> DataFrame:
    """What each student last did in the app before every distinct payment attempt."""
    use_utc(spark)
    attempts = key_format_filter(spark, raw_root).select(
        "student_code", "order_id", parse_lenient_timestamp("order_date").alias("attempted_at"), "payment_status").distinct()
    _, learning, _ = silver_tables(spark, raw_root)
    events = learning.select("student_code", "event_time", "event_name", "subject").join(
        attempts.select("student_code").distinct(), "student_code", "left_semi")
    found = nearest_event(attempts, events, "student_code", "attempted_at", "event_time", ("event_name", "subject"))
    since = F.floor((F.unix_micros("attempted_at") - F.unix_micros("event.event_time")) / 60_000_000)
    return found.select(
        "student_code", "order_id", "attempted_at", "payment_status",
        F.col("event.event_time").alias("last_event_at"), F.col("event.event_name").alias("last_event_name"),
        F.col("event.subject").alias("last_subject"), since.cast("bigint").alias("minutes_since"))


def revenue_subtotals(spark: SparkSession, raw_root: str) -> DataFrame:
    """Paid orders, revenue and distinct buyers by month, product and channel, with every
    subtotal and the grand total. Orders are first added up per buyer, so the eight
    groupings multiply only those sums."""
    leads, _, sales = silver_tables(spark, raw_root)
    keys = ("month", "product_name", "source_channel")
    per_buyer = (
        paid_orders(sales)
        .groupBy("student_code", F.trunc("order_date", "month").alias("month"), "product_name")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
        .join(leads.select("student_code", "source_channel"), "student_code", "left")
    )
    totals = per_buyer.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in zip(keys, ("all_months", "all_products", "all_channels"))],
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("student_code").alias("buyers"))
    return totals.select(*keys, "all_months", "all_products", "all_channels", "orders", "revenue", "buyers")


def first_purchase_curve(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per channel, the estimated share of leads that still hasn't bought so many days after
    signing up (product-limit estimate). Leads that haven't bought count for as long as they
    have been known."""
    bought = F.col("is_paying_student")
    known = F.when(bought, F.date_diff(F.to_date("first_purchase_at"), F.to_date("lead_created_at"))).otherwise(
        F.col("lead_age_days"))
    per_day = (
        student_360(spark, raw_root).select("source_channel", F.greatest(known, F.lit(0)).alias("days"), bought.alias("bought"), known.alias("known"))
        .where("known is not null").groupBy("source_channel", "days")
        .agg(F.count(F.lit(1)).alias("leads"), F.count_if("bought").alias("purchases"))
    )
    # One row per channel and day from here on.
    by_day = Window.partitionBy("source_channel").orderBy("days")
    rest = by_day.rowsBetween(0, Window.unboundedFollowing)
    stay = 1 - F.col("purchases") / F.col("at_risk")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    share = F.when(F.min(stay).over(so_far) <= 0, 0.0).otherwise(F.exp(F.sum(F.when(stay > 0, F.ln(stay))).over(so_far)))
    return per_day.withColumn("at_risk", F.sum("leads").over(rest)).where("purchases > 0").select(
        "source_channel", "days", "at_risk", "purchases", share.alias("share_not_bought"))


def study_path_to_purchase(spark: SparkSession, raw_root: str) -> DataFrame:
    """How far each student gets from a login over a video and a quiz to a purchase within a
    week, with the earliest path that gets that far.

    A path is over a week after its login. So each stretch of two weeks is followed by itself,
    together with the steps of the week after it, and one pass finds all that follows a login.
    """
    use_utc(spark)
    events = clean_learning_rows(read_raw(spark, raw_root, "learning"), ("student_code", "event_time", "event_name"))
    orders = paid_orders(clean_sales(read_raw(spark, raw_root, "sales"))).where("order_date is not null")
    week = F.lit(PATH_HOURS * 3_600_000_000)
    steps = events.where(F.col("event_name").isin(*PATH_EVENTS)).select(
        "student_code", F.col("event_name").alias("step"), F.unix_micros("event_time").alias("at")
    ).unionByName(orders.select("student_code", F.lit(PURCHASE).alias("step"), F.unix_micros("order_date").alias("at")))

    def stretch(at: Column) -> Column:
        return F.floor(at / (PATH_STRETCH * week)).cast("bigint")

    first, *later_steps = (*PATH_EVENTS, PURCHASE)
    own, reached_from = stretch(F.col("at")), stretch(F.col("at") - week)
    paths = steps.withColumn("stretch", F.explode(
        F.when((F.col("step") == first) | (own == reached_from), F.array(own)).otherwise(F.array(reached_from, own))))
    after = Window.partitionBy("student_code", "stretch").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    # Times of the steps that follow a row. The earliest next step also has the earliest steps after it.
    following: list[str] = []
    for step in reversed(later_steps):
        times = {f"{step}_{i}": F.min(F.when(F.col("step") == step, F.col(c))).over(after) for i, c in enumerate(["at", *following])}
        paths, following = paths.withColumns(times), list(times)
    in_time = [F.when(F.col(c) <= F.col("at") + week, F.col(c)) for c in following]
    reached = sum((c.isNotNull().cast("int") for c in in_time), F.lit(1))
    best = F.min(F.struct((-reached).alias("steps"), F.col("at").alias("start"), F.greatest("at", *in_time).alias("end"))).alias("best")
    return paths.where(F.col("step") == first).groupBy("student_code").agg(best).select(
        "student_code", (-F.col("best.steps")).alias("steps_reached"), F.timestamp_micros("best.start").alias("path_start"),
        F.timestamp_micros("best.end").alias("path_end"))


def peak_study_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """The most learning events under way at once, per day, and when that was first so.

    Starts and ends are added up per instant and followed hour by hour. One row per hour is
    left, which holds its own peak; the load that the hours before it left comes on top.
    """
    use_utc(spark)
    events = clean_learning_rows(read_raw(spark, raw_root, "learning"), ("event_time", "duration_minutes"))
    end = F.col("event_time") + F.make_dt_interval(mins=F.col("duration_minutes"))

    def change(time: Column, by: int, begins: bool) -> Column:
        return F.struct(time.alias("time"), F.lit(by).alias("change"), F.lit(begins).alias("begins"))

    # An event of 0 minutes changes nothing, but its day counts.
    both = F.array(change(F.col("event_time"), 1, True), change(end, -1, False))
    instants = events.select(
        F.inline(F.when(F.col("duration_minutes") > 0, both).otherwise(F.array(change(F.col("event_time"), 0, True))))
    ).groupBy("time").agg(F.sum("change").alias("change"), F.max("begins").alias("begins")).withColumn(
        "block", F.floor(F.unix_micros("time") / F.lit(LOAD_BLOCK_SECONDS * 1_000_000)).cast("bigint"))
    in_block = Window.partitionBy("block").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    at_midnight = F.when(F.col("time") == F.date_trunc("day", "time"), F.col("change")).otherwise(0)
    blocks = instants.withColumn("load", F.sum("change").over(in_block)).groupBy("block").agg(
        F.to_date(F.min("time")).alias("activity_date"), F.max("begins").alias("begins"), F.sum("change").alias("change"),
        F.min(F.struct((-F.col("load")).alias("load"), "time")).alias("peak"), F.sum(at_midnight).alias("at_midnight"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    # Nothing changes between midnight and the first block of a day, so that block knows the load at midnight.
    days = blocks.withColumn("before", before).groupBy("activity_date").agg(
        F.max("begins").alias("begins"),
        F.min(F.struct((F.col("peak.load") - F.col("before")).alias("load"), F.col("peak.time").alias("time"))).alias("peak"),
        F.min(F.struct("block", (-F.col("before") - F.col("at_midnight")).alias("load"))).alias("first"))
    midnight = F.struct(F.col("first.load").alias("load"), F.col("activity_date").cast("timestamp").alias("time"))
    return days.where("begins").withColumn("peak", F.least("peak", midnight)).select(
        "activity_date", (-F.col("peak.load")).alias("peak_events"), F.col("peak.time").alias("peak_at"))
