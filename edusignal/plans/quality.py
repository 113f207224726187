"""Data-quality profiles, previews and validations, returned as DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import (
    EVENT_SLASH_FORMAT,
    is_missing_key,
    is_valid_order_id,
    is_valid_student_code,
    parse_duration_minutes,
    parse_strict_timestamp,
    trim_spaces,
)
from edusignal.operators import rollups
from edusignal.operators.scoring import DEFAULT_SCORECARD, engagement_segment, priority_band
from edusignal.plans.gold import build_student_360
from edusignal.plans.silver import (
    clean_leads,
    clean_learning,
    clean_sales,
    successful_payment,
    typed_learning,
    typed_leads,
)
from edusignal.session import use_utc
from edusignal.sources.raw import RAW_COLUMNS, RAW_TABLES, read_raw


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def dataset_row_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row counts of the raw, Silver and Gold datasets (seven rows)."""
    use_utc(spark)
    raw = {d: read_raw(spark, raw_root, d) for d in ("leads", "learning", "sales")}
    leads, learning, sales = clean_leads(raw["leads"]), clean_learning(raw["learning"]), clean_sales(raw["sales"])
    gold = build_student_360(leads, learning, sales)
    parts = [_row_count(raw[d], layer="raw", dataset=d) for d in ("leads", "learning", "sales")]
    parts += [
        _row_count(leads, layer="silver", dataset="leads"),
        _row_count(learning, layer="silver", dataset="learning"),
        _row_count(sales, layer="silver", dataset="sales"),
        _row_count(gold, layer="gold", dataset="student_360"),
    ]
    return _union_all(parts)


def missing_key_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw leads with a NULL or blank student code, against all raw lead rows."""
    raw = read_raw(spark, raw_root, "leads")
    return raw.agg(
        F.count_if(is_missing_key("student_code")).alias("missing_student_code_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def activity_defect_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw learning rows with a missing code, a missing time or a negative duration,
    each counted independently."""
    raw = read_raw(spark, raw_root, "learning")
    return raw.agg(
        F.count_if(is_missing_key("student_code")).alias("missing_student_code_rows"),
        F.count_if(F.col("event_time").isNull()).alias("missing_event_time_rows"),
        F.count_if(parse_duration_minutes("duration_minutes") < 0).alias("negative_duration_rows"),
    )


def duplicated_values(df: DataFrame, key: str) -> DataFrame:
    """How many distinct values of ``key`` (NULL included) occur in more than one row."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicated_values"))
    )


def duplicate_key_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Duplicated raw order ids and duplicated Silver lead codes (which must be 0)."""
    use_utc(spark)
    sales = read_raw(spark, raw_root, "sales")
    leads = clean_leads(read_raw(spark, raw_root, "leads"))
    parts = [
        duplicated_values(sales, "order_id").select(
            F.lit("sales_raw").alias("table_name"), F.lit("order_id").alias("key_column"), "duplicated_values"
        ),
        duplicated_values(leads, "student_code").select(
            F.lit("leads_silver").alias("table_name"), F.lit("student_code").alias("key_column"),
            "duplicated_values",
        ),
    ]
    return _union_all(parts)


def distinct_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """Distinct channel, event name and payment status values: raw, lower-cased raw
    and Silver."""
    use_utc(spark)
    raw = {d: read_raw(spark, raw_root, d) for d in ("leads", "learning", "sales")}
    silver = {
        "leads": clean_leads(raw["leads"]),
        "learning": clean_learning(raw["learning"]),
        "sales": clean_sales(raw["sales"]),
    }
    columns = (("source_channel", "leads"), ("event_name", "learning"), ("payment_status", "sales"))
    parts = []
    for column, dataset in columns:
        seen = raw[dataset].select(F.col(column).alias("value")).distinct()
        parts.append(seen.select(F.explode(F.array(
            F.struct(F.lit("raw").alias("stage"), F.col("value")),
            F.struct(F.lit("raw_lower").alias("stage"), F.lower("value").alias("value")),
        )).alias("v")).select(F.lit(column).alias("column_name"), "v.stage", "v.value"))
        parts.append(silver[dataset].select(
            F.lit(column).alias("column_name"), F.lit("silver").alias("stage"), F.col(column).alias("value")))
    return _union_all(parts).distinct()


def event_time_range(spark: SparkSession, raw_root: str) -> DataFrame:
    """First and last cleaned event time and the number of cleaned events."""
    use_utc(spark)
    learning = clean_learning(read_raw(spark, raw_root, "learning"))
    return learning.agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
    )


def ordered_preview(spark: SparkSession, raw_root: str, n: int = 2000) -> DataFrame:
    """The first ``n`` raw leads that have a student code, in a fixed order, numbered.

    The limit is the point of this report: Spark keeps a top-n per partition and
    merges them, so only ``n`` rows per task ever move.
    """
    raw = read_raw(spark, raw_root, "leads").where(F.col("student_code").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in RAW_COLUMNS["leads"]]
    top = raw.orderBy(*order).limit(n)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *RAW_COLUMNS["leads"]
    )


def bounded_sample(spark: SparkSession, raw_root: str, n: int = 100) -> DataFrame:
    """Any ``n`` raw learning events (all of them if fewer), columns unchanged."""
    return read_raw(spark, raw_root, "learning").limit(n)


def learning_rejection_reason() -> Column:
    """First failing learning rule of a typed raw row, or NULL when it is kept."""
    return (
        F.when(~is_valid_student_code("student_code"), F.lit("invalid_student_code"))
        .when(F.col("event_time").isNull(), F.lit("invalid_event_time"))
        .when(~F.coalesce(F.col("duration_minutes") >= 0, F.lit(False)), F.lit("invalid_duration"))
    )


def sales_rejection_reason() -> Column:
    code, order = trim_spaces("student_code"), trim_spaces("order_id")
    return (
        F.when(~is_valid_student_code(code), F.lit("invalid_student_code"))
        .when(~is_valid_order_id(order), F.lit("invalid_order_id"))
        .when(~successful_payment(F.col("payment_status")), F.lit("unsuccessful_payment"))
    )


def rejected_rows_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw rows kept and rejected per dataset, with the first rule each row failed."""
    use_utc(spark)
    leads = typed_leads(read_raw(spark, raw_root, "leads"))
    valid = is_valid_student_code("student_code")
    lead_counts = leads.agg(
        F.count_if(~valid).alias("invalid_student_code"),
        F.count_if(valid).alias("valid"),
        F.count_distinct(F.when(valid, F.col("student_code"))).alias("kept"),
    )
    lead_rows = lead_counts.select(
        F.lit("leads").alias("dataset"),
        F.explode(
            F.array(
                F.struct(F.lit("invalid_student_code").alias("reason"), F.col("invalid_student_code").alias("rows")),
                F.struct(F.lit("superseded").alias("reason"), (F.col("valid") - F.col("kept")).alias("rows")),
                F.struct(F.lit("kept").alias("reason"), F.col("kept").alias("rows")),
            )
        ).alias("r"),
    ).select("dataset", "r.reason", "r.rows")

    learning = typed_learning(read_raw(spark, raw_root, "learning"))
    learning_rows = learning.groupBy(
        F.lit("learning").alias("dataset"),
        F.coalesce(learning_rejection_reason(), F.lit("kept")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("rows"))

    sales = read_raw(spark, raw_root, "sales")
    sales_rows = sales.groupBy(
        F.lit("sales").alias("dataset"),
        F.coalesce(sales_rejection_reason(), F.lit("kept")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("rows"))

    return _union_all([lead_rows, learning_rows, sales_rows]).where(F.col("rows") > 0)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw learning rows that cleaning drops, unchanged, with the first failing rule."""
    cols = RAW_COLUMNS["learning"]
    both = raw.select(
        *cols,
        trim_spaces("student_code").alias("_t_student_code"),
        parse_strict_timestamp("event_time", EVENT_SLASH_FORMAT).alias("_t_event_time"),
        parse_duration_minutes("duration_minutes").alias("_t_duration_minutes"),
    )
    reason = (
        F.when(~is_valid_student_code("_t_student_code"), F.lit("invalid_student_code"))
        .when(F.col("_t_event_time").isNull(), F.lit("invalid_event_time"))
        .when(~F.coalesce(F.col("_t_duration_minutes") >= 0, F.lit(False)), F.lit("invalid_duration"))
    )
    return both.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def invalid_key_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """Malformed raw student codes and how often each occurs per raw table."""
    parts = []
    for dataset, table in RAW_TABLES.items():
        raw = read_raw(spark, raw_root, dataset)
        parts.append(
            raw.where(~is_valid_student_code(trim_spaces("student_code"))).select(
                F.lit(table).alias("table_name"), F.col("student_code").alias("raw_value")
            )
        )
    return _union_all(parts).groupBy("table_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def orphan_activity_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Valid codes with learning events or paid orders but no lead."""
    use_utc(spark)
    leads = clean_leads(read_raw(spark, raw_root, "leads"))
    learning = clean_learning(read_raw(spark, raw_root, "learning"))
    paid = rollups.paid_orders(clean_sales(read_raw(spark, raw_root, "sales")))
    events = learning.groupBy("student_code").agg(F.count(F.lit(1)).alias("events"))
    orders = paid.groupBy("student_code").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum("amount").alias("revenue")
    )
    both = events.join(orders, "student_code", "full_outer")
    orphans = both.join(leads.select("student_code"), "student_code", "left_anti")
    return orphans.select(
        "student_code",
        F.coalesce("events", F.lit(0).cast("bigint")).alias("events"),
        F.coalesce("paid_orders", F.lit(0).cast("bigint")).alias("paid_orders"),
        F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"),
    )


def invariant_failures(gold: DataFrame, lead_codes: DataFrame) -> DataFrame:
    """(student_code, failed_check) for every Gold row that breaks an invariant."""
    card = DEFAULT_SCORECARD
    c = F.col
    counts = [
        "total_learning_events", "total_learning_minutes", "events_last_7d", "events_last_30d",
        "quiz_submit_events", "total_paid_orders",
    ]
    def differs(a: Column, b: Column) -> Column:
        return ~a.eqNullSafe(b)

    # Failure predicates; a NULL where a value is required is itself a failure.
    checks: list[tuple[str, Column]] = [
        ("student_code_null", c("student_code").isNull()),
        ("window_counts_ordered", ~F.coalesce((c("events_last_7d") <= c("events_last_30d"))
                                              & (c("events_last_30d") <= c("total_learning_events")), F.lit(False))),
        ("quiz_within_events", ~F.coalesce(c("quiz_submit_events") <= c("total_learning_events"), F.lit(False))),
        ("counts_non_negative", ~F.coalesce(reduce(lambda a, b: a & b, [c(x) >= 0 for x in counts]), F.lit(False))),
        ("revenue_present", c("total_revenue").isNull()),
        ("paying_flag_matches_orders", differs(c("is_paying_student"), c("total_paid_orders") > 0)),
        ("purchase_times_ordered", F.coalesce(c("first_purchase_at") > c("last_purchase_at"), F.lit(False))),
        ("score_multiple_of_5_in_range", ~F.coalesce((c("lead_priority_score") % 5 == 0)
                                                     & c("lead_priority_score").between(0, 75), F.lit(False))),
        ("segment_matches_rule", differs(c("engagement_segment"),
                                         engagement_segment(c("events_last_7d"), c("events_last_30d"), card))),
        ("band_matches_rule", differs(c("lead_priority_band"), priority_band(c("lead_priority_score"), card))),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    row_failures = gold.select("student_code", F.explode(F.array_compact(flags)).alias("failed_check"))

    per_code = gold.groupBy("student_code").agg(F.count(F.lit(1)).alias("n"))
    duplicates = per_code.where(c("n") > 1).select("student_code", F.lit("student_code_unique").alias("failed_check"))
    gold_codes = per_code.select("student_code", F.lit(True).alias("_in_gold"))
    silver_codes = lead_codes.select("student_code", F.lit(True).alias("_in_leads")).distinct()
    mismatched = gold_codes.join(silver_codes, "student_code", "full_outer").where(
        c("_in_gold").isNull() | c("_in_leads").isNull()
    ).select("student_code", F.lit("codes_match_leads_silver").alias("failed_check"))
    return _union_all([row_failures, duplicates, mismatched]).distinct()


def gold_invariant_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every (student_code, check) that the Gold profile fails; empty when correct."""
    use_utc(spark)
    leads = clean_leads(read_raw(spark, raw_root, "leads"))
    learning = clean_learning(read_raw(spark, raw_root, "learning"))
    sales = clean_sales(read_raw(spark, raw_root, "sales"))
    gold = build_student_360(leads, learning, sales)
    return invariant_failures(gold, leads)

