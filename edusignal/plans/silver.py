"""Silver: typed, validated tables cleaned from the raw exports.

* leads: one row per valid student code, the latest lead winning;
* learning: one row per usable event (valid code, readable time, usable duration);
* sales: one row per successful payment with valid keys, trial amounts zeroed.

Cleaning is a projection and a filter (plus one window for leads), so it runs in
one pass over the raw files with no shuffle except the leads window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import (
    EVENT_SLASH_FORMAT,
    LEAD_SLASH_FORMAT,
    categorize_channel,
    is_valid_order_id,
    is_valid_student_code,
    normalize_event_name,
    normalize_phone,
    parse_amount,
    parse_duration_minutes,
    parse_lenient_timestamp,
    parse_strict_timestamp,
    trim_spaces,
)
from edusignal.operators.ordering import first_per_key, tie_break_order
from edusignal.session import use_utc
from edusignal.sources.raw import read_raw

LEADS_COLUMNS = (
    "student_code", "student_name", "mobile_phone", "school_name", "grade",
    "lead_created_at", "source_channel",
)
LEARNING_COLUMNS = (
    "student_code", "event_time", "event_name", "subject", "chapter",
    "duration_minutes", "platform",
)
SALES_COLUMNS = (
    "student_code", "order_id", "order_date", "product_name", "product_type",
    "amount", "payment_status",
)

# Payment statuses that mean a successful payment, compared exactly.
SUCCESS_STATUSES = ("success", "completed", "paid", "complete")
SUCCESS_LABEL = "success"
TRIAL_TYPE = "trial_course"


# ---------------------------------------------------------------- leads

def typed_leads(raw: DataFrame) -> DataFrame:
    """Every raw lead row with cleaned columns (no filter, no dedup)."""
    return raw.select(
        trim_spaces("student_code").alias("student_code"),
        F.col("student_name"),
        normalize_phone("mobile_phone").alias("mobile_phone"),
        F.col("school_name"),
        F.col("grade"),
        parse_strict_timestamp("lead_created_at", LEAD_SLASH_FORMAT).alias("lead_created_at"),
        categorize_channel("source_channel").alias("source_channel"),
    )


def latest_lead_order() -> list[Column]:
    """Latest time first (NULL times last), then the other cleaned columns ascending."""
    return tie_break_order(
        [F.col("lead_created_at").desc_nulls_last()],
        ["student_name", "mobile_phone", "school_name", "grade", "source_channel"],
    )


def first_lead_order() -> list[Column]:
    """Earliest time first (NULL times last), then the other cleaned columns ascending."""
    return tie_break_order(
        [F.col("lead_created_at").asc_nulls_last()],
        ["student_name", "mobile_phone", "school_name", "grade", "source_channel"],
    )


def valid_leads(raw: DataFrame) -> DataFrame:
    typed = typed_leads(raw)
    return typed.where(is_valid_student_code("student_code"))


def latest_leads(cleaned: DataFrame) -> DataFrame:
    """One row per student: the latest cleaned lead. Fields are never filled from
    older rows."""
    return first_per_key(cleaned, "student_code", latest_lead_order()).select(*LEADS_COLUMNS)


def clean_leads(raw: DataFrame) -> DataFrame:
    return latest_leads(valid_leads(raw))


# ---------------------------------------------------------------- learning

def typed_learning(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned learning columns; ``extra`` raw columns are carried through unchanged."""
    return raw.select(
        trim_spaces("student_code").alias("student_code"),
        parse_strict_timestamp("event_time", EVENT_SLASH_FORMAT).alias("event_time"),
        normalize_event_name("event_name").alias("event_name"),
        F.col("subject"),
        F.col("chapter"),
        parse_duration_minutes("duration_minutes").alias("duration_minutes"),
        F.col("platform"),
        *extra,
    )


def learning_keep_condition() -> Column:
    return (
        is_valid_student_code("student_code")
        & F.col("event_time").isNotNull()
        & F.coalesce(F.col("duration_minutes") >= 0, F.lit(False))
    )


def clean_learning(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned learning events as a filter plus a projection.

    Spark pushes the filter below the projection, so the parsing rules run once in
    the filter and again in the projection, but unused columns are pruned from the
    scan. This is the right form when the events feed rollups that need only a few
    columns.
    """
    return typed_learning(raw, extra).where(learning_keep_condition())


def clean_learning_rows(raw: DataFrame, columns: Sequence[str] = LEARNING_COLUMNS) -> DataFrame:
    """Cleaned learning events with the given Silver columns, parsing each row once.

    The row is typed once and emitted zero or one times by a generator, so the
    parsing rules are not evaluated a second time for the filter. It reads the raw
    columns of all ``columns``, even those that a later step drops: it is the form for
    writing whole Silver rows, and for jobs that name the columns they need.
    """
    typed = typed_learning(raw)
    row = F.struct(*[F.col(c) for c in columns])
    return typed.select(F.inline(F.when(learning_keep_condition(), F.array(row)).otherwise(F.array())))


# ---------------------------------------------------------------- sales

def sales_keys_valid(raw: DataFrame) -> Column:
    return is_valid_student_code(trim_spaces(raw["student_code"])) & is_valid_order_id(
        trim_spaces(raw["order_id"])
    )


def successful_payment(status: Column, case_insensitive: bool = False) -> Column:
    value = F.lower(F.trim(status)) if case_insensitive else status
    return F.coalesce(value.isin(*SUCCESS_STATUSES), F.lit(False))


def zero_trial_amount(amount: Column, product_type: Column) -> Column:
    return F.when(product_type == F.lit(TRIAL_TYPE), F.lit(0).cast("decimal(12,2)")).otherwise(amount)


def typed_sales(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned sales columns; ``extra`` raw columns are carried through unchanged."""
    return raw.select(
        trim_spaces("student_code").alias("student_code"),
        trim_spaces("order_id").alias("order_id"),
        parse_lenient_timestamp("order_date").alias("order_date"),
        F.col("product_name"),
        F.col("product_type"),
        zero_trial_amount(parse_amount("amount"), F.col("product_type")).alias("amount"),
        F.lit(SUCCESS_LABEL).alias("payment_status"),
        *extra,
    )


def clean_sales(raw: DataFrame, case_insensitive_status: bool = False,
                extra: tuple[str, ...] = ()) -> DataFrame:
    kept = raw.where(
        sales_keys_valid(raw) & successful_payment(F.col("payment_status"), case_insensitive_status)
    )
    return typed_sales(kept, extra)


# ---------------------------------------------------------------- queries

def leads_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver leads: one cleaned row per valid student code, the latest lead kept."""
    use_utc(spark)
    return clean_leads(read_raw(spark, raw_root, "leads"))


def learning_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver learning events: valid code, readable time, usable duration."""
    use_utc(spark)
    return clean_learning_rows(read_raw(spark, raw_root, "learning"))


def sales_silver(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver sales: valid keys, exact successful statuses, trial amounts zeroed."""
    use_utc(spark)
    return clean_sales(read_raw(spark, raw_root, "sales"))


def case_insensitive_payment_filter(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver sales that also accept successful statuses in other case or padded."""
    use_utc(spark)
    return clean_sales(read_raw(spark, raw_root, "sales"), case_insensitive_status=True)


def key_format_filter(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw sales rows whose trimmed student code and order id have the valid shape,
    keys trimmed and the other columns left as raw text."""
    raw = read_raw(spark, raw_root, "sales")
    return raw.where(sales_keys_valid(raw)).select(
        trim_spaces("student_code").alias("student_code"),
        trim_spaces("order_id").alias("order_id"),
        *[c for c in SALES_COLUMNS if c not in ("student_code", "order_id")],
    )


def exclude_trials(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver sales rows that count as paid orders (not trial_course, type present)."""
    from edusignal.operators.rollups import paid_orders

    return paid_orders(sales_silver(spark, raw_root))


def silver_tables(spark: SparkSession, raw_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three Silver tables (leads, learning, sales) from raw Parquet, as inputs of
    further jobs: learning in its prunable form, so later steps read only the raw
    columns they use."""
    use_utc(spark)
    return (
        clean_leads(read_raw(spark, raw_root, "leads")),
        clean_learning(read_raw(spark, raw_root, "learning")),
        clean_sales(read_raw(spark, raw_root, "sales")),
    )
