"""Every query that has reference SQL gives the same rows and column names as that
SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from edusignal.plans import (
    buying,
    buying_sql,
    corrections,
    corrections_sql,
    gold,
    gold_sql,
    insights,
    insights_sql,
    journeys,
    journeys_sql,
    mappings,
    mappings_sql,
    quality,
    quality_sql,
    refresh,
    reports,
    reports_sql,
    silver,
    silver_sql,
    steps,
    steps_sql,
)

CASES = {
    "leads_silver": (silver.leads_silver, silver_sql.LEADS_SILVER_SQL),
    "learning_silver": (silver.learning_silver, silver_sql.LEARNING_SILVER_SQL),
    "sales_silver": (silver.sales_silver, silver_sql.SALES_SILVER_SQL),
    "exclude_trials": (silver.exclude_trials, silver_sql.EXCLUDE_TRIALS_SQL),
    "key_format_filter": (silver.key_format_filter, mappings_sql.KEY_FORMAT_FILTER_SQL),
    "case_insensitive_payment_filter": (silver.case_insensitive_payment_filter,
                                        mappings_sql.CASE_INSENSITIVE_PAYMENT_FILTER_SQL),
    "student_360": (gold.student_360, gold_sql.STUDENT_360_SQL),
    "student_360_at_anchor": (gold.student_360_at_anchor, gold_sql.STUDENT_360_AT_ANCHOR_SQL),
    "priority_score_breakdown": (gold.priority_score_breakdown, gold_sql.PRIORITY_SCORE_BREAKDOWN_SQL),
    "activity_anchor": (gold.activity_anchor, gold_sql.ACTIVITY_ANCHOR_SQL),
    "lifetime_activity": (gold.lifetime_activity, gold_sql.LIFETIME_ACTIVITY_SQL),
    "trailing_activity_counts": (gold.trailing_activity_counts, gold_sql.TRAILING_ACTIVITY_COUNTS_SQL),
    "quiz_submit_counts": (gold.quiz_submit_counts, gold_sql.QUIZ_SUBMIT_COUNTS_SQL),
    "engagement_rollup": (gold.engagement_rollup, gold_sql.ENGAGEMENT_ROLLUP_SQL),
    "revenue_rollup": (gold.revenue_rollup, gold_sql.REVENUE_ROLLUP_SQL),
    "trimmed_quiz_submit_counts": (gold.trimmed_quiz_submit_counts, gold_sql.TRIMMED_QUIZ_SUBMIT_COUNTS_SQL),
    "deduplicated_revenue_rollup": (gold.deduplicated_revenue_rollup, gold_sql.DEDUPLICATED_REVENUE_ROLLUP_SQL),
    "normalize_phones": (mappings.normalize_phones, mappings_sql.NORMALIZE_PHONES_SQL),
    "categorize_channels": (mappings.categorize_channels, mappings_sql.CATEGORIZE_CHANNELS_SQL),
    "normalize_event_names": (mappings.normalize_event_names, mappings_sql.NORMALIZE_EVENT_NAMES_SQL),
    "parse_lead_timestamps": (mappings.parse_lead_timestamps, mappings_sql.PARSE_LEAD_TIMESTAMPS_SQL),
    "parse_event_timestamps": (mappings.parse_event_timestamps, mappings_sql.PARSE_EVENT_TIMESTAMPS_SQL),
    "canonical_timestamp_text": (mappings.canonical_timestamp_texts, mappings_sql.CANONICAL_TIMESTAMP_TEXT_SQL),
    "parse_order_dates": (mappings.parse_order_dates, mappings_sql.PARSE_ORDER_DATES_SQL),
    "cast_durations": (mappings.cast_durations, mappings_sql.CAST_DURATIONS_SQL),
    "cast_amounts": (mappings.cast_amounts, mappings_sql.CAST_AMOUNTS_SQL),
    "safe_numeric_casts": (mappings.safe_numeric_casts, mappings_sql.SAFE_NUMERIC_CASTS_SQL),
    "payment_status_filter": (mappings.payment_status_filter, mappings_sql.PAYMENT_STATUS_FILTER_SQL),
    "zero_trial_amounts": (mappings.zero_trial_amounts, mappings_sql.ZERO_TRIAL_AMOUNTS_SQL),
    "dataset_row_counts": (quality.dataset_row_counts, quality_sql.DATASET_ROW_COUNTS_SQL),
    "missing_key_profile": (quality.missing_key_profile, quality_sql.MISSING_KEY_PROFILE_SQL),
    "activity_defect_profile": (quality.activity_defect_profile, quality_sql.ACTIVITY_DEFECT_PROFILE_SQL),
    "duplicate_key_counts": (quality.duplicate_key_counts, quality_sql.DUPLICATE_KEY_COUNTS_SQL),
    "distinct_values": (quality.distinct_values, quality_sql.DISTINCT_VALUES_SQL),
    "event_time_range": (quality.event_time_range, quality_sql.EVENT_TIME_RANGE_SQL),
    "ordered_preview": (quality.ordered_preview, quality_sql.ORDERED_PREVIEW_SQL),
    "rejected_rows_report": (quality.rejected_rows_report, quality_sql.REJECTED_ROWS_REPORT_SQL),
    "invalid_key_values": (quality.invalid_key_values, quality_sql.INVALID_KEY_VALUES_SQL),
    "orphan_activity_report": (quality.orphan_activity_report, reports_sql.ORPHAN_ACTIVITY_REPORT_SQL),
    "gold_invariant_check": (quality.gold_invariant_check, quality_sql.GOLD_INVARIANT_CHECK_SQL),
    "channel_conversion": (reports.channel_conversion, reports_sql.CHANNEL_CONVERSION_SQL),
    "school_summary": (reports.school_summary, reports_sql.SCHOOL_SUMMARY_SQL),
    "segment_band_summary": (reports.segment_band_summary, reports_sql.SEGMENT_BAND_SUMMARY_SQL),
    "lead_to_first_purchase_days": (reports.lead_to_first_purchase_days,
                                    reports_sql.LEAD_TO_FIRST_PURCHASE_DAYS_SQL),
    "top_priority_leads_per_school": (reports.top_priority_leads_per_school,
                                      reports_sql.TOP_PRIORITY_LEADS_PER_SCHOOL_SQL),
    "paying_inactive_students": (reports.paying_inactive_students, reports_sql.PAYING_INACTIVE_STUDENTS_SQL),
    "daily_active_students": (reports.daily_active_students, reports_sql.DAILY_ACTIVE_STUDENTS_SQL),
    "rolling_7d_active_students": (reports.rolling_7d_active_students, reports_sql.ROLLING_7D_ACTIVE_STUDENTS_SQL),
    "subject_engagement": (reports.subject_engagement, reports_sql.SUBJECT_ENGAGEMENT_SQL),
    "platform_monthly_mix": (reports.platform_monthly_mix, reports_sql.PLATFORM_MONTHLY_MIX_SQL),
    "hourly_activity_heatmap": (reports.hourly_activity_heatmap, reports_sql.HOURLY_ACTIVITY_HEATMAP_SQL),
    "weekly_lead_cohort_activity": (reports.weekly_lead_cohort_activity,
                                    reports_sql.WEEKLY_LEAD_COHORT_ACTIVITY_SQL),
    "longest_activity_streak": (reports.longest_activity_streak, reports_sql.LONGEST_ACTIVITY_STREAK_SQL),
    "student_sessions": (reports.student_sessions, reports_sql.STUDENT_SESSIONS_SQL),
    "heavy_activity_accounts": (reports.heavy_activity_accounts, reports_sql.HEAVY_ACTIVITY_ACCOUNTS_SQL),
    "monthly_revenue_by_product_type": (reports.monthly_revenue_by_product_type,
                                        reports_sql.MONTHLY_REVENUE_BY_PRODUCT_TYPE_SQL),
    "daily_revenue_running_total": (reports.daily_revenue_running_total,
                                    reports_sql.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    "first_touch_channel_revenue": (reports.first_touch_channel_revenue,
                                    reports_sql.FIRST_TOUCH_CHANNEL_REVENUE_SQL),
    "student_timeline": (reports.student_timeline, reports_sql.STUDENT_TIMELINE_SQL),
    "shared_phone_student_groups": (reports.shared_phone_student_groups,
                                    quality_sql.SHARED_PHONE_STUDENT_GROUPS_SQL),
    "learning_quarantine": (refresh.learning_quarantine, quality_sql.LEARNING_QUARANTINE_SQL),
    "silver_layer_refresh": (refresh.silver_layer_refresh, quality_sql.SILVER_LAYER_REFRESH_SQL),
    "silver_csv_export": (refresh.silver_csv_export, quality_sql.SILVER_CSV_EXPORT_SQL),
    "full_refresh": (refresh.full_refresh, quality_sql.FULL_REFRESH_SQL),
    "leads_silver_refresh": (refresh.leads_silver_refresh, silver_sql.LEADS_SILVER_SQL),
    "learning_silver_refresh": (refresh.learning_silver_refresh, silver_sql.LEARNING_SILVER_SQL),
    "sales_silver_refresh": (refresh.sales_silver_refresh, silver_sql.SALES_SILVER_SQL),
    "student_360_gold_refresh": (refresh.student_360_gold_refresh, gold_sql.STUDENT_360_SQL),
    "trim_keys": (steps.trim_keys, steps_sql.TRIM_KEYS_SQL),
    "parse_timestamps": (steps.parse_timestamps, steps_sql.PARSE_TIMESTAMPS_SQL),
    "required_value_filter": (steps.required_value_filter, steps_sql.REQUIRED_VALUE_FILTER_SQL),
    "non_negative_filter": (steps.non_negative_filter, steps_sql.NON_NEGATIVE_FILTER_SQL),
    "join_engagement": (steps.join_engagement, steps_sql.JOIN_ENGAGEMENT_SQL),
    "join_revenue": (steps.join_revenue, steps_sql.JOIN_REVENUE_SQL),
    "fill_missing_metrics": (steps.fill_missing_metrics, steps_sql.FILL_MISSING_METRICS_SQL),
    "engagement_segment": (steps.engagement_segment, steps_sql.ENGAGEMENT_SEGMENT_SQL),
    "paying_flag": (steps.paying_flag, steps_sql.PAYING_FLAG_SQL),
    "lead_age": (steps.lead_age, steps_sql.LEAD_AGE_SQL),
    "risk_flag": (steps.risk_flag, steps_sql.RISK_FLAG_SQL),
    "priority_score": (steps.priority_score, steps_sql.PRIORITY_SCORE_SQL),
    "priority_band": (steps.priority_band, steps_sql.PRIORITY_BAND_SQL),
    "lead_source_data_quality": (insights.lead_source_data_quality, insights_sql.LEAD_SOURCE_DATA_QUALITY_SQL),
    "repeat_purchase_rate": (insights.repeat_purchase_rate, insights_sql.REPEAT_PURCHASE_RATE_SQL),
    "weekly_session_summary": (insights.weekly_session_summary, insights_sql.WEEKLY_SESSION_SUMMARY_SQL),
    "quarantine_replay": (corrections.quarantine_replay, corrections_sql.QUARANTINE_REPLAY_SQL),
    "lead_history": (journeys.lead_history, journeys_sql.LEAD_HISTORY_SQL),
    "lead_to_first_activity_days": (journeys.lead_to_first_activity_days, journeys_sql.LEAD_TO_FIRST_ACTIVITY_DAYS_SQL),
    "trial_to_paid_conversion": (journeys.trial_to_paid_conversion, journeys_sql.TRIAL_TO_PAID_CONVERSION_SQL),
    "order_outcomes": (journeys.order_outcomes, journeys_sql.ORDER_OUTCOMES_SQL),
    "purchase_activity_change": (journeys.purchase_activity_change, journeys_sql.PURCHASE_ACTIVITY_CHANGE_SQL),
    "cohort_lifetime_value": (journeys.cohort_lifetime_value, journeys_sql.COHORT_LIFETIME_VALUE_SQL),
    "monthly_student_snapshots": (journeys.monthly_student_snapshots, journeys_sql.MONTHLY_STUDENT_SNAPSHOTS_SQL),
    "course_recommendations": (journeys.course_recommendations, journeys_sql.COURSE_RECOMMENDATIONS_SQL),
    "payment_last_activity": (buying.payment_last_activity, buying_sql.PAYMENT_LAST_ACTIVITY_SQL),
    "revenue_subtotals": (buying.revenue_subtotals, buying_sql.REVENUE_SUBTOTALS_SQL),
    "first_purchase_curve": (buying.first_purchase_curve, buying_sql.FIRST_PURCHASE_CURVE_SQL),
    "study_path_to_purchase": (buying.study_path_to_purchase, buying_sql.STUDY_PATH_TO_PURCHASE_SQL),
    "peak_study_load": (buying.peak_study_load, buying_sql.PEAK_STUDY_LOAD_SQL),
    "ordered_learning_events": (journeys.ordered_learning_events, journeys_sql.ORDERED_LEARNING_EVENTS_SQL),
}

# Spark type -> DuckDB type name, for schema comparison.
TYPE_NAMES = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP", "date": "DATE",
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _duck(data: str):
    con = duckdb.connect()
    for t in ("leads_raw", "learning_activity_raw", "sales_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    path = str(data_dir / request.param)
    return path, _duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    query, sql = CASES[name]
    df = query(spark, path)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert df.columns == names
    assert got == want
    duck_types = [str(d[1]).upper() for d in res.description]
    for field, duck_type in zip(df.schema.fields, duck_types):
        spark_type = field.dataType.simpleString()
        expected = TYPE_NAMES.get(spark_type, spark_type.upper())
        assert duck_type == expected, (field.name, spark_type, duck_type)


def test_sessions_are_exact_instants(spark):
    # made-up events 30 minutes apart stay one session; 30 minutes and 1 second split
    base = dt.datetime(2024, 5, 1, 8, 0, 0)
    rows = [("STU000001", base + dt.timedelta(minutes=30 * i), 1) for i in range(4)]
    rows.append(("STU000001", base + dt.timedelta(minutes=120, seconds=1801), 1))
    from edusignal.operators.sessions import gap_sessions

    df = spark.createDataFrame(rows, "student_code string, event_time timestamp, duration_minutes int")
    got = sorted((r["events"], r["session_start"]) for r in gap_sessions(df).collect())
    assert got == [(1, base + dt.timedelta(minutes=120, seconds=1801)), (4, base)]
