"""Reference SQL (DuckDB dialect) for the single-step queries."""

from edusignal.plans.gold_sql import GOLD_CTES_SQL
from edusignal.plans.silver_sql import SILVER_CTES_SQL, strict_time_sql

TRIM_KEYS_SQL = """
SELECT table_name, key_column, raw_value, trim(raw_value, ' ') AS trimmed_value, count(*) AS rows FROM (
    SELECT 'leads_raw' AS table_name, 'student_code' AS key_column, student_code AS raw_value FROM leads_raw
    UNION ALL SELECT 'learning_activity_raw', 'student_code', student_code FROM learning_activity_raw
    UNION ALL SELECT 'sales_raw', 'student_code', student_code FROM sales_raw
    UNION ALL SELECT 'sales_raw', 'order_id', order_id FROM sales_raw
) GROUP BY table_name, key_column, raw_value"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT 'leads' AS dataset, raw_value, {strict_time_sql('raw_value', '%d/%m/%Y %H:%M')} AS parsed
FROM (SELECT DISTINCT lead_created_at AS raw_value FROM leads_raw)
UNION ALL
SELECT 'learning', raw_value, {strict_time_sql('raw_value', '%m/%d/%Y %H:%M')}
FROM (SELECT DISTINCT event_time AS raw_value FROM learning_activity_raw)"""

_TYPED = "student_code, event_time, event_name, subject, chapter, duration_minutes, platform"
REQUIRED_VALUE_FILTER_SQL = SILVER_CTES_SQL + f"SELECT {_TYPED} FROM learning_typed WHERE event_time IS NOT NULL"
NON_NEGATIVE_FILTER_SQL = SILVER_CTES_SQL + f"SELECT {_TYPED} FROM learning_typed WHERE duration_minutes >= 0"

_LEADS = "l.student_code, l.student_name, l.mobile_phone, l.school_name, l.grade, l.lead_created_at, l.source_channel"
_ENGAGEMENT = ("e.total_learning_events, e.total_learning_minutes, e.events_last_7d, e.events_last_30d, "
               "e.quiz_submit_events")
JOIN_ENGAGEMENT_SQL = GOLD_CTES_SQL + f"""
SELECT {_LEADS}, {_ENGAGEMENT}
FROM leads_silver l LEFT JOIN engagement e ON e.student_code = l.student_code"""
JOIN_REVENUE_SQL = GOLD_CTES_SQL + f"""
SELECT {_LEADS}, {_ENGAGEMENT},
       r.total_paid_orders, r.total_revenue, r.first_purchase_at, r.last_purchase_at
FROM leads_silver l LEFT JOIN engagement e ON e.student_code = l.student_code
LEFT JOIN revenue r ON r.student_code = l.student_code"""
FILL_MISSING_METRICS_SQL = GOLD_CTES_SQL + "SELECT * FROM profile"

ENGAGEMENT_SEGMENT_SQL = GOLD_CTES_SQL + (
    "SELECT student_code, events_last_7d, events_last_30d, engagement_segment FROM student_360")
PAYING_FLAG_SQL = GOLD_CTES_SQL + "SELECT student_code, total_paid_orders, is_paying_student FROM student_360"
LEAD_AGE_SQL = GOLD_CTES_SQL + "SELECT student_code, lead_created_at, lead_age_days FROM student_360"
RISK_FLAG_SQL = GOLD_CTES_SQL + (
    "SELECT student_code, engagement_segment, lead_age_days, risk_flag FROM student_360")
PRIORITY_SCORE_SQL = GOLD_CTES_SQL + "SELECT student_code, lead_priority_score FROM student_360"
PRIORITY_BAND_SQL = GOLD_CTES_SQL + (
    "SELECT student_code, lead_priority_score, lead_priority_band FROM student_360")
