"""Reference SQL (DuckDB dialect) for the data-quality queries and for the jobs
whose output equals a Silver or Gold table or its row counts."""

from edusignal.plans.gold_sql import GOLD_CTES_SQL
from edusignal.plans.silver_sql import SILVER_CTES_SQL, duration_sql, strict_time_sql, valid_code_sql

DATASET_ROW_COUNTS_SQL = GOLD_CTES_SQL + """
SELECT 'raw' AS layer, 'leads' AS dataset, (SELECT count(*) FROM leads_raw) AS row_count
UNION ALL SELECT 'raw', 'learning', (SELECT count(*) FROM learning_activity_raw)
UNION ALL SELECT 'raw', 'sales', (SELECT count(*) FROM sales_raw)
UNION ALL SELECT 'silver', 'leads', (SELECT count(*) FROM leads_silver)
UNION ALL SELECT 'silver', 'learning', (SELECT count(*) FROM learning_silver)
UNION ALL SELECT 'silver', 'sales', (SELECT count(*) FROM sales_silver)
UNION ALL SELECT 'gold', 'student_360', (SELECT count(*) FROM student_360)"""

MISSING_KEY_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE student_code IS NULL OR trim(student_code, ' ') = '') AS missing_student_code_rows,
       count(*) AS total_rows
FROM leads_raw"""

ACTIVITY_DEFECT_PROFILE_SQL = f"""
SELECT count(*) FILTER (WHERE student_code IS NULL OR trim(student_code, ' ') = '') AS missing_student_code_rows,
       count(*) FILTER (WHERE event_time IS NULL) AS missing_event_time_rows,
       count(*) FILTER (WHERE {duration_sql('duration_minutes')} < 0) AS negative_duration_rows
FROM learning_activity_raw"""

DUPLICATE_KEY_COUNTS_SQL = SILVER_CTES_SQL + """
SELECT 'sales_raw' AS table_name, 'order_id' AS key_column,
       (SELECT count(*) FROM (SELECT order_id FROM sales_raw GROUP BY order_id HAVING count(*) > 1))
           AS duplicated_values
UNION ALL
SELECT 'leads_silver', 'student_code',
       (SELECT count(*) FROM (SELECT student_code FROM leads_silver GROUP BY student_code HAVING count(*) > 1))"""

DISTINCT_VALUES_SQL = SILVER_CTES_SQL + """
SELECT DISTINCT * FROM (
    SELECT 'source_channel' AS column_name, 'raw' AS stage, source_channel AS value FROM leads_raw
    UNION ALL SELECT 'source_channel', 'raw_lower', lower(source_channel) FROM leads_raw
    UNION ALL SELECT 'source_channel', 'silver', source_channel FROM leads_silver
    UNION ALL SELECT 'event_name', 'raw', event_name FROM learning_activity_raw
    UNION ALL SELECT 'event_name', 'raw_lower', lower(event_name) FROM learning_activity_raw
    UNION ALL SELECT 'event_name', 'silver', event_name FROM learning_silver
    UNION ALL SELECT 'payment_status', 'raw', payment_status FROM sales_raw
    UNION ALL SELECT 'payment_status', 'raw_lower', lower(payment_status) FROM sales_raw
    UNION ALL SELECT 'payment_status', 'silver', payment_status FROM sales_silver
)"""

EVENT_TIME_RANGE_SQL = SILVER_CTES_SQL + """
SELECT min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events
FROM learning_silver"""

ORDERED_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY student_code ASC NULLS FIRST, student_name ASC NULLS FIRST,
                               mobile_phone ASC NULLS FIRST, school_name ASC NULLS FIRST, grade ASC NULLS FIRST,
                               lead_created_at ASC NULLS FIRST, source_channel ASC NULLS FIRST) AS INTEGER)
           AS position,
       student_code, student_name, mobile_phone, school_name, grade, lead_created_at, source_channel
FROM leads_raw WHERE student_code IS NOT NULL
QUALIFY position <= 2000"""

def learning_reason_sql(code: str, time: str, duration: str) -> str:
    return f"""CASE WHEN NOT {valid_code_sql(code)} THEN 'invalid_student_code'
                WHEN {time} IS NULL THEN 'invalid_event_time'
                WHEN NOT COALESCE({duration} >= 0, false) THEN 'invalid_duration' END"""


_LEARNING_REASON = learning_reason_sql("student_code", "event_time", "duration_minutes")

_SALES_REASON = f"""CASE WHEN NOT {valid_code_sql("trim(student_code, ' ')")} THEN 'invalid_student_code'
                WHEN NOT {valid_code_sql("trim(order_id, ' ')", 'ORD', 9)} THEN 'invalid_order_id'
                WHEN NOT COALESCE(payment_status IN ('success', 'completed', 'paid', 'complete'), false)
                    THEN 'unsuccessful_payment' END"""

REJECTED_ROWS_REPORT_SQL = SILVER_CTES_SQL + f""",
lead_counts AS (
    SELECT count(*) FILTER (WHERE NOT {valid_code_sql('student_code')}) AS invalid,
           count(*) FILTER (WHERE {valid_code_sql('student_code')}) AS valid,
           (SELECT count(*) FROM leads_silver) AS kept
    FROM leads_typed
),
all_rows AS (
    SELECT 'leads' AS dataset, 'invalid_student_code' AS reason, invalid AS rows FROM lead_counts
    UNION ALL SELECT 'leads', 'superseded', valid - kept FROM lead_counts
    UNION ALL SELECT 'leads', 'kept', kept FROM lead_counts
    UNION ALL SELECT 'learning', COALESCE({_LEARNING_REASON}, 'kept'), count(*) FROM learning_typed GROUP BY 2
    UNION ALL SELECT 'sales', COALESCE({_SALES_REASON}, 'kept'), count(*) FROM sales_raw GROUP BY 2
)
SELECT dataset, reason, CAST(rows AS BIGINT) AS rows FROM all_rows WHERE rows > 0"""

_RAW_LEARNING_REASON = learning_reason_sql("t_code", "t_time", "t_duration")

LEARNING_QUARANTINE_SQL = f"""
SELECT student_code, event_time, event_name, subject, chapter, duration_minutes, platform, reason
FROM (SELECT *, {_RAW_LEARNING_REASON} AS reason
      FROM (SELECT *, trim(student_code, ' ') AS t_code,
                   {strict_time_sql('event_time', '%m/%d/%Y %H:%M')} AS t_time,
                   {duration_sql('duration_minutes')} AS t_duration
            FROM learning_activity_raw))
WHERE reason IS NOT NULL"""

INVALID_KEY_VALUES_SQL = f"""
SELECT table_name, raw_value, count(*) AS rows FROM (
    SELECT 'leads_raw' AS table_name, student_code AS raw_value FROM leads_raw
    UNION ALL SELECT 'learning_activity_raw', student_code FROM learning_activity_raw
    UNION ALL SELECT 'sales_raw', student_code FROM sales_raw
) WHERE NOT {valid_code_sql("trim(raw_value, ' ')")}
GROUP BY table_name, raw_value"""

GOLD_INVARIANT_CHECK_SQL = GOLD_CTES_SQL + """,
failures AS (
    SELECT student_code, 'window_counts_ordered' AS failed_check FROM student_360
        WHERE NOT (events_last_7d <= events_last_30d AND events_last_30d <= total_learning_events)
    UNION ALL SELECT student_code, 'quiz_within_events' FROM student_360
        WHERE NOT (quiz_submit_events <= total_learning_events)
    UNION ALL SELECT student_code, 'paying_flag_matches_orders' FROM student_360
        WHERE is_paying_student IS DISTINCT FROM (total_paid_orders > 0)
    UNION ALL SELECT student_code, 'purchase_times_ordered' FROM student_360
        WHERE first_purchase_at > last_purchase_at
    UNION ALL SELECT student_code, 'score_multiple_of_5_in_range' FROM student_360
        WHERE NOT (lead_priority_score % 5 = 0 AND lead_priority_score BETWEEN 0 AND 75)
    UNION ALL SELECT student_code, 'student_code_unique' FROM student_360
        GROUP BY student_code HAVING count(*) > 1
    UNION ALL SELECT student_code, 'codes_match_leads_silver' FROM (
        SELECT student_code FROM student_360 EXCEPT SELECT student_code FROM leads_silver)
)
SELECT DISTINCT student_code, failed_check FROM failures"""

SHARED_PHONE_STUDENT_GROUPS_SQL = SILVER_CTES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
links AS (
    SELECT DISTINCT student_code, mobile_phone AS phone FROM leads_valid WHERE mobile_phone IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.student_code AS src, b.student_code AS dst FROM links a JOIN links b ON a.phone = b.phone
),
reach(src, dst) AS (
    SELECT src, dst FROM pairs
    UNION
    SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
),
components AS (
    SELECT src AS student_code, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src
)
SELECT student_code, group_id, group_size FROM components WHERE group_size >= 2"""

# Silver row counts per dataset, as the refresh jobs report them.
SILVER_LAYER_REFRESH_SQL = SILVER_CTES_SQL + """
SELECT 'leads' AS dataset, (SELECT count(*) FROM leads_silver) AS rows_written
UNION ALL SELECT 'learning', (SELECT count(*) FROM learning_silver)
UNION ALL SELECT 'sales', (SELECT count(*) FROM sales_silver)"""

SILVER_CSV_EXPORT_SQL = SILVER_CTES_SQL + """
SELECT 'leads' AS dataset, (SELECT count(*) FROM leads_silver) AS rows_exported
UNION ALL SELECT 'learning', (SELECT count(*) FROM learning_silver)
UNION ALL SELECT 'sales', (SELECT count(*) FROM sales_silver)"""

FULL_REFRESH_SQL = GOLD_CTES_SQL + """
SELECT 'leads' AS table_name, (SELECT count(*) FROM leads_silver) AS rows_written
UNION ALL SELECT 'learning_activity', (SELECT count(*) FROM learning_silver)
UNION ALL SELECT 'sales', (SELECT count(*) FROM sales_silver)
UNION ALL SELECT 'student_360', (SELECT count(*) FROM student_360)"""

RAW_SCAN_BY_HEADER_SQL = """
SELECT NULLIF(student_code, '') AS student_code, NULLIF(student_name, '') AS student_name,
       NULLIF(mobile_phone, '') AS mobile_phone, NULLIF(school_name, '') AS school_name,
       NULLIF(grade, '') AS grade, NULLIF(lead_created_at, '') AS lead_created_at,
       NULLIF(source_channel, '') AS source_channel
FROM leads_raw"""

HOURLY_EVENT_COUNTS_SQL = SILVER_CTES_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, count(DISTINCT student_code) AS students
FROM learning_silver GROUP BY 1, 2"""

FIRST_ARRIVING_ORDERS_SQL = SILVER_CTES_SQL.replace(
    "FROM sales_raw\n    WHERE", "FROM (SELECT *, row_number() OVER () AS arrival FROM sales_raw)\n    WHERE"
).replace("'success' AS payment_status\n", "'success' AS payment_status, arrival\n") + """
SELECT student_code, order_id, order_date, product_name, product_type, amount, payment_status
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival) AS rn FROM sales_silver)
WHERE rn = 1"""
