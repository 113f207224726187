"""Reference SQL (DuckDB dialect) for the further domain reports."""

from edusignal.plans.reports_sql import STUDENT_SESSIONS_SQL
from edusignal.plans.silver_sql import SILVER_CTES_SQL, channel_sql, phone_sql, strict_time_sql, valid_code_sql

LEAD_SOURCE_DATA_QUALITY_SQL = f"""
SELECT source_channel, count(*) AS rows,
       count(*) FILTER (WHERE valid_code) AS valid_code_rows,
       count(*) FILTER (WHERE valid_phone) AS valid_phone_rows,
       count(*) FILTER (WHERE valid_time) AS valid_time_rows,
       count(*) FILTER (WHERE valid_code AND valid_phone AND valid_time) AS complete_rows,
       CAST(count(*) FILTER (WHERE valid_code AND valid_phone AND valid_time) AS DOUBLE) / count(*) AS complete_share
FROM (
    SELECT {channel_sql('source_channel')} AS source_channel,
           {valid_code_sql("trim(student_code, ' ')")} AS valid_code,
           {phone_sql('mobile_phone')} IS NOT NULL AS valid_phone,
           {strict_time_sql('lead_created_at', '%d/%m/%Y %H:%M')} IS NOT NULL AS valid_time
    FROM leads_raw)
GROUP BY source_channel"""

REPEAT_PURCHASE_RATE_SQL = SILVER_CTES_SQL + """,
dated AS (SELECT * FROM paid_orders WHERE order_date IS NOT NULL),
firsts AS (
    SELECT student_code, order_id AS first_order_id, order_date AS first_at, product_type AS first_product_type
    FROM (SELECT *, row_number() OVER (PARTITION BY student_code
                                       ORDER BY order_date, order_id, product_type, amount NULLS LAST,
                                                product_name NULLS LAST) AS rn FROM dated)
    WHERE rn = 1
),
repeats AS (
    SELECT DISTINCT f.student_code FROM firsts f JOIN dated d ON d.student_code = f.student_code
    WHERE d.order_id <> f.first_order_id AND d.order_date >= f.first_at
      AND d.order_date <= f.first_at + INTERVAL 90 DAY
)
SELECT f.first_product_type AS product_type, count(*) AS paying_students,
       count(r.student_code) AS repeat_students,
       CAST(count(r.student_code) AS DOUBLE) / count(*) AS repeat_rate
FROM firsts f LEFT JOIN repeats r ON r.student_code = f.student_code
GROUP BY f.first_product_type"""

WEEKLY_SESSION_SUMMARY_SQL = f"""
WITH sessions AS ({STUDENT_SESSIONS_SQL})
SELECT CAST(date_trunc('week', session_start) AS DATE) AS week, count(*) AS sessions,
       count(DISTINCT student_code) AS students, CAST(sum(minutes) AS BIGINT) AS total_minutes,
       CAST(sum(events) AS DOUBLE) / count(*) AS avg_events_per_session,
       CAST(sum(minutes) AS DOUBLE) / count(*) AS avg_minutes_per_session
FROM sessions GROUP BY 1"""
