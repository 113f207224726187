"""Reference SQL (DuckDB dialect) for the rollups and the Gold profile, built on the
Silver CTEs. Integer sums and decimal sums are cast back to Spark's result types."""

from edusignal.plans.silver_sql import SILVER_CTES_SQL


def gold_ctes_sql(anchor_sql: str = "(SELECT anchor FROM anchor)") -> str:
    a = anchor_sql
    return SILVER_CTES_SQL + f""",
lifetime_activity AS (
    SELECT student_code, count(*) AS total_learning_events,
           CAST(sum(duration_minutes) AS BIGINT) AS total_learning_minutes
    FROM learning_silver GROUP BY student_code
),
trailing_activity AS (
    SELECT student_code,
           count(*) FILTER (WHERE event_time > {a} - INTERVAL 168 HOUR AND event_time <= {a}) AS events_last_7d,
           count(*) FILTER (WHERE event_time > {a} - INTERVAL 720 HOUR AND event_time <= {a}) AS events_last_30d
    FROM learning_silver GROUP BY student_code
),
quiz_counts AS (
    SELECT student_code, count(*) FILTER (WHERE event_name = 'quiz_submit') AS quiz_submit_events
    FROM learning_silver GROUP BY student_code
),
engagement AS (
    SELECT l.student_code, l.total_learning_events, l.total_learning_minutes,
           t.events_last_7d, t.events_last_30d, q.quiz_submit_events
    FROM lifetime_activity l JOIN trailing_activity t USING (student_code) JOIN quiz_counts q USING (student_code)
),
revenue AS (
    SELECT student_code, count(*) AS total_paid_orders, CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue,
           min(order_date) AS first_purchase_at, max(order_date) AS last_purchase_at
    FROM paid_orders GROUP BY student_code
),
profile AS (
    SELECT l.student_code, l.student_name, l.mobile_phone, l.school_name, l.grade, l.lead_created_at,
           l.source_channel,
           COALESCE(e.total_learning_events, 0) AS total_learning_events,
           COALESCE(e.total_learning_minutes, 0) AS total_learning_minutes,
           COALESCE(e.events_last_7d, 0) AS events_last_7d,
           COALESCE(e.events_last_30d, 0) AS events_last_30d,
           COALESCE(e.quiz_submit_events, 0) AS quiz_submit_events,
           COALESCE(r.total_paid_orders, 0) AS total_paid_orders,
           COALESCE(r.total_revenue, CAST(0 AS DECIMAL(22,2))) AS total_revenue,
           r.first_purchase_at, r.last_purchase_at
    FROM leads_silver l
    LEFT JOIN engagement e ON e.student_code = l.student_code
    LEFT JOIN revenue r ON r.student_code = l.student_code
),
segmented AS (
    SELECT *,
           CASE WHEN events_last_7d >= 5 AND events_last_30d >= 12 THEN 'high'
                WHEN events_last_7d >= 2 AND events_last_30d >= 5 THEN 'medium'
                WHEN events_last_30d > 0 THEN 'low' ELSE 'inactive' END AS engagement_segment,
           total_paid_orders > 0 AS is_paying_student,
           CAST(date_diff('day', CAST(lead_created_at AS DATE), CAST({a} AS DATE)) AS INTEGER) AS lead_age_days
    FROM profile
),
risked AS (
    SELECT *, COALESCE((engagement_segment = 'inactive' AND lead_age_days >= 30)
                       OR (engagement_segment = 'low' AND lead_age_days >= 60), false) AS risk_flag
    FROM segmented
),
terms AS (
    SELECT *,
           CASE engagement_segment WHEN 'high' THEN 30 WHEN 'medium' THEN 20 WHEN 'low' THEN 10 ELSE 0 END
               AS segment_points,
           CASE WHEN events_last_7d >= 3 THEN 10 WHEN events_last_7d >= 1 THEN 5 ELSE 0 END AS recent_points,
           CASE WHEN total_learning_minutes >= 180 THEN 10 WHEN total_learning_minutes >= 60 THEN 5 ELSE 0 END
               AS minutes_points,
           CASE WHEN quiz_submit_events >= 3 THEN 10 WHEN quiz_submit_events >= 1 THEN 5 ELSE 0 END AS quiz_points,
           CASE WHEN risk_flag THEN 20 ELSE 0 END AS risk_points,
           CASE WHEN NOT is_paying_student THEN 10 ELSE 0 END AS not_paying_points,
           CASE WHEN total_revenue >= 3000 THEN 10 WHEN total_revenue >= 1000 THEN 5 ELSE 0 END AS revenue_points,
           CASE WHEN lead_age_days <= 30 THEN 5 ELSE 0 END AS new_lead_points
    FROM risked
),
scored AS (
    SELECT *, CAST(segment_points + recent_points + minutes_points + quiz_points + risk_points
                   + not_paying_points + revenue_points + new_lead_points AS INTEGER) AS lead_priority_score
    FROM terms
),
student_360 AS (
    SELECT student_code, student_name, mobile_phone, school_name, grade, lead_created_at, source_channel,
           total_learning_events, total_learning_minutes, events_last_7d, events_last_30d, quiz_submit_events,
           total_paid_orders, total_revenue, first_purchase_at, last_purchase_at, engagement_segment,
           is_paying_student, lead_age_days, risk_flag, lead_priority_score,
           CASE WHEN lead_priority_score >= 70 THEN 'immediate_action'
                WHEN lead_priority_score >= 45 THEN 'follow_up'
                WHEN lead_priority_score >= 20 THEN 'monitor' ELSE 'low_priority' END AS lead_priority_band
    FROM scored
)
"""


GOLD_CTES_SQL = gold_ctes_sql()

STUDENT_360_SQL = GOLD_CTES_SQL + "SELECT * FROM student_360"
STUDENT_360_AT_ANCHOR_SQL = gold_ctes_sql("TIMESTAMP '2024-10-01 00:00:00'") + "SELECT * FROM student_360"
PRIORITY_SCORE_BREAKDOWN_SQL = GOLD_CTES_SQL + """
SELECT student_code, CAST(segment_points AS INTEGER) AS segment_points, CAST(recent_points AS INTEGER) AS recent_points,
       CAST(minutes_points AS INTEGER) AS minutes_points, CAST(quiz_points AS INTEGER) AS quiz_points,
       CAST(risk_points AS INTEGER) AS risk_points, CAST(not_paying_points AS INTEGER) AS not_paying_points,
       CAST(revenue_points AS INTEGER) AS revenue_points, CAST(new_lead_points AS INTEGER) AS new_lead_points,
       lead_priority_score
FROM scored"""
ACTIVITY_ANCHOR_SQL = GOLD_CTES_SQL + "SELECT anchor FROM anchor"
LIFETIME_ACTIVITY_SQL = GOLD_CTES_SQL + "SELECT * FROM lifetime_activity"
TRAILING_ACTIVITY_COUNTS_SQL = GOLD_CTES_SQL + "SELECT * FROM trailing_activity"
QUIZ_SUBMIT_COUNTS_SQL = GOLD_CTES_SQL + "SELECT * FROM quiz_counts"
ENGAGEMENT_ROLLUP_SQL = GOLD_CTES_SQL + "SELECT * FROM engagement"
REVENUE_ROLLUP_SQL = GOLD_CTES_SQL + "SELECT * FROM revenue"
ENGAGEMENT_TOTALS_SQL = GOLD_CTES_SQL + """
SELECT student_code, total_learning_events, total_learning_minutes, quiz_submit_events FROM engagement"""
TRIMMED_QUIZ_SUBMIT_COUNTS_SQL = SILVER_CTES_SQL + """
SELECT trim(student_code, ' ') AS student_code,
       count(*) FILTER (WHERE regexp_replace(lower(regexp_replace(raw_event_name, '^\\s+|\\s+$', '', 'g')),
                                             '\\s+', '_', 'g') = 'quiz_submit') AS quiz_submit_events
FROM learning_typed
WHERE COALESCE(regexp_full_match(student_code, 'STU[0-9]{6}'), false) AND event_time IS NOT NULL
  AND duration_minutes >= 0
GROUP BY 1"""
DEDUPLICATED_REVENUE_ROLLUP_SQL = SILVER_CTES_SQL + """,
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY order_date DESC NULLS LAST, amount ASC NULLS LAST, student_code ASC NULLS LAST,
                     product_name ASC NULLS LAST, product_type ASC NULLS LAST, payment_status ASC NULLS LAST) AS rn
        FROM paid_orders) WHERE rn = 1
)
SELECT student_code, count(*) AS total_paid_orders, CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue,
       min(order_date) AS first_purchase_at, max(order_date) AS last_purchase_at
FROM kept GROUP BY student_code"""
