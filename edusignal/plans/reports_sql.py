"""Reference SQL (DuckDB dialect) for the business reports."""

from edusignal.plans.gold_sql import GOLD_CTES_SQL
from edusignal.plans.silver_sql import SILVER_CTES_SQL

CHANNEL_CONVERSION_SQL = GOLD_CTES_SQL + """
SELECT source_channel, count(*) AS leads,
       count(*) FILTER (WHERE total_learning_events > 0) AS active_leads,
       count(*) FILTER (WHERE is_paying_student) AS paying_leads,
       CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue,
       CAST(count(*) FILTER (WHERE is_paying_student) AS DOUBLE) / count(*) AS conversion_rate
FROM student_360 GROUP BY source_channel"""

SCHOOL_SUMMARY_SQL = GOLD_CTES_SQL + """
SELECT school_name, count(*) AS leads,
       count(*) FILTER (WHERE is_paying_student) AS paying_leads,
       count(*) FILTER (WHERE risk_flag) AS at_risk_leads,
       CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue,
       avg(lead_priority_score) AS avg_priority_score
FROM student_360 GROUP BY school_name"""

SEGMENT_BAND_SUMMARY_SQL = GOLD_CTES_SQL + """
SELECT engagement_segment, lead_priority_band, count(*) AS students,
       count(*) FILTER (WHERE is_paying_student) AS paying_students,
       count(*) FILTER (WHERE risk_flag) AS at_risk_students,
       CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue,
       avg(lead_priority_score) AS avg_priority_score
FROM student_360 GROUP BY engagement_segment, lead_priority_band"""

LEAD_TO_FIRST_PURCHASE_DAYS_SQL = GOLD_CTES_SQL + """
SELECT student_code,
       CAST(date_diff('day', CAST(lead_created_at AS DATE), CAST(first_purchase_at AS DATE)) AS INTEGER)
           AS days_to_first_purchase
FROM student_360
WHERE is_paying_student AND lead_created_at IS NOT NULL AND first_purchase_at IS NOT NULL"""

TOP_PRIORITY_LEADS_PER_SCHOOL_SQL = GOLD_CTES_SQL + """
SELECT school_name, CAST(rnk AS INTEGER) AS rank, student_code, lead_priority_score, lead_priority_band
FROM (SELECT *, row_number() OVER (PARTITION BY school_name
                                   ORDER BY lead_priority_score DESC, student_code ASC) AS rnk
      FROM student_360 WHERE school_name IS NOT NULL)
WHERE rnk <= 5"""

PAYING_INACTIVE_STUDENTS_SQL = GOLD_CTES_SQL + """
SELECT g.student_code, g.total_revenue, g.last_purchase_at, e.last_event_at
FROM student_360 g
LEFT JOIN (SELECT student_code, max(event_time) AS last_event_at FROM learning_silver GROUP BY student_code) e
       ON e.student_code = g.student_code
WHERE g.is_paying_student AND g.events_last_30d = 0"""

DAILY_ACTIVE_STUDENTS_SQL = SILVER_CTES_SQL + """
SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT student_code) AS active_students,
       count(*) AS events, CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM learning_silver GROUP BY 1"""

ROLLING_7D_ACTIVE_STUDENTS_SQL = SILVER_CTES_SQL + """,
days AS (
    SELECT CAST(d AS DATE) AS activity_date
    FROM (SELECT min(CAST(event_time AS DATE)) AS lo, max(CAST(event_time AS DATE)) AS hi FROM learning_silver) s,
         generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d)
    WHERE s.lo IS NOT NULL
)
SELECT d.activity_date,
       (SELECT count(DISTINCT student_code) FROM learning_silver l
         WHERE CAST(l.event_time AS DATE) BETWEEN d.activity_date - 6 AND d.activity_date) AS active_students_7d,
       (SELECT count(*) FROM learning_silver l
         WHERE CAST(l.event_time AS DATE) BETWEEN d.activity_date - 6 AND d.activity_date) AS events_7d
FROM days d"""

SUBJECT_ENGAGEMENT_SQL = SILVER_CTES_SQL + """
SELECT subject, count(*) AS events, count(DISTINCT student_code) AS students,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes,
       CAST(sum(duration_minutes) AS DOUBLE) / count(*) AS avg_minutes
FROM learning_silver GROUP BY subject"""

PLATFORM_MONTHLY_MIX_SQL = SILVER_CTES_SQL + """
SELECT month, platform, events, CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, platform, count(*) AS events
      FROM learning_silver GROUP BY 1, 2)"""

HOURLY_ACTIVITY_HEATMAP_SQL = SILVER_CTES_SQL + """
SELECT CAST(isodow(event_time) AS INTEGER) AS day_of_week, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       count(*) AS events, count(DISTINCT student_code) AS students
FROM learning_silver GROUP BY 1, 2"""

WEEKLY_LEAD_COHORT_ACTIVITY_SQL = SILVER_CTES_SQL + """,
cohorts AS (
    SELECT student_code, CAST(date_trunc('week', lead_created_at) AS DATE) AS cohort_week
    FROM leads_silver WHERE lead_created_at IS NOT NULL
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1),
weeks AS (
    SELECT c.cohort_week, c.student_code,
           CAST(floor(date_diff('day', c.cohort_week, CAST(l.event_time AS DATE)) / 7.0) AS INTEGER) AS weeks_since
    FROM cohorts c JOIN learning_silver l ON l.student_code = c.student_code
)
SELECT w.cohort_week, w.weeks_since, s.cohort_size, count(DISTINCT w.student_code) AS active_students
FROM weeks w JOIN sizes s ON s.cohort_week = w.cohort_week
WHERE w.weeks_since >= 0
GROUP BY 1, 2, 3"""

LONGEST_ACTIVITY_STREAK_SQL = SILVER_CTES_SQL + """,
days AS (SELECT DISTINCT student_code, CAST(event_time AS DATE) AS d FROM learning_silver),
islands AS (
    SELECT student_code, d, d - CAST(row_number() OVER (PARTITION BY student_code ORDER BY d) AS INTEGER) AS grp
    FROM days
),
runs AS (SELECT student_code, grp, count(*) AS len, min(d) AS start FROM islands GROUP BY 1, 2)
SELECT student_code, CAST(arg_min(len, struct_pack(neg := -len, s := start)) AS INTEGER) AS streak_days,
       arg_min(start, struct_pack(neg := -len, s := start)) AS streak_start,
       CAST(sum(len) AS BIGINT) AS active_days
FROM runs GROUP BY student_code"""

STUDENT_SESSIONS_SQL = SILVER_CTES_SQL + """,
ordered AS (
    SELECT student_code, event_time, duration_minutes,
           CASE WHEN lag(event_time) OVER w IS NULL
                  OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM learning_silver
    WINDOW w AS (PARTITION BY student_code ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY student_code ORDER BY event_time, new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT student_code, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM numbered GROUP BY student_code, session_no"""

HEAVY_ACTIVITY_ACCOUNTS_SQL = SILVER_CTES_SQL + """,
total AS (SELECT count(*) AS n FROM learning_silver),
per_student AS (
    SELECT student_code, count(*) AS events, count(DISTINCT CAST(event_time AS DATE)) AS active_days
    FROM learning_silver GROUP BY 1
)
SELECT p.student_code, p.events, CAST(p.events AS DOUBLE) / t.n AS share, p.active_days,
       p.student_code IN (SELECT student_code FROM leads_silver) AS has_lead
FROM per_student p, total t
WHERE p.events >= 0.05 * t.n"""

MONTHLY_REVENUE_BY_PRODUCT_TYPE_SQL = SILVER_CTES_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_type, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT student_code) AS buyers
FROM sales_silver GROUP BY 1, 2"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = SILVER_CTES_SQL + """,
daily AS (
    SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders,
           CAST(COALESCE(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
    FROM paid_orders WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_day, orders, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(32,2)) AS running_revenue
FROM daily"""

FIRST_TOUCH_CHANNEL_REVENUE_SQL = GOLD_CTES_SQL + """,
first_leads AS (
    SELECT student_code, source_channel AS first_channel FROM (
        SELECT *, row_number() OVER (
            PARTITION BY student_code
            ORDER BY lead_created_at ASC NULLS LAST, student_name ASC NULLS LAST, mobile_phone ASC NULLS LAST,
                     school_name ASC NULLS LAST, grade ASC NULLS LAST, source_channel ASC NULLS LAST) AS rn
        FROM leads_valid) WHERE rn = 1
)
SELECT f.first_channel, count(*) AS students,
       count(*) FILTER (WHERE g.total_paid_orders > 0) AS paying_students,
       CAST(COALESCE(sum(g.total_revenue), 0) AS DECIMAL(32,2)) AS revenue
FROM first_leads f LEFT JOIN student_360 g ON g.student_code = f.student_code
GROUP BY f.first_channel"""

STUDENT_TIMELINE_SQL = SILVER_CTES_SQL + """,
rows AS (
    SELECT student_code, 'lead' AS kind, 0 AS k, lead_created_at AS "at", source_channel AS detail,
           CAST(NULL AS DECIMAL(12,2)) AS amount
    FROM leads_silver
    UNION ALL
    SELECT student_code, 'learning', 1, event_time, event_name, CAST(NULL AS DECIMAL(12,2))
    FROM learning_silver WHERE student_code IN (SELECT student_code FROM leads_silver)
    UNION ALL
    SELECT student_code, 'sale', 2, order_date, product_name, amount
    FROM sales_silver WHERE student_code IN (SELECT student_code FROM leads_silver)
)
SELECT student_code,
       row_number() OVER (PARTITION BY student_code
                          ORDER BY "at" ASC NULLS LAST, k, detail ASC NULLS LAST, amount ASC NULLS LAST) AS seq,
       kind, "at", detail, amount
FROM rows"""

ORPHAN_ACTIVITY_REPORT_SQL = SILVER_CTES_SQL + """,
ev AS (SELECT student_code, count(*) AS events FROM learning_silver GROUP BY 1),
od AS (SELECT student_code, count(*) AS paid_orders, sum(amount) AS revenue FROM paid_orders GROUP BY 1),
codes AS (SELECT student_code FROM ev UNION SELECT student_code FROM od)
SELECT c.student_code, COALESCE(ev.events, 0) AS events, COALESCE(od.paid_orders, 0) AS paid_orders,
       CAST(COALESCE(od.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM codes c LEFT JOIN ev USING (student_code) LEFT JOIN od USING (student_code)
WHERE c.student_code NOT IN (SELECT student_code FROM leads_silver)"""
