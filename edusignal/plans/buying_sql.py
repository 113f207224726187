"""Reference SQL (DuckDB dialect) for the reports on purchases and study load."""

from edusignal.plans.gold_sql import STUDENT_360_SQL
from edusignal.plans.mappings_sql import KEY_FORMAT_FILTER_SQL
from edusignal.plans.silver_sql import SILVER_CTES_SQL, order_date_sql

PAYMENT_LAST_ACTIVITY_SQL = SILVER_CTES_SQL + f""",
attempts AS (
    SELECT DISTINCT student_code, order_id, {order_date_sql('order_date')} AS attempted_at, payment_status
    FROM ({KEY_FORMAT_FILTER_SQL})
),
found AS (
    SELECT a.*, l.event_time, l.event_name, l.subject, row_number() OVER (
        PARTITION BY a.student_code, a.order_id, a.attempted_at, a.payment_status
        ORDER BY l.event_time DESC NULLS LAST, l.event_name NULLS LAST, l.subject NULLS LAST) AS place
    FROM attempts a LEFT JOIN learning_silver l ON l.student_code = a.student_code AND l.event_time < a.attempted_at
)
SELECT student_code, order_id, attempted_at, payment_status, event_time AS last_event_at, event_name AS last_event_name,
       subject AS last_subject, (epoch_us(attempted_at) - epoch_us(event_time)) // 60000000 AS minutes_since
FROM found WHERE place = 1"""

REVENUE_SUBTOTALS_SQL = SILVER_CTES_SQL + """
SELECT month, product_name, source_channel, grouping(month) = 1 AS all_months, grouping(product_name) = 1 AS all_products,
       grouping(source_channel) = 1 AS all_channels, count(*) AS orders, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT student_code) AS buyers
FROM (SELECT p.*, CAST(date_trunc('month', order_date) AS DATE) AS month, l.source_channel
      FROM paid_orders p LEFT JOIN leads_silver l USING (student_code))
GROUP BY CUBE (month, product_name, source_channel) HAVING count(*) > 0"""

FIRST_PURCHASE_CURVE_SQL = f"""
WITH known AS (
    SELECT source_channel, is_paying_student AS bought, greatest(0, CASE WHEN is_paying_student
        THEN date_diff('day', CAST(lead_created_at AS DATE), CAST(first_purchase_at AS DATE)) ELSE lead_age_days END) AS days,
        CASE WHEN is_paying_student THEN lead_created_at IS NULL OR first_purchase_at IS NULL ELSE lead_age_days IS NULL END AS unknown
    FROM ({STUDENT_360_SQL})
),
days AS (
    SELECT DISTINCT source_channel, days FROM known WHERE bought AND NOT unknown
),
counts AS (
    SELECT d.source_channel, d.days, count(*) AS at_risk, count(*) FILTER (WHERE k.bought AND k.days = d.days) AS purchases
    FROM days d JOIN known k ON k.source_channel IS NOT DISTINCT FROM d.source_channel AND k.days >= d.days AND NOT k.unknown
    GROUP BY ALL
)
SELECT source_channel, CAST(days AS INTEGER) AS days, at_risk, purchases,
       product(1 - purchases / at_risk) OVER (PARTITION BY source_channel ORDER BY days) AS share_not_bought
FROM counts"""

STUDY_PATH_TO_PURCHASE_SQL = SILVER_CTES_SQL + """,
logins AS (SELECT DISTINCT student_code, event_time AS start FROM learning_silver WHERE event_name = 'login'),
videos AS (
    SELECT a.student_code, a.start, min(l.event_time) AS t2
    FROM logins a LEFT JOIN learning_silver l ON l.student_code = a.student_code AND l.event_name = 'video_play'
        AND l.event_time > a.start AND l.event_time <= a.start + INTERVAL 168 HOUR GROUP BY ALL
),
quizzes AS (
    SELECT a.student_code, a.start, a.t2, min(l.event_time) AS t3
    FROM videos a LEFT JOIN learning_silver l ON l.student_code = a.student_code AND l.event_name = 'quiz_submit'
        AND l.event_time > a.t2 AND l.event_time <= a.start + INTERVAL 168 HOUR GROUP BY ALL
),
purchases AS (
    SELECT a.student_code, a.start, a.t2, a.t3, min(p.order_date) AS t4
    FROM quizzes a LEFT JOIN paid_orders p ON p.student_code = a.student_code
        AND p.order_date > a.t3 AND p.order_date <= a.start + INTERVAL 168 HOUR GROUP BY ALL
),
paths AS (
    SELECT student_code, start, coalesce(t4, t3, t2, start) AS path_end,
           1 + (t2 IS NOT NULL)::INTEGER + (t3 IS NOT NULL)::INTEGER + (t4 IS NOT NULL)::INTEGER AS steps
    FROM purchases
)
SELECT student_code, CAST(steps AS INTEGER) AS steps_reached, start AS path_start, path_end
FROM paths QUALIFY row_number() OVER (PARTITION BY student_code ORDER BY steps DESC, start) = 1"""

PEAK_STUDY_LOAD_SQL = SILVER_CTES_SQL + """,
changes AS (
    SELECT event_time AS time, 1 AS change FROM learning_silver WHERE duration_minutes > 0
    UNION ALL SELECT event_time + duration_minutes * INTERVAL 1 MINUTE, -1 FROM learning_silver WHERE duration_minutes > 0
    UNION ALL SELECT DISTINCT date_trunc('day', event_time), 0 FROM learning_silver
),
loads AS (
    SELECT time, CAST(time AS DATE) AS activity_date, sum(sum(change)) OVER (ORDER BY time) AS load FROM changes GROUP BY time
)
SELECT activity_date, CAST(load AS BIGINT) AS peak_events, time AS peak_at
FROM loads WHERE activity_date IN (SELECT CAST(event_time AS DATE) FROM learning_silver)
QUALIFY row_number() OVER (PARTITION BY activity_date ORDER BY load DESC, time) = 1"""

STUDY_BEFORE_PURCHASE_SQL = SILVER_CTES_SQL + """,
orders AS (SELECT DISTINCT student_code, order_id, order_date FROM paid_orders WHERE order_date IS NOT NULL)
SELECT o.student_code, o.order_id, o.order_date, l.subject, count(*) AS events,
       CAST(sum(l.duration_minutes) AS BIGINT) AS minutes
FROM orders o JOIN learning_silver l ON l.student_code = o.student_code
    AND l.event_time >= o.order_date - INTERVAL 168 HOUR AND l.event_time < o.order_date
GROUP BY ALL"""
