"""Reference SQL (DuckDB dialect) for the reports that follow students through time."""

from edusignal.plans.silver_sql import SILVER_CTES_SQL, amount_sql, order_date_sql, valid_code_sql

_DETAILS = "student_name NULLS LAST, mobile_phone NULLS LAST, school_name NULLS LAST, grade NULLS LAST, source_channel NULLS LAST"

LEAD_HISTORY_SQL = SILVER_CTES_SQL + f""",
timed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_code, lead_created_at ORDER BY {_DETAILS}) AS rn
                   FROM leads_valid WHERE lead_created_at IS NOT NULL)
    WHERE rn = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1
              OR lag(student_name) OVER w IS DISTINCT FROM student_name
              OR lag(mobile_phone) OVER w IS DISTINCT FROM mobile_phone
              OR lag(school_name) OVER w IS DISTINCT FROM school_name
              OR lag(grade) OVER w IS DISTINCT FROM grade
              OR lag(source_channel) OVER w IS DISTINCT FROM source_channel AS starts
    FROM timed WINDOW w AS (PARTITION BY student_code ORDER BY lead_created_at)
),
versions AS (
    SELECT *, lead(lead_created_at) OVER (PARTITION BY student_code ORDER BY lead_created_at) AS valid_to
    FROM marked WHERE starts
)
SELECT student_code, lead_created_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       student_name, mobile_phone, school_name, grade, source_channel
FROM versions"""

LEAD_TO_FIRST_ACTIVITY_DAYS_SQL = SILVER_CTES_SQL + """,
firsts AS (SELECT student_code, min(event_time) AS first_at FROM learning_silver GROUP BY student_code),
onboarding AS (
    SELECT l.student_code, l.source_channel,
           CAST(date_diff('day', CAST(l.lead_created_at AS DATE), CAST(f.first_at AS DATE)) AS INTEGER)
               AS days_to_first_activity
    FROM leads_silver l LEFT JOIN firsts f ON f.student_code = l.student_code
)
SELECT student_code, source_channel, days_to_first_activity,
       CAST(quantile_cont(days_to_first_activity, 0.5) OVER (PARTITION BY source_channel) AS DOUBLE)
           AS channel_median_days
FROM onboarding"""

TRIAL_TO_PAID_CONVERSION_SQL = SILVER_CTES_SQL + """,
trials AS (
    SELECT student_code, min(order_date) AS first_trial_at FROM sales_silver
    WHERE product_type = 'trial_course' GROUP BY student_code
),
firsts AS (
    SELECT t.student_code, t.first_trial_at, min(p.order_date) AS first_paid_at
    FROM trials t LEFT JOIN paid_orders p ON p.student_code = t.student_code AND p.order_date > t.first_trial_at
    GROUP BY t.student_code, t.first_trial_at
)
SELECT student_code, first_trial_at, first_paid_at,
       CASE WHEN first_trial_at IS NOT NULL THEN first_paid_at IS NOT NULL END AS converted,
       CAST(date_diff('day', CAST(first_trial_at AS DATE), CAST(first_paid_at AS DATE)) AS INTEGER) AS days_to_paid
FROM firsts"""

ORDER_OUTCOMES_SQL = f"""
WITH rows AS (
    SELECT DISTINCT trim(student_code, ' ') AS student_code, trim(order_id, ' ') AS order_id,
           order_date, product_name, product_type, amount, payment_status
    FROM sales_raw
    WHERE {valid_code_sql("trim(student_code, ' ')")} AND {valid_code_sql("trim(order_id, ' ')", 'ORD', 9)}
),
tries AS (
    SELECT student_code, order_id, {order_date_sql('order_date')} AS tried_at, {amount_sql('amount')} AS amount,
           COALESCE(payment_status IN ('success', 'completed', 'paid', 'complete'), false) AS ok
    FROM rows
),
orders AS (
    SELECT student_code, order_id, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failed_attempts,
           min(tried_at) AS first_attempt_at, min(tried_at) FILTER (WHERE ok) AS paid_at, max(amount) AS amount,
           min(tried_at) FILTER (WHERE NOT ok) AS failed_at
    FROM tries GROUP BY student_code, order_id
)
SELECT student_code, order_id, attempts, failed_attempts, first_attempt_at, paid_at, amount,
       CASE WHEN attempts = failed_attempts THEN 'lost' WHEN failed_at < paid_at THEN 'recovered' ELSE 'paid' END
           AS outcome
FROM orders"""

PURCHASE_ACTIVITY_CHANGE_SQL = SILVER_CTES_SQL + """,
orders AS (
    SELECT student_code, order_id, min(order_date) AS ordered_at FROM paid_orders
    WHERE order_date IS NOT NULL GROUP BY student_code, order_id
)
SELECT o.student_code, o.order_id, o.ordered_at,
       count(e.event_time) FILTER (WHERE e.event_time < o.ordered_at) AS events_before,
       CAST(COALESCE(sum(e.duration_minutes) FILTER (WHERE e.event_time < o.ordered_at), 0) AS BIGINT) AS minutes_before,
       count(e.event_time) FILTER (WHERE e.event_time >= o.ordered_at) AS events_after,
       CAST(COALESCE(sum(e.duration_minutes) FILTER (WHERE e.event_time >= o.ordered_at), 0) AS BIGINT) AS minutes_after,
       COALESCE(o.ordered_at + INTERVAL 720 HOUR <= (SELECT anchor FROM anchor), false) AS after_complete
FROM orders o LEFT JOIN learning_silver e
  ON e.student_code = o.student_code AND e.event_time >= o.ordered_at - INTERVAL 720 HOUR
 AND e.event_time < o.ordered_at + INTERVAL 720 HOUR
GROUP BY o.student_code, o.order_id, o.ordered_at"""

COHORT_LIFETIME_VALUE_SQL = SILVER_CTES_SQL + """,
cohorts AS (
    SELECT student_code, CAST(date_trunc('month', min(lead_created_at)) AS DATE) AS cohort_month
    FROM leads_valid WHERE lead_created_at IS NOT NULL GROUP BY student_code
),
orders AS (
    SELECT c.cohort_month, c.student_code, p.amount, p.order_date,
           greatest(0, date_diff('month', c.cohort_month, CAST(p.order_date AS DATE))) AS months_since
    FROM cohorts c JOIN paid_orders p ON p.student_code = c.student_code WHERE p.order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(range(0, 1 + greatest(0, COALESCE(date_diff('month', cohort_month,
                        (SELECT CAST(max(order_date) AS DATE) FROM orders)), 0)))) AS months_since
    FROM sizes
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_size,
       count(DISTINCT o.student_code) AS paying_students,
       CAST(COALESCE(sum(o.amount), 0) AS DECIMAL(32,2)) AS cumulative_revenue,
       CAST(COALESCE(sum(o.amount), 0) AS DOUBLE) / g.cohort_size AS revenue_per_student
FROM grid g LEFT JOIN orders o ON o.cohort_month = g.cohort_month AND o.months_since <= g.months_since
GROUP BY g.cohort_month, g.months_since, g.cohort_size"""

MONTHLY_STUDENT_SNAPSHOTS_SQL = SILVER_CTES_SQL + f""",
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(event_time)), date_trunc('month', max(event_time)),
                                  INTERVAL 1 MONTH)) AS starts_at
    FROM learning_silver
),
ends AS (SELECT CAST(starts_at AS DATE) AS snapshot_month, starts_at + INTERVAL 1 MONTH AS ends_at FROM months),
known AS (
    SELECT * FROM (
        SELECT m.snapshot_month, m.ends_at, l.student_code, l.source_channel,
               row_number() OVER (PARTITION BY m.snapshot_month, l.student_code
                                  ORDER BY l.lead_created_at DESC, {_DETAILS}) AS rn
        FROM ends m JOIN leads_valid l ON l.lead_created_at < m.ends_at)
    WHERE rn = 1
),
activity AS (
    SELECT k.snapshot_month, k.student_code, count(*) AS total_learning_events,
           count(*) FILTER (WHERE e.event_time >= k.ends_at - INTERVAL 168 HOUR) AS events_last_7d,
           count(*) FILTER (WHERE e.event_time >= k.ends_at - INTERVAL 720 HOUR) AS events_last_30d
    FROM known k JOIN learning_silver e ON e.student_code = k.student_code AND e.event_time < k.ends_at
    GROUP BY k.snapshot_month, k.student_code
),
bought AS (
    SELECT k.snapshot_month, k.student_code, count(*) AS total_paid_orders, sum(p.amount) AS total_revenue
    FROM known k JOIN paid_orders p ON p.student_code = k.student_code AND p.order_date < k.ends_at
    GROUP BY k.snapshot_month, k.student_code
),
snapshots AS (
    SELECT k.snapshot_month, k.student_code, k.source_channel,
           COALESCE(a.total_learning_events, 0) AS total_learning_events,
           COALESCE(a.events_last_7d, 0) AS events_last_7d, COALESCE(a.events_last_30d, 0) AS events_last_30d,
           COALESCE(b.total_paid_orders, 0) AS total_paid_orders,
           CAST(COALESCE(b.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue
    FROM known k
    LEFT JOIN activity a ON a.snapshot_month = k.snapshot_month AND a.student_code = k.student_code
    LEFT JOIN bought b ON b.snapshot_month = k.snapshot_month AND b.student_code = k.student_code
),
segmented AS (
    SELECT *, CASE WHEN events_last_7d >= 5 AND events_last_30d >= 12 THEN 'high'
                   WHEN events_last_7d >= 2 AND events_last_30d >= 5 THEN 'medium'
                   WHEN events_last_30d > 0 THEN 'low' ELSE 'inactive' END AS engagement_segment
    FROM snapshots
)
SELECT *, lag(engagement_segment) OVER (PARTITION BY student_code ORDER BY snapshot_month) AS previous_segment
FROM segmented"""

COURSE_RECOMMENDATIONS_SQL = SILVER_CTES_SQL + """,
bought AS (SELECT DISTINCT student_code, product_name FROM paid_orders WHERE product_name IS NOT NULL),
buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name),
follows AS (
    SELECT q.product_name AS owned, p.product_name, CAST(count(*) AS DOUBLE) / b.n AS rate
    FROM bought q JOIN bought p ON p.student_code = q.student_code JOIN buyers b ON b.product_name = q.product_name
    GROUP BY q.product_name, p.product_name, b.n
),
scores AS (
    SELECT s.student_code, f.product_name, max(f.rate) AS score
    FROM bought s JOIN leads_silver l ON l.student_code = s.student_code JOIN follows f ON f.owned = s.product_name
    WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.student_code = s.student_code AND x.product_name = f.product_name)
    GROUP BY s.student_code, f.product_name
)
SELECT student_code, CAST(place AS INTEGER) AS rank, product_name, score
FROM (SELECT *, row_number() OVER (PARTITION BY student_code ORDER BY score DESC, product_name) AS place FROM scores)
WHERE place <= 3"""

ORDERED_LEARNING_EVENTS_SQL = SILVER_CTES_SQL + """
SELECT row_number() OVER (
           ORDER BY student_code, event_time, event_name NULLS FIRST, subject NULLS FIRST, chapter NULLS FIRST,
                    duration_minutes, platform NULLS FIRST) AS position, *
FROM learning_silver"""
