"""Reference SQL (DuckDB dialect) for the value-mapping reports."""

from edusignal.plans.silver_sql import (
    DECIMAL_TEXT,
    amount_sql,
    channel_sql,
    duration_sql,
    event_name_sql,
    order_date_sql,
    phone_sql,
    strict_time_sql,
    stripped_sql,
    valid_code_sql,
)

INTEGER_TEXT = r"\s*[+-]?[0-9]+\s*"

NORMALIZE_PHONES_SQL = f"""
SELECT mobile_phone AS raw_phone, {phone_sql('mobile_phone')} AS mobile_phone, count(*) AS rows
FROM leads_raw GROUP BY mobile_phone"""

CATEGORIZE_CHANNELS_SQL = f"""
SELECT source_channel AS raw_channel, {channel_sql('source_channel')} AS source_channel, count(*) AS rows
FROM leads_raw GROUP BY source_channel"""

NORMALIZE_EVENT_NAMES_SQL = f"""
SELECT event_name AS raw_event_name, {event_name_sql('event_name')} AS event_name, count(*) AS rows
FROM learning_activity_raw GROUP BY event_name"""

PARSE_LEAD_TIMESTAMPS_SQL = f"""
SELECT raw_value, {strict_time_sql('raw_value', '%d/%m/%Y %H:%M')} AS lead_created_at
FROM (SELECT DISTINCT lead_created_at AS raw_value FROM leads_raw)"""

PARSE_EVENT_TIMESTAMPS_SQL = f"""
SELECT raw_value, {strict_time_sql('raw_value', '%m/%d/%Y %H:%M')} AS event_time
FROM (SELECT DISTINCT event_time AS raw_value FROM learning_activity_raw)"""

CANONICAL_TIMESTAMP_TEXT_SQL = f"""
SELECT raw_value, strftime({strict_time_sql('raw_value', '%d/%m/%Y %H:%M')}, '%Y-%m-%d %H:%M:%S') AS canonical_text
FROM (SELECT DISTINCT lead_created_at AS raw_value FROM leads_raw)"""

PARSE_ORDER_DATES_SQL = f"""
SELECT raw_value, {order_date_sql('raw_value')} AS order_date
FROM (SELECT DISTINCT order_date AS raw_value FROM sales_raw)"""

CAST_DURATIONS_SQL = f"""
SELECT raw_value, duration_minutes, COALESCE(duration_minutes >= 0, false) AS kept, rows
FROM (SELECT duration_minutes AS raw_value, {duration_sql('duration_minutes')} AS duration_minutes,
             count(*) AS rows
      FROM learning_activity_raw GROUP BY duration_minutes)"""

CAST_AMOUNTS_SQL = f"""
SELECT amount AS raw_value, {amount_sql('amount')} AS amount, count(*) AS rows
FROM sales_raw GROUP BY amount"""

SAFE_NUMERIC_CASTS_SQL = f"""
SELECT raw_value,
       CASE WHEN regexp_full_match(raw_value, '{DECIMAL_TEXT}')
            THEN try_cast({stripped_sql('raw_value')} AS DOUBLE) END AS as_double,
       CASE WHEN regexp_full_match(raw_value, '{INTEGER_TEXT}')
            THEN try_cast({stripped_sql('raw_value')} AS INTEGER) END AS as_int
FROM (SELECT DISTINCT duration_minutes AS raw_value FROM learning_activity_raw)"""

PAYMENT_STATUS_FILTER_SQL = """
SELECT payment_status AS raw_status,
       COALESCE(payment_status IN ('success', 'completed', 'paid', 'complete'), false) AS kept,
       count(*) AS rows
FROM sales_raw GROUP BY payment_status"""

_CODE = "trim(student_code, ' ')"
_ORDER = "trim(order_id, ' ')"
_VALID_SALES = (
    f"{valid_code_sql(_CODE)} AND {valid_code_sql(_ORDER, 'ORD', 9)} "
    "AND payment_status IN ('success', 'completed', 'paid', 'complete')"
)

ZERO_TRIAL_AMOUNTS_SQL = f"""
SELECT product_type, count(*) AS rows,
       CAST(COALESCE(sum({amount_sql('amount')}), 0) AS DECIMAL(22,2)) AS amount_before,
       CAST(COALESCE(sum(CASE WHEN product_type = 'trial_course' THEN CAST(0 AS DECIMAL(12,2))
                              ELSE {amount_sql('amount')} END), 0) AS DECIMAL(22,2)) AS amount_after
FROM sales_raw
WHERE {_VALID_SALES}
GROUP BY product_type"""

KEY_FORMAT_FILTER_SQL = f"""
SELECT trim(student_code, ' ') AS student_code, trim(order_id, ' ') AS order_id, order_date, product_name,
       product_type, amount, payment_status
FROM sales_raw
WHERE {valid_code_sql("trim(student_code, ' ')")} AND {valid_code_sql("trim(order_id, ' ')", 'ORD', 9)}"""

CASE_INSENSITIVE_PAYMENT_FILTER_SQL = f"""
SELECT trim(student_code, ' ') AS student_code, trim(order_id, ' ') AS order_id,
       {order_date_sql('order_date')} AS order_date, product_name, product_type,
       CASE WHEN product_type = 'trial_course' THEN CAST(0 AS DECIMAL(12,2)) ELSE {amount_sql('amount')} END AS amount,
       'success' AS payment_status
FROM sales_raw
WHERE {valid_code_sql("trim(student_code, ' ')")} AND {valid_code_sql("trim(order_id, ' ')", 'ORD', 9)}
  AND lower(trim(payment_status, ' ')) IN ('success', 'completed', 'paid', 'complete')"""
