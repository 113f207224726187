"""Reference SQL (DuckDB dialect) for the Silver tables, over views named after the
raw tables. Used by tests as an independent statement of the cleaning rules.

DuckDB differs from Spark in a few built-ins, so the SQL spells the rules out:
``trim(x, ' ')`` trims spaces only, regexp guards make the strict time formats
require full-width fields, and every ``regexp_replace`` passes ``'g'``.
"""

STRICT_STANDARD_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
STRICT_SLASH_TIME = r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}"
DECIMAL_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
PLAIN_DECIMAL_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*"


def strict_time_sql(col: str, slash_format: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"COALESCE(CASE WHEN regexp_full_match({t}, '{STRICT_STANDARD_TIME}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END, "
        f"CASE WHEN regexp_full_match({t}, '{STRICT_SLASH_TIME}') THEN try_strptime({t}, '{slash_format}') END)"
    )


def stripped_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def duration_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{DECIMAL_TEXT}') "
        f"THEN try_cast(trunc(try_cast({stripped_sql(col)} AS DOUBLE)) AS INTEGER) END"
    )


def amount_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{PLAIN_DECIMAL_TEXT}') "
        f"THEN try_cast(round(try_cast({stripped_sql(col)} AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) "
        f"WHEN regexp_full_match({col}, '{DECIMAL_TEXT}') "
        f"THEN try_cast(round(try_cast({stripped_sql(col)} AS DOUBLE), 2) AS DECIMAL(12,2)) END"
    )


def phone_sql(col: str) -> str:
    d = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({d}, '66[0-9]{{9}}') THEN '0' || substr({d}, 3, 9) "
        f"WHEN regexp_full_match({d}, '0[0-9]{{9}}') THEN {d} END"
    )


def channel_sql(col: str) -> str:
    t = f"lower(trim({col}, ' '))"
    pairs = [("facebook", "facebook"), ("google", "google"), ("line", "line"), ("webinar", "webinar"),
             ("referral", "referral"), ("tiktok", "tiktok"), ("organic", "organic"),
             ("school fair", "school_fair")]
    whens = " ".join(f"WHEN contains({t}, '{k}') THEN '{v}'" for k, v in pairs)
    return f"CASE {whens} END"


def event_name_sql(col: str) -> str:
    return f"regexp_replace(lower({col}), '\\s+', '_', 'g')"


def valid_code_sql(col: str, prefix: str = "STU", digits: int = 6) -> str:
    return f"COALESCE(regexp_full_match({col}, '{prefix}[0-9]{{{digits}}}'), false)"


# Spark's lenient text-to-timestamp reading, for the forms order dates take:
# date, date and time (space or T, optional seconds and fraction), optional
# Z / +hh:mm zone that converts to UTC.
ORDER_DATE_TEXT = (
    r"\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(\.[0-9]{1,6})?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\s*"
)


def order_date_sql(col: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({col}, '^{ORDER_DATE_TEXT}$', {i})"

    frac = f"COALESCE(try_cast('0' || NULLIF({part(7)}, '') AS DOUBLE), 0)"
    base = (
        f"try(make_timestamp(try_cast({part(1)} AS BIGINT), try_cast({part(2)} AS BIGINT), "
        f"try_cast({part(3)} AS BIGINT), COALESCE(try_cast(NULLIF({part(4)}, '') AS BIGINT), 0), "
        f"COALESCE(try_cast(NULLIF({part(5)}, '') AS BIGINT), 0), "
        f"COALESCE(try_cast(NULLIF({part(6)}, '') AS DOUBLE), 0) + {frac}))"
    )
    zone = part(8)
    offset = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN INTERVAL 0 MINUTE ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(try_cast(substr({zone}, 2, 2) AS INTEGER) * INTERVAL 1 HOUR "
        f"+ try_cast(substr({zone}, 5, 2) AS INTEGER) * INTERVAL 1 MINUTE) END"
    )
    return f"CASE WHEN regexp_full_match({col}, '{ORDER_DATE_TEXT}') THEN {base} - {offset} END"


SILVER_CTES_SQL = f"""
WITH leads_typed AS (
    SELECT trim(student_code, ' ') AS student_code, student_name,
           {phone_sql('mobile_phone')} AS mobile_phone,
           school_name, grade,
           {strict_time_sql('lead_created_at', '%d/%m/%Y %H:%M')} AS lead_created_at,
           {channel_sql('source_channel')} AS source_channel
    FROM leads_raw
),
leads_valid AS (
    SELECT * FROM leads_typed WHERE {valid_code_sql('student_code')}
),
leads_silver AS (
    SELECT student_code, student_name, mobile_phone, school_name, grade, lead_created_at, source_channel
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY student_code
            ORDER BY lead_created_at DESC NULLS LAST, student_name ASC NULLS LAST,
                     mobile_phone ASC NULLS LAST, school_name ASC NULLS LAST, grade ASC NULLS LAST,
                     source_channel ASC NULLS LAST) AS rn
        FROM leads_valid
    ) WHERE rn = 1
),
learning_typed AS (
    SELECT trim(student_code, ' ') AS student_code,
           {strict_time_sql('event_time', '%m/%d/%Y %H:%M')} AS event_time,
           {event_name_sql('event_name')} AS event_name,
           subject, chapter,
           {duration_sql('duration_minutes')} AS duration_minutes,
           platform,
           event_name AS raw_event_name
    FROM learning_activity_raw
),
learning_silver AS (
    SELECT student_code, event_time, event_name, subject, chapter, duration_minutes, platform
    FROM learning_typed
    WHERE {valid_code_sql('student_code')} AND event_time IS NOT NULL AND duration_minutes >= 0
),
sales_silver AS (
    SELECT trim(student_code, ' ') AS student_code, trim(order_id, ' ') AS order_id,
           {order_date_sql('order_date')} AS order_date,
           product_name, product_type,
           CASE WHEN product_type = 'trial_course' THEN CAST(0 AS DECIMAL(12,2))
                ELSE {amount_sql('amount')} END AS amount,
           'success' AS payment_status
    FROM sales_raw
    WHERE {valid_code_sql("trim(student_code, ' ')")}
      AND {valid_code_sql("trim(order_id, ' ')", 'ORD', 9)}
      AND payment_status IN ('success', 'completed', 'paid', 'complete')
),
paid_orders AS (
    SELECT * FROM sales_silver WHERE product_type IS NOT NULL AND product_type <> 'trial_course'
),
anchor AS (
    SELECT max(event_time) AS anchor FROM learning_silver
)
"""

LEADS_SILVER_SQL = SILVER_CTES_SQL + "SELECT * FROM leads_silver"
LEARNING_SILVER_SQL = SILVER_CTES_SQL + "SELECT * FROM learning_silver"
SALES_SILVER_SQL = SILVER_CTES_SQL + "SELECT * FROM sales_silver"
EXCLUDE_TRIALS_SQL = SILVER_CTES_SQL + "SELECT * FROM paid_orders"
