"""Reference SQL (DuckDB dialect) for repairs of rejected learning events."""

from edusignal.plans.quality_sql import LEARNING_QUARANTINE_SQL
from edusignal.plans.silver_sql import duration_sql, event_name_sql, strict_time_sql, valid_code_sql

_SPACE = r"[\s\x0B\x{85}\p{Z}]+"
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$"

QUARANTINE_REPLAY_SQL = f"""
WITH repaired AS (
    SELECT * REPLACE (
        upper(regexp_replace(student_code, '^{_SPACE}|{_SPACE}$', '', 'g')) AS student_code,
        regexp_replace(trim(event_time, ' '), '{_ISO_TIME}', '\\1 \\2') AS event_time)
    FROM ({LEARNING_QUARANTINE_SQL})
),
typed AS (
    SELECT student_code, {strict_time_sql('event_time', '%m/%d/%Y %H:%M')} AS event_time,
           {event_name_sql('event_name')} AS event_name, subject, chapter,
           {duration_sql('duration_minutes')} AS duration_minutes, platform, reason
    FROM repaired
)
SELECT * FROM typed WHERE {valid_code_sql('student_code')} AND event_time IS NOT NULL AND duration_minutes >= 0"""
