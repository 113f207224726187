"""Column rules: each takes a Column (or column name) and returns a Column.

They are built only from Spark's built-in functions, so they stay inside whole-stage
code generation and never need a Python worker.
"""

from edusignal.functions.keys import (
    ORDER_ID_PATTERN,
    STUDENT_CODE_PATTERN,
    is_missing_key,
    is_valid_order_id,
    is_valid_student_code,
    trim_spaces,
)
from edusignal.functions.parsing import (
    EVENT_SLASH_FORMAT,
    LEAD_SLASH_FORMAT,
    STANDARD_FORMAT,
    canonical_timestamp_text,
    parse_amount,
    parse_duration_minutes,
    parse_lenient_timestamp,
    parse_strict_timestamp,
    try_double,
    try_int,
)
from edusignal.functions.text import (
    CHANNEL_KEYWORDS,
    categorize_channel,
    normalize_event_name,
    normalize_phone,
)

__all__ = [
    "CHANNEL_KEYWORDS",
    "EVENT_SLASH_FORMAT",
    "LEAD_SLASH_FORMAT",
    "ORDER_ID_PATTERN",
    "STANDARD_FORMAT",
    "STUDENT_CODE_PATTERN",
    "canonical_timestamp_text",
    "categorize_channel",
    "is_missing_key",
    "is_valid_order_id",
    "is_valid_student_code",
    "normalize_event_name",
    "normalize_phone",
    "parse_amount",
    "parse_duration_minutes",
    "parse_lenient_timestamp",
    "parse_strict_timestamp",
    "trim_spaces",
    "try_double",
    "try_int",
]
