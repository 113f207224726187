"""Entity keys: trimming and shape checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edusignal.functions._col import ColumnOrName, as_col

# Valid key shapes: "STU" and six ASCII digits; "ORD" and nine ASCII digits.
# Case-sensitive, whole text (\z also refuses a trailing line break).
STUDENT_CODE_PATTERN = r"^STU[0-9]{6}\z"
ORDER_ID_PATTERN = r"^ORD[0-9]{9}\z"


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs and no-break spaces stay."""
    return F.trim(as_col(c))


def matches(c: ColumnOrName, pattern: str) -> Column:
    """True when the value matches, False otherwise (NULL counts as no match)."""
    return F.coalesce(as_col(c).rlike(pattern), F.lit(False))


def is_valid_student_code(c: ColumnOrName) -> Column:
    """Shape check of an already trimmed student code."""
    return matches(c, STUDENT_CODE_PATTERN)


def is_valid_order_id(c: ColumnOrName) -> Column:
    """Shape check of an already trimmed order id."""
    return matches(c, ORDER_ID_PATTERN)


def is_missing_key(c: ColumnOrName) -> Column:
    """NULL, or empty once spaces are trimmed. A malformed key is not missing."""
    col = as_col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))
