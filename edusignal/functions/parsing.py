"""Parsing raw text into timestamps and numbers without ever failing a query.

Every rule uses a ``try_`` form, so the result is the same whether or not the
session runs in ANSI mode: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edusignal.functions._col import ColumnOrName, as_col

# Accepted strict time formats: the standard form, and one slash form per source
# (leads write the day first, the learning app writes the month first).
STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"
LEAD_SLASH_FORMAT = "dd/MM/yyyy HH:mm"
EVENT_SLASH_FORMAT = "MM/dd/yyyy HH:mm"

# A plain decimal number with optional sign, fraction and exponent, outer white
# space allowed; and an optionally signed whole number.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_EXPONENT_TEXT = r"^\s*([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\s*$"
# A year, month or date, then perhaps a time with minutes, and only after one a zone.
_DATE_TIME_TEXT = (r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]*)?)?"
                   r" ?(Z|[+-][0-9]{1,2}(:?[0-9]{2})?)?)?)?)?\s*$")
_PLAIN_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _strip_white(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


_REGEX_SPECIAL = set(".^$*+?()[]{}|\\")


def format_shape(fmt: str) -> str:
    """Regex of the text shape a strict pattern accepts: each run of pattern letters
    becomes that many ASCII digits, other characters stand for themselves. There is no
    year 0."""
    out, i = [], 0
    while i < len(fmt):
        j = i
        while j < len(fmt) and fmt[j] == fmt[i]:
            j += 1
        run = fmt[i:j]
        out.append(("(?!0000)" if run == "yyyy" else "") + f"[0-9]{{{len(run)}}}" if run[0].isalpha() else "".join(
            f"\\{ch}" if ch in _REGEX_SPECIAL else ch for ch in run))
        i = j
    return "^" + "".join(out) + r"\z"


def in_standard_form(text: Column, fmt: str) -> Column:
    """Text of the pattern ``fmt`` rearranged to year, month, day and time."""
    def part(letters: str) -> Column:
        return F.substring(text, fmt.index(letters) + 1, len(letters))

    return F.concat(part("yyyy"), F.lit("-"), part("MM"), F.lit("-"), part("dd"), F.lit(" "), part("HH:mm"))


def parse_strict_timestamp(c: ColumnOrName, slash_format: str = LEAD_SLASH_FORMAT) -> Column:
    """Space-trimmed text read as ``yyyy-MM-dd HH:mm:ss``, else ``slash_format``.

    Each field needs its full width and the whole text must match, so ISO ``T``
    forms, date-only text, fractions and impossible dates (year 0 too) give NULL.
    Once the shape is known, Spark's own cast reads the time, faster than a pattern.
    """
    text = F.trim(as_col(c))
    standard = F.when(text.rlike(format_shape(STANDARD_FORMAT)), text).when(
        text.rlike(format_shape(slash_format)), in_standard_form(text, slash_format))
    return standard.try_cast("timestamp")


def canonical_timestamp_text(c: ColumnOrName, slash_format: str = LEAD_SLASH_FORMAT) -> Column:
    """The strict parse printed back as ``yyyy-MM-dd HH:mm:ss`` (a fixed point)."""
    return F.date_format(parse_strict_timestamp(c, slash_format), STANDARD_FORMAT)


def parse_lenient_timestamp(c: ColumnOrName) -> Column:
    """Spark's standard text-to-timestamp reading.

    Accepts year, year-month or date (one- or two-digit month and day), optionally
    followed by a space or ``T`` and a time with optional seconds, fraction and zone;
    a zone, ``Z`` or a numeric offset, converts to UTC. Slash forms give NULL, and so do
    named zones, an hour without minutes and a time without a date, which a plain cast reads.
    """
    col = as_col(c)
    # The cast takes a zone only after seconds.
    with_seconds = F.regexp_replace(col, r"([ T][0-9]{1,2}:[0-9]{1,2})( ?[Z+-])", "$1:00$2")
    return F.when(col.rlike(_DATE_TIME_TEXT), with_seconds.try_cast("timestamp"))


_SHORT_INTEGER_TEXT = r"^[0-9]{1,9}\z"


def _whole_part_of_exponent_text(col: Column) -> Column:
    """The digits before the point once the exponent has moved it; no digit is rounded.

    Beyond eleven places past the given digits any number but zero is too large for an int,
    so a larger exponent counts as that.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(col, _EXPONENT_TEXT, i)

    before, after = part(2), part(3)
    places = F.greatest(-F.length(before), F.least(F.length(after) + 11, part(4).try_cast("double"))).cast("int")
    digits = F.concat(before, F.rpad(after, F.greatest(places, F.length(after)), "0"))
    return F.concat(part(1), F.lit("0"), F.substring(digits, F.lit(1), F.length(before) + places))


def parse_duration_minutes(c: ColumnOrName) -> Column:
    """Decimal text (exponent allowed) truncated toward zero to an int; NULL if the
    text is not a number or falls outside the int range.

    Plain digit strings of up to nine digits (the common case) take a direct integer
    cast, other numbers without an exponent the digits before the point; a decimal would
    round a fraction of more than 18 digits.
    """
    col = as_col(c)
    whole = F.regexp_replace(col, r"\..*$|\s", "")
    return (
        F.when(col.rlike(_SHORT_INTEGER_TEXT), col.try_cast("int"))
        .when(col.rlike(_PLAIN_DECIMAL_TEXT), F.when(whole.isin("", "+", "-"), 0).otherwise(whole.try_cast("int")))
        .when(col.rlike(_DECIMAL_TEXT), _whole_part_of_exponent_text(col).try_cast("int"))
    )


def parse_amount(c: ColumnOrName) -> Column:
    """Money text as decimal(12,2), halves rounded away from zero; NULL for thousands
    separators, currency words, empty text or more than ten integer digits."""
    col = as_col(c)
    return F.when(col.rlike(_DECIMAL_TEXT), col.try_cast("decimal(12,2)"))


def try_double(c: ColumnOrName) -> Column:
    """Decimal or exponent text as a double, NULL when it is not a number."""
    col = as_col(c)
    return F.when(col.rlike(_DECIMAL_TEXT), _strip_white(col).try_cast("double"))


def try_int(c: ColumnOrName) -> Column:
    """Optionally signed whole-number text in the int range, else NULL (so ``12.5``
    and ``1e2`` are NULL)."""
    col = as_col(c)
    return F.when(col.rlike(_INTEGER_TEXT), _strip_white(col).try_cast("int"))
