"""Normalisation of free-text columns: phones, acquisition channels, event names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from edusignal.functions._col import ColumnOrName, as_col

# Channel keywords in matching order, each with its label. The first keyword found
# in the lower-cased, trimmed text wins, so "online webinar" is "line" and
# "google via facebook" is "facebook".
CHANNEL_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("facebook", "facebook"),
    ("google", "google"),
    ("line", "line"),
    ("webinar", "webinar"),
    ("referral", "referral"),
    ("tiktok", "tiktok"),
    ("organic", "organic"),
    ("school fair", "school_fair"),
)


def normalize_phone(c: ColumnOrName) -> Column:
    """Ten-digit local mobile number, or NULL.

    Every non-digit is removed. ``66`` plus nine digits becomes ``0`` plus those nine;
    ``0`` plus nine digits stays; anything else (including NULL and empty) is NULL.
    """
    digits = F.regexp_replace(as_col(c), r"[^0-9]", "")
    return (
        F.when(digits.rlike(r"^66[0-9]{9}\z"), F.concat(F.lit("0"), F.substring(digits, 3, 9)))
        .when(digits.rlike(r"^0[0-9]{9}\z"), digits)
        .otherwise(F.lit(None).cast("string"))
    )


def categorize_channel(
    c: ColumnOrName, keywords: Sequence[tuple[str, str]] = CHANNEL_KEYWORDS
) -> Column:
    """Label of the first keyword contained in the lower-cased, space-trimmed text."""
    text = F.trim(F.lower(as_col(c)))
    label: Column | None = None
    for keyword, name in keywords:
        cond = text.contains(keyword)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(None).cast("string"))


def normalize_event_name(c: ColumnOrName, trim_first: bool = False) -> Column:
    """Lower-case and replace each white-space run by one underscore.

    Nothing is trimmed unless ``trim_first`` is set, so a leading space gives a
    leading underscore (``" quiz submit"`` -> ``_quiz_submit``).
    """
    col = as_col(c)
    if trim_first:
        col = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(col), r"\s+", "_")
