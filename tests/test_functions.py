"""Column rules on hand-picked edge cases (each row states input and expectation)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from edusignal.functions import (
    EVENT_SLASH_FORMAT,
    LEAD_SLASH_FORMAT,
    canonical_timestamp_text,
    categorize_channel,
    is_missing_key,
    is_valid_order_id,
    is_valid_student_code,
    normalize_event_name,
    normalize_phone,
    parse_amount,
    parse_duration_minutes,
    parse_lenient_timestamp,
    parse_strict_timestamp,
    trim_spaces,
    try_double,
    try_int,
)


def _map(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_student_codes(spark):
    values = [" STU000001 ", "STU000001", "\tSTU000001", "STU00001", "STU0000001", "stu000001",
              "STU000001 ", "STU000001\n", " ", None]
    valid = _map(spark, lambda c: is_valid_student_code(trim_spaces(c)), values)
    assert valid == [True, True, False, False, False, False, False, False, False, False]
    assert _map(spark, is_missing_key, values) == [False] * 8 + [True, True]


def test_order_ids(spark):
    values = ["ORD000000001", " ORD000000001 ", "ORD-1", "ord000000001", "ORD00000001", None]
    assert _map(spark, lambda c: is_valid_order_id(trim_spaces(c)), values) == [True, True, False, False, False, False]


def test_phones(spark):
    values = ["+66 81-234-5678", "0812345678", "081-111-2222", "812345678", "0066812345678",
              "+66 (0)81 234 5678", "02-123-4567", "-", "", None, "0812345678 ext 12"]
    expected = ["0812345678", "0812345678", "0811112222", None, None, None, None, None, None, None, None]
    assert _map(spark, normalize_phone, values) == expected


def test_channels(spark):
    values = ["Facebook Ads", " GOOGLE ", "LINE OA", "online webinar", "Webinar", "friend referral", "tik tok",
              "TikTok", "School Fair", "school_fair", "google via facebook", "offline event", "billboard",
              "organic", "", None]
    expected = ["facebook", "google", "line", "line", "webinar", "referral", None, "tiktok", "school_fair", None,
                "facebook", "line", None, "organic", None, None]
    assert _map(spark, categorize_channel, values) == expected


def test_event_names(spark):
    values = ["Quiz Submit", "QUIZ  SUBMIT", " quiz submit", "Quiz-Submit", "quiz submit\t", None]
    assert _map(spark, normalize_event_name, values) == [
        "quiz_submit", "quiz_submit", "_quiz_submit", "quiz-submit", "quiz_submit_", None]
    assert _map(spark, lambda c: normalize_event_name(c, trim_first=True), values) == [
        "quiz_submit", "quiz_submit", "quiz_submit", "quiz-submit", "quiz_submit", None]


def test_strict_timestamps(spark):
    values = ["2024-03-04 10:00:00", " 2024-03-04 10:00:00 ", "03/04/2024 10:00", "2024-03-04",
              "2024-03-04T10:00:00", "2024-03-04 10:00:00.123", "3/4/2024 10:00", "31/02/2024 10:00",
              "05/03/2024 09:00:00", "unknown", "0000-01-01 10:00:00", "01/01/0000 10:00", "2023-02-29 10:00:00",
              "2024-03-04 24:00:00", "2024-03-04 10:60:00", "2024-00-04 10:00:00", "", None]
    lead = _map(spark, lambda c: parse_strict_timestamp(c, LEAD_SLASH_FORMAT), values)
    event = _map(spark, lambda c: parse_strict_timestamp(c, EVENT_SLASH_FORMAT), values)
    t = dt.datetime
    assert lead == [t(2024, 3, 4, 10), t(2024, 3, 4, 10), t(2024, 4, 3, 10)] + [None] * 15
    assert event == [t(2024, 3, 4, 10), t(2024, 3, 4, 10), t(2024, 3, 4, 10)] + [None] * 15


def test_canonical_text_is_a_fixed_point(spark):
    values = ["05/03/2024 09:00", "2024-01-10 08:00:00", "junk"]
    once = _map(spark, canonical_timestamp_text, values)
    assert once == ["2024-03-05 09:00:00", "2024-01-10 08:00:00", None]
    assert _map(spark, canonical_timestamp_text, once) == once


def test_lenient_order_dates(spark):
    values = ["2024-03-04T10:00:00+07:00", "2024-03-04", "2024-03-04 10:00:00", "03/04/2024 10:00", "unknown",
              None]
    t = dt.datetime
    assert _map(spark, parse_lenient_timestamp, values) == [
        t(2024, 3, 4, 3), t(2024, 3, 4), t(2024, 3, 4, 10), None, None, None]


def test_durations(spark):
    values = ["12", "12.9", "-0.5", "-5", "abc", "3000000000", "1e2", " 7 ", "", None]
    assert _map(spark, parse_duration_minutes, values) == [12, 12, 0, -5, None, None, 100, 7, None, None]


def test_amounts(spark):
    values = ["1490", "1490.00", "10.005", "-50", "1,490", "THB 390", "10000000000", "", None]
    D = Decimal
    assert _map(spark, parse_amount, values) == [
        D("1490.00"), D("1490.00"), D("10.01"), D("-50.00"), None, None, None, None, None]


def test_safe_numeric_casts(spark):
    values = ["12.5", "1e2", "3000000000", "-5", "abc", " 8 ", None]
    assert _map(spark, try_double, values) == [12.5, 100.0, 3e9, -5.0, None, 8.0, None]
    assert _map(spark, try_int, values) == [None, None, None, -5, None, 8, None]


def test_rules_hold_in_and_out_of_ansi_mode(spark):
    values = ["abc", "3000000000", "1,200", "unknown"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    exprs = [parse_duration_minutes("v"), parse_amount("v"), parse_lenient_timestamp("v"), try_int("v")]
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        results.append(df.select(*exprs).collect())
    spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]


def test_times_without_a_date_and_long_fractions(spark):
    assert _map(spark, parse_lenient_timestamp, ["10:00", "T10:00", " 10:00:00"]) == [None] * 3
    values = ["0.9999999999999999999", "-0.99999999999999999999", " 12.99 ", "-.5", "๑๒", "3000000000.5", "."]
    assert _map(spark, parse_duration_minutes, values) == [0, 0, 12, 0, None, None, None]
    assert _map(spark, parse_amount, ["๑๒"]) == [None]


def test_exponents_move_the_point_without_rounding(spark):
    values = ["9.9999999999999999999e0", "1e2", "-1.59e1", "1234e-2", "5e-9", ".5e1", "0e999999999999", "1e999999999999",
              "0.00000000000000000000000012e26", "2147483647e0", "2147483648e0", "-9e-1", "12.e1", " 1E1 "]
    assert _map(spark, parse_duration_minutes, values) == [9, 100, -15, 12, 0, 5, 0, None, 12, 2147483647, None, 0, 120, 10]


def test_order_dates_need_minutes_and_a_numeric_zone(spark):
    t = dt.datetime
    values = {"2024-03-04 10:00:00 Asia/Bangkok": None, "2024-03-04 10:00 PST": None, "2024-03-04 10": None, "2024-03-04T": None,
              "2024-03-04Z": None, "2024-3-4 9:05": t(2024, 3, 4, 9, 5), "2024-03-04T10:00Z": t(2024, 3, 4, 10), "2024": t(2024, 1, 1),
              " 2024-03 ": t(2024, 3, 1), "2024-03-04 10:00:00.25-01:30": t(2024, 3, 4, 11, 30, 0, 250000), "2024-13-01": None}
    assert _map(spark, parse_lenient_timestamp, list(values)) == list(values.values())
