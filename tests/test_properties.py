"""Property tests: column rules and the latest-lead choice against plain Python
versions of the same rules, on generated inputs (batched into one Spark job per
example)."""

from __future__ import annotations

import datetime as dt
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edusignal.functions import categorize_channel, is_valid_student_code, normalize_event_name, normalize_phone
from edusignal.functions import trim_spaces
from edusignal.plans.silver import clean_leads
from tests.helpers import raw_frame

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

PHONE_CHARS = st.sampled_from(list("0123456789+-() 6x\t"))
CHANNEL_TEXT = st.lists(st.sampled_from(["face", "book", "google", "line", "on", "web", "inar", "referral", "tik",
                                         "tok", "organic", "school", " ", "fair", "FB", "LINE", "x"]),
                        max_size=6).map("".join)
NAME_TEXT = st.text(alphabet=list("Quiz Sbmt_-\t\n\f\r"), max_size=12)
CODE_TEXT = st.one_of(
    st.integers(0, 999_999).map(lambda n: f"STU{n:06d}"),
    st.text(alphabet=list("STUstu0123456789 \t"), max_size=11),
)


def _python_phone(s):
    if s is None:
        return None
    digits = "".join(ch for ch in s if "0" <= ch <= "9")
    if re.fullmatch(r"66[0-9]{9}", digits):
        return "0" + digits[2:]
    if re.fullmatch(r"0[0-9]{9}", digits):
        return digits
    return None


KEYWORDS = [("facebook", "facebook"), ("google", "google"), ("line", "line"), ("webinar", "webinar"),
            ("referral", "referral"), ("tiktok", "tiktok"), ("organic", "organic"), ("school fair", "school_fair")]


def _python_channel(s):
    if s is None:
        return None
    t = s.lower().strip(" ")
    return next((label for k, label in KEYWORDS if k in t), None)


def _python_event_name(s):
    return None if s is None else re.sub(r"[ \t\n\x0b\f\r]+", "_", s.lower())


def _python_valid(s):
    return s is not None and re.fullmatch(r"STU[0-9]{6}", s.strip(" ")) is not None


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(PHONE_CHARS, max_size=16)), min_size=30, max_size=60))
def test_phone_rule(spark, values):
    assert _apply(spark, values, normalize_phone) == [_python_phone(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), CHANNEL_TEXT), min_size=30, max_size=60))
def test_channel_rule(spark, values):
    assert _apply(spark, values, categorize_channel) == [_python_channel(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), NAME_TEXT), min_size=30, max_size=60))
def test_event_name_rule(spark, values):
    assert _apply(spark, values, normalize_event_name) == [_python_event_name(v) for v in values]


@SETTINGS
@given(st.lists(CODE_TEXT, min_size=30, max_size=60))
def test_student_code_rule(spark, values):
    assert _apply(spark, values, lambda c: is_valid_student_code(trim_spaces(c))) == [_python_valid(v) for v in values]


LEAD_ROW = st.tuples(
    st.sampled_from(["STU000001", "STU000002", " STU000003 ", "bad"]),
    st.sampled_from(["Ann", "Bo", None]),
    st.sampled_from(["0812345678", "+66 899999999", None]),
    st.sampled_from(["North", None]),
    st.sampled_from(["10", "11"]),
    st.sampled_from(["2024-01-01 10:00:00", "2024-01-02 09:00:00", "02/01/2024 09:00", "junk", None]),
    st.sampled_from(["LINE OA", "google", None]),
)


def _python_latest(rows):
    def clean(r):
        ts = None
        if r[5] == "2024-01-01 10:00:00":
            ts = dt.datetime(2024, 1, 1, 10)
        elif r[5] in ("2024-01-02 09:00:00", "02/01/2024 09:00"):
            ts = dt.datetime(2024, 1, 2, 9)
        return (r[0].strip(" "), r[1], _python_phone(r[2]), r[3], r[4], ts, _python_channel(r[6]))

    def order(c):
        nulls_last = tuple((v is None, v or "") for v in (c[1], c[2], c[3], c[4], c[6]))
        return (c[5] is None, -(c[5].timestamp()) if c[5] else 0, nulls_last)

    best = {}
    for c in map(clean, rows):
        if not _python_valid(c[0]):
            continue
        if c[0] not in best or order(c) < order(best[c[0]]):
            best[c[0]] = c
    return sorted(best.values(), key=lambda c: c[0])


@SETTINGS
@given(st.lists(LEAD_ROW, min_size=1, max_size=25), st.integers(0, 10_000))
def test_latest_lead_matches_python_and_ignores_row_order(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    expected = _python_latest(rows)
    for variant in (rows, shuffled):
        got = sorted((tuple(r) for r in clean_leads(raw_frame(spark, "leads", variant).repartition(3)).collect()),
                     key=lambda c: c[0])
        assert got == expected
