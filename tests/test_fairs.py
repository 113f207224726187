"""Matching of misspelt texts, against a comparison of all pairs."""

from __future__ import annotations

import random

from edusignal.operators.fuzzy import LONGEST_SHORT, similar_texts
from edusignal.plans.fairs import match_fair_signups, match_signups
from edusignal.sources.raw import read_raw
from tests.helpers import raw_frame, rows_of


def slips(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng, text, times):
    for _ in range(times):
        k = rng.randrange(len(text) + 1)
        text = text[:k] + rng.choice(["", "x", "ก"]) + text[k + rng.randrange(2):]
    return text


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    sizes = [1, 2, 3, 5, 9, 9, LONGEST_SHORT - 1, LONGEST_SHORT, LONGEST_SHORT + 1, LONGEST_SHORT + 3, 90]
    base = ["".join(rng.choice("abcสม ") for _ in range(n)) for n in sizes]
    left = [misspelt(rng, t, rng.randrange(4)) for t in base for _ in range(8)] + [None, "", "a", "a"]
    right = [misspelt(rng, t, rng.randrange(2)) for t in base for _ in range(8)] + [None, "", "😀", "a"]
    got = similar_texts(spark.createDataFrame([(t,) for t in left], "t string"), spark.createDataFrame([(t,) for t in right], "t string"))
    want = {(a, b, slips(a, b)) for a in left for b in right if a and b and slips(a, b) <= 2}
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_remainders_are_never_collected_for_a_broadcast(spark):
    texts = spark.createDataFrame([("Anna Berg",)], "t string")
    plan = similar_texts(texts, texts.limit(1))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "key#" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_signups_match_names_and_schools_together(spark):
    # Made-up people and sheets.
    def lead(code, name, school):
        return (code, name, None, school, None, None, None)

    leads = [lead("STU000001", "Anna Berg", "North School"), lead(" STU000001", "Ana Berg", "North School"),
             lead("STU000002", "ANNA BERG ", "South School"), lead("bad", "Anna Berk", "North School"), lead("STU000003", None, "North School")]
    sheets = [("2024-05-01", "Anna Berk", "North School", ""), ("2024-05-02", "Anna Berk", "North School", None),
              ("2024-05-01", "Ana Berg", "Nort School", ""), ("2024-05-01", "Ana Berg", None, ""), (None, None, "", "")]
    signups = spark.createDataFrame(sheets, "fair_date string, student_name string, school_name string, interest string")
    assert rows_of(match_signups(signups, raw_frame(spark, "leads", leads))) == rows_of(spark.createDataFrame([
        ("Anna Berk", "North School", 2, "STU000001", 1), ("Ana Berg", "Nort School", 1, "STU000001", 1),
        ("Ana Berg", None, 1, None, None), (None, "", 1, None, None)], "a string, b string, c long, d string, e int"))


def test_given_signups_equal_a_comparison_with_every_lead(spark, data_dir):
    for root in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        known = {(r.student_code.strip(" "), *(t.strip(" ").lower() for t in (r.student_name, r.school_name)))
                 for r in read_raw(spark, root, "leads").where("trim(student_code) rlike '^STU[0-9]{6}$'").collect() if r.student_name and r.school_name}
        got = match_fair_signups(spark, root).collect()
        for name, school in {(r.student_name, r.school_name) for r in got}:
            texts = [(t or "").strip(" ").lower() for t in (name, school)]
            best = {}
            for code, *other in known if all(texts) else ():
                if all(other) and all(abs(len(a) - len(b)) <= 2 for a, b in zip(texts, other)):
                    errors = sum(map(slips, texts, other))
                    if errors <= 2:
                        best[code] = min(errors, best.get(code, 9))
            assert {r.student_code: r.errors for r in got if (r.student_name, r.school_name) == (name, school)} == (best or {None: None})
