"""Sign-up sheets of school fairs, typed from handwriting."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import is_valid_student_code, trim_spaces
from edusignal.operators.fuzzy import SLIPS, similar_texts
from edusignal.sources.raw import read_raw

FAIR_TABLE = "fair_signups_raw"


def comparable(text: str) -> Column:
    """Text without outer spaces and with A-Z in lower case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def match_signups(signups: DataFrame, leads: DataFrame) -> DataFrame:
    """The students whom each pair of name and school on the sheets may stand for.

    A student fits if name and school of one of their leads, old ones included, are together
    at most two slips away. ``errors`` is the smallest number of slips. A pair that fits
    nobody has one row without a student: a new person. Missing and empty texts fit nobody.

    Names and schools are first matched as lists of distinct texts. Each pair then looks for
    exact matches among the spellings found, so common names and large schools don't multiply.
    """
    pairs = signups.groupBy("student_name", "school_name").agg(F.count(F.lit(1)).alias("signups"))
    pairs = pairs.withColumns({"_name": comparable("student_name"), "_school": comparable("school_name")})
    people = leads.where(is_valid_student_code(trim_spaces("student_code"))).select(
        trim_spaces("student_code").alias("student_code"), comparable("student_name").alias("known_name"),
        comparable("school_name").alias("known_school")).distinct()
    names = similar_texts(pairs.select("_name"), people.select("known_name")).toDF("_name", "known_name", "name_errors")
    schools = similar_texts(pairs.select("_school"), people.select("known_school")).toDF("_school", "known_school", "school_errors")
    errors = F.col("name_errors") + F.col("school_errors")
    found = (
        pairs.select("_name", "_school").distinct().join(names, "_name").join(schools, "_school").where(errors <= SLIPS)
        .join(people, ["known_name", "known_school"])
        .groupBy("_name", "_school", "student_code").agg(F.min(errors).alias("errors"))
    )
    return pairs.join(found, ["_name", "_school"], "left").select(
        "student_name", "school_name", "signups", "student_code", "errors")


def match_fair_signups(spark: SparkSession, raw_root: str) -> DataFrame:
    """Which sign-ups at school fairs belong to known students, despite misspelt names."""
    signups = spark.read.parquet(f"{raw_root.rstrip('/')}/{FAIR_TABLE}.parquet")
    return match_signups(signups, read_raw(spark, raw_root, "leads"))
