"""Joins on texts that differ by typing slips.

Texts at most two slips apart (a character inserted, deleted or replaced) have a remainder in
common once up to two characters are deleted from each. Short texts therefore meet by the
hashes of all such remainders. Long ones have too many; they are cut into three parts, one
of which two slips must leave whole, though perhaps moved by up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLIPS = 2
# The longest text that is found by its remainders, about 1,000 of them.
LONGEST_SHORT = 44


def without(text: Column, place: Column) -> Column:
    """``text`` without the character at ``place``, counted from 1; 0 deletes none."""
    return F.when(place == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text))))


def remainders(text: Column) -> Column:
    """Hashes of all that is left of ``text`` after up to two deletions."""
    def second(i: Column) -> Column:
        # Of two places the later one is deleted first, so that the earlier keeps its number.
        return F.transform(F.sequence(F.lit(0), F.greatest(i - 1, F.lit(0))), lambda j: F.xxhash64(without(without(text, i), j)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(text)), second)))


def part_hash(text: Column, length: Column, part: Column, shift: Column) -> Column:
    """Hash of one of the three parts of a text of ``length``, looked up ``shift`` places on."""
    size = F.floor(length / 3).cast("int")
    start = size * part + 1 + shift
    # A part that would begin before the text can't be found there.
    return F.when(start > 0, F.xxhash64(length, part, F.substring(text, start, size)))


def whole_parts(text: Column) -> Column:
    """Hashes of the three parts of a long text."""
    return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda part: part_hash(text, F.length(text), part, F.lit(0)))


def moved_parts(text: Column) -> Column:
    """Hashes of all that may be a part of a long text up to two slips from ``text``."""
    change, parts = F.sequence(F.lit(-SLIPS), F.lit(SLIPS)), F.sequence(F.lit(0), F.lit(2))
    lengths = F.filter(F.transform(change, lambda more: F.length(text) + more), lambda length: length > LONGEST_SHORT)
    return F.array_distinct(F.flatten(F.flatten(F.transform(lengths, lambda length: F.transform(
        parts, lambda part: F.transform(change, lambda shift: part_hash(text, length, part, shift)))))))


def similar_texts(texts: DataFrame, others: DataFrame) -> DataFrame:
    """All pairs of a text and another one that are at most two slips apart.

    Both inputs have one column, of which NULLs and empty texts match nothing and repeated
    texts count once. Columns: text, other, errors (the fewest characters to insert, delete
    or replace).
    """
    text, other = F.col("text"), F.col("other")
    left = texts.toDF("text").where("text <> ''").distinct()
    right = others.toDF("other").where("other <> ''").distinct()
    size = F.length(text)
    short_left = left.where(size <= LONGEST_SHORT + SLIPS).select("text", F.explode(remainders(text)).alias("key"))
    long_left = left.where(size > LONGEST_SHORT - SLIPS).select("text", F.explode(moved_parts(text)).alias("key"))
    short_right = right.where(F.length(other) <= LONGEST_SHORT).select("other", F.explode(remainders(other)).alias("key"))
    long_right = right.where(F.length(other) > LONGEST_SHORT).select("other", F.explode(whole_parts(other)).alias("key"))
    errors = F.levenshtein(text, other, SLIPS)
    # A small table of texts has a great many remainders: too many to send whole to every task.
    near = [a.join(b.hint("merge"), "key").where(text != other).select("text", "other", errors.alias("errors")).where("errors > 0")
            for a, b in ((short_left, short_right), (long_left, long_right))]
    same = left.join(right, text == other).select("text", "other", F.lit(0).alias("errors"))
    return near[0].unionAll(near[1]).distinct().unionAll(same)
