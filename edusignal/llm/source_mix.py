"""Mix the sources of a corpus to target weights.

Every source has a weight; the mix is as large as the corpus and takes from each source
in proportion to its weight, but never more than a few times what the source holds. The mix
is a fixed number of blocks of equal length, which the Sainte-Laguë rule hands out: one
after another to the highest quotient target/1, target/3, target/5..., first among the
sources, then among each source's shards. Documents of a cell (one source in one shard)
stand in a seeded order; a quota of several times the cell's length takes all documents so
many times, and the rest from the front.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edusignal.llm.storage import read_table, stored
from edusignal.llm.words import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
REPEATS = 3
# Words per block at most. Where sources are small, blocks shrink until the smallest target
# is worth LEAST_BLOCKS of them.
BLOCK_WORDS, LEAST_BLOCKS = 16, 32
# A shard holds about this many words, and rows, over all sources, which bounds the rows that
# one task puts in order.
SHARD_WORDS, SHARD_ROWS = 2_000_000, 200_000


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Target length of every source, from rows of (source, size).

    Columns: source, source_size, target. Sources in order of their code points, a
    missing name last, take the weights in turn, again from the first after the last.
    A target above ``repeats`` times its source's size is cut to that, and the excess
    goes to the others by weight: with the sources in order of limit/weight, all up to
    some place are cut and the rest share evenly. Sources that tie in that order share the
    same level, whichever of them comes first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * repeats
    by_ratio = W.orderBy("ratio", "limit", F.col("source").asc_nulls_last())
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, W.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum(
        "weight").over(after)
    return (
        totals.withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def hand_out(parts: DataFrame, group: str, share: str, blocks: str, *order: Column) -> DataFrame:
    """Add ``quota``: how many of its group's ``blocks`` each part gets by the Sainte-Laguë
    rule on ``share``. Equal quotients go by ``order``.

    Rounding every share by a slightly too large divisor gives what the rule gives for the
    first of the blocks. Only the quotients that compete for the rest are ranked, about two
    per part.
    """
    whole = W.partitionBy(group)
    n, total, wanted = F.count(F.lit(1)).over(whole), F.sum(share).over(whole), F.col(blocks)
    sure = F.when(wanted > n / 2, F.floor(F.col(share) * (wanted - n / 2) / total + 0.5)).otherwise(0).cast("bigint")
    most = F.floor(F.col(share) * (wanted + n / 2) / total + 0.5).cast("bigint") + 1
    begun = parts.where(F.col(share) > 0).withColumn("_most", most).withColumn("_sure", sure)
    begun = begun.withColumn("_left", F.col(blocks) - F.sum("_sure").over(whole))
    tried = begun.withColumn("_next", F.explode(F.sequence(F.col("_sure"), F.greatest("_sure", "_most"))))
    place = F.row_number().over(whole.orderBy((F.col(share) / (2 * F.col("_next") + 1)).desc(), *order))
    won = tried.withColumn("_won", (place <= F.col("_left")).cast("bigint"))
    keys = [c for c in parts.columns]
    return won.groupBy(*keys, "_sure").agg(F.sum("_won").alias("_won")).select(
        *keys, (F.col("_sure") + F.col("_won")).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    repeats: int = REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 7,
) -> DataFrame:
    """How many words the mix takes from every document.

    Columns: doc_id, source, size (words of the whole text), source_size, target (of its
    source), taken (words that the mix takes, repeats counted; at most ``repeats`` times
    the size). One row per input row. A missing text or one without words has size 0 and
    gives nothing; rows without a source form a source of their own; rows that repeat are
    mixed as documents of their own. The same rows and seed give the same mix.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    total, rows = sizes.agg(F.sum("size"), F.count(F.lit(1))).first()
    shards = max(1, math.ceil((total or 0) / shard_words), math.ceil(rows / SHARD_ROWS))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    cell = W.partitionBy("source", "shard")
    ahead = cell.orderBy("order", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    dealt = sizes.withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)))
    targets = stored(source_targets(sizes, weights, repeats).withColumn("all", F.lit(0)), "source-targets")
    mixed, least = targets.where("target > 0").agg(F.sum("target"), F.min("target")).first()
    block = max(1, min(block_words, int((least or 0) / LEAST_BLOCKS)))
    given = hand_out(targets.withColumn("blocks", F.lit(round((mixed or 0) / block))), "all", "target", "blocks",
                     F.col("source").asc_nulls_last()).withColumnRenamed("quota", "source_blocks")
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    cells = cells.join(given.select(F.col("source").alias("_source"), "source_blocks"), same).drop("_source")
    cells = hand_out(cells, "source", "cell_size", "source_blocks", F.col("shard")).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "cell_size", (F.col("quota") * block).alias("quota"))
    placed = dealt.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0))).join(
        cells, same & (F.col("shard") == F.col("_shard")), "left").drop("_source")
    quota = F.least("quota", F.col("cell_size") * repeats)
    rest = quota % F.col("cell_size") - F.col("ahead")
    taken = F.floor(quota / F.col("cell_size")) * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return (
        placed.join(targets.select(F.col("source").alias("_source"), "source_size", "target"), same)
        .select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                F.when(F.col("size") > 0, F.coalesce(taken, F.lit(0))).otherwise(0).cast("bigint").alias("taken"))
    )


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a document taken twice and a half
    stands there three times, the last time with its first words only, joined by blanks.

    Rows that share id, source and length can't be told apart; all get the largest share
    of any of them.
    """
    plan = mix_sources(docs, **options).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.col("taken").alias("_taken")).groupBy("_id", "_source", "_size").agg(F.max("_taken").alias("_taken")).where("_taken > 0")
    # The rows travel as one column, so that their names can't clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("doc_id").alias("_doc"),
                       F.col("source").alias("_from"), F.col("text").alias("_text"), word_count("text").alias("_words")).join(
        plan, F.col("_doc").eqNullSafe(F.col("_id")) & F.col("_from").eqNullSafe(F.col("_source"))
        & (F.col("_words") == F.col("_size")))
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    words = F.regexp_extract_all("_text", F.lit(f"({WORD_PATTERN})"), F.lit(1))
    kept = F.least(F.col("_size"), F.col("_taken") - F.col("_copy") * F.col("_size"))
    cut = F.array_join(F.slice(words, F.lit(1), kept.cast("int")), " ")
    text = F.when(kept == F.col("_size"), F.col("_text")).otherwise(cut)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1))).select(
        *[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
