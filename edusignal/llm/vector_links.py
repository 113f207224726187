"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a threshold.

Vectors that are equal are merged first. The others stand in blocks; a task takes a pair of
blocks (a tile) and multiplies their 8-bit roundings. How far a rounding can move a
cosine is bounded by the lengths of the two rounding errors, so only pairs whose rounded
product comes within that bound of the threshold are computed again in double precision.
A tile reports how many links each vector has and which vectors belong together, not the
pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.llm.forest import join_labels
from edusignal.llm.storage import read_table, stored
from edusignal.operators.graph import link_components

THRESHOLD = 0.9
BLOCK_ROWS = 8192
LEVELS = 127.0
# Rows of a tile that are multiplied at once, and pairs that are computed again at once.
STRIP_ROWS, PAIRS = 512, 50_000


def usable(vector: str | Column) -> Column:
    """True for a vector with components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def tile_links(left: np.ndarray, right: np.ndarray | None, threshold: float):
    """Batches (i, j) of the rows of ``left`` and ``right`` whose cosine reaches the
    threshold; of ``left`` with itself, each pair once, where ``right`` is None."""
    other = left if right is None else right
    # Scaling by the largest component first keeps squares of tiny or huge ones in range.
    unit = [v / np.abs(v).max(axis=1, keepdims=True) for v in (left, other)]
    unit = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in unit]
    codes = [np.rint(v * LEVELS).astype(np.int8) for v in unit]
    error = [np.linalg.norm(v - c / LEVELS, axis=1) for v, c in zip(unit, codes, strict=True)]
    # u.v - u'.v' = (u-u').v + u'.(v-v'), so it is at most |u-u'| + (1 + |u-u'|) |v-v'|.
    slack = error[0] + (1 + error[0]) * error[1].max() + 1e-9
    least = ((threshold - slack) * LEVELS**2).astype(np.float32)
    # Products of 8-bit codes are whole numbers that 32-bit floats hold exactly.
    columns = codes[1].astype(np.float32).T
    for begin in range(0, len(left), STRIP_ROWS):
        strip = slice(begin, begin + STRIP_ROWS)
        near = codes[0][strip].astype(np.float32) @ columns >= least[strip, None]
        i, j = np.nonzero(near)
        i += begin
        if right is None:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), PAIRS):
            a, b = i[k : k + PAIRS], j[k : k + PAIRS]
            hit = np.einsum("ij,ij->i", unit[0][a], unit[1][b]) >= threshold
            yield a[hit], b[hit]


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links and components of all vectors.

    Columns: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links), kept (vec_id = component_id). One row per input row; repeated
    rows are vectors of their own that link with each other. A vector that is null, empty
    or zero, or has a null or non-finite component, links with nothing, and vectors of
    different length don't link. A row without vec_id has no component unless another
    vector gives it one, and is not kept.
    """
    good = usable("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(good, F.col("embedding").cast("array<double>")).alias("v")).withColumn(
        "key", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    distinct = stored(rows.where("key is not null").groupBy("key").agg(
        F.first("v").alias("v"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    blocks = max(1, math.ceil(distinct.count() / block_rows))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sides = [g for _, g in group.groupby("block")]
        data = [np.stack(g["v"].to_numpy()) for g in sides]
        keys, copies = (np.concatenate([g[c].to_numpy() for g in sides]) for c in ("key", "copies"))
        labels, links, shift = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64), 0
        alone = group["low"].iat[0] == group["high"].iat[0]
        if alone or len(sides) == 2:
            shift = 0 if alone else len(data[0])
            for i, j in tile_links(data[0], None if alone else data[1], threshold):
                j = j + shift
                links += np.bincount(i, copies[j], len(keys)).astype(np.int64)
                links += np.bincount(j, copies[i], len(keys)).astype(np.int64)
                labels = join_labels(labels, i, j)
        found = links > 0
        return pd.DataFrame({"key": keys[found], "links": links[found], "root": keys[labels[found]]})

    block = F.pmod("key", F.lit(blocks))
    tiles = (
        distinct.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select(F.size("v").alias("size"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "key", "copies", "v")
    )
    found = stored(tiles.groupBy("size", "low", "high").applyInPandas(compare, "key long, links long, root long"),
                   "vector-links")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    parts = link_components(found, "key", "root").withColumnRenamed("node", "key").withColumnRenamed("component", "part")
    by_key = stored(
        distinct.select("key", "copies").join(links, "key", "left").join(parts, "key", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("part", "key").alias("part")), "vector-parts")
    named = rows.select("vec_id", "key").join(by_key, "key", "left")
    smallest = named.where("key is not null").groupBy("part").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return named.join(smallest, "part", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and keep flag of every embedding at a cosine of 0.9 or more."""
    return link_vectors(read_table(spark, root, "embeddings"))
