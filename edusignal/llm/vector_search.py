"""Exact nearest neighbours by inner product, as a join of Voronoi cells.

Queries and data are grouped by their closest pivot. Adding one component to every data
vector, so that all have the same length, turns the largest inner product into the
smallest distance. Per group only a summary is kept: how far its vectors are from the
pivot. From the summaries follows a distance within which every query of a group has its
neighbours, and so which data vectors the group can need. Those are sent to the group,
which solves its part alone; large groups are split into blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edusignal.llm.storage import read_table, stored
from edusignal.llm.vector_links import usable

NEIGHBOURS = 20
# One pivot per so many queries, and the largest blocks of queries and of data in a task.
QUERIES_PER_PIVOT, MOST_PIVOTS = 1000, 256
QUERY_ROWS, DATA_ROWS = 1024, 16_384


def best_rows(queries: np.ndarray, data: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k other ids with the highest inner products for every query, ties to the smaller
    id; an id with several rows counts with its best. The numbers are whole."""
    order = np.argsort(ids, kind="stable")
    data = data[order]
    ids, starts = np.unique(ids[order], return_index=True)
    exact = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * data.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    columns, out = data.astype(kind).T, []
    for begin in range(0, len(queries), 64):
        scores = (queries[begin : begin + 64].astype(kind) @ columns)
        if len(ids) < len(data):
            scores = np.maximum.reduceat(scores, starts, axis=1)
        for i, row in enumerate(scores, begin):
            other = ids != query_ids[i]
            places = np.flatnonzero(other)
            if len(places) > k:
                least = np.partition(row[places], len(places) - k)[len(places) - k]
                places = places[row[places] >= least]
            places = places[np.argsort(-row[places], kind="stable")][:k]
            out.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[places], "score": row[places].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def search(queries: DataFrame, data: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k data vectors with the highest inner product for every query vector.

    Both tables have (vec_id, v) with whole numbers in ``v``. Columns: query_id, rank (from
    1), vec_id, score; ties go to the smaller vec_id. A query has fewer rows where there
    are fewer other vectors, and none where there is no other vector. Vectors of another
    length than the query's and rows without vec_id take no part. Every neighbour has one
    rank: repeated rows count once, and where an id has several different vectors, the
    best product of any of them counts, on either side.
    """
    spark = data.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    queries, data = (stored(t.where("vec_id is not null and v is not null").select("vec_id", "v").distinct(), "search-input")
                     for t in (queries, data))
    lengths = [r[0] for r in queries.select(F.size("v")).distinct().collect()]
    if len(lengths) != 1:
        parts = [search(queries.where(F.size("v") == n), data.where(F.size("v") == n), k) for n in lengths]
        out = spark.createDataFrame([], schema)
        for part in parts:
            out = out.union(part)
        return out
    data = data.where(F.size("v") == lengths[0])
    n_queries = queries.count()
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest = data.agg(F.max(squares)).first()[0]
    if longest is None:
        return spark.createDataFrame([], schema)
    count = min(MOST_PIVOTS, max(2, math.ceil(n_queries / QUERIES_PER_PIVOT)))
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).collect()

    def lifted(v: np.ndarray, to: float | None) -> np.ndarray:
        """The vectors with one more component: what is missing to the length ``to``, or 0."""
        extra = np.zeros(len(v)) if to is None else np.sqrt(np.maximum(to - (v**2).sum(axis=1), 0))
        return np.column_stack([v, extra])

    pivots = lifted(np.array([r["v"] for r in chosen], dtype=float), longest)

    def closest(to: float | None):
        @F.pandas_udf("cell int, distance double")
        def place(vectors: pd.Series) -> pd.DataFrame:
            if not len(vectors):
                return pd.DataFrame({"cell": np.zeros(0, np.int32), "distance": np.zeros(0)})
            v = lifted(np.stack(vectors.to_numpy()).astype(float), to)
            square = (v**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * v @ pivots.T
            cell = square.argmin(axis=1)
            return pd.DataFrame({"cell": cell.astype(np.int32), "distance": np.linalg.norm(v - pivots[cell], axis=1)})

        return place

    queries = stored(queries.withColumn("c", closest(None)("v")).select("vec_id", "v", "c.*"), "search-queries")
    data = stored(data.withColumn("c", closest(longest)("v")).select("vec_id", "v", "c.*"), "search-data")
    spread = {r["cell"]: (r["far"], r["n"]) for r in queries.groupBy("cell").agg(
        F.max("distance").alias("far"), F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r["cell"]: r["n"] for r in data.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The k + 1 ids closest to each pivot; one of them may be the query's own.
    first = W.partitionBy("cell").orderBy("distance")
    close = data.groupBy("cell", "vec_id").agg(F.min("distance").alias("distance")).withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1).collect()
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    needed = []
    for cell, (far, n) in spread.items():
        bounds: dict[int, float] = {}
        for r in close:
            bound = far + apart[cell, r["cell"]] + r["distance"]
            bounds[r["vec_id"]] = min(bound, bounds.get(r["vec_id"], np.inf))
        reach = np.sort(list(bounds.values()))
        within = reach[k] if len(reach) > k else np.inf
        for other, rows in sizes.items():
            # A vector at least this far from its pivot can be within reach of the group.
            least = (apart[cell, other] - far - within) * (1 - 1e-9) - 1e-6
            most = (apart[cell, other] + far + within) * (1 + 1e-9) + 1e-6
            needed.append((int(other), int(cell), float(least), float(most), math.ceil(n / QUERY_ROWS),
                           math.ceil(rows / DATA_ROWS)))
    plan = F.broadcast(spark.createDataFrame(
        needed, "cell int, group int, least double, most double, query_blocks int, data_blocks int"))

    def part(blocks: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    sent = data.join(plan, "cell").where(F.col("distance").between(F.col("least"), F.col("most"))).select(
        "group", "cell", every("query_blocks").alias("q"), part("data_blocks").alias("d"), "vec_id", "v")
    asking = queries.select("vec_id", "v", F.col("cell").alias("group")).join(plan, "group").select(
        "group", "cell", part("query_blocks").alias("q"), every("data_blocks").alias("d"), "vec_id", "v")

    def solve(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(d):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_rows(np.stack(q["v"].to_numpy()), np.stack(d["v"].to_numpy()), q["vec_id"].to_numpy(),
                         d["vec_id"].to_numpy(), k)

    keys = ["group", "cell", "q", "d"]
    found = asking.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def scaled_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, v) with every component times ``scale``, rounded down; null where the vector
    is null or has a null or non-finite component."""
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * scale))
    return vectors.select("vec_id", F.when(usable("embedding"), whole).alias("v"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one."""
    vectors = scaled_vectors(read_table(spark, root, "embeddings"))
    return search(vectors.where(F.col("vec_id") % 20 == 0), vectors)
