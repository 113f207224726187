"""Connected components of a link table, with two star steps per round.

A round links every larger neighbour of a node to the smallest node it knows (large
star), then every smaller neighbour likewise (small star). The longest path shrinks
by a constant factor per round, so a chain of thousands of nodes needs about a dozen
rounds; rounds go on until no link changes. Lineage is cut every round with a reliable
checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edusignal.session import shared_root


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components of the undirected links (a, b).

    Columns: ``node``, ``component`` (its smallest node). Links with a missing end and
    links of a node to itself count for nothing; a node without links is not listed.
    """
    shared_root(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNull().alias("x"),
                     F.col(b).isNull().alias("y"))
        .where("u > v and not x and not y").select("u", "v").distinct().checkpoint()
    )
    mark = None
    while True:
        both = edges.select(F.col("u").alias("n"), F.col("v").alias("m")).union(
            edges.select(F.col("v").alias("n"), F.col("u").alias("m")))
        low = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
        large = both.join(low, "n").where("m > n").select(F.col("m").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
        )).alias("e")).select("e.u", "e.v").where("u > v")
        edges = small.distinct().checkpoint()
        seen = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        mark = seen


def connected_components(links: DataFrame, key: str, attr: str) -> DataFrame:
    """Keys that share an attribute value are linked, also through chains.

    Columns: key, ``component`` (the smallest key in its component). Each attribute
    links its keys to the smallest of them, so one shared by many keys adds one link
    per key.
    """
    edges = links.where(F.col(key).isNotNull() & F.col(attr).isNotNull()).select(key, attr)
    smallest = edges.groupBy(attr).agg(F.min(key).alias("_smallest"))
    stars = edges.join(smallest, attr).select(key, "_smallest")
    found = link_components(stars, key, "_smallest").withColumnRenamed("node", key)
    return edges.select(key).distinct().join(found, key, "left").select(
        key, F.coalesce("component", F.col(key)).alias("component"))
