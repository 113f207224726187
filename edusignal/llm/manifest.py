"""A Merkle manifest of a dataset: one hash per row, folded by threes up to a single root.

Each source has a tree of its own over its rows in the order of their ids; the sources'
roots form one more tree. Every level is built with one grouping and stored as rows that
name their parent. To check a row, a recursive query climbs from it to the root: it folds
the hash of the row as found with those of its neighbours on every level. If the row was
changed, it arrives at another root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.llm.storage import read_table, stored
from edusignal.operators.sequencing import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
# Rows that meet in one join key on the way up; above that, nodes are repeated per stretch.
LOW_LEVELS = 8
STRETCH = RUN**LOW_LEVELS
# A node takes about 150 bytes.
BROADCAST_NODES = 100_000

_ROWS_LIMIT = "spark.sql.cteRecursionRowLimit"


def joined(hashes: str | Column) -> Column:
    """An array of hashes as one value. Tables hold hashes as 32 bytes, half their hex text."""
    return F.aggregate(hashes, F.lit(b""), lambda all_of, one: F.concat(all_of, one))


def as_hex(hashes: str | Column) -> Column:
    return F.lower(F.hex(hashes))


def row_hash(**changed: Column) -> Column:
    """Hash of a row's fields, each with its length in bytes; ``changed`` replaces fields."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def levels_over(count: int) -> int:
    """Levels that a tree of ``count`` leaves has above them."""
    levels = 0
    while count > 1:
        count = -(-count // RUN)
        levels += 1
    return levels


def parents(nodes: DataFrame, level: int, next_tree: int | None) -> DataFrame:
    """Name the parent of every node by level and number.

    A node's number is its place in the tree after the number of the tree's first leaf. The
    last node of a tree stands in the tree over all sources, from level ``next_tree`` on.
    """
    inside = F.col("width") > 1
    after = (F.lit(None).cast("int"), F.lit(None).cast("bigint"), F.lit(None).cast("int")) if next_tree is None else (
        F.lit(next_tree), F.floor(F.col("tree") / RUN), (F.col("tree") % RUN).cast("int"))
    return (
        nodes.withColumn("up_level", F.when(inside, level + 1).otherwise(after[0]))
        .withColumn("up_node", F.when(inside, F.col("first") + F.floor(F.col("place") / RUN)).otherwise(after[1]))
        .withColumn("position", F.when(inside, (F.col("place") % RUN).cast("int")).otherwise(after[2]))
    )


def next_level(nodes: DataFrame, level: int) -> DataFrame:
    """The parents of all nodes that have siblings or stand in a tree with several nodes."""
    members = F.sort_array(F.collect_list(F.struct(F.col("place"), F.col("digest"))))
    return (
        nodes.where("width > 1")
        .groupBy("tree", "first", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("width") / RUN).alias("width"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), members["digest"].alias("children"))
        .withColumn("digest", F.unhex(F.sha2(as_hex(joined("children")), 256))).withColumn("level", F.lit(level))
    )


def build_tree(leaves: DataFrame, level: int, top: int, next_tree: int | None) -> list[DataFrame]:
    """Stored levels from ``level`` + 1 to ``top`` over nodes of ``level``, with their parents."""
    built, nodes = [], leaves
    for number in range(level + 1, top + 1):
        nodes = stored(parents(next_level(nodes, number), number, next_tree), "manifest-level")
        built.append(nodes)
    return built


def union_all(tables: list[DataFrame], *columns: str) -> DataFrame:
    out = tables[0].select(*columns)
    for table in tables[1:]:
        out = out.unionByName(table.select(*columns))
    return out


def ascend(start: DataFrame, nodes: DataFrame, hint: str = "") -> DataFrame:
    """Climb from every row of ``start`` as far as ``nodes`` reach, one row per step.

    A step folds the hash so far with the other children of the parent, which become the
    step's ``siblings``; the starting rows have none.
    """
    spark = start.sparkSession
    limit = spark.conf.get(_ROWS_LIMIT)
    spark.conf.set(_ROWS_LIMIT, -1)
    try:
        return stored(spark.sql(f"""
            WITH RECURSIVE climb (number, step, up_level, up_node, position, folded, siblings) AS (
                SELECT number, step, up_level, up_node, position, folded, CAST(NULL AS BINARY) FROM {{start}}
                UNION ALL
                SELECT {hint} c.number, c.step + 1, n.up_level, n.up_node, n.position,
                       unhex(sha2(lower(hex(aggregate(
                           transform(n.children, (h, i) -> if(i = c.position, c.folded, h)), X'', (a, h) -> a || h))), 256)),
                       aggregate(filter(n.children, (h, i) -> i <> c.position), X'', (a, h) -> a || h)
                FROM climb c JOIN {{nodes}} n
                  ON n.level = c.up_level AND n.node = c.up_node AND n.stretch = c.number div {STRETCH}
            )
            SELECT * FROM climb
        """, start=start, nodes=nodes), "manifest-climb")
    finally:
        spark.conf.set(_ROWS_LIMIT, limit)


def climb(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per leaf number: ``folded``, the root that its found hash leads to, and ``siblings``,
    the hashes that were folded in, from the leaf up, left to right.

    The many nodes near the leaves are joined by shuffle. Those above are few, and sent to
    every task as long as there are no more than BROADCAST_NODES of them.
    """
    stretches = F.sequence(F.floor(F.col("low") / STRETCH), F.floor(F.col("high") / STRETCH))
    nodes = stored(nodes.withColumn("stretch", F.explode(stretches)).withColumn("node", F.col("first") + F.col("place")).select(
        "level", "node", "stretch", "children", "up_level", "up_node", "position"), "manifest-nodes")
    upper = nodes.where(F.col("level") > LOW_LEVELS)
    start = leaves.select("number", F.lit(0).alias("step"), "up_level", "up_node", "position", F.col("found").alias("folded"))
    low = ascend(start, nodes.where(F.col("level") <= LOW_LEVELS))
    high = ascend(low.where(F.col("up_level") > LOW_LEVELS).drop("siblings"), upper,
                  "/*+ BROADCAST(n) */" if upper.count() <= BROADCAST_NODES else "")
    return low.unionByName(high).where("siblings is not null").groupBy("number").agg(
        F.max(F.struct("step", "folded"))["folded"].alias("folded"),
        joined(F.sort_array(F.collect_list(F.struct("step", "siblings")))["siblings"]).alias("siblings"))


def checked_rows(docs: DataFrame, **found: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check every row as it is found now.

    ``found`` gives fields as they read now, where they may have changed. Columns: doc_id,
    leaf (the row's hash), subroot (of its source), root, siblings (the hashes that prove the
    row, joined), folded_root (what the found row leads to), verified. Rows stand in the order
    of their ids, those without one first; rows that share an id follow by hash, so repeated
    rows have neighbouring places. A missing source is one source. An empty table gives no rows.
    """
    hashed = docs.select("doc_id", "source", row_hash().alias("digest"), row_hash(**found).alias("found"))
    ordered = number_rows(hashed, ["source", "doc_id", "digest", "found"], "number").withColumn("number", F.col("number") - 1)
    sources = number_rows(ordered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("width")),
                          ["first"], "tree").withColumn("tree", F.col("tree") - 1)
    sources = stored(sources, "manifest-sources")
    widest, trees = sources.agg(F.max("width"), F.count(F.lit(1))).first()
    top = levels_over(widest or 0)
    last = top + levels_over(trees)

    leaves = ordered.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    leaves = leaves.withColumn("place", F.col("number") - F.col("first")).withColumns(
        {"low": F.col("number"), "high": F.col("number")})
    leaves = stored(parents(leaves, 0, top + 1 if trees > 1 else None).drop("_source"), "manifest-leaves")
    levels = build_tree(leaves, 0, top, top + 1 if trees > 1 else None)
    subroots = stored(union_all([t.where("width = 1") for t in [leaves, *levels]], "tree", "low", "high", "digest"),
                      "manifest-subroots")
    over = subroots.select(F.lit(0).alias("tree"), F.lit(0).cast("bigint").alias("first"), F.col("tree").alias("place"),
                           F.lit(trees).cast("bigint").alias("width"), "low", "high", "digest")
    over_levels = build_tree(over, top, last, None)
    root = (over_levels[-1] if over_levels else subroots).select(F.max("digest")).scalar()

    columns = ("level", "first", "place", "low", "high", "children", "up_level", "up_node", "position")
    if levels or over_levels:
        proofs = climb(leaves, union_all([*levels, *over_levels], *columns))
    else:
        proofs = leaves.select("number", F.col("found").alias("folded"), F.lit(b"").alias("siblings"))
    return (
        leaves.select("number", "doc_id", "tree", F.col("digest").alias("leaf")).join(proofs, "number")
        .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
        .select("doc_id", as_hex("leaf").alias("leaf"), as_hex("subroot").alias("subroot"), as_hex(root).alias("root"),
                as_hex("siblings").alias("siblings"), as_hex("folded").alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def tampered_row_check(spark: SparkSession, root: str) -> DataFrame:
    """Check the manifest against documents of which half have lost their line feeds."""
    docs = read_table(spark, root, "documents")
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = checked_rows(docs, text=F.when(hit, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
                        "folded_root", "verified")
