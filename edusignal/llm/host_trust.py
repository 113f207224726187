"""Judge urls by rules, and where no rule fits, by trust that flows over links.

Rules name a host and the start of a path. Hosts whose pages a rule allows are trusted
seeds, hosts whose pages a rule blocks are distrusted ones. Trust follows links from a
host to those it points to (personalised PageRank); distrust follows them backwards, to
hosts that point to blocked ones. A page without a rule gets the verdict of its host.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.llm.storage import read_table, stored
from edusignal.session import shared_root

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Steps of trust between two checkpoints, where it is also seen whether scores still change.
STEPS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def url_host(url: str | Column) -> Column:
    """Host of a url in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """Path of a url, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, host/path), as a table for ``judge_urls``."""
    listed = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules])
    return spark.range(1).select(F.explode(listed).alias("r")).select("r.verdict", "r.rule")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every host that some rule fits, with those rules, the longest first."""
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    split_rules = rules.select(F.substring_index("rule", "/", 1).alias("ending"), "rule", "verdict").withColumn(
        "start", F.expr("substring(rule, length(ending) + 1)"))
    return (
        hosts.select("host", F.explode(endings).alias("ending")).join(split_rules, "ending")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("n"), F.length("ending").alias("h"), "rule",
                                                  "start", "verdict")), asc=False).alias("rules"))
    )


def host_flows(pages: DataFrame) -> DataFrame:
    """Links between hosts as flows of trust and distrust: kind, source, host, share.

    A host's trust is split over the hosts it points to, by number of links; its distrust
    over the hosts that point to it. Links inside a host are left out.
    """
    links = (
        pages.select(url_host("url").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("b"))
        .select("a", F.translate("b", UPPER, LOWER).alias("b")).where("a <> '' and a <> b")
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    )
    out = links.groupBy("a").agg(F.sum("n").alias("total"))
    back = links.groupBy("b").agg(F.sum("n").alias("total"))
    return links.join(out, "a").select(
        F.lit("trust").alias("kind"), F.col("a").alias("source"), F.col("b").alias("host"),
        (F.col("n") / F.col("total")).alias("share"),
    ).union(links.join(back, "b").select(F.lit("distrust"), "b", "a", F.col("n") / F.col("total")))


def propagate(flows: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Score of each (kind, host) that a seed reaches; each step returns to the seeds with a
    chance of 1 - damping. Steps go on until no host's score grows by more than
    ``tolerance`` of itself, so hosts far from every seed get theirs too."""
    shared_root(flows.sparkSession)
    restart = seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    scores = restart
    while True:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STEPS):
            moved = flows.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]).select(
                "kind", "host", (F.col("score") * F.col("share") * damping).alias("score"))
            scores = moved.union(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        grown = F.col("score") - F.coalesce("before", F.lit(0.0)) > tolerance * F.col("score")
        if scores.join(before, ["kind", "host"], "left").where(grown).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = 0.5, damping: float = 0.85,
               tolerance: float = 1e-6) -> DataFrame:
    """A verdict for every page.

    Columns: page_id, host, path, rule (the one that decided, or null), verdict (allow or
    block), trust, distrust (scores of the host). The longest rule that fits decides. A
    rule fits its host and all hosts below it if the path starts with the rule's. Without
    a rule, a page is blocked if distrust makes up more than ``threshold`` of its host's
    score; a host that no seed reaches is allowed. A missing url, or one without
    ``://``, has an empty host and path. One row per input row, repeated ones too.
    """
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    known = stored(host_rules(urls.select("host").distinct(), rules), "host-rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    ruled = urls.join(known, "host", "left").withColumn("fits", F.get(fitting, F.lit(0))).drop("rules")
    counts = ruled.where("fits is not null").groupBy("host").agg(
        F.avg(F.when(F.col("fits.verdict") == "allow", 1.0).otherwise(0.0)).alias("allowed"))
    seeds = stored(
        counts.select("host", F.explode(F.create_map(F.lit("trust"), F.col("allowed"), F.lit("distrust"),
                                                     1 - F.col("allowed"))).alias("kind", "score")).where("score > 0"),
        "host-seeds")
    flows = stored(host_flows(pages), "host-flows")
    scores = propagate(flows, seeds, damping, tolerance).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)).alias("distrust"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when(distrust > threshold * (trust + distrust), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page, by rule or by the trust of its host."""
    return judge_urls(read_table(spark, root, "pages"), rule_table(spark, RULES))
