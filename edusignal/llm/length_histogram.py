"""Exact token counts of a corpus for every context limit, from one length histogram.

Documents are counted by their encoded length; running sums over the distinct lengths
then answer how many documents and tokens there are, any quantile of the length, and how
many tokens are left when every document is cut at a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edusignal.llm.storage import read_table, stored
from edusignal.llm.tokens import Encoder

# Lengths are summed in bands of this many tokens first, so no task sees them all.
BAND = 4096


def encoded_length(tokenizer: str | None = None):
    """Column function: number of token ids of a text; 0 for a missing or empty one."""

    @F.pandas_udf("long")
    def length(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(tokenizer)
        for batch in texts:
            yield pd.Series([len(encoder.ids(t)) for t in batch], dtype="int64")

    return length


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per distinct length.

    Columns: length, documents (of that length), documents_up_to (no longer than that),
    share_up_to (the same as a share of all, so a quantile is the first length whose share
    reaches it), tokens_up_to, tokens_cut_here (tokens left if every document is cut at
    this length). An empty table gives no rows; missing texts count as length 0.
    """
    lengths = docs.select(encoded_length(tokenizer)("text").alias("length")).groupBy("length").agg(
        F.count(F.lit(1)).alias("documents"))
    counts = stored(lengths.withColumn("band", F.floor(F.col("length") / BAND)), "token-lengths")
    bands = counts.groupBy("band").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    before = W.orderBy("band").rowsBetween(W.unboundedPreceding, -1)
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    bands = bands.select("band", F.coalesce(F.sum("d").over(before), F.lit(0)).alias("d"),
                         F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t"),
                         F.sum("d").over(everything).alias("all_documents"))
    inside = W.partitionBy("band").orderBy("length")
    return (
        counts.join(bands, "band")
        .withColumn("documents_up_to", F.col("d") + F.sum("documents").over(inside))
        .withColumn("tokens_up_to", F.col("t") + F.sum(F.col("documents") * F.col("length")).over(inside))
        .select("length", "documents", "documents_up_to",
                (F.col("documents_up_to") / F.col("all_documents")).alias("share_up_to"), "tokens_up_to",
                (F.col("tokens_up_to") + (F.col("all_documents") - F.col("documents_up_to")) * F.col("length"))
                .alias("tokens_cut_here"))
    )


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens of the corpus for every context limit."""
    return length_histogram(read_table(spark, root, "documents"))
