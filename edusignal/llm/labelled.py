"""Samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str | Column, modulus: int) -> Column:
    """crc32 of the id's digits modulo ``modulus``: a fixed split of the documents."""
    text = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(text.cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents with their label (0 or 1), in an order
    set by a hash of the id, so the same rows come every time.

    Only ids and labels are put in order; the texts are fetched for the chosen ids alone.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
