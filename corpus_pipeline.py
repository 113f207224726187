"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before it left and
``root`` is the folder with the ``labels`` table. All but the last return the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edusignal.llm.jaccard_join import drop_copies
from edusignal.llm.packing import pack
from edusignal.llm.quality import KEEP_FROM, fit_quality, quality_score
from edusignal.llm.source_mix import apply_mix
from edusignal.llm.storage import read_table, stored
from edusignal.llm.toxicity import TOXIC_FROM, fit_toxicity, toxicity_score


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    forest = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality_score(forest, "text") >= KEEP_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity_score(model, "text") < TOXIC_FROM)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents that share 80 % of their five-word shingles."""
    return drop_copies(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut sources to their target weights."""
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_copy),
    ("mixing sources to target weights", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``; each result is stored."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
