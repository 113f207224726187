"""Score documents for quality with boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.llm import boosted_trees
from edusignal.llm.labelled import id_remainder, labelled_sample
from edusignal.llm.storage import read_table
from edusignal.llm.words import Words, batches

# The forest is fitted on at most this many labelled documents.
FIT_ROWS = 20_000
KEEP_FROM = 0.3

_UPPER, _LETTER, _DIGIT, _SYMBOL, _STOP, _LINE = (np.zeros(256, dtype=bool) for _ in range(6))
_UPPER[65:91] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT[48:58] = True
_SYMBOL[[ord(c) for c in "#$%&*+<=>@\\^_`{|}~!"]] = True
_STOP[[ord(c) for c in ".?!;:,"]] = True
_LINE[10] = True


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of statistics per text: its length, the make-up of its characters, and how
    long, how varied and how repetitive its words are. All zero for a text without words."""
    w = Words(texts)
    n, size = w.counts, np.maximum(w.sizes, 1)
    per_word = np.maximum(n, 1)
    doc = np.repeat(np.arange(len(w)), n)
    columns = [np.log1p(n), np.log1p(w.sizes)]
    for kind in (_UPPER, _LETTER, _DIGIT, _SYMBOL, _STOP, _LINE):
        sums = np.concatenate([[0], np.cumsum(kind[w.raw])])
        columns.append((sums[w.offsets[1:] - 1] - sums[w.offsets[:-1]]) / size)
    length = (w.end - w.start).astype(float)
    mean = np.bincount(doc, length, len(w)) / per_word
    columns += [mean, np.sqrt(np.maximum(np.bincount(doc, length**2, len(w)) / per_word - mean**2, 0)),
                np.bincount(doc, length == 1, len(w)) / per_word]
    hashes = w.hashes()
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    columns.append(np.bincount(doc, same, len(w)) / per_word)
    shift = np.uint64(max(1, len(w).bit_length()))
    keys = np.sort((doc.astype(np.uint64) << (np.uint64(64) - shift)) | (hashes >> shift))
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    owner = (keys[starts] >> (np.uint64(64) - shift)).astype(np.int64)
    most = np.zeros(len(w))
    np.maximum.at(most, owner, np.diff(np.append(starts, len(keys))))
    columns += [np.bincount(owner, minlength=len(w)) / per_word, most / per_word]
    out = np.stack(columns, axis=1)
    out[n == 0] = 0
    return out


def _all_statistics(texts: pd.Series) -> np.ndarray:
    listed = [t if isinstance(t, str) else None for t in texts]
    return np.concatenate([text_statistics(listed[a:b]) for a, b in batches(listed)] or [np.zeros((0, 14))])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> boosted_trees.Forest:
    """Fit on a sample of at most ``rows`` documents with a ``quality`` label."""

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"label": part["label"].astype(float), "x": list(_all_statistics(part["text"]))})

    sample = labelled_sample(docs, labels, "quality", rows).mapInPandas(measure, "label double, x array<double>").collect()
    x = np.array([r["x"] for r in sample])
    return boosted_trees.fit(x, np.array([r["label"] for r in sample]))


def quality_score(forest: boosted_trees.Forest, text: str | Column) -> Column:
    """Chance that a text has label 1. A missing or empty text is scored like any other,
    with all statistics zero."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(forest.probability(_all_statistics(batch)))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = KEEP_FROM) -> DataFrame:
    """Columns: doc_id, held_out (its label is not learned from), score, predicted.

    One row per input row. Without any usable label all documents get the score 0.5.
    """
    forest = fit_quality(docs, labels.where(id_remainder("doc_id", folds) != 0))
    scored = docs.select("doc_id", (id_remainder("doc_id", folds) == 0).alias("held_out"),
                         quality_score(forest, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four in five."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
