"""Score documents for toxicity without holding the mention of a group against them.

A logistic model weighs which words, and which word beginnings, a text contains. Labelled
texts that name a group of people also come with the name swapped for another one, and
the fit penalises every change of score between the two; a name that happens to stand in
more toxic texts so gets no weight of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.llm.labelled import id_remainder, labelled_sample
from edusignal.llm.storage import read_table, stored
from edusignal.llm.words import Words, batches, mix

# The model is fitted on at most this many labelled documents and this many features.
FIT_ROWS = 12_000
FEATURES = 4096
LEAST_ROWS = 4
TOXIC_FROM = 0.7
# Bytes of a word's beginning that count as features beside the whole word.
BEGINNINGS = (4, 5, 6, 7)

# Neutral names of groups; each is swapped for the next one.
GROUP_NAMES = (
    "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "immigrants",
    "refugees", "gay", "lesbian", "transgender", "straight", "black", "white", "asian",
    "latino", "arab", "disabled", "deaf", "blind", "old", "young",
)


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of all texts, with the text each is from."""
    w = Words(texts)
    sums, down = w.running_hash()
    doc = np.repeat(np.arange(len(w)), w.counts)
    hashes, owners = [], []
    for size in (0, *BEGINNINGS):
        rows = slice(None) if size == 0 else np.flatnonzero(w.end - w.start >= size)
        start = w.start[rows]
        end = w.end[rows] if size == 0 else start + size
        hashes.append(mix((sums[end] - sums[start]) * down[start] + np.uint64(size)))
        owners.append(doc[rows])
    return np.concatenate(hashes), np.concatenate(owners)


def swap_names(text: str | None, names: Sequence[str] = GROUP_NAMES) -> str | None:
    """The text with every group name replaced by the next one of the list."""
    if not text or not names:
        return text
    following = dict(zip(names, [*names[1:], names[0]], strict=True))
    pattern = r"\b(" + "|".join(map(re.escape, names)) + r")\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


@dataclass
class ToxicityModel:
    """Weights of the sorted feature hashes ``keys``."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def found(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text, feature) of all features of the model that a text contains."""
        if len(self.keys) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        gate = np.zeros(1 << 20, dtype=bool)
        gate[self.keys >> np.uint64(44)] = True
        hashes, owner = text_features(texts)
        maybe = np.flatnonzero(gate[hashes >> np.uint64(44)])
        hashes, owner = hashes[maybe], owner[maybe]
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hit = self.keys[at] == hashes
        pairs = np.unique(owner[hit].astype(np.int64) * len(self.keys) + at[hit])
        return pairs // len(self.keys), pairs % len(self.keys)

    def probability(self, texts: list[str | None]) -> np.ndarray:
        out = []
        for a, b in batches(texts):
            rows, features = self.found(texts[a:b])
            out.append(self.bias + np.bincount(rows, self.weights[features], b - a))
        return 1 / (1 + np.exp(-np.concatenate(out or [np.zeros(0)])))


def fit_weights(rows: list[np.ndarray], swapped: list[np.ndarray | None], y: np.ndarray, features: int,
                fairness: float = 4.0, decay: float = 0.001, steps: int = 800) -> tuple[np.ndarray, float]:
    """Logistic weights by accelerated gradient steps.

    ``fairness`` weighs the squared change of a row's score under its name swap.
    """
    weights, bias = np.zeros(features), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if len(np.unique(y)) < 2 or features == 0:
        return weights, bias
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows).astype(np.int64)
    pairs = [(i, s) for i, s in enumerate(swapped) if s is not None]
    change_row = np.concatenate([np.full(len(rows[i]) + len(s), k) for k, (i, s) in enumerate(pairs)] or [[]]).astype(int)
    change_column = np.concatenate([np.append(rows[i], s) for i, s in pairs] or [[]]).astype(int)
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(rows[i]), len(s)]) for i, s in pairs] or [[]])
    # The step fits the steepest curvature that the rows' lengths allow.
    step = 1 / (0.25 * max(1, np.mean([len(r) + 1 for r in rows]) * 4) / 4 + decay + (fairness * 8 if pairs else 0))
    ahead, ahead_bias, speed = weights, bias, 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(ahead_bias + np.bincount(row, ahead[column], len(y)))))
        slope = np.bincount(column, (p - y)[row], features) / len(y) + decay * ahead / len(y) ** 0.5
        if pairs:
            change = np.bincount(change_row, sign * ahead[change_column], len(pairs))
            slope += fairness * np.bincount(change_column, sign * change[change_row], features) / len(pairs)
        new, new_bias = ahead - step * slope, ahead_bias - step * float(np.mean(p - y))
        faster = (1 + (1 + 4 * speed**2) ** 0.5) / 2
        push = (speed - 1) / faster
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias, speed = new, new_bias, faster
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, features: int = FEATURES,
                 names: Sequence[str] = GROUP_NAMES, fairness: float = 4.0) -> ToxicityModel:
    """Fit on a sample of at most ``rows`` documents with a ``toxic`` label.

    The features are those whose share among toxic texts differs most clearly from that
    among the others, in at least a few texts.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", rows), "toxicity-sample")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts, toxic = [t if isinstance(t, str) else None for t in part["text"]], part["label"].to_numpy() == 1
            for a, b in batches(texts):
                hashes, owner = text_features(texts[a:b])
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, bad = hashes[new], toxic[a:b][owner[new]]
                keys, at = np.unique(hashes, return_inverse=True)
                yield pd.DataFrame({"key": keys.view(np.int64), "n": np.bincount(at, minlength=len(keys)),
                                    "bad": np.bincount(at, bad, len(keys)).astype(np.int64)})

    totals = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    n, bad = totals[0], int(totals[1] or 0)
    if n == 0 or bad in (0, n):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((bad + 1) / (n - bad + 1))))
    share = bad / n
    counted = sample.mapInPandas(count, "key long, n long, bad long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")).where(F.col("n") >= LEAST_ROWS)
    surprise = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = counted.withColumn("surprise", surprise).where("surprise > 3").orderBy(
        F.desc("surprise"), "key").limit(features).select("key").collect()
    model = ToxicityModel(np.unique(np.array([r["key"] for r in chosen], dtype=np.int64).view(np.uint64)), np.zeros(0), 0.0)

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def lists(texts: list[str | None]) -> list[list[int]]:
            out: list[list[int]] = []
            for a, b in batches(texts):
                row, feature = model.found(texts[a:b])
                out += [f.tolist() for f in np.split(feature, np.searchsorted(row, np.arange(1, b - a)))]
            return out

        for part in parts:
            texts = [t if isinstance(t, str) else None for t in part["text"]]
            swapped = [swap_names(t, names) for t in texts]
            changed = [i for i, (t, s) in enumerate(zip(texts, swapped, strict=True)) if t != s]
            other: list[list[int] | None] = [None] * len(texts)
            for i, found in zip(changed, lists([swapped[i] for i in changed]), strict=True):
                other[i] = found
            yield pd.DataFrame({"label": part["label"].astype(float), "x": lists(texts), "swapped": other})

    found = sample.mapInPandas(find, "label double, x array<int>, swapped array<int>").collect()
    rows_found = [np.array(r["x"], dtype=np.int64) for r in found]
    swapped = [None if r["swapped"] is None else np.array(r["swapped"], dtype=np.int64) for r in found]
    model.weights, model.bias = fit_weights(rows_found, swapped, np.array([r["label"] for r in found]),
                                            len(model.keys), fairness)
    return model


def toxicity_score(model: ToxicityModel, text: str | Column) -> Column:
    """Chance that a text is toxic; a missing or empty text gets the score of one in which
    no feature stands."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.probability([t if isinstance(t, str) else None for t in batch]))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                   threshold: float = TOXIC_FROM) -> DataFrame:
    """Columns: doc_id, held_out (its label is not learned from), score, predicted.

    One row per input row. Without labels of both kinds all documents get one score.
    """
    model = fit_toxicity(docs, labels.where(id_remainder("doc_id", folds) != held_out))
    scored = docs.select("doc_id", (id_remainder("doc_id", folds) == held_out).alias("held_out"),
                         toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two in three."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
