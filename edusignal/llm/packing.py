"""Pack tokenised documents into sequences of equal length with little padding.

A document longer than a sequence fills whole sequences first; what is left of it is one
piece. Pieces are counted by length, and neighbouring lengths form a class where that costs
least; cutting-stock patterns over the classes say which of them share a sequence, and the
pieces of each class, numbered by length and task, take the places of the patterns one after
another.
The histogram and the patterns have a fixed size; documents stay in their tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edusignal.llm import cutting_stock
from edusignal.llm.storage import read_table, stored
from edusignal.llm.tokens import Encoder

SEQUENCE_TOKENS = 1024
# Lengths are planned in at most so many classes; few enough that planning takes seconds.
CLASSES = 128
END_ID = 0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "part int, place long")


def cut_pieces(docs: DataFrame, tokenizer: str | None, room: int) -> DataFrame:
    """All pieces, each with its place among those of the same length from the same task."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, part = Encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(room + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.ids(text), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start : start + room]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])
            yield out.astype({"doc_id": "Int64"})

    typed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return typed.mapInPandas(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with its place in a sequence.

    Columns: doc_id, start (its document's ids before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset. A document is
    its token ids and one end id, so an empty or missing text is a piece of one id. Rows
    that repeat are packed as often as they stand there; an empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, room), "token-pieces")
    groups = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = groups.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").collect()
    if not histogram:
        return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                             F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    found, counts = (np.array([r[c] for r in histogram]) for c in ("length", "n"))
    lengths = cutting_stock.length_classes(found, counts, CLASSES)
    into = np.searchsorted(lengths, found)
    patterns, times = cutting_stock.plan(lengths, np.bincount(into, counts).astype(np.int64), room)
    base = np.concatenate([[0], np.cumsum(times)[:-1]])
    # For each class: how many pieces earlier patterns take, pieces per sequence, the
    # pattern's first sequence and the place of this class in it.
    table = {}
    for i, length in enumerate(lengths):
        use = np.flatnonzero(patterns[:, i])
        taken = np.cumsum(patterns[use, i] * times[use])
        table[int(length)] = (taken - patterns[use, i] * times[use], patterns[use, i], base[use],
                            patterns[use, :i].sum(axis=1))

    @F.pandas_udf("sequence_id long, slot long")
    def seat(planned: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, slot = np.zeros(len(planned), dtype=np.int64), np.zeros(len(planned), dtype=np.int64)
        lengths_here, ranks = planned.to_numpy(), rank.to_numpy()
        for length in np.unique(lengths_here):
            first, each, begin, ahead = table[int(length)]
            rows = np.flatnonzero(lengths_here == length)
            k = np.searchsorted(first, ranks[rows], side="right") - 1
            inside = ranks[rows] - first[k]
            sequence[rows] = begin[k] + inside // each[k]
            slot[rows] = ahead[k] + inside % each[k]
        return pd.DataFrame({"sequence_id": sequence, "slot": slot})

    planned = F.create_map(*[F.lit(int(v)) for pair in zip(found, lengths[into], strict=True) for v in pair])
    before = W.partitionBy("planned").orderBy("length", "part").rowsBetween(W.unboundedPreceding, -1)
    firsts = groups.withColumn("planned", planned[F.col("length").cast("int")]).select(
        "part", "length", "planned", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    placed = pieces.join(firsts, ["part", "length"]).withColumn("s", seat("planned", F.col("place") + F.col("first")))
    ahead = W.partitionBy("sequence_id").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "s.sequence_id", "s.slot").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, packed into training sequences of 1,024 tokens."""
    return pack(read_table(spark, root, "documents"))
