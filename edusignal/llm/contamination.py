"""Find benchmark passages in training documents by winnowing.

Documents and benchmark items are compared by windows of ten words. The fingerprint of a
window is the smallest hash among its five-word grams, so neighbouring windows mostly share
one, and two texts that share a window always share its fingerprint. Documents look up
their fingerprints in a table of those of the benchmark; only where one is found are the
windows around it hashed in full and joined with the benchmark's windows. So no shared
passage of ten words or more is missed, and hardly any other text is moved.

Items shorter than ten words count as one window of their own length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edusignal.llm.storage import read_table, stored
from edusignal.llm.words import Words, batches, shingles

WINDOW_WORDS = 10
# Marks per benchmark window in the lookup table, as a power of two, and the table's size in
# bits: at least 2**16, at most 2**27 (16 MB). A fuller table only lets more windows through
# to the join.
MARKS_PER_WINDOW, LEAST_BITS, MOST_BITS = 10, 16, 27

# Bytes that separate words: all ASCII characters but digits and letters.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[:128] = [not chr(i).isalnum() for i in range(128)]

_FOUND = "start array<bigint>, size array<bigint>, fingerprint array<bigint>, window array<bigint>"


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The smallest gram hash within each run of ``size`` words."""
    gram = (size + 1) // 2
    grams = shingles(words, gram)
    windows = len(words) - size + 1
    least = grams[:windows].copy()
    for i in range(1, size - gram + 1):
        np.minimum(least, grams[i : i + windows], out=least)
    return least


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the mark of each hash is set in a table of 2**n bits."""
    place = hashes & np.uint64(8 * len(table) - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def text_windows(texts: Sequence[str | None], sizes: Sequence[int] | None,
                 table: np.ndarray | None) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per text: its number of words, and start, size, fingerprint and hash of its windows.

    With ``sizes``, all windows of these sizes whose fingerprint and hash are marked in
    ``table``; without, all windows of ten words, or one of the whole text if it is shorter.
    """
    for a, b in batches(texts):
        part = Words(texts[a:b], SEPARATORS)
        hashes = part.hashes()
        text_end = np.repeat(part.first[1:], part.counts)
        found = []
        for size in sizes or range(1, WINDOW_WORDS + 1):
            if len(hashes) < size:
                continue
            start = np.arange(len(hashes) - size + 1)
            wanted = start + size <= text_end[start]
            least = fingerprints(hashes, size)
            if table is not None:
                wanted &= marked(table, least)
            elif size < WINDOW_WORDS:
                wanted &= np.repeat(part.counts, part.counts)[start] == size
            start = start[wanted]
            if len(start) == 0:
                continue
            whole = shingles(hashes, size)[start]
            known = np.ones(len(start), dtype=bool) if table is None else marked(table, whole)
            found.append(np.stack([start, np.full(len(start), size), least[start].view(np.int64),
                                   whole.view(np.int64)])[:, known])
        rows = np.concatenate(found, axis=1) if found else np.empty((4, 0), dtype=np.int64)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        edges = np.searchsorted(rows[0], part.first)
        rows[0] -= np.repeat(part.first[:-1], np.diff(edges))
        for i, count in enumerate(part.counts):
            yield int(count), list(rows[:, edges[i] : edges[i + 1]])


def window_rows(table: DataFrame, key: str, sizes: Sequence[int] | None = None,
                marks: np.ndarray | None = None) -> DataFrame:
    """Columns: key, n_words and the arrays of ``text_windows``, one row per input row."""
    key_type = table.schema[key].dataType.simpleString()

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int64())
        for part in parts:
            rows = list(text_windows(part.column(1).to_pylist(), sizes, marks))
            arrays = [pa.array([found[i] for _, found in rows], type=lists) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([n for n, _ in rows], type=pa.int64()), *arrays],
                names=[key, "n_words", "start", "size", "fingerprint", "window"])

    return table.select(key, "text").mapInArrow(describe, f"`{key}` {key_type}, n_words bigint, {_FOUND}")


def exploded(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.select(*keys, F.inline(F.arrays_zip("start", "size", "fingerprint", "window")))


def mark_table(windows: DataFrame) -> np.ndarray:
    """Marks of all fingerprints and windows; grows with their number up to a fixed size."""
    count = max(1, windows.count())
    bits = min(MOST_BITS, max(LEAST_BITS, math.ceil(math.log2(count)) + MARKS_PER_WINDOW))
    place = F.col("hash").bitwiseAND(F.lit(2**bits - 1))
    rows = (
        windows.select(F.explode(F.array("fingerprint", "window")).alias("hash"))
        .groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")).toPandas()
    )
    words = np.zeros(2**bits // 64, dtype="<i8")
    words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return words.view(np.uint8)


def shared_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items, and which ones.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns don't matter.
    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. Columns:
    doc_id, n_words, spans (the document's word ranges [start, end) that lie in windows of
    some item, in order, none touching another), items (sorted distinct ids of those items,
    as text). One row per input row, also where rows or ids repeat. A missing text or one
    without words has no spans, and such an item matches nothing. An item without an id
    makes spans, but is not listed.
    """
    known = stored(exploded(window_rows(items, "item_id"), "item_id").withColumn(
        "item", F.col("item_id").cast("string")).select("item", "size", "fingerprint", "window").distinct(),
        "benchmark-windows")
    sizes = sorted(r[0] for r in known.select("size").distinct().collect())
    seen = stored(window_rows(docs, "doc_id", sizes or [WINDOW_WORDS], mark_table(known)).withColumn(
        "row", F.monotonically_increasing_id()), "document-windows")

    # Windows are named by the set of items that hold them, and documents by the list of such
    # sets: many documents that repeat the same passages resolve it once.
    holders = known.groupBy("fingerprint", "window").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn(
        "holders", F.md5(F.to_json("items")))
    hits = exploded(seen, "row").join(holders.select("fingerprint", "window", "holders"), ["fingerprint", "window"])
    hits = stored(hits.select("row", "start", (F.col("start") + F.col("size")).alias("end"), "holders"), "hits")

    in_order = W.partitionBy("row").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    spans = (
        hits.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    lists = hits.groupBy("row").agg(F.sort_array(F.collect_set("holders")).alias("lists"))
    items_of = (
        lists.select("lists").distinct().select("lists", F.explode("lists").alias("holders"))
        .join(holders.groupBy("holders").agg(F.first("items").alias("held")), "holders")
        .select("lists", F.explode_outer("held").alias("item"))
        .groupBy("lists").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return (
        seen.select("row", "doc_id", "n_words").join(spans, "row", "left").join(lists, "row", "left")
        .join(items_of, "lists", "left")
        .select("doc_id", "n_words",
                F.coalesce("spans", F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")).alias("spans"),
                F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and whose."""
    found = shared_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
