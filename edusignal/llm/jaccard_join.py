"""Exact Jaccard join of documents on word shingles, with a token-group matrix.

Documents with the same shingles are merged first. Similar ones are then put into groups,
and a matrix keeps, for every shingle, the groups in which it occurs: each group's union
of shingles. If two different sets reach the threshold, they share several of the shingles
that come first in any fixed order, so each set enters the matrix with those only. Two
groups whose unions share fewer shingles than that can't hold a linked pair; only the
others are opened and their documents compared.

Shingles that many documents share stand last in the order, so a common passage brings
documents together only where it makes up most of them. Groups stay small: a large one is
split into blocks. A task adds up how many links each document has and reports which ones
belong together, not the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edusignal.llm.forest import join_labels
from edusignal.llm.storage import read_table, stored
from edusignal.llm.words import Words, batches, mix, shingles
from edusignal.operators.graph import link_components

# A shingle counts as frequent if it is among the first ones of more documents than this.
FREQUENT = 8
# Frequent shingles and wanted documents are remembered as bits, 2**24 at most.
BITS = 24
# Shared first shingles that a pair of groups needs to be opened, where the threshold allows.
OVERLAP = 3
# A block of a group holds about this many shingles; each document counts for 100 at least.
BLOCK_SHINGLES = 100_000
# Shingles per bucket of the matrix, and of the comparisons.
BUCKET_SHINGLES, COMPARED_SHINGLES = 2_000_000, 500_000


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; none for a text without words."""
    for a, b in batches(texts):
        w = Words(texts[a:b])
        hashes = w.hashes()
        for i in range(b - a):
            yield np.unique(shingles(hashes[w.first[i] : w.first[i + 1]], words))


def set_digest(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def least_overlap(percent: int) -> int:
    """Shingles that two groups must share to be opened. Different sets that reach a
    threshold t have at least t / (1 - t) shingles in common."""
    return max(1, min(OVERLAP, percent // max(1, 100 - percent)))


def first_shingles(size: int, percent: int) -> int:
    """How many shingles of a set of this size must enter the matrix."""
    return min(size, size + percent * size // -100 + least_overlap(percent))


def bit_table(ids: DataFrame, column: str) -> np.ndarray:
    """Marks of all numbers of a column by their last bits; its size is fixed."""
    spot = F.col(column).bitwiseAND(F.lit(2**BITS - 1))
    rows = ids.select(F.shiftright(spot, 6).alias("word"), F.expr(f"shiftleft(1L, int({column} & 63))").alias("bit")).groupBy(
        "word").agg(F.bit_or("bit").alias("bits")).toPandas()
    words = np.zeros(2**BITS // 64, dtype="<i8")
    words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return words.view(np.uint8)


def marked(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each number's last bits are marked."""
    spot = ids.view(np.uint64) & np.uint64(2**BITS - 1)
    return (table[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def by_bucket(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> pd.DataFrame:
    """The rows of some arrays as one packed row per bucket of the (hashed) keys."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(ends))
    packed = {f"c{i}": [c[order[ends[k] : ends[k + 1]]].tobytes() for k in filled] for i, c in enumerate((keys, *columns))}
    return pd.DataFrame({"bucket": filled, **packed})


def frequent_shingles(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Shingles that are among the first, in the order of their hashes, of many documents."""

    def first(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sets = [s[: first_shingles(len(s), percent)] for s in shingle_sets(list(part["text"]), words)]
            if sets:
                yield by_bucket(np.concatenate(sets), buckets)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found, n = np.unique(np.frombuffer(b"".join(group["c0"]), dtype=np.uint64), return_counts=True)
        return pd.DataFrame({"shingle": found[n > FREQUENT].view(np.int64)})

    return docs.select("text").mapInPandas(first, "bucket long, c0 binary").groupBy("bucket").applyInPandas(
        count, "shingle long")


def shingle_rows(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: set size, a digest of the set, its group label and first shingles.

    The label is the first rare shingle. If a third of a document's early ones are frequent, it
    is likely one of many copies of a text, and the label is the first frequent one, which
    most of them share even where they differ too much to be linked.
    """

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for s in shingle_sets(list(part["text"]), words):
                common = marked(frequent, s)
                order = np.concatenate([s[~common], s[common]])[: first_shingles(len(s), percent)].view(np.int64)
                # Only shingles early in the order of hashes are known as frequent; they are a
                # fair sample of the text.
                early = common[: len(order)]
                copied = 3 * early.sum() >= len(early) > 0
                label = s[common][:1].view(np.int64)[0] if copied else order[0] if len(s) else None
                rows.append((len(s), set_digest(s.tobytes()) if len(s) else None, label, order))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "label", "first"]).astype({"label": "Int64"})
            out.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy())
            yield out

    ids = F.col("doc_id").cast("string").alias("doc_id")
    return docs.select(ids, "text").mapInPandas(
        describe, "doc_id long, n_shingles long, digest binary, label long, first array<long>")


def needed_overlap(low_a, high_a, low_b, high_b, percent: int):
    """First shingles that the unions of two groups must share if they hold a linked pair.

    Groups are given by their smallest and largest set size, as arrays; sizes too different
    for any link need more than there are. Two sets of sizes m and n that reach the
    threshold t share t (m + n) / (1 + t). Beyond the first shingles of the one whose last of
    them comes earlier, they can share no more than what that one has left.
    """
    def left(size):
        return np.maximum(0, -(-percent * size // 100) - least_overlap(percent))

    both = -(-percent * (low_a + low_b) // (100 + percent))
    need = np.maximum(least_overlap(percent), both - np.maximum(left(high_a), left(high_b)))
    fits = (100 * high_a >= percent * low_b) & (100 * high_b >= percent * low_a)
    return np.where(fits, need, np.iinfo(np.int64).max)


def matching_groups(members: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Pairs of groups (a < b) whose unions share enough first shingles."""

    def spread(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                sizes = [len(f) for f in part["first"]]
                yield by_bucket(np.concatenate(part["first"].to_numpy()).view(np.uint64), buckets,
                                *(np.repeat(part[c].to_numpy(), sizes) for c in ("group", "low", "high")))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, groups, low, high = (np.frombuffer(b"".join(rows[f"c{i}"]), dtype=np.int64) for i in range(4))
        order = np.lexsort((groups, tokens))
        tokens, groups = tokens[order], groups[order]
        new = np.ones(len(tokens), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1])
        tokens, groups, low, high = tokens[new], groups[new], low[order][new], high[order][new]
        pairs, step = [], 1
        while True:
            # Rows of one shingle are neighbours: compare each with the one ``step`` further.
            same = np.flatnonzero(tokens[step:] == tokens[:-step]) if step < len(tokens) else np.zeros(0, np.int64)
            if not len(same):
                break
            need = needed_overlap(low[same], high[same], low[same + step], high[same + step], percent)
            found = np.stack([groups[same], groups[same + step], need], axis=1)
            pairs.append(found[need < np.iinfo(np.int64).max])
            step += 1
            if len(pairs) > 64:
                pairs = [np.concatenate(pairs)]
        found = np.concatenate(pairs) if pairs else np.zeros((0, 3), dtype=np.int64)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        starts = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]).any(axis=1)])[: len(found)])
        return pd.DataFrame({"a": found[starts, 0], "b": found[starts, 1], "need": found[starts, 2],
                             "n": np.diff(np.append(starts, len(found)))})

    sizes = members.groupBy("group").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    matrix = members.select("group", "first").join(sizes, "group").mapInPandas(
        spread, "bucket long, c0 binary, c1 binary, c2 binary, c3 binary")
    return matrix.groupBy("bucket").applyInPandas(meet, "a long, b long, need long, n long").groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.first("need").alias("need")).where("n >= need").select("a", "b")


def linked_rows(sets: list[np.ndarray], split: int | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of sets that reach the threshold: i before ``split`` and j from it on, or
    any two where ``split`` is None."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        hit = 100 * both >= percent * (size.sum() - both)
        return (np.array([0]), np.array([1])) if hit else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = n[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    end = len(sets) if split is None else split
    begin = 0 if split is None else split
    both = np.zeros((end, len(sets) - begin), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[row[part], column[part] - low] = 1
        both += present[:end] @ present[begin:].T
    hit = 100 * both >= percent * (size[:end, None] + size[None, begin:] - both)
    i, j = np.nonzero(hit)
    j += begin
    return i[i < j], j[i < j]


def deal_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs of groups with the bucket in which each is compared: a, b, bucket.

    Pairs whose groups have a neighbour in common come together, so a document's shingles
    are sent once for many pairs. Where such a family is large, its groups are split into
    parts, and each two parts form a bucket of their own.
    """
    near = pairs.select(F.col("a").alias("group"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    family = near.groupBy("group").agg(F.min("other").alias("other")).select(
        F.col("group").alias("a"), F.least("group", "other").alias("family"))
    grouped = stored(pairs.join(family, "a"), "pair-families")
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("n"))
    parts = grouped.select("family", F.explode(F.array("a", "b")).alias("group")).distinct().join(sizes, "group").groupBy(
        "family").agg(F.sum("n").alias("n"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, math.ceil(total / COMPARED_SHINGLES))

    def part(group: str) -> Column:
        return F.pmod(F.xxhash64(group), F.ceil(F.col("n") * 2 / COMPARED_SHINGLES))

    tile = F.xxhash64("family", F.least(part("a"), part("b")), F.greatest(part("a"), part("b")))
    return stored(grouped.join(parts, "family").select("a", "b", F.pmod(tile, F.lit(buckets)).alias("bucket")), "dealt-pairs")


def open_groups(docs: DataFrame, members: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents of every pair of groups; (a, a) compares a group's own.

    Columns: digest (of a set with links), links (documents with another set that it is
    linked to, in these groups), a and b (its node and one that it belongs together with).
    """
    dealt = deal_pairs(members, pairs)
    wanted = stored(dealt.select("bucket", F.explode(F.array("a", "b")).alias("group")).distinct().join(
        members.select("group", "node", "digest", "copies"), "group"), "opened-groups")
    bits = bit_table(wanted, "node")

    def rebuild(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part = part[marked(bits, part["doc_id"].to_numpy(dtype=np.int64))]
            sets = [s.tobytes() for s in shingle_sets(list(part["text"]), words)]
            yield pd.DataFrame({"node": part["doc_id"], "digest": [set_digest(s) for s in sets], "shingles": sets})

    def compare(rows: pd.DataFrame, opened: pd.DataFrame) -> pd.DataFrame:
        # A set is in one group only, but repeated rows of a document bring it several times.
        rows = rows.drop_duplicates("digest").sort_values("group")
        ids, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        labels, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        groups, starts = np.unique(rows["group"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(rows))
        at_a, at_b = (np.searchsorted(groups, opened[c].to_numpy()) for c in ("a", "b"))
        for a, b in zip(at_a, at_b, strict=True):
            both = np.arange(starts[a], ends[a])
            split = None if a == b else len(both)
            both = both if a == b else np.append(both, np.arange(starts[b], ends[b]))
            i, j = (both[k] for k in linked_rows([sets[k] for k in both], split, percent))
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            if (labels[i] != labels[j]).any():
                labels = join_labels(labels, i, j)
        found = links > 0
        return pd.DataFrame({"digest": rows["digest"][found], "links": links[found], "a": ids[found], "b": ids[labels[found]]})

    sets = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        rebuild, "node long, digest binary, shingles binary")
    return wanted.join(sets, ["node", "digest"]).groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInPandas(
        compare, "digest binary, links long, a long, b long")


def join_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent``.

    Columns: doc_id, n_shingles (distinct runs of ``words`` words; a shorter text is one),
    component_id (smallest doc_id reachable by links, itself included), n_links (other
    documents that reach the threshold with this text, exact copies included). One row per
    input row. A text that is missing, empty or without words has no shingles and no links.
    Rows with one id count as one document; for n_links, once per different text. A row
    without id has no component and counts for no other row's links.
    """
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # About one shingle per six characters, of which less than a fifth enter the matrix.
    buckets = max(4, math.ceil(total / 30 / BUCKET_SHINGLES))
    frequent = bit_table(frequent_shingles(docs, words, percent, buckets), "shingle")
    rows = stored(shingle_rows(docs, words, percent, frequent), "shingle-rows")
    filled = rows.where("doc_id is not null and n_shingles > 0")
    copies = filled.select("digest", "doc_id").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    sets = stored(filled.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("label").alias("label"),
        F.first("first").alias("first")).join(copies, "digest"), "shingle-sets")
    weight = F.greatest("n_shingles", F.lit(100))
    large = sets.groupBy("label").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks")).where("blocks > 1")
    block = F.coalesce(F.pmod(F.xxhash64("node"), F.col("blocks")), F.lit(0))
    members = stored(sets.join(large, "label", "left").select(
        "node", "digest", "copies", "n_shingles", "first", F.xxhash64("label", block).alias("group")), "shingle-groups")
    own = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("group").alias("a"), F.col("group").alias("b"))
    pairs = stored(matching_groups(members, buckets, percent).union(own), "group-pairs")
    links = stored(open_groups(docs, members, pairs, words, percent), "document-links")
    parts = link_components(links, "a", "b").withColumnRenamed("component", "part")
    degree = links.groupBy("digest").agg(F.sum("links").alias("degree"))
    known = sets.select("digest", "node", "copies").join(parts, "node", "left").join(degree, "digest", "left").withColumn(
        "near", F.coalesce("degree", F.lit(0)) + F.col("copies"))
    return rows.select("doc_id", "n_shingles", "digest").join(known, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "node", "doc_id")).alias("component_id"),
        F.coalesce(F.col("near") - F.col("doc_id").isNotNull().cast("int"), F.lit(0)).cast("bigint").alias("n_links"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return join_documents(read_table(spark, root, "documents"), words=4, percent=85)


def drop_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id.

    Of several rows with one id, one stays. Rows without id can't be named as copies and stay.
    """
    copies = stored(join_documents(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct(),
                    "document-copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    nth = F.row_number().over(W.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.rand(0))).orderBy("doc_id", "text"))
    # The rows travel as one column, so that no name of theirs can clash with the number's.
    numbered = kept.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), nth.alias("nth"))
    return numbered.where("nth = 1 or row.doc_id is null").select(*[F.col("row")[c].alias(c) for c in docs.columns])
