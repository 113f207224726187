"""Rearrange documents for fill-in-the-middle training, piece by piece.

A document is cut into prefix, middle and suffix at two seeded places between its words.
Its new order is not put together in memory: pieces of a few thousand words each are keyed
by document and place in the new order, dealt out by document and sorted, so that a task
reads every new text as a stream. The same stream, read back through its markers and
sorted once more where it lies, restores the old order and shows that nothing was lost.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.llm.storage import read_table

# A word with the white space before it, or the white space that ends a text.
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Order of the sections in the text itself, and in its two new forms.
SECTIONS = (PREFIX, MIDDLE, SUFFIX)
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

SEED = 42
# Of 100 documents, how many are rearranged, and how many of those start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
PIECE_UNITS = 4096
# A task sorts pieces of about this many bytes.
TASK_BYTES = 32 << 20


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]


def cut_places(text: str, wanted: list[int]) -> tuple[list[int], list[int]]:
    """Where the given numbers of units end, and where every piece ends."""
    ends, places = [], [0] * len(wanted)
    for i, unit in enumerate(UNIT.finditer(text), 1):
        if i % PIECE_UNITS == 0:
            ends.append(unit.end())
        for k, number in enumerate(wanted):
            if i == number:
                places[k] = unit.end()
    return places, ends


def split_document(doc_id: object, text: str, seed: int = SEED) -> tuple[tuple, dict[str, list[str]]]:
    """What a document's row says first (id, units, form, characters of prefix and of middle),
    and the pieces of its sections; a plain one has none."""
    units = sum(1 for _ in UNIT.finditer(text))
    first, second, form, order = draws(doc_id, seed)
    if not text or any(mark in text for mark in SECTIONS) or form % 100 >= REARRANGED:
        return (doc_id, units, "plain", None, None), {}
    cuts = sorted([first % (units + 1), second % (units + 1)])
    (low, high), ends = cut_places(text, cuts)
    pieces = {}
    for name, start, end in ((PREFIX, 0, low), (MIDDLE, low, high), (SUFFIX, high, len(text))):
        edges = [start, *[e for e in ends if start < e < end], end]
        pieces[name] = [text[a:b] for a, b in zip(edges, edges[1:]) if b > a]
    return (doc_id, units, "spm" if order % 100 < SUFFIX_FIRST else "psm", low, high - low), pieces


def keyed_pieces(docs: DataFrame, seed: int) -> RDD:
    """Pairs of (document, place in the new order) and piece; place 0 holds
    what the document's row says first.

    A document is known by a digest of its id and text, so that a task that runs again deals
    out the same keys. A plain one is its own new text: its pieces needn't travel, only its
    digest does.
    """
    def emit(rows: Iterator) -> Iterator:
        for doc_id, text in rows:
            text = text or ""
            data = text.encode("utf-8", "surrogatepass")
            key = hashlib.blake2b(f"{doc_id!r}:".encode() + data, digest_size=16).digest()
            head, sections = split_document(doc_id, text, seed)
            yield (key, 0), (head, None if sections else hashlib.sha256(data).hexdigest())
            place = 0
            for name in FORMS.get(head[2], ()):
                for piece in (name, *sections[name]):
                    place += 1
                    yield (key, place), piece

    return docs.select("doc_id", "text").rdd.mapPartitions(emit)


def by_document(key: tuple) -> int:
    return int.from_bytes(key[0][:7], "big")


def dealt_and_sorted(pairs: RDD, partitions: int) -> RDD:
    """Pairs dealt out by document, in the order of their keys. Pairs that are dealt out like
    that already are only sorted."""
    return pairs.repartitionAndSortWithinPartitions(partitions, by_document)


def single_pairs(pairs: Iterator) -> Iterator:
    """(key, value, copies) with the pairs of one key, which repeated rows leave, as one."""
    for key, same in groupby(pairs, key=lambda pair: pair[0]):
        value = next(same)[1]
        yield key, value, 1 + sum(1 for _ in same)


def read_new_order(pairs: Iterator) -> Iterator:
    """Digest every new text as its pieces pass, and key the pieces by the section that the
    markers put them in, for the way back."""
    for key, document in groupby(single_pairs(pairs), key=lambda pair: pair[0][0]):
        _, (head, digest), copies = next(document)
        new, section, place = hashlib.sha256(), 0, 0
        for _, piece, _ in document:
            new.update(piece.encode("utf-8", "surrogatepass"))
            if piece in SECTIONS:
                section = SECTIONS.index(piece) + 1
            else:
                place += 1
                yield (key, section, place), piece
        yield (key, 0, 0), (head, digest or new.hexdigest(), digest, copies)


def read_old_order(pairs: Iterator) -> Iterator:
    """One row per document with the digests of its new and its restored text."""
    for _, document in groupby(pairs, key=lambda pair: pair[0][0]):
        _, (head, new, digest, copies) = next(document)
        old = hashlib.sha256()
        for _, piece in document:
            old.update(piece.encode("utf-8", "surrogatepass"))
        for _ in range(copies):
            yield (*head, new, digest or old.hexdigest())


def rearranged_digests(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How each document is rearranged, with sha256 digests of the new text and of the text
    restored from it.

    Columns: doc_id, n (units), form (plain, psm or spm), prefix_chars, middle_chars (null if
    plain), output_sha256, restored_sha256. One row per input row, repeated ones included. A
    missing text counts as empty; empty texts and those that hold a marker stay plain.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    partitions = max(1, math.ceil(text_bytes / TASK_BYTES))
    new = dealt_and_sorted(keyed_pieces(docs, seed), partitions).mapPartitions(read_new_order, preservesPartitioning=True)
    rows = dealt_and_sorted(new, partitions).mapPartitions(read_old_order)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.sparkSession.createDataFrame(
        rows, f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
              "output_sha256 string, restored_sha256 string", verifySchema=False)


def rearrange(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The new texts themselves: doc_id, form, text, one row per input row."""
    def assemble(rows: Iterator) -> Iterator:
        for doc_id, text in rows:
            head, sections = split_document(doc_id, text or "", seed)
            parts = [piece for name in FORMS.get(head[2], ()) for piece in (name, *sections[name])]
            yield doc_id, head[2], "".join(parts) if parts else text or ""

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.sparkSession.createDataFrame(
        docs.select("doc_id", "text").rdd.mapPartitions(assemble), f"doc_id {id_type}, form string, text string",
        verifySchema=False)


def restore(text: str, form: str) -> str:
    """The text from which ``rearrange`` made ``text``."""
    if form == "plain":
        return text
    order = FORMS[form]
    found = re.fullmatch("(?s)" + "".join(f"{re.escape(name)}(.*)" for name in order), text)
    parts = dict(zip(order, found.groups()))
    return "".join(parts[name] for name in SECTIONS)


def middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with digests of new and restored texts."""
    return rearranged_digests(read_table(spark, root, "documents"))
