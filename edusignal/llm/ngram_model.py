"""Score documents with an n-gram language model learned from the corpus.

Documents are dealt into blocks, their texts compressed on the way. An n-gram that the learned texts hold only once changes no
score, and most are of that kind. So a block first sends short marks of its n-grams, about
two bytes each, to buckets by ranges of hashes, and learns which ones may stand twice. Only those it
sends in full, with their counts; a bucket adds the counts of all blocks and returns to each
the totals it asked for. With them a block builds the part of the model that its own documents need: a
trie whose levels hold, for every context, the words that follow it, as Elias-Fano coded
numbers with quantised probabilities. No task or driver holds the whole model.

Words take their share of the corpus, smoothed. A longer n-gram takes its count in the whole
corpus less one; what that leaves of a context goes to the shorter n-grams (absolute
discounting), so the probabilities after a context never exceed one. Buckets first add up,
for every context, the discounted counts of what follows it, so a common context is summed
by many tasks. Scores don't depend on how documents are dealt.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from edusignal.llm.elias_fano import EliasFano, mapped
from edusignal.llm.labelled import id_remainder
from edusignal.llm.storage import read_table
from edusignal.llm.words import Words, batches, mix

ORDER = 3
# Added to the count of every word, and of one unknown word.
SMOOTHING = 0.1
# Characters of text per block; there is a bucket of n-grams for every two blocks.
BLOCK_CHARACTERS = 12_000_000
# The end of a text is a token of its own, and the context of a first word.
END = np.uint64(1)
# Words and longer n-grams are told apart within a bucket, by hashes of so many bits.
WORD_BITS, GRAM_BITS = 48, 40
# Logarithms are kept in steps of 1/8192 and down to -8.
LOG_STEPS = 8192


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by END, and the tokens per text."""
    tokens, sizes = [], []
    for a, b in batches(texts):
        w = Words(texts[a:b])
        part = np.full(w.first[-1] + b - a, END)
        part[np.arange(w.first[-1]) + np.repeat(np.arange(b - a), w.counts)] = w.hashes() >> np.uint64(64 - WORD_BITS)
        tokens.append(part)
        sizes.append(w.counts + 1)
    return np.concatenate(tokens), np.concatenate(sizes)


def gram_hashes(contexts: np.ndarray, words: np.ndarray, level: int) -> np.ndarray:
    return mix(contexts * np.uint64(0x9E3779B97F4A7C15) + words + np.uint64(level)) >> np.uint64(64 - GRAM_BITS)


class Block:
    """The tokens of some texts and their distinct n-grams.

    ``grams[k]`` describes the n-grams of k + 1 words: their hash, the place of their context
    among the shorter ones, their last word, and per token which of them it ends (or -1).
    """

    def __init__(self, texts: list[str | None], order: int):
        tokens, self.sizes = tokens_of(texts)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        words, word = np.unique(np.append(tokens, END), return_inverse=True)
        end, word = int(word[-1]), word[:-1].astype(np.int64)
        nothing = np.zeros(0, dtype=np.int64)
        self.grams = [(words, nothing, nothing, word)]
        starts = np.cumsum(self.sizes) - self.sizes
        context = np.append(end, word[:-1])
        context[starts] = end
        hashes = words
        for k in range(1, order):
            known = np.flatnonzero(context >= 0)
            pairs, n = np.unique(context[known] * len(words) + word[known], return_inverse=True)
            ends = np.full(len(word), -1, dtype=np.int64)
            ends[known] = n
            above, last = pairs // len(words), pairs % len(words)
            hashes = gram_hashes(hashes[above], words[last], k)
            self.grams.append((hashes, above, last, ends))
            context = np.append(-1, ends[:-1])
            context[starts] = -1

    def counts(self, learn: np.ndarray) -> list[np.ndarray]:
        """Per level how often each n-gram stands in the learned texts."""
        weights = learn[self.doc].astype(float)
        return [np.bincount(ends[ends >= 0], weights[ends >= 0], len(hashes)) for hashes, _, _, ends in self.grams]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first and no more of them than the largest needs,
    with frequent bytes coded in few bits."""
    width = (int(numbers.astype("<u8").max(initial=0)).bit_length() + 7) // 8
    coder = zlib.compressobj(1, strategy=zlib.Z_RLE)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(numbers).to_bytes(4, "little") + coder.compress(planes) + coder.flush()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((int.from_bytes(data[1:5], "little"), 8), dtype=np.uint8)
    out[:, : data[0]] = np.frombuffer(zlib.decompress(data[5:]), dtype=np.uint8).reshape(data[0], -1 if data[0] else len(out)).T
    return out.view("<i8").ravel()


def packed_size(data: bytes) -> int:
    return int.from_bytes(data[1:5], "little")


def added(hashes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the first place of each, which of them each row has, and their sums."""
    found, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    return found, first, place, np.bincount(place, numbers, len(found)).astype(np.int64)


def gaps(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the packed steps from one to the next."""
    return packed(np.diff(hashes, prepend=hashes.dtype.type(0)))


def hashes_of(parts: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(np.cumsum(unpacked(p).view(np.uint64)) for p in parts)])


def listed(values: np.ndarray) -> tuple[bytes, bytes]:
    """Hashes that repeat, as their distinct values and the place of each among them."""
    found, place = np.unique(values, return_inverse=True)
    return gaps(found), packed(place)


def listed_values(found: pd.Series, places: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(
        np.cumsum(unpacked(f).view(np.uint64))[unpacked(p)] for f, p in zip(found, places, strict=True))])


def numbers_of(parts: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.int64), *map(unpacked, parts)])


# An n-gram's mark is the upper part of its hash: about so many bits beyond those that tell
# the bucket. Two different ones that share it are merely sent in full for nothing.
MARK_BITS = 26


def mark_bits(buckets: int) -> int:
    return min(GRAM_BITS, MARK_BITS + round(math.log2(buckets)))


def marks_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(GRAM_BITS - mark_bits(buckets))).astype(np.int64)


def bucket_marks(buckets: int) -> np.ndarray:
    """The first mark of each bucket, and the end of the last one."""
    return (np.arange(buckets + 1) << mark_bits(buckets)) // buckets


def bucket_order(hashes: np.ndarray, buckets: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending order of hashes, and where each bucket begins. A bucket holds a range of
    hashes, so the steps between those that a block sends it are small."""
    order = np.argsort(hashes)
    edges = bucket_marks(buckets) << ((GRAM_BITS if level else WORD_BITS) - mark_bits(buckets))
    return order, np.searchsorted(hashes, edges.astype(np.uint64), sorter=order)


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """Texts as their size in bytes and those bytes in Zstandard form."""
    codec = pa.Codec("zstd", compression_level=1)
    parts = (None if t is None else t.encode("utf-8", "replace") for t in texts)
    return pd.Series([None if p is None else len(p).to_bytes(8, "little") + codec.compress(p, asbytes=True) for p in parts],
                     dtype=object)


def texts_of(parts: pd.Series) -> list[str | None]:
    codec = pa.Codec("zstd")
    return [None if p is None else codec.decompress(p[8:], int.from_bytes(p[:8], "little"), asbytes=True).decode()
            for p in parts]


def marked_grams(texts: list[str | None], learn: np.ndarray, order: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Per level and bucket the distinct marks of all n-grams, ascending. Their lowest two bits
    say whether the learned texts have none, one or more with that mark."""
    words, sizes = tokens_of(texts)
    learned = np.repeat(learn, sizes).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    context = np.append(END, words[:-1])
    context[starts] = END
    known = np.ones(len(words), dtype=bool)
    for k in range(1, order):
        hashes = gram_hashes(context, words, k)
        marked = np.sort((marks_of(hashes[known], buckets) << 1) | learned[known])
        first = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
        if len(first):
            distinct, times = marked[first] >> 1, np.add.reduceat(marked & 1, first)
            ends = np.searchsorted(distinct, bucket_marks(buckets))
            distinct = 4 * distinct + np.minimum(times, 2)
            for b in np.flatnonzero(np.diff(ends)):
                yield k, b, distinct[ends[b] : ends[b + 1]]
        # A text's first n-gram of the next length ends one token later.
        context, known = np.append(END, hashes[:-1]), np.append(False, known[:-1])
        known[starts] = False


class Level:
    """One level of the trie: the words after each context, with quantised logarithms."""

    def __init__(self, above: np.ndarray, last: np.ndarray, words: int, contexts: int, share: np.ndarray):
        self.words = words
        # Numbered context after context, the followers of all contexts form one sorted row.
        self.keys = EliasFano(above * words + last, contexts * words)
        self.codes = mapped(quantised(share))

    def share(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Share of the context's count that a word has by itself; 0 where it isn't listed."""
        place, found = self.keys.successor(context * self.words + word)
        out = np.zeros(len(word))
        out[found] = restored(self.codes[place[found]])
        return out


def quantised(share: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.clip(np.rint(-np.log10(share) * LOG_STEPS), 0, 65535).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (-codes.astype(float) / LOG_STEPS)


def score_block(block: Block, totals: list[np.ndarray], tokens: int, distinct: int) -> dict[str, np.ndarray]:
    """Known words, base score and model score of each text of a block.

    ``totals`` has per level the corpus counts of the block's n-grams, and the discounted
    counts of all that follows each of them.
    """
    word = block.grams[0][3]
    base = (totals[0][0] + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1))
    chance = base[word]
    contexts = np.append(-1, word[:-1])
    starts = np.cumsum(block.sizes) - block.sizes
    contexts[starts] = word[starts + block.sizes - 1]
    for k in range(1, len(block.grams)):
        _, above, last, ends = block.grams[k]
        count, below = totals[k - 1]
        left = restored(quantised(1 - below / np.maximum(count, 1)))
        # An n-gram that stands once in the corpus tells nothing beyond its shorter ones.
        listed = totals[k][0] > 1
        level = Level(above[listed], last[listed], len(base), len(count), (totals[k][0][listed] - 1) / count[above[listed]])
        own = level.share(above, last)
        known = contexts >= 0
        chance[known] *= left[contexts[known]]
        chance[ends >= 0] += own[ends[ends >= 0]]
        contexts = np.append(-1, ends[:-1])
        contexts[starts] = -1
    size = len(block.sizes)
    return {"n_known": np.bincount(block.doc, totals[0][0][word] > 0, size).astype(np.int64),
            "base_score": np.bincount(block.doc, np.log10(base)[word], size),
            "score": np.bincount(block.doc, np.log10(np.minimum(chance, 1)), size)}


def score_documents(docs: DataFrame, learn: str = "learn", order: int = ORDER,
                    block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Score all documents with a model of those whose column ``learn`` is true.

    Columns: doc_id, learn, n_tokens (words and one end), n_known (tokens that the learned
    documents have), train_tokens (all tokens of those), base_score (log10 probability from
    smoothed word counts alone), score (log10 probability by the model). One row per input
    row; a missing or empty text is its end only. Where nothing is learned, every token
    has the probability of an unknown word.
    """
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, buckets = (max(1, math.ceil(total / n)) for n in (block_characters, 2 * block_characters))
    dealt = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text",
                        F.coalesce(F.col(learn), F.lit(False)).alias("learn")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).withColumn("text", compressed("text"))

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        rows = [(group["block"].iat[0], b, k, packed(np.diff(marked, prepend=0)))
                for k, b, marked in marked_grams(texts_of(group["text"]), group["learn"].to_numpy(), order, buckets)]
        return pd.DataFrame(rows, columns=["block", "bucket", "level", "marks"])

    def find_repeated(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.cumsum(unpacked(m)) for m in group["marks"]]
        marked = np.concatenate(parts)
        _, place = np.unique(marked >> 2, return_inverse=True)
        repeated = (np.bincount(place, marked & 3) > 1)[place]
        ends = np.cumsum([0, *map(len, parts)])
        return group[["block", "bucket", "level"]].assign(
            wanted=[np.packbits(repeated[a:b]).tobytes() for a, b in zip(ends, ends[1:], strict=False)])

    def wanted_grams(hashes: np.ndarray, level: int, wanted: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Per bucket the places of the n-grams that are sent in full: all words, and of the
        longer ones those that may repeat."""
        sort, ends = bucket_order(hashes, buckets, level)
        flags = dict(zip(wanted["bucket"], wanted["wanted"], strict=True))
        # Every bucket of words is asked, since all of them count towards the corpus.
        for b in np.flatnonzero(np.diff(ends)) if level else range(buckets):
            part = sort[ends[b] : ends[b + 1]]
            if level:
                mark = np.cumsum(np.diff(marks_of(hashes[part], buckets), prepend=-1) > 0) - 1
                part = part[np.unpackbits(np.frombuffer(flags.get(b, b"\0" * len(part)), dtype=np.uint8))[mark].astype(bool)]
            if len(part) or not level:
                yield b, part

    def count(group: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        block, rows = Block(texts_of(group["text"]), order), []
        for k, counts in enumerate(block.counts(group["learn"].to_numpy())):
            hashes, above, *_ = block.grams[k]
            contexts = block.grams[k - 1][0][above] if k else hashes[:0]
            asked_for = wanted[wanted["level"] == k]
            flags = dict(zip(asked_for["bucket"], asked_for["wanted"], strict=True))
            for b, part in wanted_grams(hashes, k, asked_for):
                rows.append((group["block"].iat[0], b, k, gaps(hashes[part]), *(listed(contexts[part]) if k else (b"", b"")),
                             packed(counts[part]), flags.get(b)))
        return pd.DataFrame(rows, columns=["block", "bucket", "level", "hashes", "contexts", "context", "counts", "wanted"])

    def discount(group: pd.DataFrame) -> pd.DataFrame:
        level, rows = group["level"].iat[0], []
        if level:
            _, first, _, sums = added(hashes_of(group["hashes"]), numbers_of(group["counts"]))
            twice = sums > 1
            contexts, _, _, less = added(listed_values(group["contexts"], group["context"])[first[twice]], sums[twice] - 1)
            sort, ends = bucket_order(contexts, buckets, level - 1)
            parts = [(b, sort[ends[b] : ends[b + 1]]) for b in range(buckets) if ends[b] < ends[b + 1]]
            rows = [(b, level - 1, gaps(contexts[part]), packed(less[part])) for b, part in parts]
        return pd.DataFrame(rows, columns=["bucket", "level", "contexts", "less"])

    def add(group: pd.DataFrame, followers: pd.DataFrame) -> pd.DataFrame:
        found, _, place, sums = added(hashes_of(group["hashes"]), numbers_of(group["counts"]))
        below = np.bincount(np.searchsorted(found, hashes_of(followers["contexts"])), numbers_of(followers["less"]),
                            len(found)).astype(np.int64)
        ends = np.cumsum([0, *map(packed_size, group["hashes"])])
        parts = [place[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        return group[["block", "bucket", "level", "wanted"]].assign(
            sums=[packed(sums[p]) for p in parts], below=[packed(below[p]) for p in parts],
            tokens=int(sums.sum()), distinct=int((sums > 0).sum()))

    def score(group: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        block, totals = Block(texts_of(group["text"]), order), []
        for k, (hashes, *_) in enumerate(block.grams):
            level = sums[sums["level"] == k].sort_values("bucket")
            sent = np.concatenate([hashes[:0].astype(np.int64), *(part for _, part in wanted_grams(hashes, k, level))])
            values = np.zeros((2, len(hashes)), dtype=np.int64)
            values[:, sent] = numbers_of(level["sums"]), numbers_of(level["below"])
            totals.append(values)
        words = sums[sums["level"] == 0]
        tokens, distinct = int(words["tokens"].sum()), int(words["distinct"].sum())
        return pd.DataFrame({"doc_id": group["doc_id"].astype("Int64"), "learn": group["learn"], "n_tokens": block.sizes,
                             **score_block(block, totals, tokens, distinct), "train_tokens": tokens})

    wanted = dealt.groupBy("block").applyInPandas(mark, "block long, bucket long, level int, marks binary").groupBy(
        "bucket", "level").applyInPandas(find_repeated, "block long, bucket long, level int, wanted binary")
    asked = dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInPandas(
        count, "block long, bucket long, level int, hashes binary, contexts binary, context binary, counts binary, wanted binary").groupBy(
        "bucket", "level")
    followers = asked.applyInPandas(discount, "bucket long, level int, contexts binary, less binary")
    answers = asked.cogroup(followers.groupBy("bucket", "level")).applyInPandas(
        add, "block long, bucket long, level int, wanted binary, sums binary, below binary, tokens long, distinct long")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, by a model of nine documents in ten."""
    docs = read_table(spark, root, "documents").withColumn("learn", id_remainder("doc_id", 10) != 0)
    return score_documents(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                                        "train_tokens", "base_score", "score")
