"""Words of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of bytes other than the blank and the control characters 9 to 13, with
A-Z lower-cased. Every word gets a polynomial hash of its bytes over a fixed random table,
read off one running sum over all texts of a batch, so no Python code runs per word.
Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are joined up to about this many bytes, which bounds the memory of a batch; a
# longer text forms a batch of its own.
BATCH_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a bucket."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``size`` places."""
    room = max(BATCH_BYTES + 1, 1 << (size - 1).bit_length())
    if room not in _powers:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(room, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if room > BATCH_BYTES + 1:
            return tables[0], tables[1]
        _powers[room] = (tables[0], tables[1])
    return _powers[room]


class Words:
    """The words of a batch of texts.

    ``first`` has the place of each text's first word and one more entry at the end;
    ``start`` and ``end`` are byte positions in ``data``, the joined lower-cased bytes.
    ``gaps`` says which byte values, the line feed among them, stand between words.
    """

    def __init__(self, texts: Sequence[str | None], gaps: np.ndarray = _BLANK):
        parts = [(t or "").encode("utf-8", "replace") for t in texts]
        raw = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
        self.raw = raw
        self.data = _LOWER[raw]
        self.sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes + 1)])
        blank = np.concatenate([[True], gaps[self.data], [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.sizes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Running sum over the bytes, and the factors that shift a slice of it to place 0."""
        up, down = _power_tables(max(len(self.data), 1))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return sums, down

    def hashes(self) -> np.ndarray:
        sums, down = self.running_hash()
        return mix((sums[self.end] - sums[self.start]) * down[self.start])


def batches(texts: Sequence[str | None], limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts whose joined length stays near ``limit`` bytes."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        more = 4 * len(text) if text and not text.isascii() else len(text or "")
        if i > begin and size + more > limit:
            yield begin, i
            begin, size = i, 0
        size += more
    if begin < len(texts):
        yield begin, len(texts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence where it is shorter."""
    if len(words) == 0:
        return words
    span = min(size, len(words))
    last = len(words) - span + 1
    out = np.full(last, span, dtype=np.uint64)
    for i in range(span):
        out = mix(out * _BASE + words[i : i + last])
    return out
