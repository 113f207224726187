"""Byte-level BPE token ids of texts, from a tokenizer's JSON file.

The merges of such a file are ranks in the order of their ids, which is all the faster
``tiktoken`` encoder needs; texts with the name of a special token go through
``tokenizers`` itself. Both give the same ids.
"""

from __future__ import annotations

import json
import os

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
# The pattern by which byte-level BPE files of this family split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(path: str | None = None) -> str:
    """The file to use: the one given, else ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, reversed: bytes
    that print stand for themselves, the others for the letters from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Turns texts into arrays of token ids."""

    def __init__(self, path: str | None = None):
        import tiktoken
        from tokenizers import Tokenizer

        path = tokenizer_path(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(path)

    def ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype="<u4")
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")
