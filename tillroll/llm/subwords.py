"""Byte-level subword vocabularies read from a tokenizer's JSON file.

The vocabulary lists tokens in characters that each stand for one byte. Their ranks are
their ids, so a fast encoder built from them gives the ids of the original tokenizer.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from tillroll.llm.tokens import PATTERN

# Bytes that are written as the character of the same number; the others follow from 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PLAIN} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(_PLAIN)))}


class ByteVocabulary:
    """An encoder for one vocabulary, and how many bytes each of its tokens stands for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        special = {t["content"]: t["id"] for t in given["added_tokens"]}
        ranks = {bytes(map(_BYTES.__getitem__, t)): k for t, k in given["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]

    def plain(self, text: str) -> np.ndarray:
        """Ids of a text in which control strings are plain text."""
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def marked(self, text: str) -> np.ndarray:
        """Ids of a text in which control strings stand for their own ids."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)
