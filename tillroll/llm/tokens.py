"""Token counts that follow edits without encoding a text again.

A byte-pair tokenizer first cuts a text into pieces by a pattern and then encodes
each piece on its own. A text's pieces stand here in the leaves of a tree whose
nodes hold the characters and tokens below them. An edit replaces the leaves it
touches, together with as much context as the pattern can look at, and updates
the sums above them; all other pieces keep their counts.

Defined cases: a null text is empty; null edits, or an edit with a null field,
change nothing; positions beyond the text mean its end; edits apply one after
another, each to the text that the one before left.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: The split pattern that the vocabulary was made with.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How far beyond a piece's end the pattern may look.
LOOKAHEAD = 2
LEAF_PIECES = 64
_pieces = regex.compile(PATTERN)


class PieceCounts(dict):
    """Tokens of a piece, remembered; emptied when it grows too large to keep."""

    def __init__(self, encoding: tiktoken.Encoding, most: int = 200_000):
        self.encoding, self.most = encoding, most

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[piece] = count = len(self.encoding.encode_ordinary(piece))
        return count


@lru_cache(maxsize=2)
def load_counts(path: str) -> PieceCounts:
    """Counts by the vocabulary in a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return PieceCounts(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))


class TokenTree:
    """A text in leaves of pieces, under a binary tree of character and token sums."""

    def __init__(self, text: str, counts: PieceCounts):
        self.counts = counts
        pieces = _pieces.findall(text)
        self.reencoded = 0
        starts = np.arange(0, len(pieces), LEAF_PIECES)
        chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces))
        self.width = 1 << max(len(starts) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.leaves = [""] * self.width
        if len(starts):
            self.sums[self.width : self.width + len(starts), 0] = np.add.reduceat(chars, starts)
            self.sums[self.width : self.width + len(starts), 1] = np.add.reduceat(tokens, starts)
            at = 0
            for k, size in enumerate(self.sums[self.width : self.width + len(starts), 0].tolist()):
                self.leaves[k] = text[at : at + size]
                at += size
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level : 2] + self.sums[level + 1 : 2 * level : 2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def _store(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``start`` by ``text``."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        first, begin = self._find(start)
        while begin and begin + LOOKAHEAD > start:
            first, begin = self._find(begin - 1)
        last = self._find(end)[0]
        region = "".join(self.leaves[first : last + 1])
        region = region[: start - begin] + text + region[end - begin :]
        while True:
            after, beyond = last + 1, ""
            while after < self.width and len(beyond) < LOOKAHEAD:
                beyond += self.leaves[after]
                after += 1
            pieces, done = [], 0
            for match in _pieces.finditer(region + beyond):
                if done >= len(region):
                    break
                pieces.append(match[0])
                done = match.end()
            if done == len(region):
                break
            # A piece runs on into the next leaf: take that leaf in.
            last += 1
            region += self.leaves[last]
        self.reencoded += len(region)
        self._store(first, region, sum(map(self.counts.__getitem__, pieces)))
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._store(leaf, "", 0)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts before and after the edits of ``docs(doc_id, text, edits)``.

    ``edits`` is an array of ``(start, length, text)``. ``vocabulary`` is a rank
    file that every executor can open, by default ``byte_bpe_50k.tiktoken`` in
    the folder that TOKENIZER_DIR names. Returns ``doc_id, n_tokens,
    n_tokens_edited, reencoded_chars``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = load_counts(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            rows = []
            for text, edits in zip(batch["text"], batch["edits"], strict=True):
                tree = TokenTree(text.as_py() or "", counts)
                before = tree.tokens
                for edit in edits.as_py() or ():
                    if edit and None not in edit.values():
                        tree.edit(edit["start"], edit["length"], edit["text"])
                rows.append((before, tree.tokens, tree.reencoded))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], names)

    names = ["doc_id", "n_tokens", "n_tokens_edited", "reencoded_chars"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_tokens_edited long, reencoded_chars long"
    return docs.select("doc_id", "text", "edits").mapInArrow(counted, schema)
