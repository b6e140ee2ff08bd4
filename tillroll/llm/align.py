"""Alignment of two tokenizers' tokens over the same text.

A text is encoded by a byte-level tokenizer (A, with a space before the text) and by a
piece tokenizer (B, which adds the space itself). Both then cover the same bytes. Where
tokens of both end at one byte, the text can be cut: the tokens between two cuts form a
group, which is the smallest piece that both tokenizers spell out in full.

Groups are found by pointer jumping. Every token points to the token of the other side
that reaches farthest to the right among those it overlaps; a B token that ends together
with an A token points to itself. Following pointers leads from every token to the last
one of its group. All pointers of a batch of texts are doubled at once, so the number of
steps grows with the logarithm of the longest group.

No token of either side reaches from a word over the space after it, so every word of a
text is aligned on its own, and once for all texts that are looked at together.

A link is a pair of tokens that end together. How often a pair of ids is linked is
counted over all documents. Counts of the most frequent pairs (at most ``FREQUENT``) go
to every task; documents meet the counts of all other pairs in a join, in which none of
them is large.

Defined cases: null and empty texts, and texts that a tokenizer doesn't give back byte for
byte, have no tokens and zeros; repeated rows and rows without an id are documents of their
own; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import text as tx
from tillroll.llm.subwords import ByteVocabulary, byte_vocabulary
from tillroll.session import work_dir

FREQUENT = 1 << 20
#: Bytes of text that are aligned together.
SLICE = 2 << 20
#: Words that are encoded in one go.
STRETCH = 64
_cuts = re.compile(r"(?<=\S)(?= +\S)")
_wide = re.compile(r"\s |^ | $")


class PieceVocabulary:
    """A piece tokenizer and the bytes of each of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        pieces = [(k, self.model.id_to_piece(k)) for k in range(self.size)]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces
        ]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.has_words = not any(re.search(rb"[^ ] ", b) for b in self.bytes)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last B token of each token's group, for all A and all B tokens.

    ``ends_a`` and ``ends_b`` are ascending byte offsets, and the last of both are equal.
    """
    count = len(ends_a)
    to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(count, count + len(ends_b))
    target = np.concatenate([to_b + count, np.where(ends_a[to_a] == ends_b, own, to_a)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target[:count] - count, target[count:] - count
        target = farther


@lru_cache(maxsize=4)
def _written(size: int) -> np.ndarray:
    """Every id below ``size`` in decimal, followed by each of the marks ``,``, ``|`` and ``;``."""
    return np.array([[f"{k}{mark}".encode() for k in range(size)] for mark in ",|;"])


def _spelled(stretches: list[str], sizes: np.ndarray, a: ByteVocabulary, b: PieceVocabulary) -> list[tuple] | None:
    """Tokens, groups and links of parts of text, of which ``sizes`` gives the bytes.

    The parts follow each other in ``stretches``, each with a space before it. Returns the
    number of A tokens and of B tokens in each part, its groups in writing and the codes of
    its links, these two as pairs of all values and where each part's begin. None if B
    doesn't give the text back.
    """
    found = b.model.encode(stretches, num_threads=1)
    for text, ids in zip(stretches, found, strict=True):
        if b"".join(map(b.bytes.__getitem__, ids)) != b" " + text.encode():
            return None
    all_a = np.concatenate([np.zeros(0, np.int64), *(a.plain(" " + t) for t in stretches)]).astype(np.int64)
    all_b = np.fromiter(chain.from_iterable(found), np.int64)
    ends_a, ends_b = np.cumsum(a.lengths[all_a]), np.cumsum(b.lengths[all_b])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    at_a, at_b = (np.searchsorted(ends, cuts, "right") for ends in (ends_a, ends_b))
    if not len(all_a):
        return [(at_a, at_b), (np.zeros(0, np.uint8), at_a), (np.zeros(0, np.int64), at_a)]
    last_a, last_b = groups(ends_a, ends_b)
    closes_a, closes_b = (np.append(last[1:] != last[:-1], True) for last in (last_a, last_b))
    # Group by group, first the tokens of A and then those of B.
    order = np.argsort(np.concatenate([last_a * 2, last_b * 2 + 1]), kind="stable")
    words = _written(max(len(a.lengths), b.size))
    words = np.concatenate([words[closes_a.astype(int), all_a], words[closes_b * 2, all_b]])[order]
    letters = words.view(np.uint8).reshape(len(words), -1)
    used = letters != 0
    written_at = np.concatenate([[0], np.cumsum(used.sum(1))])[at_a + at_b]
    # The last tokens of a group end together: its link.
    codes = (all_a[closes_a] * b.size + all_b[closes_b]).astype(_code_type(a, b))
    return [(at_a, at_b), (letters[used], written_at), (codes, np.concatenate([[0], np.cumsum(closes_a)])[at_a])]


def _picked(values: np.ndarray, at: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each of ``parts`` one after another, and where each part's begin."""
    sizes = at[parts + 1] - at[parts]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(at[parts] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _words(text: str, b: PieceVocabulary) -> list[str]:
    """Parts of a text that are aligned on their own, each without the space before it."""
    if not b.has_words:
        return [text]
    return [part[1:] for part in _cuts.split(" " + text)] if _wide.search(text) else text.split(" ")


def _alignments(texts: list[str | None], a: ByteVocabulary, b: PieceVocabulary) -> Iterator[tuple[int, int, int, str, bytes]]:
    """Counts, groups in writing, and codes of the linked pairs of each text."""
    parts = [_words(t, b) if t else [] for t in texts]
    number: dict[str, int] = {}
    used = np.array([number.setdefault(w, len(number)) for words in parts for w in words], np.int64)
    ends = np.concatenate([[0], np.cumsum([len(words) for words in parts])]).astype(np.int64)
    # Words that end in white space would run into the next one, so they stand alone.
    alone = np.array([not b.has_words or w[-1:].isspace() for w in number], bool)
    order, given = np.argsort(alone, kind="stable"), list(number)
    given = [given[k] for k in order]
    joined = len(given) - int(alone.sum())
    stretches = [" ".join(given[k : min(k + STRETCH, joined)]) for k in range(0, joined, STRETCH)] + given[joined:]
    found = _spelled(stretches, np.array([len(w.encode()) + 1 for w in given], np.int64), a, b)
    if found is None:
        if len(texts) == 1:
            yield 0, 0, 0, "", b""
        else:
            for text in texts:
                yield from _alignments([text], a, b)
        return
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    used = place[used]
    (at_a, at_b), written, codes = found
    n_a, n_b = (np.concatenate([[0], np.cumsum(np.diff(at)[used])])[ends] for at in (at_a, at_b))
    (letters, letters_at), (links, links_at) = (_picked(*values, used) for values in (written, codes))
    letters_at, links_at = letters_at[ends], links_at[ends]
    for k in range(len(texts)):
        own = links[links_at[k] : links_at[k + 1]]
        yield int(n_a[k + 1] - n_a[k]), int(n_b[k + 1] - n_b[k]), len(own), letters[letters_at[k] : max(letters_at[k + 1] - 1, letters_at[k])].tobytes().decode(), own.tobytes()


def _code_type(a, b) -> type:
    return np.uint32 if len(a.lengths) * b.size <= 1 << 32 else np.uint64


def _paths(byte_tokens: str | None, piece_model: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return byte_tokens or os.path.join(folder, "byte_bpe_50k.json"), piece_model or os.path.join(folder, "piece_bpe_32k.model")


def align_tokens(docs: DataFrame, byte_tokens: str | None = None, piece_model: str | None = None) -> DataFrame:
    """The groups of ``docs(doc_id, text)``: ``doc_id, n_a, n_b, n_groups, groups, links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, group by group. ``links``
    holds a code of each linked pair, for :func:`link_counts`. The two vocabulary files, by
    default in the folder that TOKENIZER_DIR names, must be readable on every executor.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _paths(byte_tokens, piece_model)
        a, b = byte_vocabulary(first), piece_vocabulary(second)
        for batch in batches:
            for i, j in tx.slices(tx.utf8(batch["text"])[1], SLICE):
                rows = list(_alignments(batch["text"].slice(i, j - i).to_pylist(), a, b))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, j - i), *columns], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
    )


def _codes(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All codes in a column of links, and where those of each row start."""
    data, offsets = tx.utf8(column)
    return np.frombuffer(data.tobytes(), kind), offsets // np.dtype(kind).itemsize


def _thousands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most 1,000 at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield batch.slice(start, 1000)


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` stand in the sorted ``keys``, and where those do."""
    place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    found = keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)
    return found, place[found]


def link_counts(
    aligned: DataFrame, byte_tokens: str | None = None, piece_model: str | None = None, most_frequent: int = FREQUENT
) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties
    included; ``count_sum`` adds up how often the pairs of all links occur in the corpus.
    """
    spark = aligned.sparkSession
    first, second = _paths(byte_tokens, piece_model)
    b = piece_vocabulary(second)
    kind, size = _code_type(byte_vocabulary(first), b), b.size
    # Written once, so that rows keep their numbers; pairs are counted from what is written.
    folder = work_dir(spark, "aligned")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _thousands(batches):
            pairs, counts = np.unique(_codes(batch["links"], kind)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    pairs = aligned.select("links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    best = np.zeros(size, np.int64)
    for row in pairs.groupBy((F.col("pair") % size).alias("b")).agg(F.max("n").alias("n")).collect():
        best[row["b"]] = row["n"]
    # The lowest power of two that few enough pairs exceed.
    above = pairs.agg(*[F.count_if(F.col("n") > (1 << k) - 1) for k in range(63)]).first()
    least = next(1 << k for k in range(63) if above[k] <= most_frequent)
    frequent = pairs.where(F.col("n") >= least).orderBy("pair").toArrow()
    given = spark.sparkContext.broadcast((frequent["pair"].to_numpy().astype(kind), frequent["n"].to_numpy(), best))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = given.value
        for batch in _thousands(batches):
            codes, offsets = _codes(batch["links"], kind)
            found, place = _places(keys, codes)
            count, top = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
            count[found] = counts[place]
            top[found] = counts[place] == best[codes[found] % size]
            sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[offsets]) for v in (count, top)]
            kept = [c for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, (np.diff(offsets), sums[1], sums[0]))], [*kept, *added])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _thousands(batches):
            codes, offsets = _codes(batch["links"], kind)
            rare = ~_places(given.value[0], codes)[0]
            rows = np.repeat(batch["row"].to_numpy(), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([pa.array(rows[rare]), pa.array(codes[rare].astype(np.int64))], ["row", "pair"])

    added = ["n_links", "n_best", "count_sum"]
    kinds = aligned.drop("links").schema
    for name in added:
        kinds = kinds.add(name, "long")
    result = aligned.mapInArrow(summed, kinds)
    if above[0] > frequent.num_rows:
        rare = pairs.where(F.col("n") < least)
        tops = pairs.groupBy((F.col("pair") % size).alias("b")).agg(F.max("n").alias("top"))
        rare = rare.join(F.broadcast(tops), F.col("pair") % size == F.col("b")).select("pair", "n", (F.col("n") == F.col("top")).cast("long").alias("is_top"))
        rest = aligned.select("row", "links").mapInArrow(others, "row long, pair long").join(rare, "pair")
        rest = rest.groupBy("row").agg(F.sum("n").alias("rest_sum"), F.sum("is_top").alias("rest_best"))
        result = result.join(rest, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("rest_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("rest_sum", F.lit(0)),
        }).drop("rest_sum", "rest_best")
    return result.drop("row")


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both tokenizers' groups and links in every document, the groups as a digest."""
    aligned = align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
