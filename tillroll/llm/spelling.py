"""Spelling variants: words one edit apart, grouped under the most frequent form.

Two words are near if exactly one inserted, deleted or replaced character tells them apart.
Instead of comparing words, every word's possible edits are looked up in Bloom filters of
the vocabulary: all replaced characters in the filter of its own length, all deleted ones in
that of the next shorter words. (Insertions are deletions seen from the other word.) Only
edits that a filter knows become rows; a join with the vocabulary drops those that it knows
wrongly, so the result is exact.

The filters consist of blocks of 64 bits, one block for each lookup, and go to every task.
They take at most ``MOST_BLOCKS`` blocks in all; a vocabulary too large for that lets more
wrong edits through to the join.

A word's form is its most frequent near word, where that is at least twice as frequent.
Following forms leads to the root of the word's group.

Defined cases: null and empty texts have no words; null words and counts don't count; words
given in several rows are added up; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import U64, mix
from tillroll.session import ensure_checkpoint_dir

MOST_BLOCKS = 1 << 22
WORDS_A_BLOCK = 2
_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = U64(pow(_STEP, -1, 1 << 64))
_LOWER = {k: k + 32 for k in range(65, 91)}
_runs = re.compile("[A-Za-zÀ-ÿ]+")
#: Edits that are looked up together.
_LOOKUPS = 1 << 21


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``(word, n)`` for the runs of letters in ``docs(text)``, A-Z in lower case.

    Keeps words of at least ``shortest`` characters that occur at least ``fewest`` times.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                counts.update(_runs.findall((text.as_py() or "").translate(_LOWER)))
            found = [(w, n) for w, n in counts.items() if len(w) >= shortest]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


class _Spelled:
    """Words as one array of characters, with sums from which the hash of every edit follows."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.letters)) - self.starts[self.word]
        powers = np.full(self.lengths.max(initial=0) + 1, _STEP, U64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[self.place]
        self.before = np.concatenate([[U64(0)], np.cumsum(codes(self.letters) * self.power, dtype=U64)])
        self.hashes = self.before[self.starts + self.lengths] - self.before[self.starts]


def codes(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(U64) * U64(_STEP) + U64(1))


class Filters:
    """Where each word length has its blocks, and the blocks once they are filled."""

    def __init__(self, counts: dict[int, int], most_blocks: int):
        total = sum(-(-n // WORDS_A_BLOCK) for n in counts.values())
        share = min(1.0, most_blocks / max(total, 1))
        size = max(counts, default=0) + 2
        self.sizes, self.blocks = np.zeros(size, np.int64), np.zeros(0, U64)
        for length, n in counts.items():
            self.sizes[length] = max(1, int(-(-n // WORDS_A_BLOCK) * share))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def places(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word and its four bits there; lengths without words give block -1."""
        hashes = mix(hashes)
        bits = np.zeros(len(hashes), U64)
        for shift in (40, 46, 52, 58):
            bits |= U64(1) << ((hashes >> U64(shift)) & U64(63))
        sizes = self.sizes[lengths]
        block = self.starts[lengths] + ((hashes & U64(0xFFFFFFFF)) % np.maximum(sizes, 1).astype(U64)).astype(np.int64)
        return np.where(sizes > 0, block, -1), bits

    def know(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which words may be in the vocabulary."""
        block, bits = self.places(hashes, lengths)
        return (block >= 0) & (self.blocks[block] & bits == bits)


def _filters(words: DataFrame, most_blocks: int) -> Filters:
    filters = Filters({r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}, most_blocks)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = _Spelled(batch["word"].to_pylist())
            block, bits = filters.places(spelled.hashes, spelled.lengths)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    filled = words.select("word").mapInArrow(marked, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    filled = filled.toArrow()
    filters.blocks = np.zeros(int(filters.sizes.sum()) + 1, U64)
    filters.blocks[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(U64)
    return filters


def known_edits(words: list[str], filters: Filters, alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """Index of a word, and an edit of it that the filters know.

    Edits are a deleted character or one replaced by a later one of the alphabet.
    """
    s = _Spelled(words)
    own = codes(s.letters)
    ends = s.starts + s.lengths
    # Of a run of equal characters, deleting any gives the same word.
    first = np.flatnonzero((s.place == 0) | (s.letters != np.roll(s.letters, 1)))
    word = s.word[first]
    rest = (s.before[ends[word]] - s.before[first + 1]) * _BACK
    known = first[filters.know(s.before[first] - s.before[s.starts[word]] + rest, s.lengths[word] - 1)]
    for k in known.tolist():
        w, p = int(s.word[k]), int(s.place[k])
        yield w, words[w][:p] + words[w][p + 1 :]
    step = max(1, _LOOKUPS // max(len(alphabet), 1))
    for begin in range(0, len(s.letters), step):
        part = slice(begin, begin + step)
        at, letter = np.nonzero(s.letters[part, None] < alphabet[None])
        at += begin
        hashes = s.hashes[s.word[at]] + (codes(alphabet)[letter] - own[at]) * s.power[at]
        hit = filters.know(hashes, s.lengths[s.word[at]])
        for k, c in zip(at[hit].tolist(), alphabet[letter[hit]].tolist(), strict=True):
            w, p = int(s.word[k]), int(s.place[k])
            yield w, words[w][:p] + chr(c) + words[w][p + 1 :]


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: pointers are doubled until they all reach a root."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        farther = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(farther, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def group_spellings(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """The form and the root of every word of ``words(word, n)``.

    Returns ``word, form, root, n, n_near, form_n``; equally frequent near words are taken in
    the order of their characters.
    """
    spark = words.sparkSession
    ensure_checkpoint_dir(spark)
    words = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    letters = words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect()
    alphabet = np.array(sorted(ord(r[0]) for r in letters if r[0]), np.uint32)
    given = spark.sparkContext.broadcast(_filters(words, most_blocks))

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = list(known_edits(part["word"].to_pylist(), given.value, alphabet))
                row = pa.array([k for k, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([part["word"].take(row), part["n"].take(row), pa.array([w for _, w in found], pa.string())], ["word", "n", "near"])

    # Few words make much work, so they are dealt over all tasks.
    edits = words.repartition("word").mapInArrow(edited, "word string, n long, near string")
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    near = pairs.select(F.inline(both)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"), F.first("n").alias("n")
    )
    frequent = -F.col("best.n") >= 2 * F.col("n")
    near = near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
