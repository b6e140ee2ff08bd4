"""Finding benchmark items inside documents, also when they were slightly edited.

1. An item that may have ``k`` edits is cut into ``k + 1`` pieces. Wherever the item
   stands, at least one piece is unchanged, so every place in a document that equals
   a piece, at any byte, gives a candidate: the stretch where the item would stand.
2. One edit changes at most ``GRAM`` of the item's ``GRAM``-byte strings. Candidates
   with fewer of them than ``k`` edits leave are dropped.
3. The least edit distance of the item to any part of the stretch decides.

No step loses an item within the allowed edits, however they are spread and whether or
not the text has spaces between words.

Upper and lower case ASCII letters and all white space count as equal. An item is
found when at most ``errors`` of its bytes differ. A large benchmark is looked for in
parts of about ``PART_BYTES``, so that what a task holds does not grow with it.

Defined cases: null or empty texts contain nothing and items shorter than
``SHORTEST`` bytes are not looked for; repeated items and documents are all reported,
once for each pair of ids; other columns are ignored; empty tables give an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import marks
from tillroll.llm import text as tx

SHORTEST = 12
LONGEST_PIECE = 16
GRAM = 4
BAND = 32
PART_BYTES = 2 << 20
U64 = np.uint64


def _plain(data: np.ndarray) -> np.ndarray:
    return np.where(tx.SPACES[data], np.uint8(32), tx.lower(data))


def _grams(data: np.ndarray) -> np.ndarray:
    """A 12-bit hash of the ``GRAM`` bytes from each place on."""
    wide = np.append(data, np.zeros(GRAM - 1, np.uint8)).astype(np.uint32)
    code = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[k]`` entries of each k: k, and the entry's number within k."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Items:
    """Benchmark items with their pieces, by length and hash, and their grams."""

    def __init__(self, table: pa.Table, errors: float):
        self.ids = table["item_id"].combine_chunks()
        data, offsets = tx.utf8(table["text"].combine_chunks())
        data, self.sizes = _plain(data), np.diff(offsets)
        self.texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        self.edits = np.minimum(np.floor(errors * self.sizes).astype(np.int64), self.sizes - 1)
        item, number = _spread(self.edits + 1)
        place = number * self.sizes[item] // (self.edits[item] + 1)
        length = np.minimum(self.sizes // (self.edits + 1), LONGEST_PIECE)[item]
        hashes = tx.span_hashes(data, offsets[item] + place, offsets[item] + place + length)
        self.pieces = {}
        for size in np.unique(length).tolist():
            own = np.flatnonzero(length == size)
            own = own[np.argsort(hashes[own], kind="stable")]
            used = np.zeros(marks.SIZE, bool)
            used[(hashes[own] % U64(marks.SIZE)).astype(np.int64)] = True
            self.pieces[size] = hashes[own], item[own], place[own], np.packbits(used, bitorder="little")
        self.grams = np.zeros(len(self.sizes) * 512, np.uint8)
        item, number = _spread(self.sizes - GRAM + 1)
        gram = _grams(data)[offsets[item] + number]
        np.bitwise_or.at(self.grams, item * 512 + (gram >> 3), np.uint8(1) << (gram & 7).astype(np.uint8))
        self.least = self.sizes + 1 - GRAM * (self.edits + 1)

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Text, item and first byte where pieces place an item, and the stretch to compare."""
        for size, (hashes, items, places, used) in self.pieces.items():
            at = np.arange(max(len(data) - size + 1, 0))
            found = tx.span_hashes(data, at, at + size)
            at = np.flatnonzero(marks.has(used, (found % U64(marks.SIZE)).astype(np.int64)))
            first = np.searchsorted(hashes, found[at])
            hit, number = _spread(np.searchsorted(hashes, found[at], "right") - first)
            piece, at = first[hit] + number, at[hit]
            item, text = items[piece], np.searchsorted(offsets, at, "right") - 1
            start, edits = at - places[piece], self.edits[item]
            fits = (start >= offsets[text] - edits) & (start + self.sizes[item] <= offsets[text + 1] + edits)
            start, item, text = np.maximum(start, offsets[text])[fits], item[fits], text[fits]
            # Neighbouring places of an item are compared together.
            _, once = np.unique(item << 40 | (text + start // BAND), return_index=True)
            start, item, text = start[once], item[once], text[once]
            begin = np.maximum(start // BAND * BAND - self.edits[item], offsets[text])
            end = np.minimum(start // BAND * BAND + BAND + self.sizes[item] + self.edits[item], offsets[text + 1])
            yield text, item, start, begin, end

    def likely(self, grams: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether a stretch has as many of the item's grams as the allowed edits leave."""
        out = np.zeros(len(item), bool)
        for k in range(0, len(item), 4096):
            own = slice(k, k + 4096)
            owner, number = _spread(np.maximum(end[own] - begin[own] - GRAM + 1, 0))
            gram = grams[begin[own][owner] + number]
            same = self.grams[item[own][owner] * 512 + (gram >> 3)] >> (gram & 7).astype(np.uint8) & 1
            out[own] = np.bincount(owner, same, len(item[own])) >= self.least[item[own]]
        return out


def least_distance(item: bytes, text: bytes) -> int:
    """The least edit distance of ``item`` to any part of ``text``, bit-parallel over the item."""
    size = len(item)
    if not size:
        return 0
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[int, int] = {}
    for k, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << k
    up, down, distance = full, 0, size
    best = size
    for byte in text:
        match = masks.get(byte, 0)
        same = match | down
        diagonal = (((match & up) + up) ^ up) | match
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | ~(same | right_up) & full
        down = right_up & same
        best = min(best, distance)
    return best


def _found(given):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = given.value
        for batch in batches:
            data, offsets = tx.utf8(batch["text"])
            for i, j in tx.slices(offsets):
                part, at = _plain(data[offsets[i] : offsets[j]]), offsets[i : j + 1] - offsets[i]
                grams, rows = _grams(part), []
                for text, item, start, begin, end in items.candidates(part, at):
                    for k in np.flatnonzero(items.likely(grams, item, begin, end)).tolist():
                        distance = least_distance(items.texts[item[k]], part[begin[k] : end[k]].tobytes())
                        if distance <= items.edits[item[k]]:
                            rows.append((i + text[k], item[k], start[k] - at[text[k]], distance))
                text, item, start, distance = np.array(rows, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text)), items.ids.take(pa.array(item)), pa.array(start), pa.array(distance)],
                    ["doc_id", "item_id", "start", "distance"],
                )

    return made


def find_leaks(docs: DataFrame, benchmark: DataFrame, errors: float = 0.1) -> DataFrame:
    """``doc_id, item_id, distance, start`` for each item of ``benchmark(item_id, text)`` in ``docs(doc_id, text)``.

    ``start`` is the byte near which the best match begins.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.octet_length("text") >= SHORTEST).distinct()
    doc_kind, item_kind = (frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (items, "item_id")))
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    found = []
    for k in range(parts):
        given = spark.sparkContext.broadcast(Items(items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).toArrow(), errors))
        found.append(docs.select("doc_id", "text").mapInArrow(_found(given), f"doc_id {doc_kind}, item_id {item_kind}, start long, distance long"))
    return (
        reduce(DataFrame.unionAll, found)
        .groupBy("doc_id", "item_id")
        .agg(F.min(F.struct("distance", "start")).alias("best"))
        .select("doc_id", "item_id", "best.distance", "best.start")
    )


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document of the corpus."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
