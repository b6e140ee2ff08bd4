"""Packing documents into training sequences of a fixed number of tokens.

Texts are encoded and end with an end mark. Only documents longer than a sequence are cut;
their last pieces fill sequences of their own, and the shorter first piece is packed with
the others.

Packing is best fit, largest piece first, in rounds over the whole corpus. Each round
range-sorts the unplaced pieces together with the gaps of all sequences by size. A sweep
from large to small then gives every piece the smallest gap that still holds it: gaps and
pieces match like opening and closing brackets, so where several pieces want one gap, their
ranks decide. Every task sweeps its own range; what is left open at the ends of ranges is
matched from counts per range. A gap takes one piece a round, is updated, and the next
round begins. New sequences are opened only when no piece fits any gap.

Defined cases: null and empty texts hold the end mark only; repeated rows and rows without
an id are documents of their own; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.subwords import byte_vocabulary
from tillroll.operators.components import partitions_for
from tillroll.session import ensure_checkpoint_dir, work_dir

CAPACITY = 1024
END = 2
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_OPEN = "item long, sequence_id long, size int, free int, part int, rank long"


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The pieces of ``docs(doc_id, text)``, none longer than ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, the last over the piece's ids as
    little-endian 32-bit numbers. ``vocabulary`` is a tokenizer's JSON file that every
    executor can open, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).marked
        for batch in batches:
            rows = []
            for k, text in enumerate(batch["text"]):
                ids = np.append(encode(text.as_py() or ""), end).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((k, piece, a, b - a, zlib.crc32(ids[a:b])))
            row, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            columns[0] = columns[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), *map(pa.array, columns)], names)

    names = [c.split()[0] for c in _PIECES.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the gaps and pieces of one range, which come from large to small.

    A row with an item and a sequence is a match; the others are left over, with their rank
    among the open pieces or gaps of the range.
    """
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    item, sequence, size = (table[c].to_numpy() for c in ("item", "sequence_id", "size"))
    gap = item < 0
    depth = np.cumsum(np.where(gap, 1, -1))
    level = np.where(gap, depth, depth + 1)
    order = np.argsort(level, kind="stable")
    # On every level, gaps and pieces take turns.
    matched = (level[order][1:] == level[order][:-1]) & gap[order][:-1] & ~gap[order][1:]
    opens, closes = order[:-1][matched], order[1:][matched]
    left = np.ones(len(item), bool)
    left[opens] = left[closes] = False
    pieces, gaps = np.flatnonzero(left & ~gap), np.flatnonzero(left & gap)
    none = np.full(len(item), -1)
    columns = [
        np.concatenate([item[closes], item[pieces], none[gaps]]),
        np.concatenate([sequence[opens], none[pieces], sequence[gaps]]),
        np.concatenate([size[closes], size[pieces], none[gaps]]).astype(np.int32),
        np.concatenate([size[opens], none[pieces], size[gaps]]).astype(np.int32),
        np.full(len(closes) + len(pieces) + len(gaps), table["part"][0].as_py(), np.int32),
        np.concatenate([none[closes], np.arange(len(pieces)), np.arange(len(gaps))]),
    ]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _OPEN.split(", ")])


def _across(ranges: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Matches between ranges, from ``(part, open pieces, open gaps)`` in the order of the sweep.

    Returns ``(part, first, last, gap_part, gap_rank)``: the open pieces ``first`` to ``last``
    of a range take the gaps of an earlier range from ``gap_rank`` downwards.
    """
    found, gaps = [], []
    for part, pieces, open_gaps in ranges:
        first = 0
        while first < pieces and gaps:
            other, left = gaps.pop()
            count = min(left, pieces - first)
            found.append((part, first, first + count - 1, other, left - 1))
            first += count
            if left > count:
                gaps.append((other, left - count))
        if open_gaps:
            gaps.append((part, open_gaps))
    return found


def _left(swept: DataFrame) -> list[tuple]:
    """Of each range: its number, open pieces and gaps, matches, and the sum and least of the open sizes."""
    piece = (F.col("rank") >= 0) & (F.col("item") >= 0)
    size = F.when(piece, F.col("size"))
    return sorted(map(tuple, swept.groupBy("part").agg(
        F.count_if(piece), F.count_if(F.col("item") < 0), F.count_if(F.col("rank") < 0), F.sum(size), F.min(size)
    ).collect()))


def _round(opened: DataFrame, rows: int) -> tuple[DataFrame, list[tuple]]:
    """One sweep over ``opened(item, sequence_id, size)``, and what it left; a gap has item -1 and its size."""
    order = [F.col("size").desc(), F.col("item") >= 0, "item", "sequence_id"]
    ranges = partitions_for(rows, 1)
    # What fits one range needs no shuffle.
    ranged = opened.repartitionByRange(ranges, *order) if ranges > 1 else opened.coalesce(1)
    swept = ranged.sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).mapInArrow(_swept, _OPEN).checkpoint()
    left = _left(swept)
    across = _across([r[:3] for r in left])
    if not across:
        return swept, left
    spark = opened.sparkSession
    across = F.broadcast(spark.createDataFrame(across, "part int, first long, last long, gap_part int, gap_rank long"))
    wants = swept.where("rank >= 0 and item >= 0").join(across, "part").where("rank between first and last")
    wants = wants.select("item", "size", F.col("gap_part").alias("part"), (F.col("gap_rank") - F.col("rank") + F.col("first")).alias("rank"))
    gaps = swept.where("rank >= 0 and item < 0").select("part", "rank", "sequence_id", "free")
    pairs = wants.join(gaps, ["part", "rank"], "full").select(
        F.coalesce("item", F.lit(-1)).alias("item"), F.coalesce("sequence_id", F.lit(-1)).alias("sequence_id"),
        F.coalesce("size", F.lit(-1)).alias("size"), F.coalesce("free", F.lit(-1)).alias("free"), "part",
        F.when(F.col("item").isNull() | F.col("sequence_id").isNull(), F.col("rank")).otherwise(-1).alias("rank"),
    )
    # Open pieces beyond the last match of their range stay open.
    reached = across.groupBy("part").agg(F.max("last").alias("last"))
    others = swept.where("rank >= 0 and item >= 0").join(F.broadcast(reached), "part", "left").where("last is null or rank > last")
    swept = swept.where("rank < 0").unionByName(pairs).unionByName(others.select(*swept.columns)).checkpoint()
    return swept, _left(swept)


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """A place for every row of ``items(item, length)``: ``item, sequence_id, offset``.

    ``item`` must be unique and not negative, and lengths from 1 to ``capacity``. Places in
    a sequence follow each other without a gap.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    full = F.col("length") == capacity
    places = [items.where(full).select("item", (F.col("item") * 2 + 1).alias("sequence_id"), F.lit(0).alias("offset"))]
    no_item = F.lit(-1).cast("long")
    pieces = items.where(~full).select("item", no_item.alias("sequence_id"), F.col("length").cast("int").alias("size"))
    count, total, least = pieces.agg(F.count("*"), F.sum("size"), F.min("size")).first()
    gaps, made, matched = pieces.limit(0), 0, 0
    while count:
        if not matched:
            new = -(-total // capacity)
            ids = (F.lit(made) + F.col("id")) * 2
            gaps = gaps.unionByName(spark.range(new).select(no_item.alias("item"), ids.alias("sequence_id"), F.lit(capacity).alias("size")))
            made += new
        # Gaps below the smallest piece are full.
        swept, left = _round(pieces.unionByName(gaps.where(F.col("size") >= least)), count + made)
        places.append(swept.where("rank < 0").select("item", "sequence_id", (F.lit(capacity) - F.col("free")).alias("offset")))
        matched = sum(r[3] for r in left)
        count, total = (sum(r[k] or 0 for r in left) for k in (1, 4))
        least = min((r[5] for r in left if r[5]), default=0)
        pieces = swept.where("rank >= 0 and item >= 0").select("item", "sequence_id", "size")
        free = F.when(F.col("rank") < 0, F.col("free") - F.col("size")).otherwise(F.col("free"))
        gaps = swept.where("item < 0 or rank < 0").select(no_item.alias("item"), "sequence_id", free.alias("size"))
    return reduce(DataFrame.unionByName, places).select("item", "sequence_id", F.col("offset").cast("long"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens: the pieces of each and their places."""
    folder = work_dir(spark, "pieces")
    pieces = token_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
    pieces.withColumn("item", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    return pieces.join(pack(pieces), "item").drop("item")
