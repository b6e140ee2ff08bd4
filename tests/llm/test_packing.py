"""Packed sequences hold every token once, without gaps, in about as few sequences as best fit needs."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tillroll.llm import packing


def _best_fit(sizes: list[int], capacity: int) -> int:
    """Sequences that best fit needs when it places one piece after another, largest first."""
    free = np.zeros(capacity + 1, int)
    count = 0
    for size in sorted(sizes, reverse=True):
        fitting = np.flatnonzero(free[size:])
        gap = fitting[0] + size if len(fitting) else capacity
        count += not len(fitting)
        free[gap] -= bool(len(fitting))
        free[gap - size] += 1
    return count


def _check(rows: list[tuple[int, int, int]], capacity: int) -> int:
    """Rows of (sequence, offset, length) fill their sequences from 0 on; returns how many there are."""
    sequences = defaultdict(list)
    for sequence, offset, length in rows:
        sequences[sequence].append((offset, length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    ("sizes", "rows_in_a_range"), [("mixed", 40), ("small", 1_000_000), ("equal", 20), ("one", 40), ("none", 40)]
)
def test_pieces_fill_sequences(spark, monkeypatch, sizes, rows_in_a_range):
    monkeypatch.setattr(packing, "partitions_for", lambda rows, least: max(least, rows // rows_in_a_range))
    random = np.random.default_rng(3)
    lengths = {
        "mixed": random.integers(1, 101, 200), "small": random.integers(4, 19, 60), "equal": np.full(50, 51),
        "one": np.array([100]), "none": np.zeros(0, int),
    }[sizes].tolist()
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    packed = packing.pack(items, 100).join(items, "item").collect()
    assert sorted(r.item for r in packed) == list(range(len(lengths)))
    count = _check([(r.sequence_id, r.offset, r.length) for r in packed], 100)
    assert count <= _best_fit(lengths, 100) * 1.02 + 1


def test_all_documents(spark):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    rows = packing.packed_documents(spark, data_dir("odd")).collect()
    for r in rows:
        pieces[r.doc_id].append(r)
    assert pieces.keys() == docs.keys()
    for doc_id, found in pieces.items():
        ids = [*encoder.encode(docs[doc_id], add_special_tokens=False).ids, 2]
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found)))
        assert len(found) == -(-len(ids) // 1024)
        start = 0
        for r in found:
            assert (r.start, r.ids_crc32) == (start, zlib.crc32(np.array(ids[start : start + r.length], "<u4").tobytes()))
            start += r.length
        assert start == len(ids)
        assert all(r.length == 1024 for r in found[1:])
    count = _check([(r.sequence_id, r.offset, r.length) for r in rows], 1024)
    assert count <= _best_fit([r.length for r in rows], 1024) * 1.005 + 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "a<|endoftext|>")], "doc_id long, text string")
    rows = packing.token_pieces(docs.withColumn("length", F.lit("x"))).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length) for r in rows) == [(0, 0, 0, 1), (1, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 3)]
