"""A bit table of fixed size for hashed values, small enough to broadcast at any data size.

A value that was put in is always found; others are found by chance, more often
as the table fills. So it may only narrow down rows that an exact step follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 25


def place(value: Column | str) -> Column:
    """Where a value's bit stands."""
    return F.pmod(F.xxhash64(value), F.lit(SIZE))


def marked(places: DataFrame) -> np.ndarray:
    """The table with the bits of the only column of ``places`` set."""
    bit = F.col(places.columns[0]) + 1
    held = (
        places.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    bits = np.zeros(SIZE // 8, np.uint8)
    for row in held:
        start = (row["bucket"] - 1) * 4096
        bits[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
