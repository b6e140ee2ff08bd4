"""Count expansion returns exactly ``count`` copies of each row, whatever the piece sizes."""

from __future__ import annotations

from collections import Counter

import pytest

from tillroll.operators.replicate import expand_counts


@pytest.mark.parametrize("piece,step", [(1000, 7), (10, 3), (1_000_000, 1_000)])
def test_expand_counts_exact(spark, piece, step):
    counts = {"a": 0, "b": 1, "c": 5, "d": 2503, None: 12}
    df = spark.createDataFrame(list(counts.items()), "k string, n long")
    got = Counter(r["k"] for r in expand_counts(df, "n", piece=piece, step=step).collect())
    assert got == Counter({k: n for k, n in counts.items() if n > 0})
    assert expand_counts(df, "n", piece=piece, step=step).columns == ["k"]
