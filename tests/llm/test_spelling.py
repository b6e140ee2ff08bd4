"""Near words, forms and roots against a comparison of every word with every other."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from tillroll.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [] for w in counts}
    # Words one edit apart are equal in their first or second half, up to a shift by one.
    halves: dict[tuple, list[str]] = {}
    for w in counts:
        h = len(w) // 2
        for key in {("l", w[:h]), ("l", w[: max(h - 1, 0)]), ("l", w[: h + 1]), ("r", w[h:]), ("r", w[h + 1 :]), ("r", w[max(h - 1, 0) :])}:
            halves.setdefault(key, []).append(w)
    for w in counts:
        h = len(w) // 2
        others = {o for key in (("l", w[:h]), ("r", w[h:]), ("r", w[h + 1 :])) for o in halves[key]}
        near[w] = [o for o in others if abs(len(o) - len(w)) < 2 and one_edit(w, o)]
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: o if o and counts[o] >= 2 * counts[w] else None for w, o in best.items()}
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 3])
def test_made_up_words(spark, most_blocks):
    random = np.random.default_rng(4)
    counts = {"".join(random.choice(list("abé"), random.integers(1, 7))): int(random.integers(1, 99)) for _ in range(400)}
    counts |= {"x" * 5000: 3, "x" * 4999 + "y": 9, "x" * 5001: 30, "東京都": 4, "東京": 9}
    rows = [*counts.items(), (None, 4), ("null", None)]
    words = spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n long, form string")
    got = spelling.group_spellings(words, most_blocks).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == expected(counts)


def test_all_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    words = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(r.text or "" for r in docs.select("text").collect()))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = {w: n for w, n in Counter(w.translate(lower) for w in words).items() if len(w) >= 5 and n >= 3}
    got = spelling.group_spellings(spelling.word_counts(docs)).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == expected(counts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.group_spellings(spelling.word_counts(docs)).collect() == []
