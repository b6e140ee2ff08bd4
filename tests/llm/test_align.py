"""Groups and links of two tokenizers against a plain walk over their byte offsets."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tillroll.llm import align
from tillroll.llm.subwords import _BYTES

# Made up for the test.
TEXTS = [
    None, "", " ", "a", "a", "the  cat\n\tsat", "naïve café 東京 🧑‍🚀", "<|endoftext|> </s> <s>", "x" * 3000, "\x00 \r\n",
    "1234567 word-word's end ", "▁under▁", "ﬁne ½ é", "the cat and the hat " * 400,
]


def _expected(rows: list[tuple]) -> Counter:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = []
    for doc_id, text in rows:
        tokens = {}
        for side in "ab" if text else "":
            if side == "a":
                encoded = a.encode(" " + text, add_special_tokens=False)
                parts = [(k, bytes(_BYTES[c] for c in t)) for k, t in zip(encoded.ids, encoded.tokens, strict=True)]
            else:
                parts = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)]
            if b"".join(p for _, p in parts) == b" " + text.encode():
                end, tokens[side] = 0, {}
                for k, part in parts:
                    end += len(part)
                    tokens[side][end] = k
        if len(tokens) < 2:
            found.append((doc_id, 0, 0, [], ""))
            continue
        ends = sorted(tokens["a"].keys() & tokens["b"].keys())
        place = {side: [[] for _ in ends] for side in "ab"}
        for side in "ab":
            for end, k in tokens[side].items():
                place[side][bisect_left(ends, end)].append(str(k))
        groups = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(place["a"], place["b"], strict=True)]
        found.append((doc_id, len(tokens["a"]), len(tokens["b"]), [(tokens["a"][e], tokens["b"][e]) for e in ends], ";".join(groups)))
    counts = Counter(pair for row in found for pair in row[3])
    top = {}
    for (_, y), n in counts.items():
        top[y] = max(top.get(y, 0), n)
    return Counter(
        (d, na, nb, len(links), len(links), sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for d, na, nb, links, groups in found
    )


def _digests(docs, **options) -> Counter:
    aligned = align.align_tokens(docs).withColumn("sha", F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise(""))
    counted = align.link_counts(aligned.drop("groups"), **options)
    return Counter(map(tuple, counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "sha").collect()))


@pytest.mark.parametrize("most_frequent", [align.FREQUENT, 5, 0])
def test_odd_texts(spark, most_frequent):
    rows = [*enumerate(TEXTS), (3, "a"), (None, "the cat"), (None, "the cat")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, links string, row int").repartition(3)
    assert _digests(docs, most_frequent=most_frequent) == _expected(rows)


def test_all_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    got = Counter(tuple(r) for r in align.document_alignments(spark, data_dir("odd")).collect())
    assert got == _expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_empty_table(spark):
    assert not _digests(spark.createDataFrame([], "doc_id long, text string"))
