"""What each stage of the corpus pipeline keeps, on texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, n_chars long, lang string, source string"


def _words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(n))


def _docs(spark, texts: list[str | None]):
    rows = [(i, t, len(t or ""), "en", f"s{i % 2}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_cut_characters_go_and_others_stay(spark):
    # Made up: parts of cut characters beside whole ones, and replacement and control characters of the text itself.
    cases = {
        b"a\xa9 b": "a b",
        "é�\x01".encode() + b"\xe2\x82": "é�\x01",
        "\x010\x011\x01\x01 ��1".encode() + b"\xf0\x9f\x98 z": "\x010\x011\x01\x01 ��1 z",
        b"": "",
    }
    df = spark.createDataFrame([(bytearray(k), v) for k, v in cases.items()], "kept binary, expected string")
    assert df.where(~pipeline.readable(F.col("kept")).eqNullSafe(F.col("expected"))).collect() == []


def test_one_near_duplicate_stays_and_repeats_are_cut(spark):
    base, shared = _words(1, 150), _words(2, 60)
    changed = base.split()
    changed[70] = "changed"
    docs = _docs(spark, [_words(3, 90) + " " + shared, base, " ".join(changed), shared + " � " + _words(4, 90), None, "", "short"])
    kept = pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4, 5, 6]
    cut = pipeline.cut_repeats(spark, kept, "")
    assert cut.columns == docs.columns
    texts = {r.doc_id: r for r in cut.collect()}
    assert len(texts) == 6 and texts[0].text == _words(3, 90) + " " + shared and texts[1].text == base
    assert texts[3].text.strip() == "� " + _words(4, 90) and texts[3].n_chars == len(texts[3].text)


def test_documents_with_benchmark_items_go(spark, tmp_path, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 60").first().text
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, [_words(5, 80), _words(6, 40) + " " + item + " " + _words(7, 40), None])
    assert sorted(r.doc_id for r in pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()) == [0, 2]


def test_the_classifier_drops_toxic_and_keeps_clean_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    kept = pipeline.keep_good(spark, docs, mid_dir).select("doc_id", F.lit(1).alias("kept"))
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").join(kept, "doc_id", "left")
    share = {(r.quality, r.toxic): r.share for r in labels.groupBy("quality", "toxic").agg((F.count("kept") / F.count("*")).alias("share")).collect()}
    assert share[1, 0] > 0.95 and share[1, 1] < 0.1 and share[0, 0] < 0.1, share
