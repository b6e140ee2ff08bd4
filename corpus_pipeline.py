"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept, whole, and returns them
with the same columns; the last returns the mix, with an ``epoch`` per row.
``run`` writes every stage's result to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.jaccard import near_duplicates
from tillroll.llm.mixing import mix_documents
from tillroll.llm.quality import fit, score_documents
from tillroll.llm.suffixes import remove_repeats
from tillroll.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds neither poor nor toxic."""
    models = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, models).where("keep").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest id."""
    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def readable(kept: Column) -> Column:
    """The text of ``kept``, UTF-8 bytes that may hold parts of cut characters, without these parts.

    A cut character would read as U+FFFD. Those that the text has of its own are escaped
    first, so that they stay.
    """
    own = F.replace(F.replace(kept.cast("string"), F.lit("\x01"), F.lit("\x010")), F.lit("\ufffd"), F.lit("\x011"))
    whole = F.replace(F.make_valid_utf8(own), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\x011"), F.lit("\ufffd")), F.lit("\x010"), F.lit("\x01"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has; cut characters go whole."""
    text = F.when(F.col("n_removed") > 0, readable(F.col("kept"))).otherwise(F.col("kept").cast("string"))
    found = remove_repeats(docs).withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents to train on, one row for each epoch in which they are read."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("mixing to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
