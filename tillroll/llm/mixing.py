"""Mixing a corpus to target weights over a tree of domain, language and source.

Every leaf of the tree may be read for at most ``max_epochs`` passes. The token
budget flows down the tree by weight; what a node cannot supply goes to its
siblings first, and only what all of them together cannot supply goes back to
their parent's siblings. A node of weight 0 gets nothing in either case. Within a leaf, whole passes are taken first; the last,
partial pass takes the documents in a seeded order until its tokens are reached.

The order's cut-off is found from sums over 4,096 equal hash ranges and then
inside the one range that holds it, so no task orders a whole source, and the
texts themselves are never shuffled.

Defined cases: a null level is a branch of its own; null or empty texts have no
tokens and ride along with whole passes only; rows that repeat a document id in
a leaf are taken together; an empty table gives an empty mix. A column named
``epoch`` in the input is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

RANGES = 4096


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(
    leaves: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float, max_epochs: float
) -> dict[tuple, float]:
    """Tokens for each leaf path. ``weights`` are relative among siblings, 1 where not given."""
    room: dict[tuple, float] = {}
    children: dict[tuple, set[tuple]] = {}
    for path, tokens in leaves.items():
        used = all(weights.get(path[:depth], 1) for depth in range(1, len(path) + 1))
        for depth in range(len(path) + 1):
            room[path[:depth]] = room.get(path[:depth], 0) + tokens * max_epochs * used
            if depth:
                children.setdefault(path[: depth - 1], set()).add(path[:depth])
    given = {(): min(budget, room.get((), 0))}
    waiting = [()] if leaves else []
    while waiting:
        node = waiting.pop()
        open_to = {c: float(weights.get(c, 1.0)) for c in children.get(node, ())}
        left = given[node]
        while open_to:
            total = sum(open_to.values())
            part = {c: left * w / total if total else left / len(open_to) for c, w in open_to.items()}
            full = [c for c in open_to if part[c] >= room[c]]
            for c in full or open_to:
                given[c] = room[c] if full else part[c]
            if not full:
                break
            left -= sum(room[c] for c in full)
            for c in full:
                del open_to[c]
        waiting += children.get(node, ())
    return {path: given[path] for path in leaves}


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple, float],
    *,
    budget_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 17,
    tokens: Column | None = None,
) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` in the mix, one per document and ``epoch``.

    ``levels`` are the tree's levels from the top; ``weights`` maps paths such as
    ``("web", "en")`` to relative weights among siblings. The budget is
    ``budget_share`` of all tokens. The table of leaves, one row per source, is
    the only thing that passes through the driver.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    names = [f"level{k}" for k in range(len(levels))]
    path = [level.cast("string").alias(name) for level, name in zip(levels, names, strict=True)]
    leaf = F.to_json(F.struct(*path))
    counted = docs.select(
        F.col("doc_id"),
        leaf.alias("leaf"),
        *path,
        (count_words(F.col("text")) if tokens is None else tokens).alias("tokens"),
    ).checkpoint()
    stats = counted.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")).collect()
    have = {tuple(r[n] for n in names): r["tokens"] for r in stats}
    shares = share_budget(have, weights, budget_share * sum(have.values()), max_epochs)
    plan = []
    for r in stats:
        amount, size = shares[tuple(r[n] for n in names)], r["tokens"]
        whole = int(amount // size) if size else 0
        plan.append((r["leaf"], whole, float(amount - whole * size)))
    plan = spark.createDataFrame(plan, "leaf string, whole int, rest double")

    def order(whole: Column, doc_id: Column) -> Column:
        return F.xxhash64(F.lit(seed), whole, doc_id)

    ranked = (
        counted.join(F.broadcast(plan.where("rest > 0")), "leaf")
        .select("leaf", "doc_id", "tokens", "rest", order(F.col("whole"), F.col("doc_id")).alias("place"))
        .withColumn("range", F.shiftright("place", 52))
    )
    before = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_range = (
        ranked.groupBy("leaf", "range", "rest")
        .agg(F.sum("tokens").alias("sum"))
        .withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
        .where("before < rest and before + sum >= rest")
        .select("leaf", "range", "before")
    )
    within = Window.partitionBy("leaf", "range").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranked.join(F.broadcast(cut_range), ["leaf", "range"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .where("before < rest")
        .groupBy("leaf")
        .agg(F.max("place").alias("last"))
    )
    chosen = plan.join(cuts, "leaf", "left").checkpoint()
    kept = [c for c in docs.columns if c.lower() != "epoch"]
    filled = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]") if tokens is None else tokens > 0, F.lit(False))
    last = F.col("filled") & (order(F.col("whole"), F.col("row.doc_id")) <= F.col("last"))
    passes = F.col("whole") + F.when(last, 1).otherwise(0)
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), leaf.alias("leaf"), filled.alias("filled"))
        .join(F.broadcast(chosen), "leaf")
        .withColumn("passes", passes)
        .where("passes > 0")
        .select("row.*", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("epoch"))
    )


#: Half of the mix from curated sources, English ahead of the other languages.
DOMAIN_WEIGHTS = {("crawl",): 1.0, ("curated",): 1.0} | {
    (domain, lang): weight for domain in ("crawl", "curated") for lang, weight in (("en", 4.0), ("de", 2.0), ("fr", 2.0), ("es", 2.0))
}


def mix_documents(docs: DataFrame, crawl_source: str = "src0") -> DataFrame:
    """``docs(doc_id, text, lang, source, ...)`` mixed to ``DOMAIN_WEIGHTS``.

    ``crawl_source`` is the general web crawl; every other source is curated.
    """
    domain = F.when(F.col("source") == crawl_source, "crawl").otherwise("curated")
    return mix_to_weights(docs, [domain, F.col("lang"), F.col("source")], DOMAIN_WEIGHTS)


def corpus_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents of the corpus go into the training mix, and in which epochs."""
    mixed = mix_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("doc_id", "epoch", "lang", "source")
