"""Connected components by alternating star contraction.

Every task first replaces its own links, up to ``MOST_ROWS`` at a time, by links to
the smallest node that they lead to. If no more than that are left in all, one task
finishes them, so that small graphs don't need dozens of small Spark jobs, whose plans
and threads fill the driver's memory. Larger graphs go through rounds.

Each round joins every node to the smallest node among its neighbours, first for
the larger neighbours and then for the smaller ones. The edge count does not grow,
and long chains fold together in a number of rounds that grows with the logarithm
of their length, not with the length itself. Rounds go on until nothing changes.

Links given as memberships ``(entity, key)`` become one edge per membership, from
the entity to the smallest entity of the key, so a key shared by many entities
never gives an edge per pair.

Links are usually few beside the data they come from, so they are held in few
partitions, by their count: every task of a shuffle leaves files of its own.

Each round is checkpointed to the session's reliable checkpoint folder, so the
plan does not grow and lost executors recompute from the last round only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

MOST_ROWS = 1_000_000


def partitions_for(rows: int, least: int = 8, most_rows: int = MOST_ROWS) -> int:
    """Partitions that hold ``rows`` narrow rows, ``most_rows`` in each."""
    return max(least, -(-rows // most_rows))


def _star(links: pa.Table) -> pa.RecordBatch:
    """Every node of ``links(a, b)`` with the smallest one that they lead to."""
    ends = pa.chunked_array([*links["a"].chunks, *links["b"].chunks])
    nodes = pc.unique(ends)
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = np.split(pc.index_in(ends, nodes).to_numpy(), 2)
    low = np.arange(len(nodes))
    while (low[a] != low[b]).any():
        x, y = low[a], low[b]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]
    return pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(low))], ["a", "b"])


def _stars(most_rows: int):
    """Stars of a task's links, ``most_rows`` of them at a time."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, most_rows - rows))
                rows, batch = rows + held[-1].num_rows, batch.slice(held[-1].num_rows)
                if rows == most_rows:
                    yield _star(pa.Table.from_batches(held))
                    held, rows = [], 0
        if held:
            yield _star(pa.Table.from_batches(held))

    return made


def edge_components(edges: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node."""
    ensure_checkpoint_dir(edges.sparkSession)
    kept = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    kept = kept.mapInArrow(_stars(most_rows), kept.schema).where("a != b").checkpoint()
    if kept.count() <= most_rows:
        return kept.coalesce(1).mapInArrow(_stars(most_rows), kept.schema).toDF("node", "component")
    kept = kept.distinct().checkpoint()
    seen = None
    while True:
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        parts = partitions_for(state[0])
        kept = kept.coalesce(parts)
        both = kept.unionByName(kept.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.coalesce(parts).distinct().coalesce(parts)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        kept = small.where("a != b").coalesce(parts).distinct().coalesce(parts).checkpoint()
    roots = kept.select(F.col("b").alias("node")).distinct()
    return kept.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def connected_components(entities: DataFrame, memberships: DataFrame, entity: str = "id", key: str = "key") -> DataFrame:
    """Label every entity with the smallest entity id of its component.

    ``entities`` has one row per entity (column ``entity``); ``memberships``
    has ``(entity, key)`` rows. Returns ``(entity, component)``.
    """
    links = memberships.select(entity, key).where(F.col(key).isNotNull())
    lowest = links.groupBy(key).agg(F.min(entity).alias("b"), F.max(entity).alias("_high")).where("b != _high")
    labels = edge_components(links.join(lowest, key).select(F.col(entity).alias("a"), "b"))
    return entities.select(entity).join(labels.withColumnRenamed("node", entity), entity, "left").select(
        entity, F.coalesce("component", entity).alias("component")
    )
