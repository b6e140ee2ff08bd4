"""Near duplicates by the Jaccard similarity of word n-gram sets.

Two texts link when the intersection of their sets is at least ``percent`` per
cent of the union. The search for links is exact up to collisions of 64-bit text and 32-bit n-gram hashes:

1. N-grams are ordered rare first. Their frequency comes from a table of fixed
   size that counts n-grams by hash, over all documents.
2. Texts with equal sets form one class; only classes are compared.
3. Only the first n-grams of a class, its prefix, are indexed: classes that link
   share one of them. Length, position and the sizes of set parts (the suffix
   filter) rule out most pairs before any set is compared. Large sets have more
   parts, which are looked at once a pair has passed the other filters.
4. Large groups are not compared pair by pair. First each class is compared with
   one or a few others of its groups; then only pairs between classes that are
   not yet connected are left, and all of those are compared. So every link is
   either found or connects what is connected already.

Defined cases: a text with fewer words than ``length`` has its whole sequence as
one n-gram; null, empty and blank texts have none and link with nothing; rows
that repeat a document id are classes of their own content; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import marks
from tillroll.llm import text as tx
from tillroll.operators.components import edge_components, partitions_for
from tillroll.session import ensure_checkpoint_dir

COUNTERS = 1 << 16
PARTS = 64
HUBS = (1, 16, 32, 0)  # for each turn of comparisons; 0: all
U64 = np.uint64


def _sets(batch: pa.RecordBatch, length: int, classes: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, sorted distinct n-grams and their offsets for slices of a batch's texts.

    With ``classes``, the top byte of an n-gram is its frequency class, so that
    rare n-grams sort first.
    """
    data, offsets = tx.utf8(batch["text"])
    for i, j in tx.slices(offsets):
        at = offsets[i : j + 1] - offsets[i]
        grams, bounds = tx.shingles(*tx.words(tx.lower(data[offsets[i] : offsets[j]]), at), length)
        if classes is not None:
            grams = (grams >> U64(8)) | (classes[grams & U64(COUNTERS - 1)] << U64(56))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                grams[a:b].sort()
            new = np.ones(len(grams), bool)
            new[1:] = grams[1:] != grams[:-1]
            new[bounds[:-1][bounds[:-1] < len(grams)]] = True
            bounds = np.concatenate([[0], np.cumsum(new)])[bounds]
            grams = grams[new]
        yield i, grams, bounds


def _summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def frequency_classes(docs: DataFrame, length: int) -> np.ndarray:
    """For each of ``COUNTERS`` n-gram hashes a class that grows with their count."""
    blocks = 16

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, grams, _ in _sets(batch, length, None):
                counts += np.bincount((grams & U64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        parts = [p.tobytes() for p in counts.reshape(blocks, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in table["counts"])
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(counted, schema).groupBy("block").applyInArrow(added, schema).collect()
    counts = np.zeros((blocks, COUNTERS // blocks))
    for row in rows:
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    return np.minimum(np.log2(1 + counts / max(counts.mean(), 1)) * 16, 255).astype(U64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _fine_parts(grams: np.ndarray) -> bytes | None:
    """Sizes of a large set's parts, with 4 to 8 n-grams in each on average.

    ``PARTS`` parts suffice for small sets, which get none. Nor do sets with a part
    too large for its byte; their pairs go on to the exact comparison.
    """
    if len(grams) <= 16 * PARTS:
        return None
    count = 1 << (len(grams) // 4).bit_length() - 1
    sizes = np.bincount((grams & U64(count - 1)).astype(np.int64), minlength=count)
    return sizes.astype(np.uint8).tobytes() if sizes.max() < 256 else None


def _described(length: int, classes: Callable[[], np.ndarray]):
    """Set size, content hash and part sizes of each text."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, grams, bounds in _sets(batch, length, classes()):
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                parts = np.bincount(row * PARTS + (grams & U64(PARTS - 1)).astype(np.int64), minlength=PARTS * (len(bounds) - 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(i, len(bounds) - 1),
                        pa.array(np.diff(bounds).astype(np.int32)),
                        _signed(_summed(tx.mix(grams), bounds)),
                        pa.array([p.tobytes() for p in np.minimum(parts, 65535).astype(np.uint16).reshape(-1, PARTS)], pa.binary()),
                        pa.array([_fine_parts(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    ],
                    ["doc_id", "size", "node", "parts", "fine"],
                )

    return made


def _indexed(length: int, percent: int, classes: Callable[[], np.ndarray], shards: int):
    """Prefix n-grams of each slice of texts, packed by the shard that compares them.

    Within a shard an n-gram is known by 32 more bits of its hash; a chance match
    only adds a candidate. Places beyond 65,535 are understated, which does too.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grams, bounds in _sets(batch, length, classes()):
                sizes = np.diff(bounds)
                nodes = _summed(tx.mix(grams), bounds)
                once = np.zeros(len(sizes), bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                # Two sets that link share an n-gram among the first of each.
                prefix = np.where(once & (sizes > 0), sizes - -(-sizes * percent // 100) + 1, 0)
                row = np.repeat(np.arange(len(sizes)), prefix)
                place = np.arange(len(row)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                code = tx.mix(grams[bounds[row] + place])
                shard = (code % U64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                ends = np.searchsorted(shard[order], np.arange(shards + 1))
                out = []
                for k in np.flatnonzero(np.diff(ends)).tolist():
                    at = order[ends[k] : ends[k + 1]]
                    own, counts = np.unique(row[at], return_counts=True)
                    columns = (
                        (code[at] >> U64(32)).astype(np.uint32),
                        np.minimum(place[at], 65535).astype(np.uint16),
                        counts.astype(np.int32),
                        nodes[own],
                        sizes[own].astype(np.int32),
                    )
                    out.append((k, *(c.tobytes() for c in columns)))
                columns = list(zip(*out, strict=True)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    ["shard", "grams", "places", "counts", "nodes", "sizes"],
                )

    return made


def _shared(percent: int):
    """Postings of n-grams that at least two classes of fitting size have in their prefixes."""

    def made(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.to_pylist():
            counts = np.frombuffer(row["counts"], np.int32)
            parts.append(
                (
                    np.frombuffer(row["grams"], np.uint32),
                    np.repeat(np.frombuffer(row["nodes"], np.int64), counts),
                    np.frombuffer(row["places"], np.uint16),
                    np.repeat(np.frombuffer(row["sizes"], np.int32), counts),
                )
            )
        grams, nodes, places, sizes = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((nodes, sizes, grams))
        order = order[np.concatenate([[True], (np.diff(grams[order]) != 0) | (np.diff(nodes[order]) != 0)])]
        grams, nodes, places, sizes = grams[order], nodes[order], places[order], sizes[order]
        near = (grams[1:] == grams[:-1]) & (sizes[:-1].astype(np.int64) * 100 >= sizes[1:].astype(np.int64) * percent)
        use = np.concatenate([near, [False]]) | np.concatenate([[False], near])
        shard = np.full(use.sum(), table["shard"][0].as_py(), np.int64)
        return pa.table({"gram": shard << 32 | grams[use], "node": nodes[use], "place": places[use].astype(np.int32)})

    return made


def _candidates(percent: int, turn: int):
    """Pairs of classes in one group of postings that may link and are not yet connected.

    With ``HUBS`` for this turn, the classes that share an n-gram are paired with that
    many of them at most, the same ones in every group where they occur; without, each
    with every other one. Pairs that an earlier turn has made for an n-gram are left
    out: either they are connected by now or they do not link.
    """

    def made(table: pa.Table) -> pa.Table:
        columns = [table[c].to_numpy() for c in ("gram", "node", "place", "size", "component")]
        order = np.lexsort((columns[3], columns[0]))
        gram, node, place, size, label = (c[order] for c in columns)
        parts = np.stack([np.frombuffer(v.as_py(), np.uint16) for v in table["parts"]])[order]
        found = [np.zeros((0, 2), np.int64)]

        def keep(a: np.ndarray, b: np.ndarray) -> None:
            na, nb = size[a].astype(np.int64), size[b].astype(np.int64)
            need = -(-(na + nb) * percent // (100 + percent))
            fits = (label[a] != label[b]) & (np.minimum(na - place[a], nb - place[b]) >= need)
            a, b, need, both = a[fits], b[fits], need[fits], (na + nb)[fits]
            fits = np.abs(parts[a].astype(np.int32) - parts[b]).sum(1) <= both - 2 * need
            pairs = np.stack([node[a[fits]], node[b[fits]]], 1)
            found.append(np.unique(np.sort(pairs, 1), axis=0))

        # Those not yet paired with all others of their group, and the group's start for each.
        left = np.arange(len(gram))
        for earlier, hubs in enumerate(HUBS[: turn + 1]):
            for k in range(hubs):
                first = np.flatnonzero(np.diff(gram[left], prepend=-1))
                if not len(first):
                    break
                rank = tx.mix(node[left].view(U64) + U64(earlier * 100 + k))
                sizes = np.diff(np.append(first, len(left)))
                is_hub = rank == np.repeat(np.minimum.reduceat(rank, first), sizes)
                if earlier == turn:
                    keep(left, np.repeat(left[is_hub], sizes))
                left = left[~is_hub]
        if not HUBS[turn]:
            own = gram[left]
            start = np.searchsorted(own, own)
            at, step = np.arange(len(left)), 1
            while True:
                at = at[at - step >= start[at]]
                # Sizes ascend in a group: past the first that is too small, all are.
                at = at[size[left[at - step]].astype(np.int64) * 100 >= size[left[at]].astype(np.int64) * percent]
                if not len(at):
                    break
                keep(left[at], left[at - step])
                step += 1
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return made


def _may_link(percent: int):
    """Pairs whose fine parts do not differ by more than linked sets may."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = np.ones(batch.num_rows, bool)
            for k, (x, y) in enumerate(zip(batch["fine_a"], batch["fine_b"], strict=True)):
                if x.is_valid and y.is_valid:
                    x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                    # The larger number of parts is a multiple of the smaller.
                    count = min(len(x), len(y))
                    x, y = (v.reshape(-1, count).sum(0, dtype=np.int64) for v in (x, y))
                    both = int(x.sum() + y.sum())
                    left[k] = np.abs(x - y).sum() <= both - 2 * -(-both * percent // (100 + percent))
            yield batch.select(["a", "b"]).filter(pa.array(left))

    return made


def _verified(percent: int):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for k, (x, y) in enumerate(zip(batch["set_a"], batch["set_b"], strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                both = len(np.intersect1d(x, y))
                linked[k] = both * 100 >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return made


def _marked_sets(length: int, classes: Callable[[], np.ndarray], bits: Callable[[], np.ndarray]):
    """Sets of the documents whose mark is set, an n-gram in 32 bits."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks.has(bits(), batch["place"].to_numpy())))
            for i, grams, bounds in _sets(batch, length, classes()):
                codes = (tx.mix(grams) >> U64(32)).astype(np.uint32)
                sets = pa.array([codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                nodes = _signed(_summed(tx.mix(grams), bounds))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, len(sets)), nodes, sets], ["doc", "node", "grams"])

    return made


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest document id that links lead to. The texts
    are read several times and never shuffled; only the sets of texts in
    candidate pairs travel.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    table = spark.sparkContext.broadcast(frequency_classes(docs, length))

    def classes() -> np.ndarray:
        return table.value

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = docs.mapInArrow(
        _described(length, classes), f"doc_id {kind}, size int, node long, parts binary, fine binary"
    ).checkpoint()
    nodes = (
        described.where("size > 0")
        .groupBy("node", "size")
        .agg(F.min("doc_id").alias("doc"), F.first("parts").alias("parts"), F.first("fine").alias("fine"))
        .checkpoint()
    )
    grams, count = nodes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    shards = max(8, int(grams * (100 - percent) // 100_000_000) + 1)
    # Classes and their links are narrow: few partitions hold them, and each leaves fewer shuffle files.
    parts = partitions_for(count)
    nodes = nodes.coalesce(parts)
    packed = docs.mapInArrow(
        _indexed(length, percent, classes, shards),
        "shard int, grams binary, places binary, counts binary, nodes binary, sizes binary",
    )
    postings = packed.groupBy("shard").applyInArrow(_shared(percent), "gram long, node long, place int").checkpoint().coalesce(shards)

    fine = nodes.where("fine is not null").select("node", "fine")
    links = compared = None
    labels = nodes.select("node", "size", "parts", F.col("node").alias("component"))
    for turn in range(len(HUBS)):
        grouped = postings.join(labels, "node").coalesce(shards).withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards)))
        pairs = grouped.groupBy("shard").applyInArrow(_candidates(percent, turn), "a long, b long")
        pairs = pairs.checkpoint().coalesce(shards).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = (
            pairs.join(fine.select(F.col("node").alias("a"), F.col("fine").alias("fine_a")), "a", "left")
            .join(fine.select(F.col("node").alias("b"), F.col("fine").alias("fine_b")), "b", "left")
            .select("a", "b", "fine_a", "fine_b")
            .mapInArrow(_may_link(percent), "a long, b long")
        )
        pairs = pairs.coalesce(shards).checkpoint()
        compared = pairs if compared is None else compared.unionByName(pairs)
        members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        members = nodes.join(members.coalesce(parts), "node", "left_semi").select("node", "doc").coalesce(parts).checkpoint()
        bits = spark.sparkContext.broadcast(marks.marked(members.select(marks.place("doc"))))
        sets = (
            docs.select("doc_id", "text", marks.place("doc_id").alias("place"))
            .mapInArrow(_marked_sets(length, classes, lambda bits=bits: bits.value), f"doc {kind}, node long, grams binary")
            .join(members, ["doc", "node"])
            .select("node", "grams")
            .checkpoint()
            .coalesce(shards)
        )
        checked = (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b")
            .mapInArrow(_verified(percent), "a long, b long")
        )
        checked = checked.coalesce(shards).checkpoint()
        links = checked if links is None else links.unionByName(checked)
        found = edge_components(links).withColumnRenamed("component", "found")
        labels = (
            nodes.select("node", "size", "parts")
            .join(found, "node", "left")
            .select("node", "size", "parts", F.coalesce("found", "node").alias("component"))
            .coalesce(parts)
        )
    named = nodes.select("node", "doc").join(labels.select("node", "component"), "node")
    lowest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id")
    return described.join(named, "node", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose four-word sequences agree to 85 per cent."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), length=4, percent=85)
