"""Exact removal of repeated byte strings with suffix arrays.

A byte is removed when it lies in a ``WINDOW``-byte string that also starts in a
document with a smaller id. Matches never cross documents and are judged on the
input, not on what is left of it.

A suffix array of the whole corpus would hold several times its size. Instead:

1. Every window is owned by its least 16-byte string in hash order. Equal windows
   have equal owners wherever they stand, and neighbouring windows mostly share
   theirs, so a text falls into short pieces, each with one owner.
2. Owners that only one document has are dropped; this leaves the repeated text.
3. The remaining pieces meet in shards by owner. In each shard a suffix array of
   the distinct pieces is built by induced sorting: the leftmost suffixes of every
   ascent are sorted, all others follow from them through queues, one per byte,
   which move to disk when they outgrow memory. Runs of equal windows in that
   order show the smallest document id of each.

Texts are read in buckets of some MB, and the texts of a bucket always in the same
order. So a bucket and a shard exchange one row each way, which names places in the
bucket instead of documents. The number of shards follows the size of the corpus;
buckets also grow with it, so that these rows don't become many and small.

Defined cases: null and empty texts have no bytes and no matches; rows that share
an id never remove each other's text; a null id counts as larger than all others;
columns named as the added ones are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import text as tx

WINDOW = 50
SEED = 16
QUEUE_BYTES = 256 << 20
LAST_ID = 2**63 - 1
ADDED = ("kept", "n_removed", "n_spans")
U64 = np.uint64


class Queues:
    """A first-in, first-out queue of positions per byte value, on disk beyond ``most_bytes``."""

    def __init__(self, most_bytes: int = QUEUE_BYTES):
        self.held: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(256)]
        self.room, self.file = most_bytes, None

    def push(self, keys: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        ends = np.searchsorted(keys[order], np.arange(257))
        for key in np.flatnonzero(np.diff(ends)).tolist():
            part = positions[order[ends[key] : ends[key + 1]]]
            if part.nbytes > self.room:
                self.file = self.file or tempfile.TemporaryFile()
                start = self.file.seek(0, 2)
                self.file.write(part.tobytes())
                self.held[key].append((start, part.nbytes))
            else:
                self.room -= part.nbytes
                self.held[key].append(part)

    def take(self, key: int) -> np.ndarray:
        parts = []
        for part in self.held[key]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[1]), np.int64)
            else:
                self.room += part.nbytes
            parts.append(part)
        self.held[key] = []
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _refined(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Positions by at least their next ``WINDOW`` bytes, eight at a time; only ties are looked at again."""
    padded = np.concatenate([data, np.zeros(WINDOW + 16, np.uint8)])
    positions = positions.copy()
    group = np.zeros(len(positions), np.int64)
    open_at = np.arange(len(positions))
    for offset in range(0, WINDOW + 7, 8):
        at = positions[open_at]
        key = np.zeros(len(at), U64)
        for k in range(8):
            key = key << U64(8) | padded[at + offset + k]
        order = np.lexsort((key, group[open_at]))
        at, key, own = at[order], key[order], group[open_at]
        positions[open_at] = at
        new = np.ones(len(at), bool)
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        group[open_at] = open_at[np.flatnonzero(new)][np.cumsum(new) - 1] if len(at) else own
        tied = ~new
        tied[:-1] |= ~new[1:]
        open_at = open_at[tied]
        if not len(open_at):
            break
    return positions


def suffix_array(data: np.ndarray, most_bytes: int = QUEUE_BYTES) -> np.ndarray:
    """All positions of ``data`` in the order of at least their next ``WINDOW`` bytes."""
    data = np.concatenate([data, np.zeros(1, np.uint8)])
    size = len(data)
    step = np.sign(np.diff(data.astype(np.int16)))
    turn = np.where(step != 0, np.arange(size - 1), size - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    rises = np.append(np.append(step, 1)[turn] > 0, True)
    seeds = _refined(data, np.flatnonzero(rises[1:] & ~rises[:-1]) + 1)
    starts = np.searchsorted(data[seeds], np.arange(257))
    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    rising: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(queues: Queues, found: np.ndarray, kind: bool) -> None:
        before = found[found > 0] - 1
        before = before[rises[before] == kind]
        queues.push(data[before], before)

    queues = Queues(most_bytes)
    for key in range(256):
        while len(found := queues.take(key)):
            falling[key].append(found)
            induce(queues, found, False)
        induce(queues, seeds[starts[key] : starts[key + 1]], False)
    for key in reversed(range(256)):
        while len(found := queues.take(key)):
            rising[key].append(found)
            induce(queues, found, True)
        for found in reversed(falling[key]):
            induce(queues, found[::-1], True)
    parts = [p for key in range(256) for p in (*falling[key], *(r[::-1] for r in reversed(rising[key])))]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first window, end of the last window and owner of each piece."""
    empty = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return empty, empty, empty, np.zeros(0, U64)
    codes = tx._CODES[data]
    done = 1
    while done < SEED:
        codes = codes[:-done] * U64(0x9E3779B97F4A7C15) + codes[done:]
        codes ^= codes >> U64(29)
        done *= 2
    owner = _least(tx.mix(codes), WINDOW - SEED + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(owner)]
    inside = np.arange(len(owner)) + WINDOW <= offsets[text + 1]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    return text[first], first, stop + WINDOW, tx.mix(owner[first] + U64(1))


def _ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows of a bucket in an order that does not depend on how they came, their bytes and offsets."""
    table = table.take(pa.array(np.lexsort((table["print"].to_numpy(), table["id"].to_numpy())))).combine_chunks()
    return table, *tx.utf8(table["text"].chunk(0))


def _bucket_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_pieces`` of a whole bucket, found in a few MB of text at a time."""
    parts = []
    for i, j in tx.slices(offsets, 2 << 20):
        text, first, end, codes = _pieces(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        parts.append((text + i, first + offsets[i], end + offsets[i], codes))
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True))


def _by_shard(shards: int, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    shard = (codes % U64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(ends)).tolist():
        yield k, order[ends[k] : ends[k + 1]]


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of small whole numbers; their high bytes stand together, as they are mostly zero."""
    planes = np.stack(columns).astype(np.int64).view(np.uint8).reshape(-1, 8)
    return pa.compress(planes.T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count * columns, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(columns, count)


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=0)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)


_MESSAGE = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("size", pa.int32()), ("packed", pa.binary())])
_PIECES = _MESSAGE.append(pa.field("blob", pa.binary()))


def _short(codes: np.ndarray) -> np.ndarray:
    """By these bits owners are told apart within a shard; a chance match only keeps a piece more."""
    return (codes >> U64(32)).astype(np.int64)


def _owners(shards: int):
    """The distinct owners that a bucket has in each shard."""

    def made(table: pa.Table) -> pa.Table:
        codes = _bucket_pieces(*_ordered(table)[1:])[3]
        bucket, rows = table["bucket"][0].as_py(), []
        for k, at in _by_shard(shards, codes):
            own = np.unique(_short(codes[at]))
            rows.append((k, bucket, len(own), _packed(_steps(own))))
        return _table(rows, _MESSAGE)

    return made


def _shared(table: pa.Table) -> pa.Table:
    """For each bucket one bit per owner in a shard: whether another bucket has it too."""
    sizes = table["size"].to_numpy()
    codes = np.concatenate([np.cumsum(_unpacked(p.as_py(), n)) for p, n in zip(table["packed"], sizes.tolist(), strict=True)])
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    several = np.zeros(len(codes), bool)
    several[order[1:][same]] = several[order[:-1][same]] = True
    bits = [np.packbits(b).tobytes() for b in np.split(several, np.cumsum(sizes)[:-1])]
    return pa.table([*(table[c] for c in ("shard", "bucket", "size")), pa.array(bits, pa.binary())], _MESSAGE)


def _repeated_pieces(shards: int):
    """The pieces of a bucket whose owners several documents have, for each shard."""

    def made(table: pa.Table, found: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        table, data, offsets = _ordered(table)
        text, first, end, codes = _bucket_pieces(data, offsets)
        bits = {k.as_py(): np.frombuffer(b.as_py(), np.uint8) for k, b in zip(found["shard"], found["packed"], strict=True)}
        ids, rows = table["id"].to_numpy(), []
        for k, at in _by_shard(shards, codes):
            own, which = np.unique(_short(codes[at]), return_inverse=True)
            # An owner is also shared if several texts of this bucket have it.
            least, most = np.full(len(own), len(ids)), np.zeros(len(own), np.int64)
            np.minimum.at(least, which, text[at])
            np.maximum.at(most, which, text[at])
            at = at[((least < most) | np.unpackbits(bits[k], count=len(own)).astype(bool))[which]]
            if len(at):
                blob = b"".join([data[a:b].tobytes() for a, b in zip(first[at].tolist(), end[at].tolist(), strict=True)])
                packed = _packed(_steps(ids[text[at]]), _steps(first[at]), end[at] - first[at])
                rows.append((k, bucket, len(at), packed, pa.compress(blob, "zstd", asbytes=True)))
        return _table(rows, _PIECES)

    return made


def _later_copies(table: pa.Table) -> pa.Table:
    """Where in each bucket the windows in a shard stand that a document with a smaller id has too."""
    parts = []
    for row in table.to_pylist():
        ids, places, lengths = _unpacked(row["packed"], row["size"], 3)
        blob = np.frombuffer(pa.decompress(row["blob"], int(lengths.sum()), "zstd", asbytes=True), np.uint8)
        parts.append((blob, lengths, np.cumsum(ids), np.cumsum(places)))
    data, lengths, ids, places = (np.concatenate(c) for c in zip(*parts, strict=True))
    starts = np.cumsum(lengths) - lengths
    content = tx.span_hashes(data, starts, starts + lengths) + lengths.astype(U64)
    _, once, same = np.unique(content, return_index=True, return_inverse=True)
    least = np.full(len(once), LAST_ID)
    np.minimum.at(least, same, ids)
    # The distinct pieces, one after another.
    size = lengths[once]
    begin = np.cumsum(size) - size
    piece = np.repeat(np.arange(len(once)), size)
    data = data[np.arange(len(piece)) - begin[piece] + starts[once][piece]]
    order = suffix_array(data)
    order = order[order < len(data)]
    order = order[order - begin[piece[order]] + WINDOW <= size[piece[order]]]
    window = tx.span_hashes(data, order, order + WINDOW)
    runs = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
    smallest = np.full(len(data), LAST_ID)
    smallest[order] = np.repeat(np.minimum.reduceat(least[piece[order]], runs), np.diff(np.append(runs, len(order))))
    # Back to every piece: its windows whose smallest id is below its own.
    count = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(lengths)), count)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    hit = smallest[begin[same[owner]] + shift] < ids[owner]
    owner, shift = owner[hit], shift[hit]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1] + 1)
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)) if len(owner) else np.zeros(0, np.int64)
    start, length = places[owner[first]] + shift[first], shift[last] - shift[first] + WINDOW
    ends = np.searchsorted(owner[first], np.cumsum([0, *table["size"].to_pylist()])).tolist()
    rows = [
        (k, bucket, b - a, _packed(_steps(start[a:b]), length[a:b]))
        for k, bucket, a, b in zip(table["shard"].to_pylist(), table["bucket"].to_pylist(), ends[:-1], ends[1:], strict=True)
        if a < b
    ]
    return _table(rows, _MESSAGE)


def _cut(table: pa.Table, found: pa.Table) -> pa.Table:
    """The rows of a bucket with what is left of their texts."""
    table, data, offsets = _ordered(table)
    change = np.zeros(len(data) + 1, np.int32)
    for packed, size in zip(found["packed"], found["size"], strict=True):
        start, length = _unpacked(packed.as_py(), size.as_py(), 2)
        start = np.cumsum(start)
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
    removed = np.cumsum(change[:-1], dtype=np.int32) > 0
    spans = np.diff(np.searchsorted(tx.runs(removed, offsets)[0], offsets))
    left = np.concatenate([[0], np.cumsum(~removed)])[offsets]
    kept = [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~removed])]
    kept = pa.Array.from_buffers(pa.binary(), len(left) - 1, kept)
    return pa.table([table["row"], kept, pa.array(np.diff(offsets) - np.diff(left)), pa.array(spans.astype(np.int64))], ["row", *ADDED])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without ``text`` but with ``kept``, the bytes left, ``n_removed`` and ``n_spans``."""
    others = [c for c in docs.columns if c.lower() not in ("text", *ADDED)]
    kind = docs.select(*(F.col(f"`{c}`") for c in others)).schema.simpleString()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, total // (4 << 20) + 1)
    buckets = max(16, int((total >> 20) ** 0.75 / 2))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64("text").alias("print"),
        "text",
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"),
    )
    # All three readings take the texts in this one form, so that they are shuffled once.
    texts = texts.withColumn("bucket", F.pmod(F.xxhash64("id", "print"), F.lit(buckets)).cast("int")).groupBy("bucket")
    message = "shard int, bucket int, size int, packed binary"
    found = texts.applyInArrow(_owners(shards), message).groupBy("shard").applyInArrow(_shared, message)
    pieces = texts.cogroup(found.groupBy("bucket")).applyInArrow(_repeated_pieces(shards), f"{message}, blob binary")
    copies = pieces.groupBy("shard").applyInArrow(_later_copies, message)
    cut = texts.cogroup(copies.groupBy("bucket")).applyInArrow(_cut, f"row {kind}, kept binary, n_removed long, n_spans long")
    return cut.select("row.*", *ADDED)


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
