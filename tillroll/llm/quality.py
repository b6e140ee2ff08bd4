"""Quality classifier trained by co-training on two views of a document.

The text view sees which words, word beginnings and symbols a text holds. The
metadata view sees its language, source, length and layout. For each of two
labels, poor quality and toxicity, a logistic model per view is fitted; over a
few rounds each view labels the unlabelled documents it is surest of for the
other one. A final model on labels held out from training calibrates the two
views' scores and weighs them, so a view that cannot see a label counts little.

Models are fitted on bounded samples (``most_labelled``, ``most_unlabelled``),
taken in the order of a hash of the document id; every document is scored, over
its whole text.

Defined cases: a null text is empty, null language or source is a value of its
own; documents without labels of both kinds, or none at all, give a probability
of 0; labels that repeat an id count once; input columns that clash with the
added ones are replaced.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import text as tx

FEATURE_BITS = 20
CHOSEN_FEATURES = 1500
ROUNDS = 3
LABELS = ("poor", "toxic")
_TOKEN = np.zeros(256, np.uint8)  # 1: letters, digits and bytes beyond ASCII; 2: symbols
_TOKEN[33:127] = 2
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of words, word beginnings and symbol runs."""
    low, kind = tx.lower(data), _TOKEN[data]
    found = []
    for code in (1, 2):
        starts, ends = tx.runs(kind == code, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        found.append((rows, tx.span_hashes(low, starts, ends)))
        if code == 1:
            found.append((rows, tx.span_hashes(low, starts, np.minimum(ends, starts + 4)) + tx.U64(1)))
    return np.concatenate([r for r, _ in found]), (np.concatenate([h for _, h in found]) >> tx.U64(64 - FEATURE_BITS)).astype(np.int32)


def _metadata(data: np.ndarray, offsets: np.ndarray, names: list[pa.Array]) -> np.ndarray:
    """Layout figures of each text, and its language and source as hashed flags."""
    rows, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    marks = [upper, digit, _TOKEN[data] == 2, tx.SPACES[data], data == 10, data >= 128]
    sums = [np.concatenate([[0], np.cumsum(m)]) for m in marks]
    shares = [(s[offsets[1:]] - s[offsets[:-1]]) / size for s in sums]
    out = np.zeros((rows, 8 + len(shares) * 2 + 24), np.float32)
    out[:, 0] = np.log1p(size)
    out[:, 1] = out[:, 0] ** 2 / 10
    hashes, at = tx.words(data, offsets)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    same[at[:-1][at[:-1] < len(hashes)]] = False  # a first word repeats nothing
    again = np.concatenate([[0], np.cumsum(same)])
    count = np.maximum(np.diff(at), 1)
    out[:, 2] = (again[at[1:]] - again[at[:-1]]) / count * 10
    out[:, 3] = np.minimum(size / count, 40) / 5
    out[:, 4] = 1 / count
    for k, share in enumerate(shares):
        out[:, 8 + 2 * k], out[:, 9 + 2 * k] = share * 10, np.sqrt(share) * 3
    for k, column in enumerate(names):
        value, at = tx.utf8(column.cast(pa.string()).fill_null("\x00"))
        flag = tx.span_hashes(value, at[:-1], at[1:]) % tx.U64(12)
        out[np.arange(rows), out.shape[1] - 24 + 12 * k + flag.astype(int)] = 1
    return out


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression by accelerated gradient steps.

    The last column of ``x`` is all ones, for the intercept. Rows whose ``y`` is negative
    don't count; ``x`` is large, so they stay in it instead of the others being copied.
    """
    used = (y >= 0).astype(np.float32)
    n, y = used.sum(), y.astype(np.float32)
    rate = 4 / (np.einsum("ij,ij->i", x, x) @ used / n + 4 * penalty)
    w = momentum = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slope = (used * (_sigmoid(x @ momentum) - y)) @ x / n + penalty * np.append(momentum[:-1], 0)
        new = momentum - rate * slope.astype(np.float32)
        momentum, w = new + k / (k + 3) * (new - w), new
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Model:
    """Weights for one label: per text feature, per metadata figure, and for the two views."""

    words: np.ndarray
    bias: float
    metadata: np.ndarray
    views: np.ndarray

    def score(self, rows: np.ndarray, features: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        hit = np.flatnonzero(self.words[features])
        pairs = np.unique(rows[hit].astype(np.int64) << 32 | features[hit])
        text = np.bincount(pairs >> 32, self.words[pairs & 0xFFFFFFFF], len(metadata)) + self.bias
        return _sigmoid(self.combined(text, metadata @ self.metadata[:-1] + self.metadata[-1]))

    def combined(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.clip(text, -12, 12) * self.views[0] + np.clip(metadata, -12, 12) * self.views[1] + self.views[2]


def cotrain(rows: np.ndarray, features: np.ndarray, metadata: np.ndarray, labels: np.ndarray) -> Model | None:
    """Fit one label. ``rows`` and ``features`` are distinct pairs; ``labels``: 1, 0, or -1 for none."""
    known = np.flatnonzero(labels >= 0)
    if len(np.unique(labels[known])) < 2:
        return None
    held = known[::4]
    train = np.setdiff1d(known, held)
    if len(np.unique(labels[train])) < 2 or len(np.unique(labels[held])) < 2:
        train = held = known
    # Features that tell the classes apart most surely, by the z-score of their share.
    truth = np.full(len(labels), -1)
    truth[train] = labels[train]
    n1, n0 = (truth == 1).sum(), (truth == 0).sum()
    c1 = np.bincount(features[truth[rows] == 1], minlength=1 << FEATURE_BITS)
    c0 = np.bincount(features[truth[rows] == 0], minlength=1 << FEATURE_BITS)
    share = (c1 + c0 + 0.5) / (n1 + n0 + 1)
    z = np.abs(c1 / n1 - c0 / n0) / np.sqrt(share * (1 - np.minimum(share, 0.999)) * (1 / n1 + 1 / n0))
    chosen = np.argsort(-z, kind="stable")[:CHOSEN_FEATURES]
    chosen = chosen[z[chosen] > 4]
    column = np.full(1 << FEATURE_BITS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(labels), len(chosen) + 1), np.float32)
    x[:, -1] = 1
    hit = np.flatnonzero(column[features] >= 0)
    x[rows[hit], column[features[hit]]] = 1
    metadata = np.hstack([metadata, np.ones((len(labels), 1), np.float32)])

    views, given = (x, metadata), [truth.copy(), truth.copy()]
    for turn in range(ROUNDS + 1):
        weights = [_logistic(v, g, 1e-3) for v, g in zip(views, given, strict=True)]
        scores = [v @ w for v, w in zip(views, weights, strict=True)]
        if turn == ROUNDS:
            break
        for mine, other in ((0, 1), (1, 0)):
            sure = _sigmoid(scores[mine])
            free = np.flatnonzero((labels < 0) & (given[other] < 0))
            for value, certainty in ((1, sure), (0, 1 - sure)):
                best = free[np.argsort(-certainty[free], kind="stable")][: len(train) // 20]
                given[other][best[certainty[best] > 0.98]] = value
    both = np.clip(np.stack([*scores, np.ones(len(labels))], 1), -12, 12)[held].astype(np.float32)
    words = np.zeros(1 << FEATURE_BITS, np.float32)
    words[chosen] = weights[0][:-1]
    return Model(words, float(weights[0][-1]), weights[1], _logistic(both, labels[held], 1e-3, 400))


def _view_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tx.utf8(batch["text"])
        for i, j in tx.slices(offsets):
            at = offsets[i : j + 1] - offsets[i]
            part = data[offsets[i] : offsets[j]]
            rows, features = _features(part, at)
            pairs = np.unique(rows.astype(np.int64) << 32 | features)
            ends = np.searchsorted(pairs >> 32, np.arange(j - i + 1))
            values = (pairs & 0xFFFFFFFF).astype(np.int32)
            meta = _metadata(part, at, [batch["lang"].slice(i, j - i), batch["source"].slice(i, j - i)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["poor"].slice(i, j - i),
                    batch["toxic"].slice(i, j - i),
                    pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                    pa.array([m.tobytes() for m in meta], pa.binary()),
                ],
                ["poor", "toxic", "features", "metadata"],
            )


def _fitted(rows: pa.Table) -> pa.Table:
    """The model of one label; sample rows of both labels are fitted side by side."""
    rows = rows.sort_by("place").combine_chunks()
    name = rows["name"][0].as_py()
    features, ends = tx.utf8(rows["features"].chunk(0))
    owners = np.repeat(np.arange(rows.num_rows, dtype=np.int32), np.diff(ends) // 4)
    metadata = tx.utf8(rows["metadata"].chunk(0))[0].view(np.float32).reshape(rows.num_rows, -1)
    model = cotrain(owners, features.view(np.int32), metadata, rows[name].fill_null(-1).to_numpy().astype(int))
    return pa.table({"name": [name], "model": [pickle.dumps(model)]})


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 8000, most_unlabelled: int = 4000) -> dict[str, Model | None]:
    """Models for both labels from ``labels(doc_id, quality, toxic)`` and a sample of ``docs``."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(1 - F.col("quality")).alias("poor"), F.max("toxic").alias("toxic")
    )
    order = F.xxhash64("doc_id")
    labelled = marks.orderBy(order).limit(most_labelled)
    pool = docs.select("doc_id").where("doc_id is not null").join(marks, "doc_id", "left_anti")
    pool = pool.orderBy(order).limit(most_unlabelled).select("doc_id", F.lit(None).cast("int").alias("poor"), F.lit(None).cast("int").alias("toxic"))
    sample = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(labelled.unionByName(pool)), "doc_id")
    rows = sample.mapInArrow(_view_rows, "poor int, toxic int, features binary, metadata binary")
    # Rows are fitted in the order in which they are read.
    rows = rows.withColumn("place", F.monotonically_increasing_id()).withColumn("name", F.explode(F.array(*map(F.lit, LABELS))))
    fitted = rows.groupBy("name").applyInArrow(_fitted, "name string, model binary").collect()
    return dict.fromkeys(LABELS) | {r["name"]: pickle.loads(r["model"]) for r in fitted}


def score_documents(docs: DataFrame, models: dict[str, Model | None]) -> DataFrame:
    """``docs`` with ``poor`` and ``toxic`` probabilities and ``keep``: both below one half."""
    given = docs.sparkSession.sparkContext.broadcast(models)
    added = ("poor", "toxic", "keep")
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added))
    names, width = [*docs.columns, *added], len(docs.columns)
    views = docs.select("*", F.col("text").alias("_text"), F.col("lang").alias("_lang"), F.col("source").alias("_source"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.utf8(batch.column(width))
            out = {name: [np.zeros(0)] for name in LABELS}
            for i, j in tx.slices(offsets):
                part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                rows, features = _features(part, at)
                meta = _metadata(part, at, [batch.column(k).slice(i, j - i) for k in (width + 1, width + 2)])
                for name, model in given.value.items():
                    out[name].append(model.score(rows, features, meta) if model else np.zeros(j - i))
            poor, toxic = (np.concatenate(out[name]).astype(float) for name in LABELS)
            columns = [*batch.columns[:width], pa.array(poor), pa.array(toxic), pa.array((poor < 0.5) & (toxic < 0.5))]
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = docs.schema.add("poor", "double").add("toxic", "double").add("keep", "boolean")
    return views.mapInArrow(scored, kinds)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality and toxicity of every document, from models trained on the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = score_documents(docs.select("doc_id", "text", "lang", "source"), fit(docs, labels))
    return scored.select("doc_id", "keep", "poor", "toxic")
