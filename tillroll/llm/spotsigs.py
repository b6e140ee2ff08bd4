"""Document fingerprints from word chains that follow common words.

Every common word ("the", "der", "de", ...) anchors a spot signature: itself and
the next two content words. The start of each line is an anchor too, so lists
and short texts have signatures. A fingerprint is the set of its text's
signatures, each 32 bits, sorted and written in base64. Text that moves or is
framed by other text keeps its signatures.

Likeness is the Jaccard similarity of two sets.

Defined cases: null and empty texts have the empty fingerprint, alike to each
other (1) and to nothing else (0); a text without content words has one
signature of the whole text; equal texts have equal fingerprints, in repeated rows too. The
functions work on columns, so other columns and empty tables are no matter to them.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from tillroll.llm import text as tx

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in a is that it for on was with as be by this at are an from "
    "der die und das den mit von ist nicht ein zu auf "
    "le la les des et en un une du est dans que "
    "de el los las y con por no se su"
).split()
CHAIN = 2

_words = np.frombuffer("".join(ANCHORS).encode(), np.uint8)
_ends = np.cumsum([len(w) for w in ANCHORS])
_ANCHOR_HASHES = np.unique(tx.span_hashes(_words, np.concatenate([[0], _ends[:-1]]), _ends))
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _signatures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and signature of every anchor that content words follow."""
    starts, ends = tx.runs(_WORD[data], offsets)
    hashes = tx.span_hashes(tx.lower(data), starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    place = np.searchsorted(_ANCHOR_HASHES, hashes) % len(_ANCHOR_HASHES)
    common = _ANCHOR_HASHES[place] == hashes
    lines = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = (lines[1:] != lines[:-1]) | (text[1:] != text[:-1])
    content = np.flatnonzero(~common)
    rank = np.concatenate([[0], np.cumsum(~common)])
    anchor = np.concatenate([np.flatnonzero(common), np.flatnonzero(opens)])
    first = np.concatenate([rank[np.flatnonzero(common) + 1], rank[np.flatnonzero(opens)]])
    value = np.concatenate([hashes[common], np.zeros(opens.sum(), tx.U64)])
    owner = text[anchor]
    padded = np.concatenate([content, np.full(CHAIN, -1)])
    for k in range(CHAIN):
        word = padded[first + k]
        inside = (word >= 0) & (text[word] == owner) if len(text) else word >= 0
        if k == 0:
            used = inside
        value = tx.mix(value * tx.U64(0x9E3779B97F4A7C15) + np.where(inside, hashes[word] if len(hashes) else 0, tx.U64(k + 1)))
    return owner[used], (value[used] >> tx.U64(32)).astype("<u4")


def fingerprints(text: pa.Array) -> pa.Array:
    """The fingerprint of each text in a column."""
    data, offsets = tx.utf8(text)
    out: list[str] = []
    for i, j in tx.slices(offsets):
        part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        owner, values = _signatures(part, at)
        both = np.unique(owner.astype(np.uint64) << tx.U64(32) | values)
        ends = np.searchsorted(both >> tx.U64(32), np.arange(j - i + 1))
        sets = both.astype("<u4")
        whole = (tx.span_hashes(part, at[:-1], at[1:]) >> tx.U64(32)).astype("<u4")
        for k in range(j - i):
            own = sets[ends[k] : ends[k + 1]]
            if not len(own) and at[k + 1] > at[k]:
                own = whole[k : k + 1]
            out.append(base64.b64encode(own.tobytes()).decode())
    return pa.array(out, pa.string())


def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of the fingerprints in two columns."""
    out = np.zeros(len(left))
    for k, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist(), strict=True)):
        if a == b:
            out[k] = 1
        elif a and b:
            x, y = (np.frombuffer(base64.b64decode(v), "<u4") for v in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out[k] = both / (len(x) + len(y) - both)
    return pa.array(out)


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    return fingerprints(text)


@arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return similarity(left, right)
