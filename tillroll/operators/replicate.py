"""Expand counted rows back into one row per counted item, spread over many tasks.

Reports that list one row per sale, where the row depends only on a customer or
a product (a notice text, an image label, a product's name and price), are
cheaper as: count the sales per key with a partial aggregation, join one row
per key with the dimension, build the row once, then repeat it ``count``
times. No sale crosses the network in that plan.

Repeating a row ``n`` times inside one task would put all copies of a very
frequent key (a buyer with a third of all sales) into that task. Instead each
row is cut into pieces of at most ``piece`` copies; the pieces are shuffled
across partitions and expanded there, in steps of at most ``step`` copies so
no generated array is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE = "_piece"
_SIZE = "_piece_size"
_STEP = "_step_size"


def expand_counts(
    df: DataFrame,
    count: str,
    piece: int = 1_000_000,
    step: int = 1_000,
    partitions: int | None = None,
) -> DataFrame:
    """Repeat every row of ``df`` ``count`` times (rows with a count below 1 vanish).

    The ``count`` column is dropped from the result.
    """
    n = F.col(count).cast("bigint")
    pieces = df.where(n > 0).withColumn(_PIECE, F.explode(F.sequence(F.lit(0), ((n - 1) / piece).cast("bigint"))))
    pieces = pieces.withColumn(_SIZE, F.least(F.lit(piece).cast("bigint"), n - F.col(_PIECE) * piece))
    spread = pieces.repartition(partitions, *df.columns, _PIECE) if partitions else pieces.repartition(*df.columns, _PIECE)
    steps = spread.withColumn(
        _STEP,
        F.explode(
            F.transform(
                F.sequence(F.lit(0), ((F.col(_SIZE) - 1) / step).cast("bigint")),
                lambda i: F.least(F.lit(step).cast("bigint"), F.col(_SIZE) - i * step),
            )
        ),
    )
    copies = steps.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(_STEP))))
    return copies.drop(count, _PIECE, _SIZE, _STEP, "_copy")
