"""Exact global ranking without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no ``PARTITION BY`` makes Spark move
every row into one task. For per-customer tables that grow with the data this
does not scale, so global positions are computed as a distributed prefix scan:

1. ``repartitionByRange`` on the full ordering. Spark samples the keys and
   splits even a heavily repeated leading value by the following keys.
2. Within each partition, rows are sorted and scanned once (a pandas step on
   Arrow batches) to get each row's local position and the running total of a
   weight.
3. The result is checkpointed to the session's reliable checkpoint folder, so
   partition numbers and local positions are fixed even if executors are lost.
4. Per-partition totals (one row per range partition, so at most the number of
   partitions asked for) give each partition's offset; that small table is
   broadcast.

Ranks with ties (``rank``, ``dense_rank``, ``percent_rank``) are computed on the
distinct values of the measure, weighted by how often each occurs, and joined
back on the value. Duplicated values are collapsed by a partial aggregation
before any shuffle, so a value shared by a third of all rows costs one row. On the
way back (:func:`join_values`) such values go to every task, so the rows that hold
them stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import ensure_checkpoint_dir

POS = "_pos"
BEFORE = "_before"
TOTAL = "_total"
_PART = "_range_part"
_LPOS = "_local_pos"
_LBEFORE = "_local_before"
#: A value held by more than one in this many rows counts as frequent.
FREQUENT = 10_000


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _local_scan(weight: str | None):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position = 0
        before = 0
        for pdf in batches:
            n = len(pdf)
            local_pos = np.arange(position, position + n, dtype=np.int64)
            position += n
            if weight is None:
                local_before = local_pos
            else:
                w = pdf[weight].fillna(0).to_numpy(dtype=np.int64)
                csum = np.cumsum(w)
                local_before = before + csum - w
                before += int(csum[-1]) if n else 0
            yield pdf.assign(**{_LPOS: local_pos, _LBEFORE: local_before})

    return scan


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the position of each row in a total ordering.

    ``order`` must order the rows totally (append key columns as tie-breakers),
    so that positions do not depend on the physical layout. Adds:

    * ``_pos``: 0-based position in the ordering;
    * ``_before``: sum of ``weight`` over all earlier rows (``_pos`` if no weight);
    * ``_total``: sum of ``weight`` over all rows (the row count if no weight).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or default_partitions(df)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
    )
    out_schema = T.StructType(
        ranged.schema.fields
        + [T.StructField(_LPOS, T.LongType(), False), T.StructField(_LBEFORE, T.LongType(), False)]
    )
    local = ranged.mapInPandas(_local_scan(weight), out_schema)
    # Fix partition numbers and local positions once, on reliable storage.
    frozen = local.checkpoint()

    measure = F.lit(1).cast("bigint") if weight is None else F.coalesce(F.col(weight), F.lit(0))
    totals = frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.sum(measure).alias("_w"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_pos0"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_before0"),
        F.sum("_w").over(everything).alias(TOTAL),
    )
    return (
        frozen.join(F.broadcast(offsets), _PART)
        .withColumn(POS, (F.col(_LPOS) + F.col("_pos0")).cast("bigint"))
        .withColumn(
            BEFORE,
            (F.col(_LBEFORE) + (F.col("_pos0") if weight is None else F.col("_before0"))).cast("bigint"),
        )
        .drop(_PART, _LPOS, _LBEFORE, "_pos0", "_before0")
    )


def row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1..n in a total ordering, without a single-partition window."""
    return ordered_positions(df, order).withColumn(name, (F.col(POS) + 1).cast("int")).drop(
        POS, BEFORE, TOTAL
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def join_values(df: DataFrame, values: DataFrame, keys: Sequence[str], count: str = "_rows") -> DataFrame:
    """``df`` with the columns of ``values``, which has one row for each value of ``keys``; nulls match.

    ``count`` is at least the number of rows of ``df`` with that value. A value that makes up
    more than one in ``FREQUENT`` of them goes to every task, and there are at most
    ``FREQUENT`` of those; all others meet their rows in a shuffle, where none is large.
    ``df`` and ``values`` are read twice, so both should be stored or cheap.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) > total / FREQUENT
    frequent = F.broadcast(values.where(often))
    found = _null_safe_join(df, frequent, keys)
    others = df.join(frequent, [df[k].eqNullSafe(frequent[k]) for k in keys], "left_anti")
    return found.unionByName(_null_safe_join(others, values.where(~often), keys))


def value_ranks(
    df: DataFrame,
    measure: str,
    descending: bool = True,
    nulls_last: bool = True,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Ranks of each distinct value of ``measure`` among the rows of ``df``.

    Returns one row per distinct value (null included) -- per group of
    ``partition_by`` when given -- with ``rank`` (1 plus the number of rows
    ordered strictly before the value), ``dense_rank`` (1 plus the number of
    distinct values before it), ``rows`` (the number of rows, ``n``) and ``_rows``
    (the rows that hold the value).

    Groups are ranked in the same single global ordering (group keys first);
    each group's ranks are its global positions minus the group's first
    position, so a group holding most of the rows is still spread over many
    range partitions.
    """
    keys = list(partition_by)
    counts = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_rows"))
    c = F.col(measure)
    if descending:
        key = c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    else:
        key = c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    order = [F.col(k).asc_nulls_first() for k in keys] + [key]
    positioned = ordered_positions(counts, order, weight="_rows")
    if not keys:
        return positioned.select(
            measure,
            (F.col(BEFORE) + 1).cast("bigint").alias("rank"),
            (F.col(POS) + 1).cast("bigint").alias("dense_rank"),
            F.col(TOTAL).cast("bigint").alias("rows"),
            "_rows",
        )
    starts = positioned.groupBy(*keys).agg(
        F.min(POS).alias("_pos0"), F.min(BEFORE).alias("_before0"), F.sum("_rows").alias("_group_rows")
    )
    joined = _null_safe_join(positioned, starts, keys)
    return joined.select(
        *keys,
        measure,
        (F.col(BEFORE) - F.col("_before0") + 1).cast("bigint").alias("rank"),
        (F.col(POS) - F.col("_pos0") + 1).cast("bigint").alias("dense_rank"),
        F.col("_group_rows").cast("bigint").alias("rows"),
        "_rows",
    )


def with_value_ranks(
    df: DataFrame,
    measure: str,
    descending: bool = True,
    nulls_last: bool = True,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """``df`` with ``rank``, ``dense_rank`` and ``rows`` of its ``measure`` value attached.

    The input is computed once, into a checkpoint that both the ranking and the join read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    ranks = value_ranks(df, measure, descending, nulls_last, partition_by)
    return join_values(df, ranks, [*partition_by, measure]).drop("_rows")


def percent_rank(rank: Column | str, rows: Column | str, scale: int = 1) -> Column:
    """``scale * (rank - 1) / (rows - 1)`` as a double; 0 when there is a single row."""
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(rows) if isinstance(rows, str) else rows
    numerator = ((r - 1) * scale).cast("double")
    return F.when(n > 1, numerator / (n - 1).cast("double")).otherwise(F.lit(0.0))
