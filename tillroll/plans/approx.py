"""Approximate reports for dashboards over very large tables.

These trade a bounded error for avoiding a global sort or an exact distinct
shuffle: Greenwald-Khanna style quantile summaries (``percentile_approx``) for
spend quantiles and percent ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import sunday_week
from tillroll.plans.rankings import HOUSEHOLD, segment_label
from tillroll.sources.tables import RetailTables

DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_weekly_distinct_customers(t: RetailTables) -> DataFrame:
    """Distinct buyers per year and Sunday-based week.

    Counted exactly: repeated buyers of a week collapse before the shuffle, which
    costs less than a sketch and a recount of the small groups.
    """
    return t.sales.groupBy(
        F.year("purchase_date").alias("purchase_year"), sunday_week("purchase_date").alias("purchase_week")
    ).agg(F.count_distinct("customer_id").alias("approx_customers"))


def _customer_spend(t: RetailTables, usage: str | None = None) -> DataFrame:
    sales = t.sales if usage is None else t.sales.where(F.col("cust_usage") == usage)
    return sales.groupBy("customer_id").agg(F.sum("amount_paid").alias("total_purchase"))


def approx_customer_spend_quantiles(
    t: RetailTables, quantiles: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of total spend per customer (null totals left out).

    Each returned total is an actual customer total whose rank is within about
    ``n / accuracy`` of the requested position.
    """
    totals = _customer_spend(t).where(F.col("total_purchase").isNotNull())
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = totals.agg(F.percentile_approx("total_purchase", probs, accuracy).alias("values"))
    pairs = sketch.select(F.explode(F.arrays_zip(probs.alias("quantile"), F.col("values").alias("v"))).alias("p"))
    return pairs.select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.v").cast("bigint").alias("total_purchase"),
    )


def approx_top_products_by_units(t: RetailTables, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units bought.

    One scan with map-side partial sums per product, then a distributed top-k
    (each task keeps its best ``k``); the units reported are exact.
    """
    units = t.sales.groupBy("product_id").agg(F.sum("quantity").alias("approx_units"))
    return (
        units.where(F.col("approx_units").isNotNull())
        .orderBy(F.col("approx_units").desc(), F.col("product_id").asc())
        .limit(k)
    )


def approx_spend_segments(
    t: RetailTables,
    usage: str = HOUSEHOLD,
    low: float = 25,
    high: float = 75,
    buckets: int = 1000,
    accuracy: int = 10_000,
) -> DataFrame:
    """Spend segments from an approximate descending percent rank.

    A quantile summary of the customer totals (``buckets`` + 1 quantiles, one
    aggregation pass) gives, for every total, the approximate share of totals
    at or below it; a binary-search bucketing then maps each customer to that
    share without any sort. The error in ``rank_pct`` is about
    ``100 * (1 / buckets + 1 / accuracy)`` points. Null totals rank last, exactly.
    """
    totals = _customer_spend(t, usage)
    probs = [i / buckets for i in range(buckets + 1)]
    summary = totals.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("total_purchase").alias("m"),
        F.percentile_approx("total_purchase", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
    ).first()
    n, m, values = summary["n"], summary["m"], summary["q"] or []
    # Largest probability reached by each distinct quantile value.
    reach: dict[float, float] = {}
    for p, v in zip(probs, values, strict=False):
        reach[float(v)] = p
    edges = sorted(reach)
    share_at_or_below = [0.0] + [reach[v] for v in edges]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *edges, float("inf")] if edges else [float("-inf"), float("inf")],
        inputCol="_total",
        outputCol="_bucket",
        handleInvalid="keep",
    )
    shares = F.array(*[F.lit(s) for s in share_at_or_below])
    with_bucket = bucketizer.transform(
        totals.withColumn("_total", F.coalesce(F.col("total_purchase").cast("double"), F.lit(0.0)))
    )
    greater = F.when(
        F.col("total_purchase").isNull(), F.lit(float(m))
    ).otherwise(F.lit(float(m)) * (1 - F.element_at(shares, F.col("_bucket").cast("int") + 1)))
    pct = F.lit(0.0) if n <= 1 else F.lit(100.0) * greater / F.lit(float(n - 1))
    return (
        with_bucket.withColumn("rank_pct", pct)
        .withColumn("purchase_segment", segment_label("rank_pct", low, high))
        .select("customer_id", "total_purchase", "rank_pct", "purchase_segment")
    )
