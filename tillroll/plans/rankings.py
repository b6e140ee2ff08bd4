"""Customer rankings and spend segments.

Global ranks use :mod:`tillroll.operators.ranking`, which numbers rows through a
range-partitioned prefix scan instead of a window without ``PARTITION BY``
(which would move every customer into a single task).

The spend segments reproduce a quirk of the report they come from: the
percent rank is taken over totals in *descending* order, so the biggest
spenders get the smallest percentile and the label ``lowPurchase``. Pass
``ascending=True`` for labels that follow spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import percent_rank, row_number, with_value_ranks
from tillroll.plans.customers import purchase_totals
from tillroll.sources.tables import RetailTables

HOUSEHOLD = "Household"


def _totals_by_name(t: RetailTables, total: str) -> DataFrame:
    per_customer = purchase_totals(t).select("customer_id", total)
    named = per_customer.join(t.customers.select("customer_id", "customer_name"), "customer_id")
    return named.groupBy("customer_name").agg(F.sum(total).alias(total))


def customer_rank_by_amount(t: RetailTables) -> DataFrame:
    """Customer names numbered 1..n by total paid, largest first, ties by name."""
    totals = _totals_by_name(t, "total_purchase")
    order = [F.col("total_purchase").desc_nulls_last(), F.col("customer_name").asc()]
    return row_number(totals, order, "purchase_rank").select(
        "purchase_rank", "customer_name", F.col("total_purchase").cast("bigint")
    )


def customer_rank_by_quantity(t: RetailTables) -> DataFrame:
    """Customer names numbered 1..n by units bought, largest first, ties by name."""
    totals = _totals_by_name(t, "total_quantity")
    order = [F.col("total_quantity").desc_nulls_last(), F.col("customer_name").asc()]
    return row_number(totals, order, "purchase_rank").select(
        "purchase_rank", "customer_name", "total_quantity"
    )


def customer_dense_rank(t: RetailTables, usage: str | None = None) -> DataFrame:
    """Dense rank of buying customer ids by total paid, descending; null totals last.

    All sales count unless ``usage`` restricts them to one usage segment.
    """
    totals = purchase_totals(t, usage=usage).select("customer_id", "total_purchase")
    ranked = with_value_ranks(totals, "total_purchase", descending=True, nulls_last=True)
    return ranked.select(F.col("dense_rank").cast("int").alias("rank"), "customer_id", "total_purchase")


def household_customer_dense_rank(t: RetailTables) -> DataFrame:
    """Dense rank of customers by household spend only."""
    return customer_dense_rank(t, usage=HOUSEHOLD)


def segment_label(rank_pct: str, low: float, high: float) -> F.Column:
    pct = F.col(rank_pct)
    return (
        F.when(pct > high, F.lit("highPurchase"))
        .when(pct >= low, F.lit("mediumPurchase"))
        .otherwise(F.lit("lowPurchase"))
    )


def spend_segment_base(
    t: RetailTables,
    usage: str = HOUSEHOLD,
    low: float = 25,
    high: float = 75,
    ascending: bool = False,
) -> DataFrame:
    """Per customer with a sale of ``usage``: totals, percent rank x 100 and segment.

    Descending (default): the rank counts customers with a strictly larger
    total and null totals rank last. Ascending: strictly smaller, nulls first.
    """
    totals = purchase_totals(t, usage=usage).select("customer_id", "total_purchase", "total_quantity")
    ranked = with_value_ranks(totals, "total_purchase", descending=not ascending, nulls_last=not ascending)
    return ranked.withColumn("rank_pct", percent_rank("rank", "rows", scale=100)).withColumn(
        "purchase_segment", segment_label("rank_pct", low, high)
    )


def spend_segments(t: RetailTables, usage: str = HOUSEHOLD, low: float = 25, high: float = 75) -> DataFrame:
    """Household customers labelled by percent rank of spend, descending (biggest = lowPurchase)."""
    return spend_segment_base(t, usage, low, high).select(
        "customer_id", "total_purchase", "rank_pct", "purchase_segment"
    )


def spend_segments_ascending(
    t: RetailTables, usage: str = HOUSEHOLD, low: float = 25, high: float = 75
) -> DataFrame:
    """Household spend segments with the percent rank ascending (biggest = highPurchase)."""
    return spend_segment_base(t, usage, low, high, ascending=True).select(
        "customer_id", "total_purchase", "rank_pct", "purchase_segment"
    )


def segment_customer_count(t: RetailTables, usage: str = HOUSEHOLD, low: float = 25, high: float = 75) -> DataFrame:
    """Customers per spend segment; empty segments are absent."""
    return (
        spend_segment_base(t, usage, low, high)
        .groupBy("purchase_segment")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def segment_quantity(t: RetailTables, usage: str = HOUSEHOLD, low: float = 25, high: float = 75) -> DataFrame:
    """Units bought per spend segment (segments still follow amount paid)."""
    return (
        spend_segment_base(t, usage, low, high)
        .groupBy("purchase_segment")
        .agg(F.sum("total_quantity").alias("total_quantity"))
    )


def segment_amount(t: RetailTables, usage: str = HOUSEHOLD, low: float = 25, high: float = 75) -> DataFrame:
    """Amount paid per spend segment."""
    return (
        spend_segment_base(t, usage, low, high)
        .groupBy("purchase_segment")
        .agg(F.sum("total_purchase").cast("bigint").alias("total_purchase"))
    )
