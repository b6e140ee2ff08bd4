"""The daily job: load and validate all tables, compute every report, write each one.

1. The four constraint audits of the raw tables are written as tables.
2. The five tables are conformed and written (:mod:`tillroll.plans.loads`),
   each with its constraint report, which is taken from the written audits.
3. The reports run at one pinned ``as_of`` against the *written* conformed
   tables, so they share one consistent snapshot and do not redo the
   conforming work. Reports built on another report read that report's written
   table (coupons from repeat buyers, segment totals from the segment table)
   instead of recomputing it. Reports on each customer's totals share one
   written table of them.

Every table is written with ``overwrite``: rerunning after a failure replaces
what an earlier attempt wrote and never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.columns import long_date
from tillroll.plans import complaints, customers, inventory, loads, notices, quality, rankings, trends
from tillroll.plans.customers import COUPON_TEXT
from tillroll.sources.tables import RetailTables

# Reports computed from the tables, with the report date where they use one.
REPORTS: dict[str, Callable[[RetailTables, dt.date], DataFrame]] = {
    "oldest_customers": lambda t, d: customers.oldest_customers(t),
    "top_customers": lambda t, d: customers.top_customers(t),
    "repeat_buyers": lambda t, d: customers.repeat_buyers(t),
    "aged_stock_by_category": lambda t, d: inventory.aged_stock_by_category(t, d),
    "aged_stock_by_policy": lambda t, d: inventory.aged_stock_by_policy(t, d),
    "monthly_category_demand": lambda t, d: inventory.monthly_category_demand(t),
    "complaints_by_category": lambda t, d: complaints.complaints_by_category(t),
    "complaints_by_type": lambda t, d: complaints.complaints_by_type(t),
    "complaint_resolution_rate": lambda t, d: complaints.complaint_resolution_rate(t),
    "customer_rank_by_amount": lambda t, d: rankings.customer_rank_by_amount(t),
    "customer_rank_by_quantity": lambda t, d: rankings.customer_rank_by_quantity(t),
    "priciest_sold_per_category": lambda t, d: inventory.priciest_sold_per_category(t),
    "oldest_stock_per_category": lambda t, d: inventory.oldest_stock_per_category(t, d),
    "open_complaint_ageing": lambda t, d: complaints.open_complaint_ageing(t, d),
    "weekly_sales_change": lambda t, d: trends.weekly_sales_change(t),
    "weekly_customer_change": lambda t, d: trends.weekly_customer_change(t),
    "customer_dense_rank": lambda t, d: rankings.customer_dense_rank(t),
    "customer_ages": lambda t, d: customers.customer_ages(t, d),
    "customer_addresses": lambda t, d: customers.customer_addresses(t),
    "age_group_sales": lambda t, d: notices.age_group_sales(t, d),
    "bulk_order_messages": lambda t, d: notices.bulk_order_messages(t, d),
    "delay_image": lambda t, d: notices.delay_image(t, d),
}

SEGMENT_BASE = "spend_segment_base"


def _coupons(repeat: DataFrame, as_of: dt.date) -> DataFrame:
    opening, middle, closing = COUPON_TEXT
    until = long_date(F.date_add(F.lit(as_of), 30))
    return repeat.select(
        F.concat(F.lit(opening), F.col("customer_name"), F.lit(middle), until, F.lit(closing)).alias("message")
    )


# Reports computed from another report's written table.
DERIVED: dict[str, tuple[str, Callable[[DataFrame, dt.date], DataFrame]]] = {
    "coupon_messages": ("repeat_buyers", _coupons),
    "spend_segments": (
        SEGMENT_BASE,
        lambda b, d: b.select("customer_id", "total_purchase", "rank_pct", "purchase_segment"),
    ),
    "segment_customer_count": (
        SEGMENT_BASE,
        lambda b, d: b.groupBy("purchase_segment").agg(F.count(F.lit(1)).alias("customer_count")),
    ),
    "segment_quantity": (
        SEGMENT_BASE,
        lambda b, d: b.groupBy("purchase_segment").agg(F.sum("total_quantity").alias("total_quantity")),
    ),
    "segment_amount": (
        SEGMENT_BASE,
        lambda b, d: b.groupBy("purchase_segment").agg(F.sum("total_purchase").cast("bigint").alias("total_purchase")),
    ),
}


def conformed_tables(written: dict[str, DataFrame]) -> RetailTables:
    """A table bundle whose conformed views are the written conformed tables."""
    t = RetailTables(*(written[name] for name in S.TABLES))
    t._cache.update(
        customers=written[S.CUSTOMER_DIM], products=written[S.PRODUCT_DIM], sales=written[S.SALES]
    )
    return t


def daily_report_refresh(t: RetailTables, target_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Run the whole daily job into ``target_dir``; one row per written report with its row count."""
    spark = t.spark
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    tables_dir = os.path.join(target_dir, "conformed")
    reports_dir = os.path.join(target_dir, "reports")
    counts: list[tuple[str, int]] = []

    def write(name: str, df: DataFrame) -> DataFrame:
        table = loads.write_table(df, os.path.join(reports_dir, name))
        counts.append((name, table.count()))
        return table

    # The raw tables are audited (the conformed customers have no repeated keys left).
    audits = {name: write(name, audit(t)) for name, audit in quality.AUDITS.items()}
    written = loads.load_all(t, tables_dir, audits)
    snapshot = conformed_tables(written)
    snapshot.customer_dim, snapshot.product_dim, snapshot.product_sales_fact = (
        t.customer_dim,
        t.product_dim,
        t.product_sales_fact,
    )

    customers.store_purchase_totals(snapshot, os.path.join(target_dir, "intermediate", "purchase_totals"))
    produced: dict[str, DataFrame] = {}
    for name, report in REPORTS.items():
        produced[name] = write(name, report(snapshot, as_of))
    base = loads.write_table(
        rankings.spend_segment_base(snapshot), os.path.join(target_dir, "intermediate", SEGMENT_BASE)
    )
    produced[SEGMENT_BASE] = base
    for name, (parent, derive) in DERIVED.items():
        write(name, derive(produced[parent], as_of))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")
