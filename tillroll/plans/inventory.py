"""Inventory, product and category reports.

The category table is a fixed lookup of a few dozen rows, so it is broadcast.
Sales meet the product table only after they are aggregated per product (and
whatever other key a report needs): the staple products that make up a large
share of all sales then cost one row per map task in the shuffle, not one per
sale. "Top within a group" is computed as a group maximum followed by a semi
join, not as a window over the group, because a category can hold a large
share of all products.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_of_date
from tillroll.operators.ranking import BEFORE, TOTAL, join_values, ordered_positions
from tillroll.operators.replicate import expand_counts
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import RetailTables


def _categories(t: RetailTables) -> DataFrame:
    return F.broadcast(t.categories.select("category_id", "category_name"))


def aged_products(t: RetailTables, as_of: dt.date | str | None = None, days: int = 300) -> DataFrame:
    """Products in stock for more than ``days`` whole days at ``as_of``.

    Written as a comparison with a cutoff date so the filter reaches the parquet
    reader; a ``datediff`` test would not be pushed down.
    """
    cutoff = F.date_sub(as_of_date(as_of), days)
    return t.products.where(F.col("in_inventory") < cutoff)


def aged_stock_by_category(t: RetailTables, as_of: dt.date | str | None = None, days: int = 300) -> DataFrame:
    """Per category: products stocked more than ``days`` ago and the sum of their unit prices."""
    aged = aged_products(t, as_of, days).join(_categories(t), "category_id")
    return aged.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("product_count"), F.sum("price").cast("bigint").alias("stock_price")
    )


def aged_stock_by_policy(t: RetailTables, as_of: dt.date | str | None = None, days: int = 300) -> DataFrame:
    """Aged stock per category and return-or-exchange policy (a null policy is its own group)."""
    aged = aged_products(t, as_of, days).join(_categories(t), "category_id")
    return aged.groupBy("category_name", "return_or_exchange").agg(
        F.count(F.lit(1)).alias("product_count"), F.sum("price").cast("bigint").alias("stock_price")
    )


def monthly_category_demand(t: RetailTables, by_year: bool = False) -> DataFrame:
    """Sales rows per calendar month, usage and category.

    Month numbers merge years unless ``by_year`` adds ``purchase_year`` to the key.
    """
    periods = {"purchase_month": F.month("purchase_date")}
    if by_year:
        periods = {"purchase_year": F.year("purchase_date"), **periods}
    per_product = (
        t.sales.withColumns(periods)
        .groupBy("product_id", *periods, "cust_usage")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_product.join(t.products.select("product_id", "category_id"), "product_id").join(
        _categories(t), "category_id"
    )
    return joined.groupBy(*periods, "cust_usage", "category_name").agg(
        F.sum("n").cast("bigint").alias("purchase_frequency")
    )


def _sold_products_with_category(t: RetailTables) -> DataFrame:
    sold = t.sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    return (
        sold.join(t.products.select("product_id", "product_name", "price", "category_id"), "product_id")
        .join(_categories(t), "category_id")
    )


def priciest_sold_products(t: RetailTables) -> DataFrame:
    """Per category, every sold product priced at the highest price among its sold products."""
    sold = _sold_products_with_category(t)
    top = sold.groupBy("category_name").agg(F.max("price").alias("price"))
    return sold.join(top, ["category_name", "price"], "left_semi")


def priciest_sold_per_category(t: RetailTables) -> DataFrame:
    """The top-priced sold products of each category, one row per sale of them.

    Each leading product's row is repeated once per sale by
    :func:`~tillroll.operators.replicate.expand_counts`, which spreads a leader
    sold very often over many tasks; the sales themselves are never joined.
    """
    leaders = priciest_sold_products(t).select(
        F.lit(1).alias("rank"), "category_name", "product_name", "price", "sales"
    )
    return expand_counts(leaders, "sales")


def priciest_sold_per_category_distinct(t: RetailTables) -> DataFrame:
    """The top-priced sold products of each category, each product once."""
    return priciest_sold_products(t).select(
        F.lit(1).alias("rank"), "category_name", "product_id", "product_name", "price"
    )


def oldest_stock_per_category(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Per category, the products in stock longest, sold or not; ties all kept."""
    products = t.products.select("product_name", "in_inventory", "category_id").join(
        _categories(t), "category_id"
    )
    earliest = products.groupBy("category_name").agg(F.min("in_inventory").alias("in_inventory"))
    oldest = products.join(earliest, ["category_name", "in_inventory"], "left_semi")
    return oldest.select(
        F.lit(1).alias("rank"),
        "category_name",
        "product_name",
        F.datediff(as_of_date(as_of), F.col("in_inventory")).alias("days_elapsed"),
    )


def unsold_aged_stock(t: RetailTables, as_of: dt.date | str | None = None, days: int = 300) -> DataFrame:
    """Products stocked more than ``days`` ago that no sale cites."""
    sold = t.sales.select("product_id").distinct()
    unsold = aged_products(t, as_of, days).join(sold, "product_id", "left_anti")
    return unsold.join(_categories(t), "category_id", "left").select(
        "product_id",
        "product_name",
        "category_name",
        "price",
        F.datediff(as_of_date(as_of), F.col("in_inventory")).alias("days_elapsed"),
    )


def product_totals(t: RetailTables) -> DataFrame:
    """Per sold product: sales rows, units, amount, complaint rows, first and last sale."""
    return t.sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("amount_paid").alias("total_amount"),
        F.count("complaint_id").alias("complaint_rows"),
        F.min("purchase_date").alias("first_sale"),
        F.max("purchase_date").alias("last_sale"),
    )


def product_sales_summary(t: RetailTables) -> DataFrame:
    """Sales, units, revenue and complaints of every catalogue product, sold or not."""
    joined = t.products.select("product_id", "product_name").join(product_totals(t), "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        F.coalesce(F.col("sales_rows"), F.lit(0)).cast("bigint").alias("sales_rows"),
        "total_quantity",
        "total_amount",
        F.coalesce(F.col("complaint_rows"), F.lit(0)).cast("bigint").alias("complaint_rows"),
        "first_sale",
        "last_sale",
    )


def product_abc_classes(t: RetailTables, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Every catalogue product with its class by share of revenue: A, B or C.

    ``share_before`` is the part of all revenue made by products that sell for strictly
    more. Products with a share below ``a_share`` are A, below ``b_share`` B, the rest C;
    products without revenue have share 1. Equal totals share a class, and the limits are
    compared with the exact fraction.

    The running sum goes over the distinct totals, in a range-partitioned scan.
    """
    ensure_checkpoint_dir(t.spark)
    amounts = t.sales.groupBy("product_id").agg(F.sum("amount_paid").alias("amount"))
    totals = (
        t.products.select("product_id", "product_name")
        .join(amounts, "product_id", "left")
        .select("product_id", "product_name", F.coalesce("amount", F.lit(0)).alias("total_amount"))
        .checkpoint()
    )
    earning = totals.where("total_amount > 0")
    values = earning.groupBy("total_amount").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_amount").alias("_amount")
    )
    values = ordered_positions(values, [F.col("total_amount").desc()], weight="_amount")
    before, everything = F.col(BEFORE).cast("decimal(20,0)"), F.col(TOTAL).cast("decimal(20,0)")

    def below(share: float) -> F.Column:
        return before < everything * F.lit(Decimal(str(share)))

    values = values.select(
        "total_amount",
        "_rows",
        (F.col(BEFORE) / F.col(TOTAL)).alias("share_before"),
        F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("abc_class"),
    )
    # Without revenue, share_before is 1, which only a limit above 1 would let in.
    least = "A" if a_share > 1 else "B" if b_share > 1 else "C"
    idle = totals.where("total_amount <= 0").withColumns({"share_before": F.lit(1.0), "abc_class": F.lit(least)})
    return join_values(earning, values, ["total_amount"]).drop("_rows").unionByName(idle).select(
        "product_id", "product_name", "total_amount", "share_before", "abc_class"
    )


def product_specifications(t: RetailTables) -> DataFrame:
    """One row per filled line of each product's description, split at the first colon.

    Lines end with a line feed, or a carriage return and a line feed, and are counted from
    1 with blank ones included. A line without a colon is all value. Names and values lose
    spaces and tabs at their ends and are null when nothing is left.
    """
    blanks = F.lit(" 	")
    lines = t.product_dim.select(
        "product_id", F.posexplode(F.split("product_description", "\r?\n")).alias("line", "text")
    ).where(F.trim("text", blanks) != "")
    colon = F.instr("text", ":")

    def part(text: F.Column) -> F.Column:
        return F.nullif(F.trim(text, blanks), F.lit(""))

    return lines.select(
        "product_id",
        (F.col("line") + 1).alias("line_number"),
        F.when(colon > 0, part(F.substring("text", F.lit(1), colon - 1))).alias("spec_name"),
        part(F.substring("text", colon + 1, F.length("text"))).alias("spec_value"),
    )


def category_scorecard(t: RetailTables) -> DataFrame:
    """Per category, sold or not: catalogue size, sales rows, units, revenue and complaint rows."""
    catalogue = t.products.groupBy("category_id").agg(F.count(F.lit(1)).alias("product_count"))
    sold = (
        product_totals(t)
        .join(t.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("complaint_rows").alias("complaint_rows"),
        )
    )
    card = (
        t.categories.select("category_id", "category_name")
        .join(catalogue, "category_id", "left")
        .join(sold, "category_id", "left")
    )
    return card.select(
        "category_id",
        "category_name",
        F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
        F.coalesce(F.col("sales_rows"), F.lit(0)).cast("bigint").alias("sales_rows"),
        F.col("total_amount").cast("bigint").alias("total_amount"),
        "total_quantity",
        F.coalesce(F.col("complaint_rows"), F.lit(0)).cast("bigint").alias("complaint_rows"),
    )


def customer_favourite_category(t: RetailTables) -> DataFrame:
    """For each buying customer, the categories bought most often; ties all kept.

    Sales are first counted per customer and product, so a customer who buys
    the same product many times adds one row per map task; only then do they
    meet the product and category tables. Counts per customer and category
    name are gathered into one list per customer (at most one entry per
    category, however many purchases the customer makes), and the entries
    equal to the customer's largest count are kept, so no join back is needed.
    """
    per_product = t.sales.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        per_product.join(t.products.select("product_id", "category_id"), "product_id")
        .join(_categories(t), "category_id")
        .groupBy("customer_id", "category_name")
        .agg(F.sum("n").cast("bigint").alias("purchases"))
    )
    per_customer = counts.groupBy("customer_id").agg(
        F.collect_list(F.struct("category_name", "purchases")).alias("_counts"),
        F.max("purchases").alias("_top"),
    )
    best = per_customer.select(
        "customer_id", F.inline(F.filter("_counts", lambda c: c["purchases"] == F.col("_top")))
    )
    return best.select("customer_id", "category_name", "purchases")


def category_pair_affinity(t: RetailTables) -> DataFrame:
    """Customers buying from both categories of each pair of categories.

    Sales are first reduced to distinct (customer, product) pairs, which then
    meet the product and category tables. Each customer's set of category
    names (bounded by the number of categories, and deduplicated map-side by
    the partial aggregation) is collapsed into a count per distinct set; pairs
    are expanded once per distinct set rather than once per customer, then
    summed.
    """
    pairs_bought = t.sales.select("customer_id", "product_id").distinct()
    bought = pairs_bought.join(t.products.select("product_id", "category_id"), "product_id").join(
        _categories(t), "category_id"
    )
    baskets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("category_name")).alias("basket"))
    shapes = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = F.expr(
        "flatten(transform(basket, (a, i) -> "
        "transform(slice(basket, i + 2, size(basket)), b -> named_struct('a', a, 'b', b))))"
    )
    exploded = shapes.select(F.explode(pairs).alias("pair"), "buyers")
    return exploded.groupBy(
        F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b")
    ).agg(F.sum("buyers").cast("bigint").alias("buyers"))


def return_window_exposure(t: RetailTables) -> DataFrame:
    """Per calendar day, the sales still inside their return or exchange window and their value.

    A sale can be returned from its purchase day through ``return_exchange_days``
    days later (its category's window; 0 means the purchase day only). Sales of
    unknown products or categories drop out; null amounts add no value.

    Sales are aggregated per purchase day and window length, and each such row
    emits a +count on the purchase day and a -count on the day after the window
    closes. The changes are summed per day, and running totals over the change
    days are spread over the days until the next change. The work after the
    first aggregation is bounded by the number of calendar days.
    """
    windows = F.broadcast(t.categories.select("category_id", "return_exchange_days"))
    per_day = (
        t.sales.groupBy("product_id", "purchase_date")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount_paid"), F.lit(0)).alias("amount"))
        .join(t.products.select("product_id", "category_id"), "product_id")
        .join(windows, "category_id")
        .groupBy("purchase_date", "return_exchange_days")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    )
    events = F.array(
        F.struct(F.col("purchase_date").alias("day"), F.col("n"), F.col("amount")),
        F.struct(
            F.date_add("purchase_date", F.col("return_exchange_days") + 1).alias("day"),
            (-F.col("n")).alias("n"),
            (-F.col("amount")).alias("amount"),
        ),
    )
    changes = (
        per_day.select(F.inline(events))
        .groupBy("day")
        .agg(F.sum("n").alias("dn"), F.sum("amount").alias("da"))
    )
    ordered = Window.orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    spans = changes.select(
        "day",
        F.lead("day").over(ordered).alias("next_day"),
        F.sum("dn").over(running).cast("bigint").alias("open_sales"),
        F.sum("da").over(running).cast("bigint").alias("open_amount"),
    ).where(F.col("open_sales") > 0)
    return spans.select(
        F.explode(F.sequence("day", F.date_sub(F.coalesce("next_day", F.date_add("day", 1)), 1))).alias(
            "exposure_date"
        ),
        "open_sales",
        "open_amount",
    )
