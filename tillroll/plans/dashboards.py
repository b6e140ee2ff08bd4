"""Tables behind dashboards: the cube of sales totals."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import RetailTables

CUBE = ("purchase_year", "category_name", "state", "cust_usage")


def sales_cube(t: RetailTables) -> DataFrame:
    """Purchases, exact buyers and amount for every combination of year, category, state and usage.

    One row per combination that has sales, for each of the 16 subsets of the four
    dimensions. ``grouped_by`` names the subset; dimensions outside it are null.

    Sales are read once and shrink to one row per customer, year, category and usage.
    These rows are gathered per customer, and each customer gives every combination of
    values once, so that counting them counts distinct buyers. What is gathered is at most
    one row for each year, category and usage, however much a customer buys. A customer
    has one state, so counts over several states are plain sums. Rows carry a number for
    the category's name, which is looked up for the finished totals.
    """
    sales = t.sales.select("customer_id", "product_id", F.year("purchase_date").alias("purchase_year"), "cust_usage", "amount_paid")
    number = F.dense_rank().over(Window.orderBy("category_name"))
    categories = t.categories.select(
        "category_id", "category_name", F.when(F.col("category_name").isNotNull(), number).alias("category")
    )
    inner = ["purchase_year", "category", "cust_usage"]
    cells = (
        sales.join(t.products.select("product_id", "category_id").hint("shuffle_hash"), "product_id", "left")
        .join(F.broadcast(categories.drop("category_name")), "category_id", "left")
        .groupBy("customer_id", *inner)
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount_paid").alias("amount"))
    )
    customers = cells.groupBy("customer_id").agg(F.collect_list(F.struct(*inner, "purchases", "amount")).alias("cells"))
    customers = customers.join(t.customers.select("customer_id", "state").hint("shuffle_hash"), "customer_id", "left")

    subsets = [s for n in range(len(inner) + 1) for s in combinations(inner, n)]
    types = {c: cells.schema[c].dataType for c in inner}

    def combination(row: Column, subset: tuple[str, ...]) -> list[Column]:
        """The values of a row for the dimensions in ``subset``, null for the others, and which these are."""
        values = [(row[c] if c in subset else F.lit(None).cast(types[c])).alias(c) for c in inner]
        return [*values, *[F.lit(c in subset).alias(f"_by_{c}") for c in inner]]

    keys = inner + [f"_by_{c}" for c in inner]
    everything = F.transform("cells", lambda x: F.struct(*combination(x, subsets[-1]), x["purchases"].alias("purchases"), x["amount"].alias("amount")))
    none = [F.lit(0).cast("bigint").alias("purchases"), F.lit(None).cast("bigint").alias("amount")]

    def distinct(subset: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("cells", lambda x: F.struct(*combination(x, subset), *none)))

    totals = (
        customers.select("customer_id", "state", F.inline(F.flatten(F.array(everything, *map(distinct, subsets[:-1])))))
        .groupBy("state", *keys)
        .agg(F.count("customer_id").alias("buyers"), F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount"))
    )
    # Purchases and amounts of the smaller subsets are sums over the rows of the largest.
    row = F.struct(*inner, "purchases", "amount")
    own = F.struct(*keys, "buyers", "purchases", "amount")
    sums = [F.struct(*combination(row, s), F.lit(0).cast("bigint").alias("buyers"), "purchases", "amount") for s in subsets[:-1]]
    complete = reduce(and_, [F.col(f"_by_{c}") for c in inner])
    totals = totals.select("state", F.inline(F.when(complete, F.array(own, *sums)).otherwise(F.array(own))))
    cube = totals.groupingSets([["state", *keys], keys], "state", *keys).agg(
        (F.grouping("state") == 0).alias("_by_state"),
        F.sum("purchases").alias("purchases"),
        F.sum("buyers").alias("buyers"),
        F.sum("amount").alias("total_amount"),
    )
    names = categories.select("category", "category_name").dropDuplicates(["category"])
    grouped = zip(("purchase_year", "category", "state", "cust_usage"), CUBE, strict=True)
    return cube.join(F.broadcast(names), "category", "left").select(
        F.concat_ws(",", *[F.when(F.col(f"_by_{c}"), F.lit(name)) for c, name in grouped]).alias("grouped_by"),
        *CUBE,
        "purchases",
        "buyers",
        "total_amount",
    )
