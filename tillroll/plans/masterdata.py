"""Merging duplicate customer records into master records.

Customer ids that share an e-mail, or a name and birth date, are one person
(:func:`tillroll.plans.customers.customer_identity_groups`). Each group keeps one
record under its smallest id, and the sales of all its ids move to that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.plans.customers import customer_identity_groups
from tillroll.plans.loads import write_table
from tillroll.sources.tables import RetailTables

ADDRESS = ("address", "city", "state", "pincode")
#: Most id changes that are sent to every task; more are joined by a shuffle.
FEW_CHANGES = 1_000_000


def customer_id_mapping(t: RetailTables) -> DataFrame:
    """``(old_customer_id, customer_id)`` for every customer id, changed or not."""
    return customer_identity_groups(t).select(
        F.col("customer_id").alias("old_customer_id"), F.col("group_id").alias("customer_id")
    )


def merged_customers(customers: DataFrame, mapping: DataFrame) -> DataFrame:
    """One record per master id, each value from the smallest id that has one.

    Street, city, state and postcode come together from the smallest id with any of
    them, so that no address is put together from two.
    """
    rows = customers.withColumnRenamed("customer_id", "old_customer_id").join(mapping, "old_customer_id")
    others = [c for c in S.RAW_SCHEMAS[S.CUSTOMER_DIM].fieldNames() if c not in ("customer_id", *ADDRESS)]

    def smallest(present: F.Column, *columns: str) -> F.Column:
        return F.min(F.when(present, F.struct("old_customer_id", *columns)))

    has_address = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(True)) for c in ADDRESS], F.lit(False))
    merged = rows.groupBy("customer_id").agg(
        *[smallest(F.col(c).isNotNull(), c).getField(c).alias(c) for c in others],
        smallest(has_address, *ADDRESS).alias("_address"),
        F.count(F.lit(1)).alias("merged_ids"),
    )
    values = [F.col(f"_address.{c}").alias(c) if c in ADDRESS else F.col(c) for c in S.RAW_SCHEMAS[S.CUSTOMER_DIM].fieldNames()]
    return merged.select(*values, "merged_ids")


def rekeyed_sales(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """``sales`` with master ids; ids without a customer record stay, and no row is lost or doubled."""
    changed = mapping.where("old_customer_id != customer_id").select(
        F.col("old_customer_id").alias("_old"), F.col("customer_id").alias("_new")
    )
    changed = changed.hint("broadcast" if changed.count() <= FEW_CHANGES else "shuffle_hash")
    joined = sales.join(changed, F.col("customer_id") == F.col("_old"), "left")
    return joined.withColumn("customer_id", F.coalesce("_new", "customer_id")).drop("_old", "_new")


def customer_master_merge(t: RetailTables, target: str) -> DataFrame:
    """Merge the customers and write the three tables of the merge under ``target``.

    ``customer_id_mapping`` leads from every old id to its master id,
    ``product_sales_fact`` holds all sales under master ids, and ``customer_master``,
    which is returned, the merged records with the number of merged ids and purchases.
    """
    mapping = write_table(customer_id_mapping(t), f"{target}/customer_id_mapping")
    sales = write_table(rekeyed_sales(t.raw_sales, mapping), f"{target}/product_sales_fact")
    purchases = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))
    masters = merged_customers(t.customers, mapping).join(purchases, "customer_id", "left")
    return write_table(masters.withColumn("purchases", F.coalesce("purchases", F.lit(0))), f"{target}/customer_master")
