"""Copies of the sales for people outside the company.

Buyers are shown under a code, and with so much of their place and age that at least
``k`` buyers share what is shown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import age_segment, age_years
from tillroll.operators.ranking import join_values
from tillroll.plans.loads import write_table
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import RetailTables

SHOWN = ("state", "city", "age_segment")


def buyer_code(customer_id: str, secret: str) -> F.Column:
    """A code for a customer id that can't be found again, or checked by trial, without ``secret``."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), F.col(customer_id).cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def shown_buyers(t: RetailTables, as_of: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """Every buyer with the place and age that may be shown of them.

    Buyers whose state, city and age band are shared by ``k`` or more keep all three. The
    others are grouped by state and age band, and those still left by state. The groups are
    settled on their counts alone, a table of places and age bands that is stored once;
    buyers then look up their group, and large groups are looked up without a shuffle.
    """
    ensure_checkpoint_dir(t.spark)
    known = t.customers.select("customer_id", "state", "city", age_segment(age_years("birthdate", as_of)).alias("age_segment"))
    buyers = t.sales.select("customer_id").distinct().join(known, "customer_id", "left").checkpoint()
    groups = buyers.groupBy(*SHOWN).agg(F.count(F.lit(1)).alias("_rows"))

    def left_over(*keys: str) -> F.Column:
        return F.sum(F.when(F.col("_settled").isNull(), F.col("_rows"))).over(Window.partitionBy(*keys))

    groups = groups.withColumn("_settled", F.when(F.col("_rows") >= k, 3))
    for kept, keys in ((2, ("state", "age_segment")), (1, ("state",))):
        groups = groups.withColumn("_left", left_over(*keys)).withColumn(
            "_settled", F.coalesce("_settled", F.when(F.col("_left") >= k, kept))
        )
    found = join_values(buyers, groups.drop("_left").checkpoint(), SHOWN)
    least = {"state": 1, "city": 3, "age_segment": 2}
    return found.select("customer_id", *[F.when(F.col("_settled") >= n, F.col(c)).alias(c) for c, n in least.items()])


def exposed_groups(export: DataFrame, k: int) -> DataFrame:
    """Combinations of place and age in ``export`` that fewer than ``k`` buyers share."""
    shown = export.where(F.coalesce(*SHOWN).isNotNull()).select("buyer", *SHOWN).distinct()
    return shown.groupBy(*SHOWN).agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") < k)


def anonymous_sales_export(
    t: RetailTables, target: str, secret: str, as_of: dt.date | str | None = None, k: int = 10
) -> DataFrame:
    """Write all sales under buyer codes to ``target`` and return the written rows.

    Codes are the same in every export made with the same ``secret``. The written table is
    checked: a combination of place and age shared by fewer than ``k`` buyers is an error.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    buyers = shown_buyers(t, as_of, k).withColumn("buyer", buyer_code("customer_id", secret))
    sales = t.sales.join(buyers.hint("shuffle_hash"), "customer_id", "left").select(
        "buyer",
        *SHOWN,
        "product_id",
        "cust_usage",
        F.trunc("purchase_date", "month").alias("purchase_month"),
        "quantity",
        "amount_paid",
    )
    written = write_table(sales, target)
    exposed = exposed_groups(written, k).count()
    if exposed:
        raise ValueError(f"{exposed} combinations of place and age in {target} cover fewer than {k} buyers")
    return written
