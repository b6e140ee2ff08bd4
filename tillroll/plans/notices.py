"""Age-band sales and customer notices (delivery delays, delay images).

Notices are one row per qualifying sale, but their text depends only on the
customer. Qualifying sales are therefore counted per customer (a partial
aggregation, so a buyer with a large share of all sales costs one row per map
task), joined one-to-one with the customer table, and each customer's notice
is then repeated once per sale with :func:`~tillroll.operators.replicate.expand_counts`,
which spreads the copies of a very frequent buyer over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    age_segment,
    age_years,
    as_of_date,
    delay_image as delay_image_label,
    full_address,
)
from tillroll.operators.replicate import expand_counts
from tillroll.plans.customers import purchase_totals
from tillroll.sources.tables import RetailTables

OPEN_QUOTE = "“"
CLOSE_QUOTE = "”"
DELAY_TEXT = (
    "Sorry, the order delivery to your ",
    " is delayed by ",
    " days. Its expected\nto arrive on ",
)


def age_group_sales(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Total paid per usage and customer age band (age taken at ``as_of``; a null band is kept)."""
    per_customer = purchase_totals(t, by_usage=True).select("customer_id", "cust_usage", "total_purchase")
    joined = per_customer.join(t.customers.select("customer_id", "birthdate"), "customer_id")
    band = age_segment(age_years("birthdate", as_of))
    return joined.groupBy("cust_usage", band.alias("age_segment")).agg(
        F.sum("total_purchase").cast("bigint").alias("total_amount")
    )


def delay_message(as_of_day: F.Column, delay_days: int = 2) -> F.Column:
    """The delivery-delay notice for the customer address columns in scope."""
    opening, middle, closing = DELAY_TEXT
    arrival = F.date_add(as_of_day, delay_days).cast("string")
    return F.concat(
        F.lit(OPEN_QUOTE + opening),
        full_address(),
        F.lit(middle + str(delay_days) + closing),
        arrival,
        F.lit(CLOSE_QUOTE),
    )


def bulk_sales(sales: DataFrame, threshold: float = 10, inclusive: bool = False) -> DataFrame:
    """Sales whose readable quantity is above (or, inclusive, at least) ``threshold``."""
    q = F.col("quantity")
    return sales.where(q >= threshold if inclusive else q > threshold)


def bulk_order_messages(
    t: RetailTables,
    as_of: dt.date | str | None = None,
    threshold: float = 10,
    delay_days: int = 2,
    inclusive: bool = False,
) -> DataFrame:
    """A delivery-delay notice per bulk sale (quantity above ``threshold``)."""
    per_customer = bulk_sales(t.sales, threshold, inclusive).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales")
    )
    addresses = t.customers.select("customer_id", "address", "city", "state", "pincode")
    notices = per_customer.join(addresses, "customer_id").select(
        delay_message(as_of_date(as_of), delay_days).alias("message"), "sales"
    )
    return expand_counts(notices, "sales")


def bulk_order_messages_inclusive(
    t: RetailTables, as_of: dt.date | str | None = None, threshold: float = 10, delay_days: int = 2
) -> DataFrame:
    """Delay notices for sales of at least ``threshold`` units."""
    return bulk_order_messages(t, as_of, threshold, delay_days, inclusive=True)


def delay_image(
    t: RetailTables,
    as_of: dt.date | str | None = None,
    birthdate: dt.date | str | None = None,
    min_quantity: float | None = None,
) -> DataFrame:
    """Per sale to customers born on ``birthdate`` (all customers if None), the delay image.

    The image follows the customer's age band: Puppy for 10-19 and over 60, a
    warehouse person for 20-30 and a moving truck for 30-60; no band, no image.
    With ``min_quantity``, only bulk sales (readable quantity at least that
    many units) get an image.
    """
    customers = t.customers.select("customer_id", "birthdate")
    if birthdate is not None:
        day = dt.date.fromisoformat(birthdate) if isinstance(birthdate, str) else birthdate
        customers = customers.where(F.col("birthdate") == F.lit(day))
    band = age_segment(age_years("birthdate", as_of))
    if min_quantity is None:
        per_customer = purchase_totals(t).select("customer_id", F.col("purchases").alias("sales"))
    else:
        sales = bulk_sales(t.sales, min_quantity, inclusive=True)
        per_customer = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"))
    labelled = (
        per_customer.join(customers, "customer_id")
        .select("customer_id", band.alias("age_segment"), "sales")
        .withColumn("image", delay_image_label("age_segment"))
    )
    return expand_counts(labelled.select("customer_id", "age_segment", "image", "sales"), "sales")
