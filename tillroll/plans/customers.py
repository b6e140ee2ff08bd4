"""Customer reports: loyalty lists, top spenders, repeat buyers and profiles.

Sales are aggregated per ``customer_id`` *before* they meet the customer table.
Partial aggregation runs map-side, so a buyer who makes a large share of all
purchases (an institutional account, say) adds one row per map task to the
shuffle instead of all of its sales, and the join that follows sees one row per
customer on each side. The conformed customer table is itself an aggregation
on ``customer_id``; joining on that key reuses its partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import age_years, as_of_date, full_address, long_date
from tillroll.plans.inventory import aged_products
from tillroll.plans.loads import write_table
from tillroll.sources.tables import RetailTables

COUPON_TEXT = (
    "Congratulations ",
    "! You are eligible for a coupon of 75% off upto 5000 INR to be redeemed till ",
    ". You can find that in your email.",
)


def oldest_customers(t: RetailTables, k: int = 5) -> DataFrame:
    """The ``k`` customers with the earliest joining year (tenure, not age).

    Null years come first; ties are broken by ``customer_id``. Copies of a
    customer row are collapsed on the two numeric columns only (a hash
    aggregation), the first ``k`` are taken with a distributed top-k, and only
    those ``k`` customers' names are looked up.
    """
    order = [F.col("customer_since").asc_nulls_first(), F.col("customer_id").asc()]
    first = t.customer_dim.select("customer_id", "customer_since").distinct().orderBy(*order).limit(k)
    names = t.customer_dim.select("customer_id", "customer_name").join(
        F.broadcast(first.select("customer_id")), "customer_id", "left_semi"
    ).dropDuplicates(["customer_id"])
    return first.join(names, "customer_id").select("customer_id", "customer_name", "customer_since").orderBy(*order)


def customer_totals(t: RetailTables, *keys: str, usage: str | None = None) -> DataFrame:
    """Per customer (and extra keys): sales rows, amount, quantity, complaints, first and last day."""
    sales = t.sales if usage is None else t.sales.where(F.col("cust_usage") == usage)
    return sales.groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("amount_paid").alias("paid_purchases"),
        F.sum("amount_paid").alias("total_purchase"),
        F.sum("quantity").alias("total_quantity"),
        F.count("complaint_id").alias("complaint_purchases"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )


PURCHASE_TOTALS = ("purchases", "paid_purchases", "total_purchase", "total_quantity")


def purchase_totals(t: RetailTables, by_usage: bool = False, usage: str | None = None) -> DataFrame:
    """Per customer (and usage): sales rows, those with an amount, amount and quantity.

    Read from the stored totals after :func:`store_purchase_totals`, else added up from the sales.
    """
    keys = ["customer_id", "cust_usage"] if by_usage else ["customer_id"]
    stored = t._cache.get("purchase_totals")
    if stored is None:
        return customer_totals(t, *keys[1:], usage=usage).select(*keys, *PURCHASE_TOTALS)
    totals = stored if usage is None else stored.where(F.col("cust_usage") == usage)
    if by_usage or usage is not None:
        return totals.select(*keys, *PURCHASE_TOTALS)
    return totals.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in PURCHASE_TOTALS])


def store_purchase_totals(t: RetailTables, path: str) -> None:
    """Write the totals per customer and usage to ``path``, for all later reports of ``t`` that need them."""
    t._cache["purchase_totals"] = write_table(purchase_totals(t, by_usage=True), path)


def top_customers(t: RetailTables, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest total paid, ties by name then id."""
    totals = purchase_totals(t).select("customer_id", "total_purchase")
    named = totals.join(t.customers.select("customer_id", "customer_name"), "customer_id")
    return (
        named.orderBy(
            F.col("total_purchase").desc_nulls_last(),
            F.col("customer_name").asc(),
            F.col("customer_id").asc(),
        )
        .limit(k)
        .select("customer_id", "customer_name", "total_purchase")
    )


def _purchase_counts(t: RetailTables) -> DataFrame:
    """Sales with a recorded amount, per customer and usage."""
    return purchase_totals(t, by_usage=True).select(
        "customer_id", "cust_usage", F.col("paid_purchases").alias("purchase_activity")
    )


def buyer_activity_by_name(t: RetailTables) -> DataFrame:
    """Purchases with an amount per usage and customer name; namesakes are merged."""
    named = _purchase_counts(t).join(t.customers.select("customer_id", "customer_name"), "customer_id")
    return named.groupBy("cust_usage", "customer_name").agg(
        F.sum("purchase_activity").cast("bigint").alias("purchase_activity")
    )


def repeat_buyers(t: RetailTables, purchases: int = 2) -> DataFrame:
    """Usage and customer-name groups with exactly ``purchases`` sales, namesakes merged."""
    return buyer_activity_by_name(t).where(F.col("purchase_activity") == purchases)


def repeat_buyers_by_id(t: RetailTables, purchases: int = 2) -> DataFrame:
    """Customers, kept apart by id, with exactly ``purchases`` sales in a usage."""
    counts = _purchase_counts(t).where(F.col("purchase_activity") == purchases)
    return counts.join(t.customers.select("customer_id", "customer_name"), "customer_id").select(
        "cust_usage", "customer_id", "customer_name", "purchase_activity"
    )


def repeat_buyers_max(t: RetailTables) -> DataFrame:
    """Per usage, the customer names with the most purchases; ties all kept."""
    activity = buyer_activity_by_name(t)
    most = activity.groupBy("cust_usage").agg(F.max("purchase_activity").alias("purchase_activity"))
    return activity.join(most, ["cust_usage", "purchase_activity"], "left_semi").select(
        "cust_usage", "customer_name", "purchase_activity"
    )


def coupon_messages(
    t: RetailTables,
    as_of: dt.date | str | None = None,
    purchases: int = 2,
    valid_days: int = 30,
) -> DataFrame:
    """A coupon message per repeat-buyer group, valid until ``as_of + valid_days``."""
    until = long_date(F.date_add(as_of_date(as_of), valid_days))
    opening, middle, closing = COUPON_TEXT
    message = F.concat(F.lit(opening), F.col("customer_name"), F.lit(middle), until, F.lit(closing))
    return repeat_buyers(t, purchases).select(message.alias("message"))


def category_coupon_campaign(
    t: RetailTables,
    as_of: dt.date | str | None = None,
    activity: int = 2,
    valid_days: int = 30,
    days: int = 300,
) -> DataFrame:
    """Who gets a coupon, and for which categories: those they buy from most, ties all kept.

    A customer earns a coupon with exactly ``activity`` paid sales within one usage. Beside
    each category stands its number of products in stock for more than ``days`` days, which
    the coupon may help to sell.

    Sales are read once: they shrink to one row per customer, usage and category, and a
    customer's rows (bounded by the number of categories) are judged in one place.
    """
    per_product = t.sales.groupBy("customer_id", "product_id", "cust_usage").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount_paid").alias("paid")
    )
    categories = F.broadcast(t.categories.select("category_id", "category_name"))
    known = t.products.select("product_id", "category_id").join(categories.select("category_id"), "category_id", "left_semi")
    cells = per_product.join(known, "product_id", "left").groupBy("customer_id", "cust_usage", "category_id")
    by_usage = cells.agg(F.sum("n").alias("n"), F.sum("paid").alias("paid")).groupBy("customer_id", "cust_usage").agg(
        F.sum("paid").alias("paid"), F.collect_list(F.struct("category_id", "n")).alias("cells")
    )
    buyers = by_usage.groupBy("customer_id").agg(
        F.bool_or(F.col("paid") == activity).alias("earned"), F.flatten(F.collect_list("cells")).alias("cells")
    )
    liked = (
        buyers.where("earned")
        .select("customer_id", F.inline("cells"))
        .where("category_id is not null")
        .groupBy("customer_id", "category_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("customer_id")
        .agg(F.max("n").alias("most"), F.collect_list(F.struct("category_id", "n")).alias("cells"))
        .select("customer_id", F.inline(F.filter("cells", lambda c: c["n"] == F.col("most"))))
    )
    aged = aged_products(t, as_of, days).groupBy("category_id").agg(F.count(F.lit(1)).alias("aged_products"))
    offers = categories.join(F.broadcast(aged), "category_id", "left")
    return (
        liked.join(t.customers.select("customer_id", "customer_name", "email"), "customer_id")
        .join(F.broadcast(offers), "category_id")
        .select(
            "customer_id",
            "customer_name",
            "email",
            "category_id",
            "category_name",
            F.date_add(as_of_date(as_of), valid_days).alias("valid_until"),
            F.coalesce("aged_products", F.lit(0)).alias("aged_products"),
        )
    )


def customer_ages(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Each customer's age: year of ``as_of`` minus birth year."""
    return t.customers.select("customer_id", age_years("birthdate", as_of).alias("age"))


def customer_addresses(t: RetailTables) -> DataFrame:
    """Each customer's address on one line."""
    return t.customers.select("customer_id", full_address().alias("full_address"))


def customer_360(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """One profile row per customer, buyers or not, with spend, units, dates, age and address."""
    totals = customer_totals(t)
    profile = t.customers.join(totals, "customer_id", "left")
    return profile.select(
        "customer_id",
        "customer_name",
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        "total_purchase",
        "total_quantity",
        F.coalesce(F.col("complaint_purchases"), F.lit(0)).cast("bigint").alias("complaint_purchases"),
        "first_purchase",
        "last_purchase",
        age_years("birthdate", as_of).alias("age"),
        full_address().alias("full_address"),
    )


def customer_purchase_gaps(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Per buying customer, the median number of days between consecutive purchase days.

    Several purchases on one day count as one purchase day. A customer with a
    single purchase day has no gap (null median). ``days_since_last`` is the
    distance from the last purchase day to ``as_of``; set beside the median gap
    it flags customers who are overdue, for churn alerts.

    Each customer's distinct purchase days are gathered with a map-side partial
    aggregation, so a buyer who makes a large share of all sales ships one set
    per map task, and the set is bounded by the calendar span of the data (one
    entry per day), not by the number of sales. Gaps and their median are then
    computed inside each row with array functions, after a single shuffle on
    ``customer_id``.
    """
    days = t.sales.groupBy("customer_id").agg(F.array_sort(F.collect_set("purchase_date")).alias("days"))
    gaps = days.select(
        "customer_id",
        "days",
        F.array_sort(F.expr("transform(slice(days, 2, size(days)), (d, i) -> datediff(d, days[i]))")).alias("gaps"),
    )
    m = F.size("gaps")
    half = F.floor(m / 2).cast("int")
    middle = F.try_element_at("gaps", half + 1)
    lower = F.try_element_at("gaps", half)
    median = F.when(m % 2 == 1, middle.cast("double")).when(m > 0, (lower + middle) / 2.0)
    last = F.element_at("days", -1)
    return gaps.select(
        "customer_id",
        F.size("days").cast("bigint").alias("purchase_days"),
        median.cast("double").alias("median_gap_days"),
        last.alias("last_purchase"),
        F.datediff(as_of_date(as_of), last).alias("days_since_last"),
    )


def _spend_by(t: RetailTables, *attributes: str, per_year: bool = False) -> DataFrame:
    keys = ("purchase_year",) if per_year else ()
    sales = t.sales.withColumn("purchase_year", F.year("purchase_date")) if per_year else t.sales
    per_customer = sales.groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount_paid").alias("total_amount")
    )
    joined = per_customer.join(t.customers.select("customer_id", *attributes), "customer_id")
    return joined.groupBy(*attributes, *keys).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("total_amount").cast("bigint").alias("total_amount"),
    )


def cohort_spend_by_joining_year(t: RetailTables) -> DataFrame:
    """Buyers, purchases and spend per joining-year cohort and purchase year."""
    return _spend_by(t, "customer_since", per_year=True).select(
        "customer_since", "purchase_year", "buyers", "purchases", "total_amount"
    )


def channel_spend(t: RetailTables) -> DataFrame:
    """Buyers, purchases and spend per registration channel."""
    return _spend_by(t, "channel").select("channel", "buyers", "purchases", "total_amount")


def state_city_sales(t: RetailTables) -> DataFrame:
    """Buyers, purchases and spend per state and city of the customer."""
    return _spend_by(t, "state", "city").select("state", "city", "buyers", "purchases", "total_amount")


def identity_keys(t: RetailTables) -> DataFrame:
    """Attribute values that tie customer ids together: a normalised e-mail, or name and birth date.

    E-mails are compared trimmed and lower-cased; names exactly. A null e-mail,
    name or birth date ties nothing.
    """
    email = F.lower(F.trim(F.col("email")))
    by_email = t.customers.where(email.isNotNull()).select(
        "customer_id", F.concat(F.lit("email:"), email).alias("key")
    )
    by_person = t.customers.where(F.col("customer_name").isNotNull() & F.col("birthdate").isNotNull()).select(
        "customer_id",
        F.concat(F.lit("person:"), F.col("birthdate").cast("string"), F.lit(":"), F.col("customer_name")).alias("key"),
    )
    return by_email.unionByName(by_person)


def customer_identity_groups(t: RetailTables) -> DataFrame:
    """Groups of customer ids that are probably one person, with group id and size.

    Ids sharing a normalised e-mail, or the same name and birth date, are
    linked; groups are the connected components of those links. ``group_id`` is
    the smallest id in the group.
    """
    from tillroll.operators.components import connected_components

    ids = t.customers.select("customer_id")
    groups = connected_components(ids, identity_keys(t), entity="customer_id", key="key")
    groups = groups.withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
