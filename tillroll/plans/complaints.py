"""Complaint reports.

A complaint reaches a product only through a sale that cites it. Complaint-sale
pairs are formed from sales aggregated per complaint and product first, so the
joins with the complaint and product tables see one row per distinct pair.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_of_date, complaint_status, half_up_ratio, is_open, is_resolved
from tillroll.operators.ranking import POS, join_values, ordered_positions, value_ranks
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import RetailTables


def complaint_pairs(t: RetailTables) -> DataFrame:
    """Complaint-bearing sales per complaint and product, with status and category.

    Only sales whose complaint, product and category all exist take part; ``n``
    is the number of such sales (a complaint cited by several sales counts once
    per sale).
    """
    cited = (
        t.sales.where(F.col("complaint_id").isNotNull())
        .groupBy("complaint_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        cited.join(t.complaints.select("complaint_id", "resolved"), "complaint_id")
        .join(t.products.select("product_id", "category_id"), "product_id")
        .join(F.broadcast(t.categories.select("category_id", "category_name")), "category_id")
    )


def complaints_by_category(t: RetailTables) -> DataFrame:
    """Complaint-bearing sales per category and status (case variants of the two statuses merged)."""
    return (
        complaint_pairs(t)
        .groupBy("category_name", complaint_status("resolved").alias("resolved"))
        .agg(F.sum("n").cast("bigint").alias("complaint_count"))
    )


def complaints_by_type(t: RetailTables) -> DataFrame:
    """Complaints per type, cited by a sale or not."""
    return t.complaints.groupBy("complaint_name").agg(F.count(F.lit(1)).alias("complaint_count"))


def complaint_resolution_rate(t: RetailTables) -> DataFrame:
    """Resolved and unresolved shares of complaint-bearing sales per category.

    Any status other than Resolved (in any letter case), null included, counts
    as not resolved. Shares are exact fractions rounded half up to 4 places.
    """
    per_category = complaint_pairs(t).groupBy("category_name").agg(
        F.sum(F.when(is_resolved("resolved"), F.col("n")).otherwise(0)).alias("resolved_n"),
        F.sum("n").alias("all_n"),
    )
    return per_category.withColumn("open_n", F.col("all_n") - F.col("resolved_n")).select(
        "category_name",
        half_up_ratio("resolved_n", "all_n").alias("fraction_resolved"),
        half_up_ratio("open_n", "all_n").alias("fraction_not_resolved"),
    )


def open_complaint_ageing(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Every open complaint ranked within its type by days open, oldest first.

    The dense rank is computed on the distinct (type, days open) pairs -- at
    most one per calendar day per type -- and joined back, so no window holds
    all complaints of a type.
    """
    open_ = t.complaints.where(is_open("resolved")).select(
        "complaint_name",
        "complaint_id",
        F.datediff(as_of_date(as_of), F.col("complaint_date")).alias("days_elapsed"),
    )
    ages = open_.select("complaint_name", "days_elapsed").distinct()
    by_age = Window.partitionBy("complaint_name").orderBy(F.col("days_elapsed").desc())
    ranked = ages.withColumn("rank", F.dense_rank().over(by_age))
    return open_.join(ranked, ["complaint_name", "days_elapsed"]).select(
        "rank", "complaint_name", "complaint_id", "days_elapsed"
    )


def complaint_work_queue(t: RetailTables) -> DataFrame:
    """All open complaints in the order to handle them, with the customers to contact.

    The most frequent complaint type comes first (open or not, all its complaints count),
    then older complaints. Positions run from 1 without gaps or ties; they come from a
    range-partitioned scan, not from one task. Customers are those whose sales cite the
    complaint, each once; none gives an empty list.
    """
    types = t.complaints.groupBy("complaint_name").agg(F.count(F.lit(1)).alias("type_complaints"))
    opened = t.complaints.where(is_open("resolved")).select("complaint_id", "complaint_name", "complaint_date")
    queued = join_values(opened, types, ["complaint_name"], count="type_complaints")
    order = [F.col("type_complaints").desc(), F.col("complaint_name"), F.col("complaint_date"), F.col("complaint_id")]
    queued = ordered_positions(queued, order)
    contacts = (
        t.sales.where("complaint_id is not null and customer_id is not null")
        .groupBy("complaint_id")
        .agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids"))
    )
    return queued.join(contacts, "complaint_id", "left").select(
        (F.col(POS) + 1).alias("queue_position"),
        "complaint_id",
        "complaint_name",
        "complaint_date",
        "type_complaints",
        F.coalesce("customer_ids", F.array().cast("array<bigint>")).alias("customer_ids"),
    )


def complaint_response_lag(t: RetailTables) -> DataFrame:
    """Days from purchase to complaint per complaint type: count, min, max and mean."""
    cited = (
        t.sales.where(F.col("complaint_id").isNotNull())
        .groupBy("complaint_id", "purchase_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lags = cited.join(t.complaints.select("complaint_id", "complaint_name", "complaint_date"), "complaint_id")
    lags = lags.withColumn("lag", F.datediff("complaint_date", "purchase_date"))
    return lags.groupBy("complaint_name").agg(
        F.sum("n").cast("bigint").alias("pairs"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).cast("double").alias("mean_lag_days"),
    )


def return_policy_complaints(t: RetailTables) -> DataFrame:
    """Sales, complaint-bearing sales and their share per return-or-exchange policy."""
    per_product = t.sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("complaint_id").alias("c")
    )
    joined = per_product.join(t.products.select("product_id", "return_or_exchange"), "product_id")
    per_policy = joined.groupBy("return_or_exchange").agg(
        F.sum("n").cast("bigint").alias("sales_rows"), F.sum("c").cast("bigint").alias("complaint_rows")
    )
    return per_policy.withColumn("complaint_share", half_up_ratio("complaint_rows", "sales_rows"))


def complaint_spend_impact(t: RetailTables, days: int = 90) -> DataFrame:
    """What customers buy in the ``days`` days before and after a complaint, per complaint type and outcome.

    A case is a complaint and a customer whose sales cite it; cases whose periods reach
    beyond the first or last day of sales are left out. Sales that cite the complaint
    itself don't count.

    Sales are summed per customer and day, and a window over these days gives each
    complaint day both totals; the few sales citing the complaint are then taken off.
    So no sale meets every case it counts in, and a window holds at most one customer's
    days, however much they buy or complain.
    """
    ensure_checkpoint_dir(t.spark)
    totals = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount_paid"), F.lit(0)).alias("amount")]
    first, last = t.sales.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    covered = t.complaints.where(
        F.col("complaint_date").between(F.date_add(F.lit(first).cast("date"), days), F.date_sub(F.lit(last).cast("date"), days))
    )
    outcome = F.when(is_resolved("resolved"), "Resolved").when(is_open("resolved"), "Not Resolved").otherwise("Other")
    distance = F.datediff("purchase_date", "complaint_date")
    periods = {"before": distance.between(-days, -1), "after": distance.between(1, days)}
    cases = (
        t.sales.where(F.col("complaint_id").isNotNull())
        .groupBy("complaint_id", "customer_id", "purchase_date")
        .agg(*totals)
        .join(covered.select("complaint_id", "complaint_name", "complaint_date", outcome.alias("outcome")), "complaint_id")
        .groupBy("complaint_id", "complaint_name", "complaint_date", "outcome", "customer_id")
        .agg(*[F.sum(F.when(inside, F.col(c)).otherwise(0)).alias(f"own_{c}_{p}") for p, inside in periods.items() for c in ("n", "amount")])
        .checkpoint()
    )

    complained = cases.select("customer_id", "complaint_date").distinct()
    bought = t.sales.join(cases.select("customer_id").distinct().hint("shuffle_hash"), "customer_id", "left_semi")
    timeline = (
        bought.groupBy("customer_id", F.col("purchase_date").alias("day"))
        .agg(*totals)
        .withColumn("complaint_date", F.lit(None).cast("date"))
        .unionByName(complained.select("customer_id", F.col("complaint_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("amount"), "complaint_date"))
    )
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
    frames = {"before": by_day.rangeBetween(-days, -1), "after": by_day.rangeBetween(1, days)}
    around = timeline.select(
        "customer_id",
        "complaint_date",
        *[F.coalesce(F.sum(c).over(frame), F.lit(0)).alias(f"{c}_{p}") for p, frame in frames.items() for c in ("n", "amount")],
    ).where(F.col("complaint_date").isNotNull())
    return cases.join(around, ["customer_id", "complaint_date"]).groupBy("complaint_name", "outcome").agg(
        F.count(F.lit(1)).alias("cases"),
        *[F.count_if(F.col(f"n_{p}") > F.col(f"own_n_{p}")).alias(f"active_{p}") for p in periods],
        *[F.sum(F.col(f"amount_{p}") - F.col(f"own_amount_{p}")).alias(f"amount_{p}") for p in periods],
    )


def binomial_tail(trials: np.ndarray, successes: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """The probability of ``successes`` or more among ``trials`` that each succeed with probability ``rate``.

    Sums the terms on the side of ``successes`` away from the mean, where they shrink,
    until they no longer change the sum: some multiple of the square root of ``trials``.
    """
    tail = np.where((rate > 0) | (successes == 0), 1.0, 0.0)
    open_ = (successes > 0) & (rate > 0) & (rate < 1)
    n, c, p = (x[open_].astype(float) for x in (trials, successes, rate))
    above = c > n * p
    k = np.where(above, c, c - 1)
    log_choices = np.array([math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1) for a, b in zip(n, k, strict=True)])
    term = np.exp(log_choices + k * np.log(p) + (n - k) * np.log1p(-p))
    total = np.zeros(len(n))
    while (term > total * 1e-17).any():
        total += term
        term = term * np.where(above, (n - k) / (k + 1) * p / (1 - p), k / (n - k + 1) * (1 - p) / p)
        k = np.clip(k + np.where(above, 1, -1), 0, n)
    tail[open_] = np.clip(np.where(above, total, 1 - total), 0, 1)
    return tail


def product_quality_alerts(t: RetailTables, max_false: float = 0.05) -> DataFrame:
    """Sold products with the probability that chance explains their complaints, and an alert where it hardly does.

    Chance means that every purchase draws a complaint at the category's overall rate.
    Alerts are limited so that at most ``max_false`` of them are expected to be false
    (Benjamini-Hochberg); how many products have a probability of at most a given one
    comes from a distributed ranking.
    """
    ensure_checkpoint_dir(t.spark)
    per_product = t.sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.count("complaint_id").alias("complaint_purchases")
    )
    sold = per_product.join(t.products.select("product_id", "product_name", "category_id"), "product_id")
    rates = sold.groupBy(F.col("category_id").alias("_category")).agg(
        (F.sum("complaint_purchases") / F.sum("purchases")).alias("category_rate")
    )

    @F.pandas_udf("double")
    def chance(purchases: pd.Series, complaint_purchases: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series(binomial_tail(purchases.to_numpy(), complaint_purchases.to_numpy(), rate.to_numpy()))

    scored = (
        sold.join(rates, F.col("category_id").eqNullSafe(F.col("_category")))
        .withColumn("p_value", chance("purchases", "complaint_purchases", "category_rate"))
        .select("product_id", "product_name", "purchases", "complaint_purchases", "category_rate", "p_value")
        .checkpoint()
    )
    up_to = F.col("rank") - 1 + F.col("_rows")
    qualified = value_ranks(scored, "p_value", descending=False).where(F.col("p_value") * F.col("rows") / up_to <= max_false)
    limit = qualified.agg(F.max("p_value")).first()[0]
    return scored.withColumn("alert", F.lit(False) if limit is None else F.col("p_value") <= limit)
