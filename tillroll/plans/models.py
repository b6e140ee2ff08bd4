"""Model-based reports: behaviour segments, complaint resolution and sales forecasts.

Models are trained with Spark ML, so fitting is distributed over the same
partitions as the data; features are built with DataFrame aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_of_date, complaint_status
from tillroll.plans.customers import customer_totals
from tillroll.sources.tables import RetailTables

SEGMENT_FEATURES = ("log_spend", "log_purchases", "log_units", "recency_days")


def customer_features(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Per known buying customer: spend, purchase count, units and days since the last purchase."""
    totals = customer_totals(t).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return totals.select(
        "customer_id",
        F.coalesce(F.col("total_purchase"), F.lit(0)).alias("total_purchase"),
        F.col("purchases"),
        F.coalesce(F.col("total_quantity"), F.lit(0.0)).alias("total_quantity"),
        F.datediff(as_of_date(as_of), F.col("last_purchase")).alias("recency_days"),
    ).withColumns(
        {
            "log_spend": F.log1p(F.greatest(F.col("total_purchase"), F.lit(0)).cast("double")),
            "log_purchases": F.log1p(F.col("purchases").cast("double")),
            "log_units": F.log1p(F.greatest(F.col("total_quantity"), F.lit(0.0))),
        }
    )


def customer_kmeans_segments(
    t: RetailTables, k: int = 4, seed: int = 42, as_of: dt.date | str | None = None
) -> DataFrame:
    """Cluster buying customers by spend, frequency, units and recency (k-means on scaled features).

    Returns the customer's segment (0..k-1), its distance-free features and the
    segment's size, so segments can be described without another pass.
    """
    features = customer_features(t, as_of)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    scored = model.transform(features).select(
        "customer_id", "segment", "total_purchase", "purchases", "total_quantity", "recency_days"
    )
    return scored.withColumn("segment", F.col("segment").cast("int"))


def complaint_features(t: RetailTables) -> DataFrame:
    """One row per complaint and sale that cites it; a complaint that no sale cites has one row too.

    ``cited`` tells the two apart; what only a sale can tell is then ``none`` or 0.
    """
    cited = (
        t.sales.where(F.col("complaint_id").isNotNull())
        .join(t.products.select("product_id", "price", "category_id"), "product_id", "left")
        .join(t.categories.select("category_id", "category_name"), "category_id", "left")
        .withColumn("cited", F.lit(1.0))
    )
    pairs = t.complaints.select("complaint_id", "complaint_name", "complaint_date", "resolved").join(
        cited, "complaint_id", "left"
    )
    none, zero = F.lit("none"), F.lit(0.0)
    return pairs.select(
        "complaint_id",
        "complaint_name",
        F.coalesce("category_name", none).alias("category_name"),
        F.coalesce("cust_usage", none).alias("cust_usage"),
        complaint_status("resolved").alias("status"),
        F.log1p(F.greatest(F.coalesce(F.col("amount_paid"), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        F.coalesce(F.col("quantity"), zero).alias("quantity"),
        F.coalesce(F.log1p(F.col("price").cast("double")), zero).alias("log_price"),
        F.coalesce(F.datediff("complaint_date", "purchase_date").cast("double"), zero).alias("lag_days"),
        F.coalesce(F.month("complaint_date").cast("double"), zero).alias("complaint_month"),
        F.coalesce("cited", zero).alias("cited"),
    )


def complaint_resolution_pipeline() -> Pipeline:
    categorical = ["complaint_name", "category_name", "cust_usage"]
    indexed = [f"{c}_index" for c in categorical]
    encoded = [f"{c}_vector" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(
                inputCols=[*encoded, "log_amount", "quantity", "log_price", "lag_days", "complaint_month", "cited"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def labelled_complaints(features: DataFrame) -> DataFrame:
    """Pairs whose complaint is Resolved (label 1) or Not Resolved (label 0)."""
    return features.where(F.col("status").isin("Resolved", "Not Resolved")).withColumn(
        "label", (F.col("status") == "Resolved").cast("double")
    )


def complaint_resolution_model(t: RetailTables) -> DataFrame:
    """Probability that each still-open complaint will be resolved.

    Trained (logistic regression) on complaint-sale pairs whose complaint is
    Resolved or Not Resolved; applied to complaints with any other status
    (Pending, null). A complaint cited by several sales gets the mean of its
    pairs' probabilities.
    """
    features = complaint_features(t)
    model = complaint_resolution_pipeline().fit(labelled_complaints(features))
    open_ = features.where(~F.coalesce(F.col("status").isin("Resolved", "Not Resolved"), F.lit(False)))
    scored = model.transform(open_).withColumn("p", vector_to_array("probability").getItem(1))
    return scored.groupBy("complaint_id", "complaint_name", "status").agg(
        F.avg("p").alias("resolve_probability")
    ).withColumn("predicted_resolved", F.col("resolve_probability") >= 0.5)


def weekly_usage_totals(t: RetailTables) -> DataFrame:
    """Amount paid per usage and week (weeks start on Sunday), zero for weeks without sales."""
    week_start = F.date_sub(F.col("purchase_date"), F.dayofweek("purchase_date") - 1)
    weekly = t.sales.groupBy("cust_usage", week_start.alias("week_start")).agg(
        F.coalesce(F.sum("amount_paid"), F.lit(0)).alias("amount")
    )
    span = weekly.groupBy("cust_usage").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    calendar = span.select(
        "cust_usage", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    return calendar.join(weekly, ["cust_usage", "week_start"], "left").select(
        "cust_usage", "week_start", F.coalesce(F.col("amount"), F.lit(0)).cast("double").alias("amount")
    )


def seasonal_forecast(history: DataFrame, horizon: int = 8, season: int = 52, recent: int = 8) -> DataFrame:
    """Forecast per usage: last year's same week scaled by this year's recent trend.

    ``forecast(w) = amount(w - season weeks) * growth`` where growth is the
    ratio of the last ``recent`` weeks to the same weeks a season earlier;
    without a full season of history, the mean of the last ``recent`` weeks.
    The history has one row per usage and week, so the work is bounded by the
    calendar.
    """
    last = history.groupBy("cust_usage").agg(
        F.max("week_start").alias("last_week"), F.min("week_start").alias("first_week")
    )
    h = history.join(last, "cust_usage").withColumn(
        "age", (F.datediff("last_week", "week_start") / 7).cast("int")
    )
    stats = h.groupBy("cust_usage", "last_week", "first_week").agg(
        F.sum(F.when(F.col("age") < recent, F.col("amount"))).alias("recent_sum"),
        F.sum(F.when((F.col("age") >= season) & (F.col("age") < season + recent), F.col("amount"))).alias("year_ago_sum"),
        F.avg(F.when(F.col("age") < recent, F.col("amount"))).alias("recent_mean"),
    )
    future = stats.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("week_start", F.date_add("last_week", F.col("horizon") * 7))
    same_week = history.select(
        "cust_usage", F.date_add("week_start", season * 7).alias("week_start"), F.col("amount").alias("seasonal")
    )
    growth = F.when(F.col("year_ago_sum") > 0, F.col("recent_sum") / F.col("year_ago_sum"))
    forecast = future.join(same_week, ["cust_usage", "week_start"], "left").withColumn(
        "forecast_amount",
        F.when(F.col("seasonal").isNotNull() & growth.isNotNull(), F.col("seasonal") * growth).otherwise(
            F.col("recent_mean")
        ),
    )
    return forecast.select("cust_usage", "week_start", F.col("horizon").cast("int"), "forecast_amount")


def weekly_sales_forecast(t: RetailTables, horizon: int = 8) -> DataFrame:
    """Forecast total amount paid per usage for the ``horizon`` weeks after the last full week.

    A last week that the sales do not cover to its Saturday is left out of the
    history and forecast instead.
    """
    last = t.sales.agg(F.max("purchase_date")).first()[0]
    full = weekly_usage_totals(t).where(F.date_add("week_start", 6) <= F.lit(last).cast("date"))
    return seasonal_forecast(full, horizon=horizon)
