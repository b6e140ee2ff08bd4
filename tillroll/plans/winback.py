"""Which customers will buy again soon, and how much they will spend.

The forecast learns from a period whose outcome is known: what customers had bought by
its start is set against what they bought in it. The same figures, taken at a later day,
then give the forecast from that day on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import RetailTables

#: None of these grows merely because time passes, so what is learned at one day holds at a later one.
FEATURES = (
    "log_recent",
    "log_last_year",
    "log_days_since",
    "share_since",
    "log_usual_price",
    "rule_probability",
    "rule_amount",
)


def customer_periods(sales: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Per customer with a sale before ``start``: ``FEATURES`` as of that day, and the ``days`` days from it.

    ``bought`` (1 or 0) and ``amount`` tell what happened in these days. ``rule_probability``
    and ``rule_amount`` expect customers to go on at their average pace so far.
    """
    day = F.col("purchase_date")
    past, ahead = day < F.lit(start), day >= F.lit(start)
    paid = F.greatest(F.coalesce("amount_paid", F.lit(0)), F.lit(0))

    def since(n: int) -> F.Column:
        return F.log1p(F.count_if(past & (day >= F.lit(start - dt.timedelta(n)))))

    totals = sales.where(day < F.lit(start + dt.timedelta(days))).groupBy("customer_id").agg(
        F.count_if(past).alias("n"),
        F.datediff(F.lit(start), F.max(F.when(past, day))).cast("double").alias("days_since"),
        F.datediff(F.lit(start), F.min(F.when(past, day))).cast("double").alias("days_known"),
        F.sum(F.when(past, paid).otherwise(0)).alias("spent"),
        since(days).alias("log_recent"),
        since(365).alias("log_last_year"),
        F.max(ahead.cast("double")).alias("bought"),
        F.sum(F.when(ahead, paid).otherwise(0)).cast("double").alias("amount"),
    )
    periods = F.lit(float(days)) / (F.col("days_known") + days)
    return totals.where("n > 0").select(
        "customer_id",
        "bought",
        "amount",
        "log_recent",
        "log_last_year",
        F.log1p("days_since").alias("log_days_since"),
        (F.col("days_since") / F.col("days_known")).alias("share_since"),
        F.log1p(F.col("spent") / F.col("n")).alias("log_usual_price"),
        (1 - F.exp(-F.col("n") * periods)).alias("rule_probability"),
        (F.col("spent") * periods).alias("rule_amount"),
    )


def learn(known: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``buy_probability`` and ``expected_amount``, learned from ``known`` periods.

    The amount is what buyers with such a past spend, times the probability. Where nobody
    or everybody bought there is nothing to tell apart, and the average pace decides.
    """
    customers, buyers = known.agg(F.count(F.lit(1)), F.sum("bought")).first()
    if not buyers or buyers == customers:
        return lambda df: df.withColumns({"buy_probability": F.col("rule_probability"), "expected_amount": F.col("rule_amount")})
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = assembler.transform(known)
    chance = LogisticRegression(labelCol="bought", regParam=0.01, predictionCol="_bought").fit(rows)
    spending = LinearRegression(labelCol="amount", regParam=0.01, predictionCol="_spending").fit(rows.where("bought = 1"))

    def forecast(df: DataFrame) -> DataFrame:
        scored = spending.transform(chance.transform(assembler.transform(df)))
        probability = vector_to_array("probability").getItem(1)
        return scored.withColumn("buy_probability", probability).withColumn(
            "expected_amount", probability * F.greatest(F.col("_spending"), F.lit(0.0))
        )

    return forecast


def _known_period(t: RetailTables, start: dt.date, days: int) -> DataFrame:
    ensure_checkpoint_dir(t.spark)
    return customer_periods(t.sales, start, days).checkpoint()


def first_open_day(t: RetailTables) -> dt.date:
    """The day after the newest sale; today if there are none."""
    newest = t.sales.agg(F.max("purchase_date")).first()[0]
    return newest + dt.timedelta(1) if newest else dt.date.today()


def forecast_errors(t: RetailTables, as_of: dt.date | None = None, days: int = 90) -> DataFrame:
    """Errors over the last ``days`` days before ``as_of``, for the forecast and for the average pace.

    The forecast learns from the period before that one only. ``probability_error`` is the
    mean squared error of the probability, ``amount_error`` the root of that of the amount.
    """
    as_of = as_of or first_open_day(t)
    held_out = _known_period(t, as_of - dt.timedelta(days), days)
    forecast = learn(_known_period(t, as_of - dt.timedelta(2 * days), days))(held_out)

    def errors(name: str, probability: str, amount: str) -> F.Column:
        return F.struct(
            F.lit(name).alias("forecast"),
            F.count(F.lit(1)).alias("customers"),
            F.avg((F.col(probability) - F.col("bought")) ** 2).alias("probability_error"),
            F.sqrt(F.avg((F.col(amount) - F.col("amount")) ** 2)).alias("amount_error"),
        )

    both = F.array(
        errors("learned", "buy_probability", "expected_amount"), errors("average pace", "rule_probability", "rule_amount")
    )
    return forecast.agg(both.alias("found")).select(F.inline("found"))


def customer_purchase_forecast(t: RetailTables, as_of: dt.date | None = None, days: int = 90) -> DataFrame:
    """Per customer with a sale before ``as_of``, the chance that they buy in the ``days`` days from then, and the amount to expect.

    ``as_of`` is the day after the newest sale by default. Sales from ``as_of`` on have no influence.
    """
    as_of = as_of or first_open_day(t)
    forecast = learn(_known_period(t, as_of - dt.timedelta(days), days))
    now = customer_periods(t.sales.where(F.col("purchase_date") < F.lit(as_of)), as_of, days)
    return forecast(now).select("customer_id", F.round("buy_probability", 6).alias("buy_probability"), F.round("expected_amount", 2).alias("expected_amount"))
