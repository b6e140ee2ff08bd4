"""Time trends: weekly change, rolling totals and feed lateness.

Week numbers are Sunday-based (days before the year's first Sunday are week
0). Sales are reduced to one row per period by a partial aggregation first; the
window that compares each period with the previous one then runs over at most
54 rows per year, which is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import sunday_week, utc_date
from tillroll.sources.tables import RetailTables

LATE_AFTER_DAYS = 2


def _with_previous(periods: DataFrame, keys: list[str], value: str, prev: str, change: str) -> DataFrame:
    order = Window.orderBy(*keys)
    return periods.withColumn(prev, F.lag(value).over(order)).withColumn(
        change, (F.col(value) - F.col(prev)).cast("bigint")
    )


def weekly_sales_change(t: RetailTables, by_year: bool = False) -> DataFrame:
    """Total paid per week number and its change from the previous week with sales.

    Years merge on the week number unless ``by_year`` keeps them apart.
    """
    keys = ["purchase_year", "purchase_week"] if by_year else ["purchase_week"]
    cols = {"purchase_week": sunday_week("purchase_date")}
    if by_year:
        cols = {"purchase_year": F.year("purchase_date"), **cols}
    weekly = (
        t.sales.withColumns(cols)
        .groupBy(*keys)
        .agg(F.sum("amount_paid").cast("bigint").alias("total_amount"))
    )
    return _with_previous(weekly, keys, "total_amount", "total_amount_last_week", "change_in_sales")


def weekly_customer_change(t: RetailTables, distinct: bool = False) -> DataFrame:
    """Sales rows (or distinct buying customers) per week number and the change from the previous week."""
    measure = F.count_distinct("customer_id") if distinct else F.count(F.lit(1))
    weekly = (
        t.sales.withColumn("purchase_week", sunday_week("purchase_date"))
        .groupBy("purchase_week")
        .agg(measure.cast("bigint").alias("customer_count"))
    )
    return _with_previous(
        weekly, ["purchase_week"], "customer_count", "customer_count_last_week", "change_in_customers"
    )


def weekly_distinct_customer_change(t: RetailTables) -> DataFrame:
    """Distinct buying customers per week number and the change from the previous week."""
    return weekly_customer_change(t, distinct=True)


def rolling_four_week_sales(t: RetailTables, days: int = 28) -> DataFrame:
    """Amount paid per day with sales and its trailing ``days``-day total (calendar days)."""
    daily = t.sales.groupBy("purchase_date").agg(
        F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("bigint").alias("day_amount")
    )
    trailing = Window.orderBy(F.unix_date("purchase_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trailing_28d_amount", F.sum("day_amount").over(trailing).cast("bigint"))


def late_arrival_report(t: RetailTables, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, late rows and the longest delay per purchase month.

    The delay is the UTC calendar date of ``loaded_at`` minus the purchase date.
    """
    delay = F.datediff(utc_date("loaded_at"), F.col("purchase_date"))
    return (
        t.sales.withColumns(
            {
                "purchase_year": F.year("purchase_date"),
                "purchase_month": F.month("purchase_date"),
                "delay_days": delay,
            }
        )
        .groupBy("purchase_year", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )


def closed_month_restatement(t: RetailTables, close_days: int = 7) -> DataFrame:
    """Each month's sales as known when its books closed, beside what is known now.

    Books close ``close_days`` days after the midnight (UTC) that ends the month. Sales that
    arrived later are in the present figures only.
    """
    month = F.trunc("purchase_date", "month")
    closes = (F.unix_date(F.add_months(month, 1)) + close_days).cast("bigint") * 86_400_000_000
    known = F.unix_micros("loaded_at") < closes
    months = t.sales.groupBy(month.alias("purchase_month")).agg(
        F.count_if(known).alias("purchases_at_close"),
        F.coalesce(F.sum(F.when(known, F.col("amount_paid"))), F.lit(0)).alias("amount_at_close"),
        F.count(F.lit(1)).alias("purchases_now"),
        F.coalesce(F.sum("amount_paid"), F.lit(0)).alias("amount_now"),
    )
    return months.withColumn("restated_amount", F.col("amount_now") - F.col("amount_at_close"))


def sales_change_drivers(t: RetailTables) -> DataFrame:
    """Each category's change in sales from the year before, split by what drove it.

    Products sold in both years give a volume effect (units at the earlier price) and a
    price effect (the later units at the change in price); the others are new or dropped.
    Sales without a usable quantity can't be split and make up ``other_change``. Products
    of unknown categories form one category without id and name.

    Sales are summed per product and year first. Each such row then stands for its own year
    and for the "year before" of the next one, so no join of the years is needed.
    """
    measured = F.coalesce(F.col("amount_paid").isNotNull() & (F.col("quantity") > 0), F.lit(False))
    amount, units, other = (F.when(measured, F.col("amount_paid")), F.when(measured, F.col("quantity")), F.when(~measured, F.col("amount_paid")))
    yearly = t.sales.groupBy("product_id", F.year("purchase_date").alias("year")).agg(
        F.struct(F.sum(amount).alias("amount"), F.sum(units).alias("units"), F.coalesce(F.sum(other), F.lit(0)).alias("other")).alias("sold")
    )
    nothing = F.lit(None).cast(yearly.schema["sold"].dataType)
    roles = F.array(
        F.struct(F.col("year").alias("purchase_year"), F.col("sold").alias("now"), nothing.alias("before")),
        F.struct((F.col("year") + 1).alias("purchase_year"), nothing.alias("now"), F.col("sold").alias("before")),
    )
    compared = (
        yearly.select("product_id", F.inline(roles))
        .groupBy("product_id", "purchase_year")
        .agg(F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"))
    )

    a1, u1, a0, u0 = (F.col(c) for c in ("now.amount", "now.units", "before.amount", "before.units"))
    both = a1.isNotNull() & a0.isNotNull()
    other_change = F.coalesce("now.other", F.lit(0)) - F.coalesce("before.other", F.lit(0))
    drivers = {
        "volume_effect": F.when(both, (u1 - u0) * a0 / u0),
        "price_effect": F.when(both, a1 - u1 * a0 / u0),
        "new_products": F.when(a0.isNull(), a1),
        "dropped_products": F.when(a1.isNull(), -a0),
        "other_change": other_change,
        "total_change": F.coalesce(a1, F.lit(0)) - F.coalesce(a0, F.lit(0)) + other_change,
    }
    categories = F.broadcast(t.categories.select("category_id", "category_name"))
    known = t.products.select("product_id", "category_id").join(categories, "category_id")
    per_category = (
        compared.join(known, "product_id", "left")
        .groupBy("purchase_year", "category_id", "category_name")
        .agg(
            *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in drivers.items()],
            F.max(F.col("now").isNotNull()).alias("_now"),
            F.max(F.col("before").isNotNull()).alias("_before"),
        )
    )
    same_year = Window.partitionBy("purchase_year")
    in_both = per_category.withColumn("_both", F.max("_now").over(same_year) & F.max("_before").over(same_year))
    return in_both.where("_both").select("purchase_year", "category_id", "category_name", *drivers)
