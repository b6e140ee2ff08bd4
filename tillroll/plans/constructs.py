"""Single-construct queries over the retail tables.

Each query shows one construct the reports are built from -- a scan, a
projection, a join path, an aggregate, a window, a date or string function,
a routine -- applied to whole tables, so it can be run, timed and checked on
its own. All take ``(spark, source_dir)``; date-dependent ones use today's date.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.columns import (
    age_segment,
    age_years,
    as_of_date as report_date,
    half_up_ratio,
    is_resolved,
    long_date,
    parsed_quantity,
    sunday_week,
    utc_date,
)
from tillroll.operators.ranking import percent_rank, row_number, with_value_ranks
from tillroll.plans import catalog, loads, notices, quality, rankings
from tillroll.plans.customers import buyer_activity_by_name
from tillroll.session import absolute, default_output_dir
from tillroll.sources.tables import RetailTables


def _t(spark: SparkSession, source_dir: str) -> RetailTables:
    return RetailTables.read(spark, source_dir)


def _scratch(spark: SparkSession, source_dir: str, name: str) -> str:
    source = absolute(source_dir).rstrip("/")
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return os.path.join(default_output_dir(spark), "constructs", f"{os.path.basename(source)}-{tag}", name)


# Scans, sources, sinks and table checks
def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row and column of the five tables, with the table's name; null where a table lacks a column."""
    t = _t(spark, source_dir)
    scans = [t.raw(name).select(F.lit(name).alias("table_name"), "*") for name in S.TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def create_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the five conformed tables with their declared types; one row per table with its size."""
    t = _t(spark, source_dir)
    target = _scratch(spark, source_dir, "created")
    written = loads.load_all(t, target)
    counts = [
        written[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(written[name].columns)).alias("columns"), "rows"
        )
        for name in S.TABLES
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the sales to a table in two loads (before and from the middle arrival day) and read it back."""
    t = _t(spark, source_dir)
    target = _scratch(spark, source_dir, "appended_sales")
    raw = t.product_sales_fact
    middle = raw.agg(F.percentile_approx(utc_date("loaded_at"), 0.5)).first()[0]
    first = raw.where(utc_date("loaded_at") < F.lit(middle))
    rest = raw.where(~(utc_date("loaded_at") < F.lit(middle)))
    first.write.mode("overwrite").parquet(target)
    rest.write.mode("append").parquet(target)
    return spark.read.schema(S.RAW_SCHEMAS[S.SALES]).parquet(target)


def coerce_on_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with quantity text read as a number and amounts rounded half up to whole rupees."""
    return _t(spark, source_dir).sales


def column_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with an omitted discount given its declared default of 0."""
    return _t(spark, source_dir).products


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_violations(_t(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.primary_key_violations(_t(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_key_orphans(_t(spark, source_dir))


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.over_length_values(_t(spark, source_dir))


def create_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the age-band sales as the view AgeGroupSales and read it back by name."""
    notices.age_group_sales(_t(spark, source_dir)).createOrReplaceTempView("AgeGroupSales")
    return spark.table("AgeGroupSales")


# Projections, filters and predicates
def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _t(spark, source_dir).customers
    return c.select(F.col("customer_id").alias("id"), F.col("customer_name").alias("name"), F.col("city").alias("town"))


def project_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales column plus the Sunday-based purchase week."""
    s = _t(spark, source_dir).product_sales_fact
    return s.withColumn("purchase_week", sunday_week("purchase_date"))


def derived_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """From a subquery of purchases per usage and name, how many names bought at least twice, per usage."""
    activity = buyer_activity_by_name(_t(spark, source_dir))
    return activity.where(F.col("purchase_activity") >= 2).groupBy("cust_usage").agg(
        F.count(F.lit(1)).alias("repeat_names")
    )


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).product_sales_fact.where(F.col("cust_usage") == "Household")


def filter_greater(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).product_sales_fact.where(parsed_quantity("quantity") > 10)


def between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers aged 20 to 30 (both included) today."""
    c = _t(spark, source_dir).customers
    return c.where(age_years("birthdate").between(20, 30)).select("customer_id", "customer_name", "birthdate")


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    k = _t(spark, source_dir).complaints
    status = (
        F.when(F.lower("resolved") == "resolved", "closed")
        .when(F.lower("resolved") == "not resolved", "open")
        .when(F.col("resolved").isNotNull(), "other")
    )
    return k.select("complaint_id", status.alias("status_class"))


def arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale, the amount per unit and the amount net of a 100-rupee voucher (null stays null)."""
    s = _t(spark, source_dir).sales
    return s.select(
        "product_id",
        "customer_id",
        F.try_divide(F.col("amount_paid"), F.col("quantity")).alias("unit_amount"),
        (F.col("amount_paid") - 100).alias("after_voucher"),
    )


def text_to_number(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).product_sales_fact
    return s.select("quantity", parsed_quantity("quantity").alias("quantity_number"))


def match_ignore_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaints whose status reads 'resolved' in any letter case or accenting."""
    k = _t(spark, source_dir).complaints
    return k.where(F.collate(F.col("resolved"), "UNICODE_CI_AI") == F.lit("resolved")).select("complaint_id", "resolved")


# Joins
def join_sales_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return t.sales.select("customer_id", "product_id", "amount_paid", "purchase_date").join(
        t.customers.select("customer_id", "customer_name", "city").hint("shuffle_hash"), "customer_id"
    )


def join_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return t.products.select("product_id", "product_name", "category_id").join(
        F.broadcast(t.categories.select("category_id", "category_name")), "category_id"
    )


def join_sales_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    products = join_product_category(spark, source_dir).select("product_id", "category_name")
    return t.sales.select("product_id", "purchase_date", "cust_usage").join(products.hint("shuffle_hash"), "product_id")


def join_complaint_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    products = join_product_category(spark, source_dir).select("product_id", "category_name")
    pairs = t.sales.where(F.col("complaint_id").isNotNull()).select("complaint_id", "product_id")
    return (
        t.complaints.select("complaint_id", "complaint_name", "resolved")
        .join(pairs, "complaint_id")
        .join(products.hint("shuffle_hash"), "product_id")
        .select("complaint_id", "complaint_name", "resolved", "category_name")
    )


# Aggregations
def group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).sales.groupBy("customer_id").agg(F.sum("amount_paid").alias("total_purchase"))


def group_count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).sales.groupBy("cust_usage").agg(F.count(F.lit(1)).alias("purchases"))


def group_count_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir).sales.groupBy("customer_id").agg(
        F.count("amount_paid").alias("paid"), F.count("quantity").alias("measured")
    )


def group_multi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and amount per usage, month number and category; sales are summed per product before the join."""
    per_product = _t(spark, source_dir).sales.groupBy(
        "product_id", "cust_usage", F.month("purchase_date").alias("purchase_month")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount_paid").alias("total_amount"))
    amounts = per_product.join(join_product_category(spark, source_dir).select("product_id", "category_name"), "product_id")
    return amounts.groupBy("cust_usage", "purchase_month", "category_name").agg(
        F.sum("purchases").alias("purchases"), F.sum("total_amount").alias("total_amount")
    )


def group_having(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).sales
    return s.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases")).where(F.col("purchases") == 2)


def group_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved share of complaints per type, exact and rounded half up to 4 places."""
    k = _t(spark, source_dir).complaints
    per_type = k.groupBy("complaint_name").agg(
        F.count_if(is_resolved("resolved")).alias("resolved_n"), F.count(F.lit(1)).alias("all_n")
    )
    return per_type.select("complaint_name", half_up_ratio("resolved_n", "all_n").alias("resolved_share"))


def group_reaggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers made each number of purchases (an aggregate of an aggregate)."""
    s = _t(spark, source_dir).sales
    per_customer = s.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))
    return per_customer.groupBy("purchases").agg(F.count(F.lit(1)).alias("customers"))


# Window functions
def row_number_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customer ids numbered 1..n by total paid, largest first, ties by id."""
    totals = group_sum(spark, source_dir)
    order = [F.col("total_purchase").desc_nulls_last(), F.col("customer_id").asc()]
    return row_number(totals, order, "purchase_rank")


def dense_rank_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by price within their category, most expensive first, ties sharing a rank."""
    products = join_product_category(spark, source_dir).join(
        _t(spark, source_dir).products.select("product_id", "price"), "product_id"
    )
    ranked = with_value_ranks(products, "price", descending=True, partition_by=["category_name"])
    return ranked.select("category_name", "product_id", "price", F.col("dense_rank").cast("int").alias("price_rank"))


def dense_rank_global(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.customer_dense_rank(_t(spark, source_dir))


def percent_rank_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer's percent rank of total paid, largest first (null totals last)."""
    ranked = with_value_ranks(group_sum(spark, source_dir), "total_purchase")
    return ranked.select("customer_id", "total_purchase", percent_rank("rank", "rows").alias("percent_rank"))


def lag_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount per calendar month with the previous month that had sales (at most 12 rows per year)."""
    s = _t(spark, source_dir).sales
    monthly = s.groupBy(F.year("purchase_date").alias("y"), F.month("purchase_date").alias("m")).agg(
        F.sum("amount_paid").alias("total_amount")
    )
    return monthly.withColumn("previous_amount", F.lag("total_amount").over(Window.orderBy("y", "m")))


# Sorts and limits
def sort_multi_key(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _t(spark, source_dir).customers
    return c.select("customer_id", "state", "city", "customer_since").orderBy(
        F.col("state").asc_nulls_first(), F.col("city").asc(), F.col("customer_since").desc(), F.col("customer_id")
    )


def top_k(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    p = _t(spark, source_dir).products
    return p.select("product_id", "product_name", "price").orderBy(F.col("price").desc(), "product_id").limit(k)


def top_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most expensive products of each category, ties kept (group maximum and semi join)."""
    products = join_product_category(spark, source_dir).join(
        _t(spark, source_dir).products.select("product_id", "price"), "product_id"
    )
    top = products.groupBy("category_name").agg(F.max("price").alias("price"))
    return products.join(top, ["category_name", "price"], "left_semi").select(
        "category_name", "product_id", "product_name", "price"
    )


# Scalar functions
def str_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _t(spark, source_dir).customers
    return c.select("customer_id", F.concat("customer_name", F.lit(" <"), "email", F.lit(">")).alias("contact"))


def str_concat_ws(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _t(spark, source_dir).customers
    return c.select("customer_id", F.concat_ws(", ", "city", "state").alias("place"))


def to_string(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _t(spark, source_dir).customers
    return c.select(
        "customer_id", F.col("pincode").cast("string").alias("pincode_text"), F.col("birthdate").cast("string").alias("birthdate_text")
    )


def as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).sales
    return s.select("product_id", "customer_id", "purchase_date", F.datediff(report_date(), "purchase_date").alias("days_ago"))


def to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).sales
    return s.select("product_id", "customer_id", "loaded_at", utc_date("loaded_at").alias("load_day"))


def date_add_days(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).sales
    return s.select("product_id", "customer_id", "purchase_date", F.date_add("purchase_date", 30).alias("valid_until"))


def date_diff_days(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _t(spark, source_dir).products
    return p.select("product_id", F.datediff(report_date(), "in_inventory").alias("days_in_stock"))


def date_format_long(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).sales
    days = s.select("purchase_date").distinct()
    return days.select("purchase_date", long_date("purchase_date").alias("written"))


def date_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).sales
    return s.groupBy(F.month("purchase_date").alias("purchase_month")).agg(F.count(F.lit(1)).alias("purchases"))


def date_year(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _t(spark, source_dir).customers
    return c.groupBy(F.year("birthdate").alias("birth_year")).agg(F.count(F.lit(1)).alias("customers"))


def date_week_sunday(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).sales
    days = s.select("purchase_date").distinct()
    return days.select("purchase_date", sunday_week("purchase_date").alias("purchase_week"))


# Routines
def udf_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ages through the SQL function Get_Age."""
    t = _t(spark, source_dir)
    catalog.register_functions(spark)
    t.customers.createOrReplaceTempView("retail_customers")
    return spark.sql("SELECT customer_id, Get_Age(birthdate) AS age FROM retail_customers")


def udf_full_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-line addresses through the SQL function Full_Address_Func."""
    t = _t(spark, source_dir)
    catalog.register_functions(spark)
    t.customers.createOrReplaceTempView("retail_customers")
    return spark.sql(
        "SELECT customer_id, Full_Address_Func(address, city, state, pincode) AS full_address FROM retail_customers"
    )


def udf_age_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _t(spark, source_dir).customers
    return c.select("customer_id", age_segment(age_years("birthdate")).alias("age_segment"))


def parameterized_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table function Display_Image called with a bound parameter: the latest birth date on file."""
    t = _t(spark, source_dir)
    catalog.register_catalog(t)
    latest = t.customers.agg(F.max("birthdate")).first()[0]
    return spark.sql("SELECT * FROM Display_Image(:dob)", args={"dob": F.lit(latest)})

