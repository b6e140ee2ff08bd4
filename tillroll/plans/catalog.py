"""Publish reports and routines to Spark SQL under their familiar names.

* Views ``AgeGroupSales`` and ``Bulk_Order_Message``: temporary views over
  the age-band sales and bulk-order notices.
* Scalar functions ``Get_Age(birthdate)`` and ``Full_Address_Func(address,
  city, state, pincode)``: SQL functions, so Catalyst inlines them like any
  other expression (no Python).
* Table function ``Display_Image(birthdate)``: the delay images of sales to
  customers born that day (all customers when the argument is null).

The table function reads the conformed sales and customers through the
temporary views ``retail_sales`` and ``retail_customers``, which are registered
too. SQL names are case-insensitive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import AGE_BANDS, DELAY_IMAGES, OLDEST_BAND
from tillroll.plans import notices
from tillroll.sources.tables import RetailTables

OBJECTS = (
    ("AgeGroupSales", "view"),
    ("Bulk_Order_Message", "view"),
    ("Get_Age", "function"),
    ("Full_Address_Func", "function"),
    ("Display_Image", "table function"),
)


def _as_of_sql(as_of: dt.date | str | None) -> str:
    if as_of is None:
        return "current_date()"
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return f"DATE'{day.isoformat()}'"


def _band_sql(age: str) -> str:
    branches = " ".join(f"WHEN {age} BETWEEN {lo} AND {hi} THEN '{name}'" for lo, hi, name in AGE_BANDS)
    return f"CASE {branches} WHEN {age} > {AGE_BANDS[-1][1]} THEN '{OLDEST_BAND}' END"


def _image_sql(band: str) -> str:
    branches = " ".join(f"WHEN '{b}' THEN '{img}'" for b, img in DELAY_IMAGES.items())
    return f"CASE {band} {branches} END"


def register_functions(spark: SparkSession, as_of: dt.date | str | None = None) -> None:
    """Register ``Get_Age`` and ``Full_Address_Func`` as SQL functions."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION Get_Age(birthdate DATE) RETURNS INT "
        f"RETURN CAST(year({_as_of_sql(as_of)}) - year(birthdate) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION "
        "Full_Address_Func(address STRING, city STRING, state STRING, pincode INT) RETURNS STRING "
        "RETURN concat_ws(', ', address, city, state, CAST(pincode AS STRING))"
    )


def register_catalog(t: RetailTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Register the views, functions and table function; return one row per object."""
    spark = t.spark
    t.sales.createOrReplaceTempView("retail_sales")
    t.customers.createOrReplaceTempView("retail_customers")
    notices.age_group_sales(t, as_of).createOrReplaceTempView("AgeGroupSales")
    notices.bulk_order_messages(t, as_of).createOrReplaceTempView("Bulk_Order_Message")
    register_functions(spark, as_of)
    band = _band_sql("Get_Age(c.birthdate)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION Display_Image(dob DATE) "
        "RETURNS TABLE (customer_id BIGINT, age_segment STRING, image STRING) RETURN "
        f"SELECT customer_id, age_segment, {_image_sql('age_segment')} AS image FROM ("
        f"SELECT s.customer_id, {band} AS age_segment "
        "FROM retail_sales s JOIN retail_customers c ON s.customer_id = c.customer_id "
        "WHERE dob IS NULL OR c.birthdate = dob)"
    )
    return spark.createDataFrame(list(OBJECTS), "object_name string, object_type string")
