"""Declared schemas and constraints of the five retail tables.

Two schemas exist per table. The *raw* schema is what the load jobs receive
(quantity is text, amount_paid a fractional double, discount a double that may
be omitted). The *conformed* schema is what reports read after loading.

The constraint tables below are the declared ones: required (NOT NULL)
columns, primary keys, foreign keys and declared string widths. Violations
are reported by :mod:`tillroll.plans.quality`; loading never drops a row for
them.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_CATEGORY = "product_category"
CUSTOMER_DIM = "customer_dim"
PRODUCT_DIM = "product_dim"
COMPLAINTS = "complaints"
SALES = "product_sales_fact"

TABLES = (PRODUCT_CATEGORY, CUSTOMER_DIM, PRODUCT_DIM, COMPLAINTS, SALES)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    PRODUCT_CATEGORY: _struct(
        ("category_id", T.IntegerType()),
        ("category_name", T.StringType()),
        ("category_description", T.StringType()),
        ("return_exchange_days", T.IntegerType()),
    ),
    CUSTOMER_DIM: _struct(
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("email", T.StringType()),
        ("birthdate", T.DateType()),
        ("address", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("pincode", T.IntegerType()),
        ("customer_since", T.IntegerType()),
        ("channel", T.StringType()),
        ("reg_date", T.DateType()),
    ),
    PRODUCT_DIM: _struct(
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("product_description", T.StringType()),
        ("price", T.LongType()),
        ("discount", T.DoubleType()),
        ("in_inventory", T.DateType()),
        ("category_id", T.IntegerType()),
        ("return_or_exchange", T.StringType()),
    ),
    COMPLAINTS: _struct(
        ("complaint_id", T.StringType()),
        ("complaint_name", T.StringType()),
        ("complaint_description", T.StringType()),
        ("complaint_date", T.DateType()),
        ("customer_comments", T.StringType()),
        ("resolved", T.StringType()),
    ),
    SALES: _struct(
        ("product_id", T.StringType()),
        ("customer_id", T.LongType()),
        ("quantity", T.StringType()),
        ("amount_paid", T.DoubleType()),
        ("purchase_date", T.DateType()),
        ("complaint_id", T.StringType()),
        ("cust_usage", T.StringType()),
        ("loaded_at", T.TimestampType()),
    ),
}

# Conformed schemas differ from the raw ones only where loading converts a value.
CONFORMED_SCHEMAS: dict[str, T.StructType] = dict(RAW_SCHEMAS)
CONFORMED_SCHEMAS[PRODUCT_DIM] = _struct(
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("product_description", T.StringType()),
    ("price", T.LongType()),
    ("discount", T.DecimalType(5, 4)),
    ("in_inventory", T.DateType()),
    ("category_id", T.IntegerType()),
    ("return_or_exchange", T.StringType()),
)
CONFORMED_SCHEMAS[SALES] = _struct(
    ("product_id", T.StringType()),
    ("customer_id", T.LongType()),
    ("quantity", T.DoubleType()),
    ("amount_paid", T.LongType()),
    ("purchase_date", T.DateType()),
    ("complaint_id", T.StringType()),
    ("cust_usage", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

# Declared NOT NULL columns, per table, in declaration order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    CUSTOMER_DIM: ("customer_id", "customer_name", "email"),
    PRODUCT_CATEGORY: ("category_id", "category_name", "return_exchange_days"),
    PRODUCT_DIM: ("product_id", "product_name", "price", "in_inventory", "category_id"),
    COMPLAINTS: ("complaint_id", "complaint_name", "complaint_date"),
    SALES: ("product_id", "customer_id", "amount_paid", "purchase_date", "cust_usage"),
}

# Declared primary keys. The sales fact has none.
PRIMARY_KEYS: dict[str, str] = {
    CUSTOMER_DIM: "customer_id",
    PRODUCT_CATEGORY: "category_id",
    PRODUCT_DIM: "product_id",
    COMPLAINTS: "complaint_id",
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    (SALES, "customer_id", CUSTOMER_DIM, "customer_id"),
    (SALES, "product_id", PRODUCT_DIM, "product_id"),
    (SALES, "complaint_id", COMPLAINTS, "complaint_id"),
    (PRODUCT_DIM, "category_id", PRODUCT_CATEGORY, "category_id"),
)

# Declared string widths in characters (the varchar lengths of the schema).
DECLARED_WIDTHS: dict[str, tuple[tuple[str, int], ...]] = {
    CUSTOMER_DIM: (
        ("customer_name", 128),
        ("email", 128),
        ("address", 256),
        ("city", 64),
        ("state", 64),
        ("channel", 16),
    ),
    PRODUCT_CATEGORY: (("category_name", 128), ("category_description", 1024)),
    PRODUCT_DIM: (("product_id", 128), ("product_name", 128), ("return_or_exchange", 16)),
    COMPLAINTS: (("complaint_id", 128), ("complaint_name", 256), ("resolved", 16)),
    SALES: (("product_id", 128), ("complaint_id", 16), ("cust_usage", 16)),
}
