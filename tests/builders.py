"""Build small retail tables from Python rows for edge-case tests.

Rows are dicts; missing columns are null. The people, products and
complaints used by the tests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.sources.tables import RetailTables

D = dt.date


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = S.RAW_SCHEMAS[name]

    def value(field, v):
        if v is not None and isinstance(field.dataType, T.DoubleType):
            return float(v)
        return v

    data = [tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def retail(
    spark: SparkSession,
    categories: list[dict] | None = None,
    customers: list[dict] | None = None,
    products: list[dict] | None = None,
    complaints: list[dict] | None = None,
    sales: list[dict] | None = None,
) -> RetailTables:
    return RetailTables(
        table(spark, S.PRODUCT_CATEGORY, categories or []),
        table(spark, S.CUSTOMER_DIM, customers or []),
        table(spark, S.PRODUCT_DIM, products or []),
        table(spark, S.COMPLAINTS, complaints or []),
        table(spark, S.SALES, sales or []),
    )


def sale(customer_id: int, amount: float | None, day: dt.date = D(2023, 1, 2), **extra) -> dict:
    row = {
        "product_id": "P1",
        "customer_id": customer_id,
        "quantity": "1",
        "amount_paid": amount,
        "purchase_date": day,
        "cust_usage": "Household",
        "loaded_at": dt.datetime.combine(day, dt.time(20, 0), tzinfo=dt.timezone.utc),
    }
    row.update(extra)
    return row


def customer(customer_id: int, name: str, **extra) -> dict:
    row = {"customer_id": customer_id, "customer_name": name, "email": f"c{customer_id}@example.com"}
    row.update(extra)
    return row
