"""The five retail tables as one bundle, raw and conformed.

Raw tables are read with their declared schema (no inference). The conformed
views are what the reports read:

* ``customers``: one row per ``customer_id``. Re-sent batches deliver identical
  copies of a customer row; they are collapsed by an aggregation on the key,
  so the result is hash-partitioned by ``customer_id`` and a later join on that
  key reuses the partitioning.
* ``products``: an omitted discount takes the declared default 0; other
  discounts keep their fraction as ``decimal(5,4)``.
* ``sales``: every row kept (identical rows are separate purchases); quantity
  text becomes a number or null and the amount paid is rounded half up.

All of these are lazy projections over the parquet scan, so Catalyst still
prunes columns and pushes filters into the reader.

Reports that join single sales with another table ask for a ``shuffle_hash`` join. It
keeps the other table's part in memory and passes the sales by; a sort would hold all
sales of a frequent customer or product in one task.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions.columns import parsed_quantity, rounded_amount


def table_path(source_dir: str, table: str) -> str:
    """Location of one table under a folder that holds ``<table>.parquet`` files."""
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one table as received, with its declared raw schema."""
    return spark.read.schema(S.RAW_SCHEMAS[table]).parquet(table_path(source_dir, table))


def conform_customers(customer_dim: DataFrame) -> DataFrame:
    """One row per customer id; copies of a customer row are identical, so any copy serves."""
    return customer_dim.dropDuplicates(["customer_id"])


def conform_products(product_dim: DataFrame) -> DataFrame:
    """Apply the declared default discount of 0 and keep fractions as decimal(5,4)."""
    discount = F.coalesce(F.col("discount").cast("decimal(5,4)"), F.lit(0).cast("decimal(5,4)"))
    return product_dim.withColumn("discount", discount)


def conform_sales(sales: DataFrame) -> DataFrame:
    """Quantity text to a number (null if malformed) and amount rounded half up; rows kept."""
    return sales.withColumns(
        {"quantity": parsed_quantity("quantity"), "amount_paid": rounded_amount("amount_paid")}
    )


def with_collation(df: DataFrame, collation: str) -> DataFrame:
    """Every string column compared, grouped and sorted under ``collation``.

    With ``UNICODE_CI_AI``, values that differ only in case or accents are
    equal. Grouping on a collated string uses a sort aggregation instead of a
    hash aggregation, so this is an opt-in for data whose labels are not
    spelled consistently.
    """
    return df.select(
        *[
            F.collate(F.col(f.name), collation).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


@dataclass
class RetailTables:
    """Raw retail tables plus their conformed views.

    Build it with :meth:`read` from a folder of parquet tables, or directly from
    DataFrames (for example in tests or from catalog tables).
    """

    product_category: DataFrame
    customer_dim: DataFrame
    product_dim: DataFrame
    complaints: DataFrame
    product_sales_fact: DataFrame
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, collation: str | None = None) -> RetailTables:
        """Read the five tables; ``collation`` (for example ``UNICODE_CI_AI``) applies to all strings."""
        raw = [read_raw(spark, source_dir, t) for t in S.TABLES]
        if collation is not None:
            raw = [with_collation(df, collation) for df in raw]
        return cls(*raw)

    @property
    def spark(self) -> SparkSession:
        return self.product_sales_fact.sparkSession

    def raw(self, table: str) -> DataFrame:
        return getattr(self, table)

    @property
    def categories(self) -> DataFrame:
        """Product categories. The table is a fixed, small lookup (one row per category)."""
        return self.product_category

    @property
    def customers(self) -> DataFrame:
        if "customers" not in self._cache:
            self._cache["customers"] = conform_customers(self.customer_dim)
        return self._cache["customers"]

    @property
    def products(self) -> DataFrame:
        if "products" not in self._cache:
            self._cache["products"] = conform_products(self.product_dim)
        return self._cache["products"]

    @property
    def sales(self) -> DataFrame:
        if "sales" not in self._cache:
            self._cache["sales"] = conform_sales(self.product_sales_fact)
        return self._cache["sales"]

    @property
    def raw_sales(self) -> DataFrame:
        return self.product_sales_fact
