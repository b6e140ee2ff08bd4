"""Load jobs: read each raw table with its declared schema, conform, validate and write.

A load never drops a row for breaking a constraint; violations are written
next to the table as a report. Writes use ``overwrite``, so rerunning a failed
or repeated load replaces the table instead of adding to it. The returned
DataFrame reads the written table back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.plans import quality
from tillroll.sources.tables import RetailTables


def conformed(t: RetailTables, table: str) -> DataFrame:
    """The conformed rows of one table.

    Customers: one row per id (re-sent identical copies collapsed). Products:
    omitted discount becomes 0, fractions kept. Sales: quantity text to a
    number or null, amount rounded half up, every row kept. Categories and
    complaints: unchanged.
    """
    if table == S.CUSTOMER_DIM:
        return t.customers
    if table == S.PRODUCT_DIM:
        return t.products
    if table == S.SALES:
        return t.sales
    return t.raw(table)


def constraint_report(t: RetailTables, audits: dict[str, DataFrame] | None = None) -> DataFrame:
    """All declared-constraint violations of the five tables in one shape.

    Columns: table_name, check (not_null, primary_key, foreign_key,
    over_length), column_name, key_value and rows (offending rows).
    ``audits`` has the results of :data:`~tillroll.plans.quality.AUDITS` for ``t`` where
    they are stored already; without it they are computed.
    """
    found = audits or {name: audit(t) for name, audit in quality.AUDITS.items()}
    not_null = found["not_null_violations"].where(F.col("null_rows") > 0).select(
        "table_name", F.lit("not_null").alias("check"), "column_name",
        F.lit(None).cast("string").alias("key_value"), F.col("null_rows").alias("rows"),
    )
    keys = found["primary_key_violations"].select(
        "table_name", F.lit("primary_key").alias("check"),
        F.lit(None).cast("string").alias("column_name"), "key_value", F.col("row_count").alias("rows"),
    )
    orphans = found["foreign_key_orphans"].select(
        F.split("child_column", r"\.").getItem(0).alias("table_name"), F.lit("foreign_key").alias("check"),
        F.split("child_column", r"\.").getItem(1).alias("column_name"), "key_value",
        F.col("child_rows").alias("rows"),
    )
    widths = found["over_length_values"].select(
        "table_name", F.lit("over_length").alias("check"), "column_name",
        F.lit(None).cast("string").alias("key_value"), F.col("violations").alias("rows"),
    )
    return not_null.unionByName(keys).unionByName(orphans).unionByName(widths)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_table(
    t: RetailTables, table: str, target_dir: str, audits: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Conform one table, write it and its constraint report, and return the written rows.

    For the sales table the raw rows whose quantity text is not a number are
    also written, to ``<target_dir>/rejected_quantity``. Stored ``audits`` of ``t`` are
    read instead of computed, see :func:`constraint_report`.
    """
    report = constraint_report(t, audits).where(F.col("table_name") == table)
    report.write.mode("overwrite").parquet(os.path.join(target_dir, "constraints", table))
    if table == S.SALES:
        quality.malformed_quantities(t).write.mode("overwrite").parquet(
            os.path.join(target_dir, "rejected_quantity")
        )
    return write_table(conformed(t, table), os.path.join(target_dir, table))


def load_all(
    t: RetailTables, target_dir: str, audits: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Load the five tables into ``target_dir``; returns the written tables by name."""
    return {table: load_table(t, table, target_dir, audits) for table in S.TABLES}
