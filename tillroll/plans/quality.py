"""Data-quality audits of the declared constraints, billing checks and quarantine.

Parquet tables do not enforce keys, NOT NULL or widths, so each declared
constraint becomes a job that returns the offending values. Every table is
scanned once per audit, reading only the columns the audit needs; foreign keys
are checked on the distinct child values (a partial aggregation) rather than
on every child row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions.columns import quantity_is_malformed, utc_date
from tillroll.sources.tables import RetailTables, conform_sales


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_violations(t: RetailTables) -> DataFrame:
    """Rows with a null in each declared required column (one row per column, zeros included)."""
    frames = []
    for table, columns in S.REQUIRED_COLUMNS.items():
        counts = t.raw(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(
            counts.unpivot([], list(columns), "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(frames)


def primary_key_violations(t: RetailTables) -> DataFrame:
    """Key values held by more than one row, and null keys, per table with a declared key."""
    frames = []
    for table, key in S.PRIMARY_KEYS.items():
        counts = t.raw(table).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
        frames.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col("row_count").cast("bigint"),
            )
        )
    return _union(frames)


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child values absent from the parent key, with their child row counts."""
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
    keys = parent.select(F.col(parent_column).alias(column))
    return values.join(keys, column, "left_anti")


def foreign_key_orphans(t: RetailTables) -> DataFrame:
    """Foreign-key values that match no parent row, per relation, with their child row counts."""
    frames = []
    for child, column, parent, parent_column in S.FOREIGN_KEYS:
        orphans = orphan_keys(t.raw(child), column, t.raw(parent), parent_column)
        frames.append(
            orphans.select(
                F.lit(f"{child}.{column}").alias("child_column"),
                F.col(column).cast("string").alias("key_value"),
                F.col("child_rows").cast("bigint"),
            )
        )
    return _union(frames)


def over_length_values(t: RetailTables) -> DataFrame:
    """String values longer than their declared width (in characters), per table and column."""
    frames = []
    for table, widths in S.DECLARED_WIDTHS.items():
        found = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(width).cast("int").alias("declared_width"),
                F.count_if(F.char_length(column) > width).alias("violations"),
                F.max(F.char_length(column)).alias("longest"),
            )
            for column, width in widths
        ]
        # The table's name stays out of the array, so that a filter on it leaves the other tables unread.
        widest = t.raw(table).agg(F.array(*found).alias("found"))
        frames.append(widest.select(F.lit(table).alias("table_name"), F.inline("found")))
    return _union(frames).where(F.col("violations") > 0)


#: The audits of the declared constraints, by the name of their report.
AUDITS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "not_null_violations": not_null_violations,
    "primary_key_violations": primary_key_violations,
    "foreign_key_orphans": foreign_key_orphans,
    "over_length_values": over_length_values,
}


def _column_profile(table: str, field: T.StructField, sketch_bits: int) -> F.Column:
    """One row of the profile, as aggregates over the table; null where a figure doesn't fit the column's type."""
    column, kind = F.col(field.name), field.dataType
    text = isinstance(kind, T.StringType)
    number = isinstance(kind, (T.IntegralType, T.FractionalType))
    day = utc_date(column) if isinstance(kind, T.TimestampType) else column if isinstance(kind, T.DateType) else None

    def figure(fits: bool, value, dtype: str) -> F.Column:
        return (value() if fits else F.lit(None)).cast(dtype)

    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(sketch_bits))), F.lit(0)
        ).alias("distinct_count"),
        figure(text, lambda: F.count_if(F.trim(column) == ""), "bigint").alias("blank_count"),
        figure(text, lambda: F.max(F.char_length(column)), "int").alias("longest_text"),
        figure(number, lambda: F.min(column), "double").alias("lowest_number"),
        figure(number, lambda: F.max(column), "double").alias("highest_number"),
        figure(day is not None, lambda: F.min(day), "date").alias("earliest_date"),
        figure(day is not None, lambda: F.max(day), "date").alias("latest_date"),
    )


def raw_table_profile(t: RetailTables, sketch_bits: int = 14) -> DataFrame:
    """What every column of the five raw tables holds: nulls, distinct values, widths and ranges.

    Each table is read once, into one row of aggregates. Distinct values are counted with
    sketches of ``2 ** sketch_bits`` buckets, whose standard error is below 1% at 14 bits.
    """
    frames = []
    for table in S.TABLES:
        raw = t.raw(table)
        found = raw.agg(F.array(*[_column_profile(table, f, sketch_bits) for f in raw.schema.fields]).alias("found"))
        frames.append(found.select(F.inline("found")))
    return _union(frames)


def malformed_quantities(t: RetailTables) -> DataFrame:
    """Raw sales whose quantity text is present but not a number."""
    return t.raw_sales.where(quantity_is_malformed("quantity"))


def _times_quantity(quantity: str, factor: F.Column) -> F.Column:
    """Quantity text times a ``decimal(17,4)``, rounded half up to a whole number.

    One decimal can't hold the product of long numbers, so the digits before and after
    the point are multiplied apart: up to 20 before it and 18 after it count. Null for
    more digits before it, or a product beyond a bigint.
    """
    whole = F.substring_index(quantity, ".", 1).try_cast("decimal(20,0)") * factor
    digits = F.when(F.contains(quantity, F.lit(".")), F.substring(F.substring_index(quantity, ".", -1), 1, 18))
    part = F.concat(F.lit("0."), F.coalesce(digits, F.lit("0"))).cast("decimal(18,18)") * factor
    rest = (whole - F.floor(whole)).cast("decimal(5,4)") + part
    return (F.floor(whole) + F.round(rest, 0)).try_cast("bigint")


def amount_price_mismatch(t: RetailTables) -> DataFrame:
    """Sales whose rounded amount differs from quantity x price x (1 - discount), rounded.

    The expected amount is computed in exact decimal arithmetic from the
    quantity text, the price and the conformed discount (omitted = 0). A sale whose
    expected amount exceeds a bigint is reported with null in its place, never left out.
    """
    raw = t.raw_sales
    text = F.trim(F.col("quantity"))
    considered = raw.where(F.col("amount_paid").isNotNull() & ~quantity_is_malformed("quantity") & F.col("quantity").isNotNull())
    priced = considered.select(
        "product_id",
        "customer_id",
        "purchase_date",
        text.try_cast("double").alias("quantity"),
        text.alias("quantity_text"),
        F.round(F.col("amount_paid"), 0).cast("bigint").alias("amount_paid"),
    ).join(t.products.select("product_id", "price", "discount").hint("shuffle_hash"), "product_id")
    unit_price = F.col("price").cast("decimal(12,0)") * (F.lit(1).cast("decimal(1,0)") - F.col("discount"))
    expected = _times_quantity("quantity_text", unit_price.cast("decimal(17,4)"))
    return priced.withColumn("expected_amount", expected).where(
        F.col("price").isNotNull() & ~F.col("amount_paid").eqNullSafe(F.col("expected_amount"))
    ).select(
        "product_id",
        "customer_id",
        "purchase_date",
        "quantity",
        "amount_paid",
        "expected_amount",
    )


REJECT_RULES = (
    "amount_missing",
    "quantity_unparsable",
    "unknown_customer",
    "unknown_product",
    "unknown_complaint",
)


def sales_quarantine(t: RetailTables) -> DataFrame:
    """Every raw sale with ``reject_reason``: the first broken rule, or null when accepted.

    Rules in order: amount missing, quantity text not a number, unknown
    customer, unknown product, unknown complaint. Unknown keys are found among
    the distinct sales keys first; the sales are then flagged by joining with
    those (few) orphan keys, which are hashed, so that no task sorts the sales of a
    frequent key. Most sales cite no complaint: these are spread by a second join key,
    so that they never meet in one partition. For all others it follows from the
    complaint; a constant would be taken out of the join.
    """
    raw = t.raw_sales
    flags = []
    for column, parent, parent_column, flag in (
        ("customer_id", t.customer_dim, "customer_id", "_no_customer"),
        ("product_id", t.product_dim, "product_id", "_no_product"),
        ("complaint_id", t.complaints, "complaint_id", "_no_complaint"),
    ):
        orphans = orphan_keys(raw, column, parent, parent_column).select(column, F.lit(True).alias(flag)).hint("shuffle_hash")
        flags.append((column, orphans, flag))
    of_complaint = F.xxhash64("complaint_id")
    spread = F.when(F.col("complaint_id").isNull(), F.xxhash64("customer_id", "product_id", "loaded_at")).otherwise(of_complaint)
    flagged = raw.withColumn("_spread", spread)
    for column, orphans, _ in flags:
        if column == "complaint_id":
            flagged = flagged.join(orphans.withColumn("_spread", of_complaint), [column, "_spread"], "left")
        else:
            flagged = flagged.join(orphans, column, "left")
    reason = (
        F.when(F.col("amount_paid").isNull(), F.lit("amount_missing"))
        .when(quantity_is_malformed("quantity"), F.lit("quantity_unparsable"))
        .when(F.col("_no_customer"), F.lit("unknown_customer"))
        .when(F.col("_no_product"), F.lit("unknown_product"))
        .when(F.col("_no_complaint"), F.lit("unknown_complaint"))
    )
    return flagged.select(*S.RAW_SCHEMAS[S.SALES].fieldNames(), reason.alias("reject_reason"))


def store_quarantine(t: RetailTables, target: str) -> DataFrame:
    """Check all sales and store them: accepted rows conformed, rejected ones raw with their reason.

    Writes ``accepted_sales`` and ``quarantined_sales`` under ``target``, replacing
    those of an earlier run, and returns every checked row. The check itself runs
    once, into ``checked_sales``.
    """
    spark = t.raw_sales.sparkSession
    sales_quarantine(t).write.mode("overwrite").parquet(f"{target}/checked_sales")
    checked = spark.read.parquet(f"{target}/checked_sales")
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    conform_sales(accepted).write.mode("overwrite").parquet(f"{target}/accepted_sales")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    rejected.write.mode("overwrite").parquet(f"{target}/quarantined_sales")
    return checked
