"""Streaming jobs over the arriving sales feed.

* :func:`incremental_sales_load` appends conformed sales to the sales table.
* :func:`weekly_sales_totals` keeps totals per year and Sunday-based week
  current; late rows update the week they belong to.
* :func:`daily_usage_totals` totals on-time rows per day and usage; rows that
  arrive over seven days after the day ends go to a late-row table.
* :func:`closed_daily_totals` publishes the totals of each day once, when it closes.
* :func:`bulk_order_notices` writes a delay notice to an outbox for each bulk
  purchase as its row arrives (one partition per micro-batch).

Each job takes a landing folder and a target folder. With ``once=True`` it
processes the data available now, stops and returns the resulting table; with
``once=False`` it returns the running streaming queries. Jobs can be stopped
and restarted at any point: progress lives in the checkpoint folder under the
target, and every sink tolerates a replayed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.columns import sunday_week, utc_date
from tillroll.plans.notices import bulk_sales, delay_message
from tillroll.sources.tables import conform_customers, conform_sales, read_raw
from tillroll.streaming.feed import SALES_FEED, overwrite_batch_partition, paths, run_to_end, sales_stream, start

ALLOWED_LATENESS_DAYS = 7


def incremental_sales_load(
    spark: SparkSession, landing_dir: str, target_dir: str, once: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Append arriving sales, conformed, to ``<target_dir>/product_sales_fact``.

    The file sink records the files of each committed batch in its own log and
    readers only see committed files, so each input row is written exactly
    once across restarts; identical input rows are all kept.
    """
    out, checkpoint = paths(target_dir, S.SALES)
    conformed = conform_sales(sales_stream(spark, landing_dir, files_per_batch))
    query = start(conformed.writeStream.format("parquet").option("path", out), checkpoint, once)
    if not once:
        return query
    run_to_end(query)
    return spark.read.schema(S.CONFORMED_SCHEMAS[S.SALES]).parquet(out)


def weekly_sales_totals(
    spark: SparkSession, landing_dir: str, target_dir: str, once: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Purchases and amount per year and week, rewritten whole after every batch.

    The aggregation state holds one row per week (bounded by the calendar), so
    it is kept without a watermark and a row however late still updates its
    week. Each batch overwrites the table with the complete current totals.
    """
    out, checkpoint = paths(target_dir, "weekly_sales_totals")
    sales = conform_sales(sales_stream(spark, landing_dir, files_per_batch))
    weekly = sales.groupBy(
        F.year("purchase_date").alias("purchase_year"), sunday_week("purchase_date").alias("purchase_week")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount_paid").cast("bigint").alias("total_amount"))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = start(weekly.writeStream.outputMode("complete").foreachBatch(replace_table), checkpoint, once)
    if not once:
        return query
    run_to_end(query)
    return spark.read.parquet(out)


def _close_of_day(purchase_date: F.Column, lateness_days: int) -> F.Column:
    """The instant a purchase day closes: midnight UTC after it, plus the allowed lateness."""
    days = F.unix_date(purchase_date) + 1 + lateness_days
    return F.timestamp_seconds(days.cast("bigint") * 86_400)


DAILY_CHANGES = "purchase_date date, cust_usage string, purchases bigint, total_amount bigint, closed boolean, batch_id bigint"
NOTICES = "customer_id bigint, purchase_date date, loaded_at timestamp, message string, batch_id bigint"


def daily_usage_totals(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    once: bool = True,
    files_per_batch: int | None = None,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Purchases and amount per purchase day and usage from on-time rows.

    A row is on time when it arrives (``loaded_at``) before its day closes: the
    end of the purchase day (midnight UTC) plus ``lateness_days``. Late rows
    never change a total; they are written to ``<target>/daily_usage_late``.
    Running totals are an aggregation per day and usage. Its state is bounded by
    the calendar, so it needs no watermark, and files may arrive in any order.
    Every updated total is logged per batch under
    ``<target>/daily_usage_changes``; the returned table is the latest version
    of each day and usage. Once the newest ``loaded_at`` reaches the close of a
    day, its totals are logged marked ``closed``: once, unless a file that comes
    out of order still brings on-time rows, whose new total follows as closed too.
    """
    changes, checkpoint = paths(target_dir, "daily_usage_changes")
    late_out, late_checkpoint = paths(target_dir, "daily_usage_late")
    raw = sales_stream(spark, landing_dir, files_per_batch)
    closes_at = _close_of_day(F.col("purchase_date"), lateness_days)
    on_time = F.col("loaded_at") < closes_at

    late_query = start(
        raw.where(~on_time).writeStream.format("parquet").option("path", late_out), late_checkpoint, once
    )
    # Late rows add nothing to a total, but they too tell how far the feed has come.
    days = (
        conform_sales(raw)
        .groupBy("purchase_date", "cust_usage")
        .agg(
            F.count_if(on_time).alias("purchases"),
            F.sum(F.when(on_time, F.col("amount_paid"))).alias("total_amount"),
            F.max("loaded_at").alias("newest"),
        )
    )
    write_partition = overwrite_batch_partition(changes)

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        newest = batch.agg(F.unix_micros(F.max("newest"))).first()[0]
        closed = F.coalesce(F.lit(newest).cast("bigint") >= F.unix_micros(closes_at), F.lit(False))
        totals = batch.where("purchases > 0").select(
            "purchase_date", "cust_usage", "purchases", "total_amount", closed.alias("closed")
        )
        if batch_id:
            log = batch.sparkSession.read.schema(DAILY_CHANGES).parquet(changes)
            logged = _newest_versions(log.where(F.col("batch_id") < batch_id))
            same = [totals[c].eqNullSafe(logged[c]) for c in totals.columns]
            totals = totals.join(logged, same, "left_anti")
        write_partition(totals, batch_id)
        batch.unpersist()

    query = start(days.writeStream.outputMode("complete").foreachBatch(log_changes), checkpoint, once)
    if not once:
        return [query, late_query]
    run_to_end(late_query)
    run_to_end(query)
    return latest_daily_totals(spark, changes)


def _newest_versions(log: DataFrame) -> DataFrame:
    newest = Window.partitionBy("purchase_date", "cust_usage").orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)


def latest_daily_totals(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The newest emitted version of each day and usage from the change log."""
    return _newest_versions(spark.read.parquet(changes_dir)).select(
        "purchase_date", "cust_usage", "purchases", F.col("total_amount").cast("bigint")
    )


OPEN_DAYS = "purchase_date date, cust_usage string, purchases bigint, total_amount bigint, newest bigint"
CLOSED_DAYS = "purchase_date date, cust_usage string, purchases bigint, total_amount bigint, batch_id bigint"


def closed_daily_totals(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    once: bool = True,
    files_per_batch: int | None = None,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Purchases and amount per day and usage, published once per day when the day closes.

    Reads ``sales_feed*.parquet``, whose files come in the order of ``loaded_at``. A day
    closes ``lateness_days`` after the midnight (UTC) that ends it; rows that arrive earlier
    count, all others go to ``<target>/closed_daily_late``. A day is published as soon as
    the newest ``loaded_at`` reaches its closing time. A file out of order can't change a
    published day: its rows for such days count as late.

    What is kept between batches is one row per open day and usage and the newest
    ``loaded_at``. Each batch reads what the one before it left and writes the next version
    beside it, without the days it has published. So a batch that is run again after a
    failure starts from the same state and replaces its own output.
    """
    out, checkpoint = paths(target_dir, "closed_daily_totals")
    kept = f"{target_dir}/closed_daily_open"
    write_closed = overwrite_batch_partition(out)
    write_late = overwrite_batch_partition(f"{target_dir}/closed_daily_late")
    closes = F.unix_micros(_close_of_day(F.col("purchase_date"), lateness_days))
    loaded = F.unix_micros("loaded_at")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session, sales = batch.sparkSession, conform_sales(batch).persist()
        before = session.createDataFrame([], OPEN_DAYS)
        if batch_id:
            before = session.read.schema(OPEN_DAYS).parquet(f"{kept}/{(batch_id - 1) % 2}")
        reached = before.agg(F.max("newest")).first()[0]
        newest = max(v for v in (reached, sales.agg(F.max(loaded)).first()[0], 0) if v is not None)
        on_time = F.coalesce((loaded < closes) & (closes > F.lit(reached or 0)), F.lit(False))
        counted = sales.where(on_time).groupBy("purchase_date", "cust_usage").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("amount_paid").alias("total_amount")
        )
        days = (
            before.where("purchase_date is not null")
            .drop("newest")
            .unionByName(counted)
            .groupBy("purchase_date", "cust_usage")
            .agg(F.sum("purchases").alias("purchases"), F.sum("total_amount").alias("total_amount"))
            .persist()
        )
        write_closed(days.where(closes <= newest), batch_id)
        write_late(batch.where(~on_time), batch_id)
        progress = session.createDataFrame([(None, None, None, None, newest)], OPEN_DAYS)
        still_open = days.where(closes > newest).withColumn("newest", F.lit(None).cast("bigint"))
        still_open.unionByName(progress).coalesce(1).write.mode("overwrite").parquet(f"{kept}/{batch_id % 2}")
        days.unpersist()
        sales.unpersist()

    feed = sales_stream(spark, landing_dir, files_per_batch, SALES_FEED)
    query = start(feed.writeStream.foreachBatch(publish), checkpoint, once)
    if not once:
        return query
    run_to_end(query)
    return spark.read.schema(CLOSED_DAYS).parquet(out).drop("batch_id")


def bulk_order_notices(
    spark: SparkSession,
    landing_dir: str,
    customer_dir: str,
    target_dir: str,
    once: bool = True,
    files_per_batch: int | None = None,
    threshold: float = 10,
    delay_days: int = 2,
) -> DataFrame:
    """Write a delivery-delay notice to the outbox for each arriving bulk sale.

    Each micro-batch's bulk sales are joined with the customer table (one row
    per customer id) inside ``foreachBatch``, where the batch runs as an
    ordinary batch query, so adaptive execution can broadcast a small lookup
    or split a buyer with very many rows in the batch. The notice's date is
    the UTC date of the row's arrival plus ``delay_days``. Each batch
    overwrites only its own ``batch_id`` partition of the outbox, so a batch
    replayed after a failure replaces its notices instead of repeating them.
    """
    out, checkpoint = paths(target_dir, "bulk_order_outbox")
    customers = conform_customers(read_raw(spark, customer_dir, S.CUSTOMER_DIM)).select(
        "customer_id", "address", "city", "state", "pincode"
    )
    write_partition = overwrite_batch_partition(out)

    def send(batch: DataFrame, batch_id: int) -> None:
        bulk = bulk_sales(conform_sales(batch), threshold)
        notices = bulk.join(customers, "customer_id").select(
            "customer_id",
            "purchase_date",
            "loaded_at",
            delay_message(utc_date("loaded_at"), delay_days).alias("message"),
        )
        write_partition(notices, batch_id)

    arriving = sales_stream(spark, landing_dir, files_per_batch)
    query = start(arriving.writeStream.foreachBatch(send), checkpoint, once)
    if not once:
        return query
    run_to_end(query)
    return spark.read.schema(NOTICES).parquet(out).drop("batch_id")
