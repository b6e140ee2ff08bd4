"""Runnable jobs: one function per report, taking a session and a source folder.

Each job reads the five retail tables from ``source_dir`` (one
``<table>.parquet`` per table) with their declared schemas and returns the
report as a lazy DataFrame, using the report's default parameters (``as_of``
is today's date in the session time zone). Use the functions in
:mod:`tillroll.plans` directly to pass other parameters or other DataFrames.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.plans import (
    approx,
    catalog,
    complaints,
    customers,
    dashboards,
    export,
    inventory,
    loads,
    masterdata,
    models,
    notices,
    quality,
    rankings,
    recommend,
    trends,
    winback,
)
from tillroll.session import absolute, default_output_dir
from tillroll.sources.tables import RetailTables
from tillroll.streaming import jobs as streams


def _tables(spark: SparkSession, source_dir: str) -> RetailTables:
    return RetailTables.read(spark, source_dir)


def output_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables a job writes: under the session's warehouse, one per source folder."""
    source = absolute(source_dir).rstrip("/")
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return os.path.join(default_output_dir(spark), f"{os.path.basename(source)}-{tag}")


# Customers and promotions
def oldest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.oldest_customers(_tables(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.top_customers(_tables(spark, source_dir))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_buyers(_tables(spark, source_dir))


def repeat_buyers_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_buyers_by_id(_tables(spark, source_dir))


def repeat_buyers_max(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_buyers_max(_tables(spark, source_dir))


def coupon_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.coupon_messages(_tables(spark, source_dir))


def category_coupon_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.category_coupon_campaign(_tables(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommendations; their held-out hit rates are written to ``recommendation_hit_rates``."""
    t = _tables(spark, source_dir)
    recommend.hit_rates(t).write.mode("overwrite").parquet(f"{output_dir(spark, source_dir)}/recommendation_hit_rates")
    return recommend.product_recommendations(t)


def customer_master_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return masterdata.customer_master_merge(_tables(spark, source_dir), f"{output_dir(spark, source_dir)}/merge")


def anonymous_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales for outside analysts; without ``spark.tillroll.export.secret`` each export has its own buyer codes."""
    secret = spark.conf.get("spark.tillroll.export.secret", None) or secrets.token_hex(32)
    return export.anonymous_sales_export(_tables(spark, source_dir), f"{output_dir(spark, source_dir)}/export", secret)


def customer_purchase_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast; its errors on held-out days are written to ``purchase_forecast_errors``."""
    t = _tables(spark, source_dir)
    winback.forecast_errors(t).write.mode("overwrite").parquet(f"{output_dir(spark, source_dir)}/purchase_forecast_errors")
    return winback.customer_purchase_forecast(t)


def customer_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_ages(_tables(spark, source_dir))


def customer_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_addresses(_tables(spark, source_dir))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_360(_tables(spark, source_dir))


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_purchase_gaps(_tables(spark, source_dir))


def cohort_spend_by_joining_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_spend_by_joining_year(_tables(spark, source_dir))


def channel_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.channel_spend(_tables(spark, source_dir))


def state_city_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.state_city_sales(_tables(spark, source_dir))


# Inventory and category demand
def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.product_abc_classes(_tables(spark, source_dir))


def product_specifications(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.product_specifications(_tables(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.sales_cube(_tables(spark, source_dir))


def aged_stock_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.aged_stock_by_category(_tables(spark, source_dir))


def aged_stock_by_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.aged_stock_by_policy(_tables(spark, source_dir))


def monthly_category_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.monthly_category_demand(_tables(spark, source_dir))


def monthly_category_demand_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.monthly_category_demand(_tables(spark, source_dir), by_year=True)


def priciest_sold_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.priciest_sold_per_category(_tables(spark, source_dir))


def priciest_sold_per_category_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.priciest_sold_per_category_distinct(_tables(spark, source_dir))


def oldest_stock_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.oldest_stock_per_category(_tables(spark, source_dir))


def unsold_aged_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.unsold_aged_stock(_tables(spark, source_dir))


def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.product_sales_summary(_tables(spark, source_dir))


def category_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.category_scorecard(_tables(spark, source_dir))


def customer_favourite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.customer_favourite_category(_tables(spark, source_dir))


def category_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.category_pair_affinity(_tables(spark, source_dir))


# Complaints
def complaints_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.complaints_by_category(_tables(spark, source_dir))


def complaint_work_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.complaint_work_queue(_tables(spark, source_dir))


def complaint_spend_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.complaint_spend_impact(_tables(spark, source_dir))


def product_quality_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.product_quality_alerts(_tables(spark, source_dir))


def complaints_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.complaints_by_type(_tables(spark, source_dir))


def complaint_resolution_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.complaint_resolution_rate(_tables(spark, source_dir))


def open_complaint_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.open_complaint_ageing(_tables(spark, source_dir))


def complaint_response_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.complaint_response_lag(_tables(spark, source_dir))


def return_policy_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.return_policy_complaints(_tables(spark, source_dir))


# Rankings and segments
def customer_rank_by_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.customer_rank_by_amount(_tables(spark, source_dir))


def customer_rank_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.customer_rank_by_quantity(_tables(spark, source_dir))


def customer_dense_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.customer_dense_rank(_tables(spark, source_dir))


def household_customer_dense_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.household_customer_dense_rank(_tables(spark, source_dir))


def spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.spend_segments(_tables(spark, source_dir))


def spend_segments_ascending(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.spend_segments_ascending(_tables(spark, source_dir))


def segment_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.segment_customer_count(_tables(spark, source_dir))


def segment_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.segment_quantity(_tables(spark, source_dir))


def segment_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return rankings.segment_amount(_tables(spark, source_dir))


# Weekly and daily trends
def weekly_sales_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekly_sales_change(_tables(spark, source_dir))


def weekly_sales_change_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekly_sales_change(_tables(spark, source_dir), by_year=True)


def weekly_customer_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekly_customer_change(_tables(spark, source_dir))


def weekly_distinct_customer_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekly_distinct_customer_change(_tables(spark, source_dir))


def rolling_four_week_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.rolling_four_week_sales(_tables(spark, source_dir))


def closed_month_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.closed_month_restatement(_tables(spark, source_dir))


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sales_change_drivers(_tables(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.late_arrival_report(_tables(spark, source_dir))


# Demographics and notices
def age_group_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Also leaves the SQL view ``AgeGroupSales`` behind."""
    result = notices.age_group_sales(_tables(spark, source_dir))
    result.createOrReplaceTempView("AgeGroupSales")
    return result


def bulk_order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Also leaves the SQL view ``Bulk_Order_Message`` behind."""
    result = notices.bulk_order_messages(_tables(spark, source_dir))
    result.createOrReplaceTempView("Bulk_Order_Message")
    return result


def bulk_order_messages_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    return notices.bulk_order_messages_inclusive(_tables(spark, source_dir))


def delay_image(spark: SparkSession, source_dir: str) -> DataFrame:
    """Also registers the SQL table function ``Display_Image``."""
    tables = _tables(spark, source_dir)
    catalog.register_catalog(tables)
    return notices.delay_image(tables)


# Data quality
def raw_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_table_profile(_tables(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_violations(_tables(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.primary_key_violations(_tables(spark, source_dir))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_key_orphans(_tables(spark, source_dir))


def over_length_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.over_length_values(_tables(spark, source_dir))


def amount_price_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.amount_price_mismatch(_tables(spark, source_dir))


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.store_quarantine(_tables(spark, source_dir), output_dir(spark, source_dir))


# Approximate reports
def approx_weekly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_weekly_distinct_customers(_tables(spark, source_dir))


def approx_customer_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_customer_spend_quantiles(_tables(spark, source_dir))


def approx_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products_by_units(_tables(spark, source_dir))


def approx_spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_spend_segments(_tables(spark, source_dir))


# Identity resolution and models
def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_identity_groups(_tables(spark, source_dir))


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(_tables(spark, source_dir))


def complaint_resolution_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.complaint_resolution_model(_tables(spark, source_dir))


def weekly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.weekly_sales_forecast(_tables(spark, source_dir))


# Loads: write the conformed tables under output_dir(spark, source_dir)
def _load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    target = os.path.join(output_dir(spark, source_dir), "conformed")
    return loads.load_table(_tables(spark, source_dir), table, target)


def load_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.PRODUCT_CATEGORY)


def load_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.CUSTOMER_DIM)


def load_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.PRODUCT_DIM)


def load_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.COMPLAINTS)


def load_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, S.SALES)


# SQL catalog
def sql_catalog_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.register_catalog(_tables(spark, source_dir))


# Streaming: the source folder is the landing folder of the sales feed
def _stream_target(spark: SparkSession, source_dir: str) -> str:
    return os.path.join(output_dir(spark, source_dir), "stream")


def sales_fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.incremental_sales_load(spark, source_dir, _stream_target(spark, source_dir))


def stream_weekly_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.weekly_sales_totals(spark, source_dir, _stream_target(spark, source_dir))


def stream_daily_usage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.daily_usage_totals(spark, source_dir, _stream_target(spark, source_dir))


def stream_daily_usage_totals_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.closed_daily_totals(spark, source_dir, _stream_target(spark, source_dir))


def stream_bulk_order_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.bulk_order_notices(spark, source_dir, source_dir, _stream_target(spark, source_dir))


# The whole daily job
def daily_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans.refresh import daily_report_refresh as refresh

    return refresh(_tables(spark, source_dir), os.path.join(output_dir(spark, source_dir), "daily"))


# Reports of this library beyond the original workload
def return_window_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.return_window_exposure(_tables(spark, source_dir))
