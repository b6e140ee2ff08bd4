"""Physical-plan checks: pushdown, pruning and the absence of plan shapes that do not scale."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.conftest import data_dir
from tillroll.plans import complaints, constructs, customers, dashboards, inventory, notices, quality, rankings, trends
from tillroll.sources.tables import RetailTables

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def t(spark):
    return RetailTables.read(spark, data_dir("sf0.001"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stock_cutoff_reaches_the_scan(t):
    text = plan(inventory.aged_stock_by_category(t, AS_OF))
    assert "LessThan(in_inventory,2024-03-07)" in text


def test_sales_scan_reads_only_needed_columns(t):
    text = plan(customers.top_customers(t))
    assert "ReadSchema: struct<customer_id:bigint,amount_paid:double>" in text


@pytest.mark.parametrize(
    "report",
    [
        customers.top_customers,
        customers.repeat_buyers_max,
        inventory.priciest_sold_per_category,
        inventory.category_pair_affinity,
        complaints.complaint_resolution_rate,
        trends.weekly_sales_change,
        lambda t: notices.bulk_order_messages(t, AS_OF),
        lambda t: notices.age_group_sales(t, AS_OF),
    ],
)
def test_no_python_or_cartesian_product(t, report):
    text = plan(report(t))
    for shape in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert shape not in text


def test_global_ranks_do_not_use_a_rank_window(t):
    for report in (rankings.customer_dense_rank, rankings.spend_segments, rankings.customer_rank_by_amount):
        text = plan(report(t))
        for window in ("dense_rank(", "row_number(", "rank(total_purchase"):
            assert window not in text


def test_sales_are_aggregated_before_the_customer_join(t):
    text = plan(customers.channel_spend(t))
    join = text.index("Join")
    assert "partial_sum" in text[join:], "the sales side should be partially aggregated below the join"


def test_purchase_gaps_shuffle_once_without_a_window(t):
    text = plan(customers.customer_purchase_gaps(t, AS_OF))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Window" not in text


def test_return_exposure_needs_no_calendar_join(t):
    text = plan(inventory.return_window_exposure(t))
    assert "LeftOuter" not in text and "CartesianProduct" not in text


def test_favourite_category_needs_no_join_back(t):
    text = plan(inventory.customer_favourite_category(t))
    assert "LeftSemi" not in text


def sorted_joins(spark, report) -> int:
    """Joins of ``report()`` that sort their rows where no table is small enough to be sent to all tasks."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        return plan(report()).count("SortMergeJoin")
    finally:
        spark.conf.set(name, before)


def test_customer_join_does_not_sort_sales(spark):
    assert sorted_joins(spark, lambda: constructs.join_sales_customer(spark, data_dir("sf0.001"))) == 0


def test_category_join_does_not_sort_sales(spark):
    assert sorted_joins(spark, lambda: constructs.join_sales_category(spark, data_dir("sf0.001"))) == 0


def test_sales_without_complaint_are_spread_in_the_quarantine(t):
    text = plan(quality.sales_quarantine(t))
    assert re.search(r"ShuffledHashJoin \[complaint_id#\d+, _spread#\d+L\]", text)


def test_sales_around_complaints_are_not_sorted(spark, t):
    """Only cases and their totals, which have one row per customer and complaint, are joined by sorting."""
    assert sorted_joins(spark, lambda: complaints.complaint_spend_impact(t)) == 1


def test_cube_does_not_shuffle_customers_once_per_subset(spark, t):
    """Sales, products, customers and their cells are dealt once each; then small totals, twice."""
    assert sorted_joins(spark, lambda: dashboards.sales_cube(t)) == 0
    assert "Expand" not in plan(dashboards.sales_cube(t)).split("Generate")[-1]
