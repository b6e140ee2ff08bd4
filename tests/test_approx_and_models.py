"""Approximate reports against exact brute force; models against held-out data they should fit."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.builders import D, retail, sale
from tests.conftest import data_dir
from tillroll.functions.columns import sunday_week
from tillroll.plans import approx, models
from tillroll.plans.rankings import spend_segments
from tillroll.sources.tables import RetailTables


def _tables(spark, folder="odd"):
    return RetailTables.read(spark, data_dir(folder))


def test_weekly_distinct_estimates_within_bounds(spark):
    t = _tables(spark)
    exact = {
        (r[0], r[1]): r[2]
        for r in t.sales.groupBy(F.year("purchase_date"), sunday_week("purchase_date"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    got = {(r[0], r[1]): r[2] for r in approx.approx_weekly_distinct_customers(t).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n <= 100 else abs(got[key] - n) <= 0.05 * n


def test_spend_quantiles_within_rank_error(spark):
    t = _tables(spark)
    totals = sorted(
        r[0]
        for r in t.sales.groupBy("customer_id").agg(F.sum("amount_paid").alias("s")).where("s IS NOT NULL").select("s").collect()
    )
    n = len(totals)
    for q, value in approx.approx_customer_spend_quantiles(t).collect():
        positions = [i + 1 for i, v in enumerate(totals) if v == value]
        assert positions, value
        assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_top_products_by_units_meet_bounds(spark):
    t = _tables(spark)
    exact = {r[0]: r[1] for r in t.sales.groupBy("product_id").agg(F.sum("quantity")).where("`sum(quantity)` IS NOT NULL").collect()}
    units = sorted(exact.values(), reverse=True)
    total, tth = sum(units), units[min(19, len(units) - 1)]
    got = {r[0]: r[1] for r in approx.approx_top_products_by_units(t).collect()}
    assert len(got) == min(20, len(exact))
    for product, value in got.items():
        assert exact[product] >= tth - 0.001 * total and abs(value - exact[product]) <= 0.001 * total
    for product, value in exact.items():
        if value > tth + 0.001 * total:
            assert product in got


def test_approx_spend_segments_within_one_point(spark):
    t = _tables(spark)
    exact = {r["customer_id"]: r["rank_pct"] for r in spend_segments(t).collect()}
    got = approx.approx_spend_segments(t).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["rank_pct"] - exact[r["customer_id"]]) <= 1.0
        label = "highPurchase" if r["rank_pct"] > 75 else "mediumPurchase" if r["rank_pct"] >= 25 else "lowPurchase"
        assert r["purchase_segment"] == label


def test_kmeans_segments_cover_each_known_buyer_once(spark):
    t = _tables(spark, "sf0.001")
    segments = models.customer_kmeans_segments(t, k=4)
    rows = segments.collect()
    buyers = t.sales.select("customer_id").distinct().join(t.customers.select("customer_id"), "customer_id")
    assert len(rows) == buyers.count() == len({r["customer_id"] for r in rows})
    assert {r["segment"] for r in rows} <= {0, 1, 2, 3}
    again = {r["customer_id"]: r["segment"] for r in models.customer_kmeans_segments(t, k=4).collect()}
    assert again == {r["customer_id"]: r["segment"] for r in rows}


def _synthetic_complaints(spark, n=400, seed=7):
    # Made-up complaints for the test: "Late" complaints are resolved, "Broken" ones are not.
    rng = random.Random(seed)
    complaint_rows, sale_rows = [], []
    for i in range(n):
        kind = rng.choice(["Late", "Broken"])
        status = ("Resolved" if kind == "Late" else "Not Resolved") if i % 10 else "Pending"
        day = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(300))
        complaint_rows.append({"complaint_id": f"K{i}", "complaint_name": kind, "complaint_date": day + dt.timedelta(days=3), "resolved": status})
        sale_rows.append(sale(i, rng.randrange(10, 500), day, complaint_id=f"K{i}"))
    return retail(
        spark,
        categories=[{"category_id": 1, "category_name": "Toys", "return_exchange_days": 30}],
        products=[{"product_id": "P1", "product_name": "kite", "price": 10, "in_inventory": D(2022, 1, 1), "category_id": 1}],
        complaints=complaint_rows,
        sales=sale_rows,
    )


def test_complaint_model_held_out_accuracy(spark):
    t = _synthetic_complaints(spark)
    labelled = models.labelled_complaints(models.complaint_features(t))
    train, test = labelled.randomSplit([0.7, 0.3], seed=11)
    model = models.complaint_resolution_pipeline().fit(train)
    scored = model.transform(test)
    accuracy = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    assert accuracy >= 0.95
    open_ = models.complaint_resolution_model(t).collect()
    assert len(open_) == 40
    assert all((r["resolve_probability"] >= 0.5) == (r["complaint_name"] == "Late") for r in open_)


def test_forecast_repeats_seasonal_pattern(spark):
    # Made-up weekly sales: two years of a repeating pattern, the second year 10% higher;
    # the forecast carries the same yearly growth into the third year.
    start = D(2022, 1, 2)
    sale_rows = []
    for week in range(104):
        base = 100 + (week % 52) * 10
        amount = base * (1.1 if week >= 52 else 1.0)
        sale_rows.append(sale(1, round(amount), start + dt.timedelta(weeks=week)))
    sale_rows.append(sale(1, 0, start + dt.timedelta(weeks=104, days=-1)))  # the last week is complete
    t = retail(spark, sales=sale_rows)
    forecast = {r["horizon"]: r["forecast_amount"] for r in models.weekly_sales_forecast(t, horizon=4).collect()}
    for h in range(1, 5):
        expected = (100 + ((103 + h) % 52) * 10) * 1.1 * 1.1
        assert abs(forecast[h] - expected) / expected < 0.02


def test_forecast_leaves_out_an_unfinished_week(spark):
    # Made-up sales of 70 a week; the data end on a Tuesday, with 10 so far.
    start = D(2024, 1, 7)
    rows = [sale(1, 70, start + dt.timedelta(weeks=w, days=6)) for w in range(10)]
    rows.append(sale(1, 10, start + dt.timedelta(weeks=10, days=2)))
    found = models.weekly_sales_forecast(retail(spark, sales=rows), horizon=2).orderBy("horizon").collect()
    assert [r["week_start"] for r in found] == [start + dt.timedelta(weeks=10), start + dt.timedelta(weeks=11)]
    assert [r["forecast_amount"] for r in found] == [70.0, 70.0]


def test_open_complaints_without_a_sale_are_predicted(spark):
    t = _synthetic_complaints(spark)
    # A made-up open complaint that no sale cites.
    extra = spark.createDataFrame([("K-none", "Late", D(2024, 2, 2))], "complaint_id string, complaint_name string, complaint_date date")
    complaints = t.complaints.unionByName(extra, allowMissingColumns=True)
    t = type(t)(t.product_category, t.customer_dim, t.product_dim, complaints, t.product_sales_fact)
    found = [r["complaint_id"] for r in models.complaint_resolution_model(t).collect()]
    assert len(found) == len(set(found)) == 41 and "K-none" in found
