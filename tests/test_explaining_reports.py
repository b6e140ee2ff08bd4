"""Complaint impact, quality alerts, drivers of change and the anonymous export on hand-made rows and by brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from tests.builders import D, customer, retail, sale
from tests.conftest import data_dir
from tillroll.functions.columns import age_segment, age_years
from tillroll.plans import complaints, export, trends
from tillroll.sources.tables import RetailTables


def product(product_id: str, category: int | None = 1) -> dict:
    return {"product_id": product_id, "product_name": product_id, "price": 10, "category_id": category}


def test_spend_before_and_after_a_complaint(spark):
    day = D(2023, 6, 1)
    t = retail(
        spark,
        complaints=[
            {"complaint_id": "K1", "complaint_name": "Late", "complaint_date": day, "resolved": "resolved"},
            {"complaint_id": "K2", "complaint_name": "Late", "complaint_date": day, "resolved": None},
            {"complaint_id": "K3", "complaint_name": "Late", "complaint_date": D(2023, 1, 5), "resolved": None},
        ],
        sales=[
            sale(1, 100, D(2023, 5, 31), complaint_id="K1"),  # cites the complaint
            sale(1, 100, D(2023, 5, 30), complaint_id="K1"),
            sale(1, 7.5, D(2023, 5, 22), complaint_id="K2"),
            sale(1, 7.5, D(2023, 5, 22), complaint_id="K2"),
            sale(1, 50, day),
            sale(1, None, D(2023, 6, 11)),
            sale(1, 3, D(2023, 6, 12)),
            sale(2, 1, D(2023, 1, 1), complaint_id="K3"),  # the period before starts too early
            sale(2, 1, D(2023, 12, 1)),
        ],
    )
    rows = {r.outcome: tuple(r)[2:] for r in complaints.complaint_spend_impact(t, days=10).collect()}
    assert rows == {"Resolved": (1, 1, 1, 16, 0), "Other": (1, 1, 1, 200, 0)}


def test_no_complaints_no_impact(spark):
    assert complaints.complaint_spend_impact(retail(spark)).collect() == []


def exact_tail(n: int, c: int, rate: Fraction) -> float:
    return float(sum(comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(c, n + 1)))


def test_binomial_tail_is_exact():
    cases = [(n, c, p) for n in (1, 2, 9, 60, 400) for c in {0, 1, n // 3, n // 2, n} for p in (0.0, 0.01, 0.3, 0.97, 1.0)]
    got = complaints.binomial_tail(*(np.array(x) for x in zip(*cases, strict=True)))
    for (n, c, p), value in zip(cases, got, strict=True):
        expected = 1.0 if c == 0 else exact_tail(n, c, Fraction(p))
        assert value == pytest.approx(expected, rel=1e-9, abs=1e-14), (n, c, p)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("max_false", [0.05, 0.9])
def test_quality_alerts_match_brute_force(spark, folder, max_false):
    t = RetailTables.read(spark, data_dir(folder))
    category = {r.product_id: r.category_id for r in t.products.collect()}
    sales = [r for r in t.sales.select("product_id", "complaint_id").collect() if r.product_id in category]
    bought, cited = Counter(r.product_id for r in sales), Counter(r.product_id for r in sales if r.complaint_id is not None)
    in_category = defaultdict(lambda: [0, 0])
    for p, n in bought.items():
        in_category[category[p]][0] += n
        in_category[category[p]][1] += cited[p]
    rows = {r.product_id: r for r in complaints.product_quality_alerts(t, max_false).collect()}
    assert set(rows) == set(bought)
    chances = sorted(r.p_value for r in rows.values())
    limit = max((x for x in chances if x * len(chances) / sum(y <= x for y in chances) <= max_false), default=-1)
    for p, r in rows.items():
        n, c = in_category[category[p]]
        assert (r.purchases, r.complaint_purchases) == (bought[p], cited[p])
        assert r.p_value == pytest.approx(exact_tail(bought[p], cited[p], Fraction(c, n)), rel=1e-6)
        assert r.alert == (r.p_value <= limit)


def test_an_unusual_product_raises_an_alert(spark):
    sales = [sale(i, 1, product_id=f"P{i % 20}", complaint_id="K" if i % 20 == 3 or i % 50 == 0 else None) for i in range(400)]
    t = retail(spark, products=[product(f"P{i}") for i in range(20)], sales=sales)
    assert [r.product_id for r in complaints.product_quality_alerts(t).where("alert").collect()] == ["P3"]


def test_change_is_split_by_its_drivers(spark):
    before, now = D(2022, 3, 1), D(2023, 3, 1)
    t = retail(
        spark,
        categories=[{"category_id": 1, "category_name": "Toys", "return_exchange_days": 5}],
        products=[product("P1"), product("P2"), product("P3")],
        sales=[
            sale(1, 100, before, quantity="10"),
            sale(1, 180, now, quantity="15"),
            sale(1, 40, before, product_id="P2"),
            sale(1, 70, now, product_id="P3"),
            sale(1, 9, now, product_id="P3", quantity="two"),
            sale(1, 5, now, product_id="unknown"),
            sale(1, 5, D(2020, 1, 1)),  # no sales in 2021 to compare with
        ],
    )
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in trends.sales_change_drivers(t).collect()}
    assert rows == {(2023, 1, "Toys"): (50.0, 30.0, 70, -40, 9, 119), (2023, None, None): (0.0, 0.0, 5, 0, 0, 5)}


def settled(buyers: dict, k: int) -> dict:
    """What is shown of each buyer, found round by round."""
    shown, left = {}, dict(buyers)
    for keep in ((0, 1, 2), (0, 2), (0,)):
        groups = defaultdict(list)
        for c, values in left.items():
            groups[tuple(values[i] if i in keep else None for i in range(3))].append(c)
        for values, members in groups.items():
            if len(members) >= k:
                shown |= dict.fromkeys(members, values)
        left = {c: v for c, v in left.items() if c not in shown}
    return shown | dict.fromkeys(left, (None, None, None))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("k", [2, 10])
def test_buyers_are_shown_only_in_groups(spark, folder, k):
    t = RetailTables.read(spark, data_dir(folder))
    known = t.customers.select("customer_id", "state", "city", age_segment(age_years("birthdate", "2024-01-01")))
    places = {r[0]: tuple(r)[1:] for r in known.collect()}
    buyers = {r.customer_id: places.get(r.customer_id, (None,) * 3) for r in t.sales.select("customer_id").distinct().collect()}
    got = {r.customer_id: tuple(r)[1:] for r in export.shown_buyers(t, "2024-01-01", k).collect()}
    assert got == settled(buyers, k)


def test_groups_of_buyers_are_settled_once(spark):
    t = RetailTables.read(spark, data_dir("sf0.001"))
    assert "Window" not in export.shown_buyers(t, "2024-01-01")._jdf.queryExecution().executedPlan().toString()


def test_export_keeps_every_sale_and_hides_ids(spark, tmp_path):
    t = retail(
        spark,
        customers=[customer(i, f"c{i}", state="Goa", city="Panaji" if i else "Margao") for i in range(4)],
        sales=[sale(i, 5.5, D(2023, 5, 17)) for i in (0, 1, 1, 2, 3, 77)],
    )
    rows = export.anonymous_sales_export(t, str(tmp_path / "a"), "made up for this test", k=3).collect()
    again = export.anonymous_sales_export(t, str(tmp_path / "b"), "another one", k=3).collect()
    assert sorted(Counter(r.buyer for r in rows).values()) == [1, 1, 1, 1, 2]
    assert not {r.buyer for r in rows} & {r.buyer for r in again}
    assert Counter((r.state, r.city) for r in rows) == {("Goa", "Panaji"): 4, (None, None): 2}
    assert {(r.purchase_month, r.quantity, r.amount_paid) for r in rows} == {(D(2023, 5, 1), 1.0, 6)}
    assert export.exposed_groups(spark.read.parquet(str(tmp_path / "a")), 4).count() == 1
    with pytest.raises(ValueError, match="secret"):
        export.anonymous_sales_export(t, str(tmp_path / "c"), "")
