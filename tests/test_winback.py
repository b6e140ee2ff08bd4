"""The purchase forecast tells regular from lapsed customers and beats the average pace where that misleads."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import D, retail, sale
from tests.conftest import data_dir
from tillroll.plans import winback
from tillroll.sources.tables import RetailTables

AS_OF = D(2024, 1, 1)


def _sales() -> list[dict]:
    """Even customers buy every 30 days; odd ones did so until some day in 2022 or 2023."""
    rows = []
    for c in range(120):
        end = AS_OF if c % 2 == 0 else D(2022, 6, 1) + dt.timedelta(days=4 * c)
        day = D(2022, 1, 1) + dt.timedelta(days=c % 30)
        while day < end:
            rows.append(sale(c, 100 + c, day))
            day += dt.timedelta(days=30)
    return rows + [sale(500, None, D(2023, 12, 31)), sale(501, 5, D(2022, 1, 1))]


def test_regular_customers_are_told_from_lapsed_ones(spark):
    t = retail(spark, sales=_sales())
    rows = {r.customer_id: r for r in winback.customer_purchase_forecast(t, AS_OF).collect()}
    assert set(rows) == {*range(120), 500, 501}
    assert all(0 <= r.buy_probability <= 1 and r.expected_amount >= 0 for r in rows.values())
    assert min(rows[c].buy_probability for c in range(0, 120, 2)) > 0.8 > 0.2 > max(rows[c].buy_probability for c in range(1, 60, 2))
    assert rows[0].expected_amount > 10 * rows[1].expected_amount
    errors = {r.forecast: r for r in winback.forecast_errors(t, AS_OF).collect()}
    assert errors["learned"].probability_error < errors["average pace"].probability_error / 2
    assert errors["learned"].amount_error < errors["average pace"].amount_error

    later = retail(spark, sales=[*_sales(), *(sale(c, 10_000, AS_OF + dt.timedelta(days=c % 3)) for c in range(200))])
    again = {r.customer_id: tuple(r)[1:] for r in winback.customer_purchase_forecast(later, AS_OF).collect()}
    assert set(again) == set(rows)
    assert all(again[c] == pytest.approx(tuple(rows[c])[1:], rel=1e-3, abs=1e-3) for c in rows)


def test_forecast_without_a_known_period(spark):
    assert winback.customer_purchase_forecast(retail(spark)).collect() == []
    few = retail(spark, sales=[sale(1, 10), sale(2, None)])
    rows = winback.customer_purchase_forecast(few).collect()
    assert {r.customer_id for r in rows} == {1, 2} and all(0 < r.buy_probability < 1 for r in rows)


def test_forecast_has_a_row_for_every_buyer(spark):
    t = RetailTables.read(spark, data_dir("odd"))
    rows = winback.customer_purchase_forecast(t).collect()
    assert sorted(r.customer_id for r in rows) == sorted(r.customer_id for r in t.sales.select("customer_id").distinct().collect())
    assert all(0 <= r.buy_probability <= 1 and r.expected_amount >= 0 for r in rows)
