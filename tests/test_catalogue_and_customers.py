"""Recommendations, merged customers, revenue classes, work queue, specifications and profiles on hand-made rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import D, customer, retail, sale, table
from tests.conftest import data_dir
from tillroll import schema as S
from tillroll.operators import ranking
from tillroll.plans import complaints, customers, dashboards, inventory, masterdata, quality, trends
from tillroll.sources.tables import RetailTables


def product(product_id: str, category: int = 1, **extra) -> dict:
    return {"product_id": product_id, "product_name": product_id, "price": 10, "category_id": category, "in_inventory": D(2023, 1, 1), **extra}


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Customers who buy from one category only; every product of both sells equally well."""
    products = [product(f"P{i:02}", 1 + i % 2) for i in range(40)]
    sales = []
    for c in range(40):
        own = [p["product_id"] for p in products if p["category_id"] == 1 + c % 2]
        for n in range(9):
            day = D(2023, 1, 1) if n < 6 else D(2024, 1, 1)
            sales.append(sale(c, 5, day, product_id=own[(c // 2 + n) % 20]))
    sales += [sale(99, 5, D(2023, 1, 1), product_id=p["product_id"]) for p in products[:-3]]  # owns all but three
    sales += [sale(98, 5, D(2023, 1, 1), product_id=p["product_id"]) for p in products]  # owns all
    sales += [sale(1, 5, product_id="unknown"), sale(97, 5, product_id="unknown")]
    return retail(spark, products=products, sales=sales)


def test_frequent_values_are_joined_like_all_others(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FREQUENT", 3)
    df = spark.createDataFrame([(i, None if i % 5 == 0 else 7 if i % 3 else i) for i in range(60)], "id int, v int")
    values = df.groupBy("v").agg(F.count(F.lit(1)).alias("_rows"))
    got = ranking.join_values(df, values, ["v"])
    counts = Counter(r.v for r in df.collect())
    assert sorted((r.id, r._rows) for r in got.collect()) == sorted((r.id, counts[r.v]) for r in df.collect())


def test_merged_customers_and_their_sales(spark, tmp_path):
    born = D(1990, 5, 5)
    t = retail(
        spark,
        customers=[
            customer(3, "Ann", email=" A@example.com", city="Pune", channel="FB"),
            customer(1, "Anna", email="a@example.com ", birthdate=born, pincode=None),
            customer(7, "Anna", email=None, birthdate=born, address="Lane 1", state="Goa", customer_since=2020),
            customer(7, "Anna", email=None, birthdate=born, address="Lane 1", state="Goa", customer_since=2020),
            customer(9, "Anna", email="b@example.com"),
        ],
        sales=[sale(7, 5), sale(7, 5), sale(3, None), sale(9, 1), sale(55, 1), sale(55, 1)],
    )
    target = str(tmp_path / "merge")
    rows = {r.customer_id: r for r in masterdata.customer_master_merge(t, target).collect()}
    assert set(rows) == {1, 9}
    one = rows[1]
    assert (one.customer_name, one.email, one.birthdate) == ("Anna", "a@example.com ", born)
    assert (one.address, one.city, one.state, one.pincode) == (None, "Pune", None, None)
    assert (one.channel, one.customer_since, one.merged_ids, one.purchases) == ("FB", 2020, 3, 3)
    assert (rows[9].merged_ids, rows[9].purchases) == (1, 1)
    mapping = {tuple(r) for r in spark.read.parquet(f"{target}/customer_id_mapping").collect()}
    assert mapping == {(1, 1), (3, 1), (7, 1), (9, 9)}
    sales = spark.read.parquet(f"{target}/product_sales_fact")
    assert Counter(r.customer_id for r in sales.collect()) == {1: 3, 9: 1, 55: 2}
    assert sales.columns == t.raw_sales.columns


def test_many_changed_ids_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(masterdata, "FEW_CHANGES", 0)
    mapping = spark.createDataFrame([(2, 1), (1, 1)], "old_customer_id long, customer_id long")
    sales = retail(spark, sales=[sale(2, 1), sale(1, 1), sale(3, 1)]).raw_sales
    assert sorted(r.customer_id for r in masterdata.rekeyed_sales(sales, mapping).collect()) == [1, 1, 3]


def test_cube_counts_each_buyer_once(spark):
    t = retail(
        spark,
        categories=[{"category_id": 1, "category_name": "Tea"}],
        products=[product("P1"), product("P2", 99)],
        customers=[customer(1, "A", state="Goa"), customer(2, "B")],
        sales=[sale(1, 1.5), sale(1, 2, product_id="P2"), sale(2, None, D(2024, 1, 1)), sale(3, 4, cust_usage="Industrial")],
    )
    cube = {tuple(r)[:5]: tuple(r)[5:] for r in dashboards.sales_cube(t).collect()}
    assert cube[("", None, None, None, None)] == (4, 3, 8)
    assert cube[("category_name", None, "Tea", None, None)] == (3, 3, 6)
    assert cube[("category_name", None, None, None, None)] == (1, 1, 2)
    assert cube[("state", None, None, None, None)] == (2, 2, 4)
    assert cube[("purchase_year,state", 2024, None, None, None)] == (1, 1, None)
    assert len([k for k in cube if k[0].count(",") == 3]) == 4


def test_cube_groups_by_the_name_of_categories(spark):
    """Categories of one name are one; those without a name count as unknown. Names don't travel with the sales."""
    names = {1: "Tea", 2: "Tea", 3: None, 4: "Art"}
    t = retail(
        spark,
        categories=[{"category_id": i, "category_name": n} for i, n in names.items()],
        products=[product(f"P{i}", i) for i in (*names, 99)],
        customers=[customer(1, "A", state="Goa"), customer(1, "A", state="Goa")],
        sales=[*[sale(1, 2, product_id=f"P{i}") for i in (*names, 99, 100)], sale(None, 1, product_id="P4")],
    )
    cube = dashboards.sales_cube(t)
    rows = {r.category_name: (r.purchases, r.buyers, r.total_amount) for r in cube.where("grouped_by = 'category_name'").collect()}
    assert rows == {"Tea": (2, 1, 4), None: (3, 1, 6), "Art": (2, 1, 3)}
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)", cube._jdf.queryExecution().executedPlan().toString())
    assert exchanges and not any("category_name" in keys for keys in exchanges)


def test_revenue_classes_compare_exact_shares(spark):
    amounts = {"a": 40, "b": 40, "c": 15, "d": 5, "e": 0, "f": -3}
    t = retail(spark, products=[product(p) for p in [*amounts, "unsold"]], sales=[sale(1, v, product_id=p) for p, v in amounts.items()])
    rows = {r.product_id: (r.share_before, r.abc_class) for r in inventory.product_abc_classes(t).collect()}
    assert rows == {
        "a": (0.0, "A"), "b": (0.0, "A"), "c": (0.8, "B"), "d": (0.95, "C"), "e": (1.0, "C"), "f": (1.0, "C"), "unsold": (1.0, "C"),
    }
    assert {r.abc_class for r in inventory.product_abc_classes(retail(spark, products=[product("x")])).collect()} == {"C"}


def test_work_queue_order_and_contacts(spark):
    def complaint(i: str, name: str, day: int, status: str | None) -> dict:
        return {"complaint_id": i, "complaint_name": name, "complaint_date": D(2023, 1, day), "resolved": status}

    t = retail(
        spark,
        complaints=[
            complaint("CId9", "late", 2, "NOT resolved"), complaint("CId10", "late", 2, "Not Resolved"),
            complaint("CId1", "late", 1, "Resolved"), complaint("CId2", "broken", 1, "Not Resolved"), complaint("CId3", "broken", 1, None),
        ],
        sales=[sale(5, 1, complaint_id="CId9"), sale(2, 1, complaint_id="CId9"), sale(5, 1, complaint_id="CId9"), sale(8, 1)],
    )
    rows = sorted(tuple(r) for r in complaints.complaint_work_queue(t).collect())
    assert [(r[0], r[1], r[4], r[5]) for r in rows] == [(1, "CId10", 3, []), (2, "CId9", 3, [2, 5]), (3, "CId2", 2, [])]


def test_specifications_of_odd_lines(spark):
    text = "Size: 1: 2\r\n\n \t\n: x\nno colon \nKey:\t \r"
    t = retail(spark, products=[product("P1", product_description=text), product("P2"), product("P3", product_description="")])
    rows = sorted(tuple(r)[1:] for r in inventory.product_specifications(t).collect())
    assert rows == [(1, "Size", "1: 2"), (4, None, "x"), (5, None, "no colon"), (6, "Key", "\r")]


def test_month_closes_at_midnight_utc(spark):
    def loaded(*when: int) -> dict:
        return {"loaded_at": dt.datetime(*when, tzinfo=dt.timezone.utc)}

    t = retail(spark, sales=[
        sale(1, 2.5, D(2023, 1, 31), **loaded(2023, 2, 7, 23, 59)), sale(1, 4, D(2023, 1, 1), **loaded(2023, 2, 8)),
        sale(1, None, D(2024, 1, 1), **loaded(2024, 5, 8)),
    ])
    assert sorted(tuple(r) for r in trends.closed_month_restatement(t).collect()) == [
        (D(2023, 1, 1), 1, 3, 2, 7, 4), (D(2024, 1, 1), 0, 0, 1, 0, 0),
    ]


def test_coupon_goes_to_all_liked_categories(spark):
    t = retail(
        spark,
        categories=[{"category_id": c, "category_name": f"C{c}"} for c in (1, 2)],
        products=[product("P1", 1), product("P2", 2), product("P3", 99)],
        customers=[customer(1, "A"), customer(2, "B"), customer(3, "C")],
        sales=[
            sale(1, 5), sale(1, 5, product_id="P2"), sale(1, None, product_id="P3"),
            sale(2, 5), sale(3, 5, product_id="P3"), sale(3, 5, product_id="P3"), sale(4, 5), sale(4, 5),
        ],
    )
    rows = customers.category_coupon_campaign(t, as_of=D(2023, 10, 28)).collect()
    assert sorted((r.customer_id, r.category_id, r.valid_until, r.aged_products) for r in rows) == [
        (1, 1, D(2023, 11, 27), 0), (1, 2, D(2023, 11, 27), 0),
    ]
    assert {r.aged_products for r in customers.category_coupon_campaign(t, as_of=D(2023, 10, 29)).collect()} == {1}


def test_profile_matches_a_count_of_every_column(spark):
    t = RetailTables.read(spark, data_dir("odd"))
    profile = {(r.table_name, r.column_name): r for r in quality.raw_table_profile(t).collect()}
    assert len(profile) == sum(len(S.RAW_SCHEMAS[name].fields) for name in S.TABLES)
    for (name, column), row in profile.items():
        values = pq.read_table(f"{data_dir('odd')}/{name}.parquet", columns=[column])[column].to_pylist()
        present = [v for v in values if v is not None]
        assert (row.row_count, row.null_count) == (len(values), len(values) - len(present))
        assert abs(row.distinct_count - len(set(present))) <= 0.1 * len(set(present))
        text = [v for v in present if isinstance(v, str)]
        if text:
            assert (row.blank_count, row.longest_text) == (sum(not v.strip(" ") for v in text), max(map(len, text)))
        elif isinstance(present[0], (int, float)):
            assert (row.lowest_number, row.highest_number) == (min(present), max(present))
        else:
            days = [v.date() if isinstance(v, dt.datetime) else v for v in present]
            assert (row.earliest_date, row.latest_date) == (min(days), max(days))


def test_profile_of_columns_without_values(spark):
    t = retail(spark, complaints=[{"complaint_id": " "}])
    rows = {(r.table_name, r.column_name): r for r in quality.raw_table_profile(t).collect()}
    assert tuple(rows["complaints", "complaint_id"])[2:7] == (1, 0, 1, 1, 1)
    assert tuple(rows["complaints", "resolved"])[2:] == (1, 1, 0, 0, None, None, None, None, None)
    assert tuple(rows["customer_dim", "pincode"])[2:] == (0, 0, 0, None, None, None, None, None, None)
    assert table(spark, S.SALES, []).count() == 0
