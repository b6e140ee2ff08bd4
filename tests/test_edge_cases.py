"""Hand-computed answers for the boundary cases of each report."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import D, customer, retail, sale
from tillroll.functions import columns as C
from tillroll.plans import complaints, customers, inventory, notices, quality, rankings, trends

AS_OF = D(2024, 6, 15)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_sunday_week_numbers(spark):
    days = [
        (D(2023, 1, 1), 1),  # a Sunday: first Sunday of the year is week 1
        (D(2022, 12, 31), 52),
        (D(2022, 1, 1), 0),  # a Saturday before the year's first Sunday
        (D(2022, 1, 2), 1),
        (D(2024, 2, 29), 8),  # leap day
        (D(2024, 12, 31), 52),
        (D(2028, 12, 31), 53),
    ]
    df = spark.createDataFrame([(d,) for d, _ in days], "d date")
    got = [r[0] for r in df.select(C.sunday_week("d")).collect()]
    assert got == [w for _, w in days]


def test_age_and_bands(spark):
    births = [D(2015, 1, 1), D(2014, 12, 31), D(2005, 6, 1), D(2004, 6, 1), D(1994, 1, 1), D(1993, 1, 1), D(1964, 1, 1), D(1963, 12, 31), None]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    got = df.select(C.age_years("b", AS_OF).alias("age")).select("age", C.age_segment("age").alias("band")).collect()
    assert [tuple(r) for r in got] == [
        (9, None), (10, "10-19"), (19, "10-19"), (20, "20-30"), (30, "20-30"),
        (31, "30-60"), (60, "30-60"), (61, ">60"), (None, None),
    ]


def test_quantity_text(spark):
    texts = ["9", "10", "11", "10.5", " 4", "2kg", "NA", "1,000", "", None, "2.", ".5", "3 "]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r[0] for r in df.select(C.parsed_quantity("q")).collect()]
    assert got == [9.0, 10.0, 11.0, 10.5, 4.0, None, None, None, None, None, None, None, 3.0]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2469, 20000), (0, 5), (1, 0), (5, 5)], "n long, d long")
    got = [r[0] for r in df.select(C.half_up_ratio("n", "d")).collect()]
    assert got == [0.0313, 0.125, 0.1235, 0.0, None, 1.0]


def test_full_address_skips_nulls(spark):
    t = retail(
        spark,
        customers=[
            customer(1, "A", address="1 Road", city="Pune", state="MH", pincode=411001),
            customer(2, "B", address=None, city="Pune", state=None, pincode=411001),
            customer(3, "C"),
            customer(4, "D", address="", city="X"),
        ],
    )
    got = dict(rows(customers.customer_addresses(t)))
    assert got == {1: "1 Road, Pune, MH, 411001", 2: "Pune, 411001", 3: "", 4: ", X"}


def test_top_customers_ties_and_unknown_buyers(spark):
    t = retail(
        spark,
        customers=[customer(1, "Zed"), customer(2, "Amy"), customer(3, "Amy"), customer(3, "Amy"), customer(4, "Bob")],
        sales=[sale(1, 100), sale(2, 100.4), sale(3, 99.5), sale(4, None), sale(9, 1000)],
    )
    got = rows(customers.top_customers(t, k=3))
    # 99.5 rounds up to 100: three-way tie broken by name, then id; customer 9 has no row.
    assert got == [(2, "Amy", 100), (3, "Amy", 100), (1, "Zed", 100)]
    assert rows(customers.top_customers(t, k=10))[-1] == (4, "Bob", None)


def test_oldest_customers_null_year_first(spark):
    t = retail(
        spark,
        customers=[customer(5, "E", customer_since=2001), customer(2, "B", customer_since=None),
                   customer(3, "C", customer_since=1999), customer(1, "A", customer_since=1999)],
    )
    assert [r[0] for r in rows(customers.oldest_customers(t, k=3))] == [2, 1, 3]


def test_repeat_buyers_counts_and_namesakes(spark):
    t = retail(
        spark,
        customers=[customer(1, "Ann"), customer(2, "Ann"), customer(3, "Raj"), customer(4, "Lee")],
        sales=[
            sale(1, 10), sale(2, 10),  # two namesakes: one name with two purchases
            sale(3, 10), sale(3, 10), sale(3, 10),  # three purchases
            sale(4, 10), sale(4, None), sale(4, 10, cust_usage="Industrial"), sale(4, 10, cust_usage="Industrial"),
        ],
    )
    assert rows(customers.repeat_buyers(t), "cust_usage", "customer_name") == [
        ("Household", "Ann", 2), ("Industrial", "Lee", 2)
    ]
    assert rows(customers.repeat_buyers_by_id(t), "cust_usage", "customer_id") == [("Industrial", 4, "Lee", 2)]
    assert rows(customers.repeat_buyers_max(t), "cust_usage") == [("Household", "Raj", 3), ("Industrial", "Lee", 2)]


def test_coupon_message_text(spark):
    t = retail(spark, customers=[customer(1, "Ann")], sales=[sale(1, 10), sale(1, 10)])
    (msg,) = rows(customers.coupon_messages(t, as_of=D(2024, 2, 4)))
    assert msg == (
        "Congratulations Ann! You are eligible for a coupon of 75% off upto 5000 INR to be redeemed till "
        "March 05 2024. You can find that in your email.",
    )


def test_bulk_notice_text_and_threshold(spark):
    t = retail(
        spark,
        customers=[customer(1, "Ann", address="1 Road", city="Pune", pincode=411001)],
        sales=[sale(1, 10, quantity="10"), sale(1, 10, quantity="10.5"), sale(1, 10, quantity="11kg")],
    )
    strict = rows(notices.bulk_order_messages(t, as_of=D(2024, 2, 27)))
    assert strict == [(
        "“Sorry, the order delivery to your 1 Road, Pune, 411001 is delayed by 2 days. Its expected\n"
        "to arrive on 2024-02-29”",
    )]
    assert len(rows(notices.bulk_order_messages_inclusive(t, as_of=D(2024, 2, 27)))) == 2


def test_delay_image_bands(spark):
    t = retail(
        spark,
        customers=[customer(1, "A", birthdate=D(1950, 1, 1)), customer(2, "B", birthdate=D(2010, 3, 3)),
                   customer(3, "C", birthdate=None), customer(4, "D", birthdate=D(1990, 5, 5))],
        sales=[sale(1, 1), sale(2, 1), sale(2, 1), sale(3, 1), sale(4, 1)],
    )
    got = rows(notices.delay_image(t, as_of=AS_OF), "customer_id")
    assert got == [
        (1, ">60", "Puppy"), (2, "10-19", "Puppy"), (2, "10-19", "Puppy"), (3, None, None),
        (4, "30-60", "a moving truck"),
    ]
    assert rows(notices.delay_image(t, as_of=AS_OF, birthdate="2010-03-03")) == [(2, "10-19", "Puppy")] * 2


def test_aged_stock_is_strict(spark):
    products = [
        {"product_id": f"P{d}", "product_name": f"n{d}", "price": d, "in_inventory": AS_OF - dt.timedelta(days=d),
         "category_id": 1, "return_or_exchange": policy}
        for d, policy in ((299, "Return"), (300, "Return"), (301, "Return"), (400, None))
    ] + [{"product_id": "Px", "product_name": "x", "price": 5, "in_inventory": D(2000, 1, 1), "category_id": 99}]
    t = retail(spark, categories=[{"category_id": 1, "category_name": "Toys", "return_exchange_days": 30}], products=products)
    assert rows(inventory.aged_stock_by_category(t, AS_OF)) == [("Toys", 2, 701)]
    assert rows(inventory.aged_stock_by_policy(t, AS_OF), "return_or_exchange") == [("Toys", None, 1, 400), ("Toys", "Return", 1, 301)]
    unsold = rows(inventory.unsold_aged_stock(t, AS_OF), "product_id")
    assert [r[0] for r in unsold] == ["P301", "P400", "Px"] and unsold[-1][2] is None


def test_priciest_sold_repeats_per_sale_and_skips_unsold(spark):
    t = retail(
        spark,
        categories=[{"category_id": 1, "category_name": "Toys", "return_exchange_days": 30}],
        products=[
            {"product_id": "A", "product_name": "kite", "price": 500, "in_inventory": D(2022, 1, 1), "category_id": 1},
            {"product_id": "B", "product_name": "ball", "price": 500, "in_inventory": D(2022, 1, 1), "category_id": 1},
            {"product_id": "C", "product_name": "yacht", "price": 9000, "in_inventory": D(2021, 1, 1), "category_id": 1},
            {"product_id": "D", "product_name": "top", "price": 50, "in_inventory": D(2021, 1, 1), "category_id": 1},
        ],
        sales=[sale(1, 5, product_id="A"), sale(1, 5, product_id="A"), sale(2, 5, product_id="B"), sale(2, 5, product_id="D")],
    )
    assert rows(inventory.priciest_sold_per_category(t), "product_name") == [
        (1, "Toys", "ball", 500), (1, "Toys", "kite", 500), (1, "Toys", "kite", 500)
    ]
    assert rows(inventory.priciest_sold_per_category_distinct(t), "product_id") == [
        (1, "Toys", "A", "kite", 500), (1, "Toys", "B", "ball", 500)
    ]
    assert rows(inventory.oldest_stock_per_category(t, AS_OF), "product_name") == [
        (1, "Toys", "top", 1261), (1, "Toys", "yacht", 1261)
    ]


def _complaint_tables(spark, statuses):
    complaints_rows = [
        {"complaint_id": f"K{i}", "complaint_name": "Late", "complaint_date": D(2024, 1, 1 + i % 20), "resolved": s}
        for i, s in enumerate(statuses)
    ] + [{"complaint_id": "KZ", "complaint_name": "Price", "complaint_date": D(2024, 1, 1), "resolved": "Resolved"}]
    sales_rows = [sale(1, 10, complaint_id=f"K{i}") for i in range(len(statuses))] + [sale(1, 10, complaint_id="K0")]
    return retail(
        spark,
        categories=[{"category_id": 1, "category_name": "Toys", "return_exchange_days": 30}],
        products=[{"product_id": "P1", "product_name": "kite", "price": 10, "in_inventory": D(2022, 1, 1), "category_id": 1}],
        complaints=complaints_rows,
        sales=sales_rows,
    )


def test_resolution_rate_one_in_32(spark):
    statuses = ["resolved"] + ["Not Resolved"] * 28 + [None, "Pending", "NOT RESOLVED"]
    t = _complaint_tables(spark, statuses[:-1] + ["Not Resolved"])
    # K0 is resolved and cited twice: 2 resolved pairs of 33.
    assert rows(complaints.complaint_resolution_rate(t)) == [("Toys", 0.0606, 0.9394)]
    by_status = dict((r[1], r[2]) for r in rows(complaints.complaints_by_category(t)))
    assert by_status == {"Resolved": 2, "Not Resolved": 29, None: 1, "Pending": 1}
    assert rows(complaints.complaints_by_type(t), "complaint_name") == [("Late", 32), ("Price", 1)]


def test_open_complaint_ageing_dense_rank(spark):
    t = retail(
        spark,
        complaints=[
            {"complaint_id": "A", "complaint_name": "Late", "complaint_date": D(2024, 6, 1), "resolved": "Not Resolved"},
            {"complaint_id": "B", "complaint_name": "Late", "complaint_date": D(2024, 6, 1), "resolved": "not resolved"},
            {"complaint_id": "C", "complaint_name": "Late", "complaint_date": D(2024, 6, 10), "resolved": "Not Resolved"},
            {"complaint_id": "D", "complaint_name": "Late", "complaint_date": D(2024, 5, 1), "resolved": None},
            {"complaint_id": "E", "complaint_name": "Price", "complaint_date": D(2024, 6, 20), "resolved": "Not Resolved"},
        ],
    )
    assert rows(complaints.open_complaint_ageing(t, AS_OF), "complaint_id") == [
        (1, "Late", "A", 14), (1, "Late", "B", 14), (2, "Late", "C", 5), (1, "Price", "E", -5)
    ]


def test_spend_segments_five_totals(spark):
    sales = [sale(i, float(v)) for i, v in enumerate([0, 25, 50, 75, 100], start=1)]
    sales += [sale(6, None), sale(7, 10, cust_usage="Industrial")]
    t = retail(spark, sales=sales)
    got = rows(rankings.spend_segments(t), "customer_id")
    # Descending percent rank over 6 household customers; the null total ranks last.
    assert got == [
        (1, 0, 80.0, "highPurchase"), (2, 25, 60.0, "mediumPurchase"), (3, 50, 40.0, "mediumPurchase"),
        (4, 75, 20.0, "lowPurchase"), (5, 100, 0.0, "lowPurchase"), (6, None, 100.0, "highPurchase"),
    ]
    asc = rows(rankings.spend_segments_ascending(t), "customer_id")
    assert [r[2] for r in asc] == [20.0, 40.0, 60.0, 80.0, 100.0, 0.0]
    assert rows(rankings.segment_customer_count(t), "purchase_segment") == [
        ("highPurchase", 2), ("lowPurchase", 2), ("mediumPurchase", 2)
    ]


def test_spend_segments_single_and_equal(spark):
    one = retail(spark, sales=[sale(1, 5)])
    assert rows(rankings.spend_segments(one)) == [(1, 5, 0.0, "lowPurchase")]
    same = retail(spark, sales=[sale(i, 7) for i in range(1, 5)])
    assert {r[2] for r in rows(rankings.spend_segments(same))} == {0.0}


def test_rank_by_amount_row_numbers_ties_by_name(spark):
    t = retail(
        spark,
        customers=[customer(1, "b"), customer(2, "a"), customer(3, "c"), customer(4, "a"), customer(5, "d")],
        sales=[sale(1, 10), sale(2, 5), sale(3, 10), sale(4, 5), sale(5, None)],
    )
    assert rows(rankings.customer_rank_by_amount(t), "purchase_rank") == [
        (1, "a", 10), (2, "b", 10), (3, "c", 10), (4, "d", None)
    ]
    assert rows(rankings.customer_dense_rank(t), "customer_id") == [
        (1, 1, 10), (2, 2, 5), (1, 3, 10), (2, 4, 5), (3, 5, None)
    ]


def test_weekly_change_skips_missing_weeks_and_merges_years(spark):
    t = retail(
        spark,
        sales=[
            sale(1, 10, D(2022, 1, 1)),  # week 0
            sale(2, 5, D(2023, 1, 1)),  # week 1 of 2023
            sale(1, 7, D(2023, 1, 7)),  # week 1
            sale(1, 1, D(2023, 1, 7)),  # same buyer, same week
            sale(1, 4, D(2022, 1, 20)),  # week 3 (week 2 has no sales)
        ],
    )
    assert rows(trends.weekly_sales_change(t), "purchase_week") == [(0, 10, None, None), (1, 13, 10, 3), (3, 4, 13, -9)]
    assert rows(trends.weekly_customer_change(t), "purchase_week") == [(0, 1, None, None), (1, 3, 1, 2), (3, 1, 3, -2)]
    assert rows(trends.weekly_distinct_customer_change(t), "purchase_week") == [(0, 1, None, None), (1, 2, 1, 1), (3, 1, 2, -1)]
    by_year = rows(trends.weekly_sales_change(t, by_year=True), "purchase_year", "purchase_week")
    assert by_year == [(2022, 0, 10, None, None), (2022, 3, 4, 10, -6), (2023, 1, 13, 4, 9)]


def test_rolling_window_counts_calendar_days(spark):
    t = retail(spark, sales=[sale(1, 1, D(2024, 1, 1)), sale(1, 2, D(2024, 1, 28)), sale(1, 4, D(2024, 1, 29)), sale(1, None, D(2024, 2, 1))])
    assert rows(trends.rolling_four_week_sales(t), "purchase_date") == [
        (D(2024, 1, 1), 1, 1), (D(2024, 1, 28), 2, 3), (D(2024, 1, 29), 4, 6), (D(2024, 2, 1), 0, 6)
    ]


def test_quality_audits_find_planted_violations(spark):
    t = retail(
        spark,
        categories=[{"category_id": 1, "category_name": "Toys", "return_exchange_days": 30}],
        customers=[customer(1, "A"), customer(1, "A"), customer(2, "B", email=None, channel="x" * 17), customer(None, "N")],
        products=[{"product_id": "P1", "product_name": "kite", "price": 10, "in_inventory": D(2022, 1, 1), "category_id": 7}],
        sales=[sale(1, 10), sale(3, 10), sale(3, None, product_id="P9", complaint_id="K1")],
    )
    nulls = {(r[0], r[1]): r[2] for r in quality.not_null_violations(t).collect()}
    assert len(nulls) == 19 and nulls[("customer_dim", "email")] == 1 and nulls[("product_sales_fact", "amount_paid")] == 1
    keys = set(rows(quality.primary_key_violations(t)))
    assert keys == {("customer_dim", "1", 2), ("customer_dim", None, 1)}
    orphans = set(rows(quality.foreign_key_orphans(t)))
    assert orphans == {
        ("product_sales_fact.customer_id", "3", 2), ("product_sales_fact.product_id", "P9", 1),
        ("product_sales_fact.complaint_id", "K1", 1), ("product_dim.category_id", "7", 1),
    }
    assert rows(quality.over_length_values(t)) == [("customer_dim", "channel", 16, 1, 17)]
    reasons = [r[-1] for r in rows(quality.sales_quarantine(t), "customer_id", "amount_paid")]
    assert reasons == [None, "amount_missing", "unknown_customer"]


def test_empty_tables_keep_schemas(spark):
    t = retail(spark)
    for report in (customers.top_customers, rankings.spend_segments, rankings.customer_rank_by_amount,
                   trends.weekly_sales_change, complaints.complaint_resolution_rate, inventory.category_pair_affinity):
        df = report(t)
        assert df.count() == 0 and df.columns


@pytest.mark.parametrize("value", ["10.5", "2.5"])
def test_half_amounts_round_up(spark, value):
    t = retail(spark, customers=[customer(1, "A")], sales=[sale(1, float(value))])
    assert rows(customers.top_customers(t))[0][2] == int(float(value)) + 1


def test_return_window_exposure_by_day(spark):
    t = retail(
        spark,
        categories=[
            {"category_id": 1, "category_name": "Dairy", "return_exchange_days": 0},
            {"category_id": 2, "category_name": "Toys", "return_exchange_days": 2},
        ],
        products=[
            {"product_id": "M", "product_name": "milk", "price": 50, "in_inventory": D(2022, 1, 1), "category_id": 1},
            {"product_id": "K", "product_name": "kite", "price": 500, "in_inventory": D(2022, 1, 1), "category_id": 2},
        ],
        sales=[
            sale(1, 50, D(2024, 3, 1), product_id="M"),
            sale(1, 500, D(2024, 3, 1), product_id="K"),
            sale(2, None, D(2024, 3, 2), product_id="K"),
            sale(3, 999, D(2024, 3, 2), product_id="unknown"),
            sale(4, 500, D(2024, 3, 9), product_id="K"),
        ],
    )
    assert rows(inventory.return_window_exposure(t), "exposure_date") == [
        (D(2024, 3, 1), 2, 550), (D(2024, 3, 2), 2, 500), (D(2024, 3, 3), 2, 500), (D(2024, 3, 4), 1, 0),
        (D(2024, 3, 9), 1, 500), (D(2024, 3, 10), 1, 500), (D(2024, 3, 11), 1, 500),
    ]


def test_customer_purchase_gaps_against_brute_force(spark):
    days = {
        1: [D(2024, 1, 1), D(2024, 1, 1), D(2024, 1, 4), D(2024, 1, 14)],
        2: [D(2023, 5, 5)],
        3: [D(2024, 2, 10), D(2024, 2, 1), D(2024, 2, 3), D(2024, 2, 2), D(2024, 3, 1)],
        4: [D(2022, 12, 31), D(2023, 1, 1), D(2023, 1, 1)],
    }
    sales = [sale(c, None if i == 0 else 10.0, d) for c, ds in days.items() for i, d in enumerate(ds)]
    t = retail(spark, sales=sales)
    as_of = D(2024, 3, 31)

    def expected(c):
        distinct = sorted(set(days[c]))
        gaps = sorted((b - a).days for a, b in zip(distinct, distinct[1:]))
        m = len(gaps)
        median = None if m == 0 else float(gaps[m // 2]) if m % 2 else (gaps[m // 2 - 1] + gaps[m // 2]) / 2
        return (c, len(distinct), median, distinct[-1], (as_of - distinct[-1]).days)

    got = rows(customers.customer_purchase_gaps(t, as_of), "customer_id")
    assert got == [expected(c) for c in sorted(days)]


def test_delay_image_bulk_filter_is_inclusive(spark):
    t = retail(
        spark,
        customers=[customer(1, "A", birthdate=D(1990, 5, 5)), customer(2, "B", birthdate=D(2010, 3, 3))],
        sales=[sale(1, 1, quantity="12"), sale(1, 1, quantity="10"), sale(1, 1, quantity="9.5"),
               sale(2, 1, quantity="two"), sale(2, 1, quantity=None), sale(2, 1, quantity=" 10 ")],
    )
    got = rows(notices.delay_image(t, as_of=AS_OF, min_quantity=10), "customer_id")
    assert got == [(1, "30-60", "a moving truck")] * 2 + [(2, "10-19", "Puppy")]


def test_collation_groups_labels_that_differ_in_case_and_accents(spark):
    from tillroll.sources.tables import RetailTables, with_collation

    names = ["Late delivery", "LATE DELIVERY", "Láte delivery", "Damaged item", None]
    t = retail(spark, complaints=[{"complaint_id": f"C{i}", "complaint_name": n} for i, n in enumerate(names)])
    plain = rows(complaints.complaints_by_type(t), "complaint_count")
    assert len(plain) == 5
    collated = RetailTables(*[with_collation(t.raw(name), "UNICODE_CI_AI") for name in
                              ("product_category", "customer_dim", "product_dim", "complaints", "product_sales_fact")])
    counts = sorted(r[1] for r in rows(complaints.complaints_by_type(collated), "complaint_count"))
    assert counts == [1, 1, 3]


def test_collated_read_keeps_every_row(spark):
    from tests.conftest import data_dir
    from tillroll.sources.tables import RetailTables

    plain = RetailTables.read(spark, data_dir("odd"))
    collated = RetailTables.read(spark, data_dir("odd"), collation="UNICODE_CI_AI")
    by_type = complaints.complaints_by_type(collated)
    total = by_type.agg({"complaint_count": "sum"}).first()[0]
    assert total == plain.complaints.count()
    assert by_type.count() <= complaints.complaints_by_type(plain).count()


def test_quarantine_stores_every_sale_once(spark, tmp_path):
    sales = [sale(1, 5.4), sale(1, None), sale(9, 5), sale(1, 5, complaint_id="K9"), sale(1, 5, quantity="2kg")]
    t = retail(spark, customers=[customer(1, "Asha")], products=[{"product_id": "P1", "price": 5}], sales=sales)
    for _ in range(2):  # a second run replaces both tables
        checked = quality.store_quarantine(t, str(tmp_path))
        accepted = spark.read.parquet(f"{tmp_path}/accepted_sales").collect()
        rejected = spark.read.parquet(f"{tmp_path}/quarantined_sales").collect()
        assert checked.count() == 5 and [(r.quantity, r.amount_paid) for r in accepted] == [(1.0, 5)]
        reasons = {"amount_missing", "unknown_customer", "unknown_complaint", "quantity_unparsable"}
        assert {r.reject_reason for r in rejected} == reasons and len(rejected) == 4


def test_price_mismatch_is_exact_for_long_quantities(spark):
    quantities = ["1", "123456789012", "0." + "0" * 8 + "9", "0.1" + "0" * 30, "0.09999999999", "9" * 19, "9" * 25]
    t = retail(spark, products=[{"product_id": "P1", "price": 5}], sales=[sale(1, 5, quantity=q) for q in quantities])
    found = {r.quantity: r.expected_amount for r in quality.amount_price_mismatch(t).collect()}
    assert found == {123456789012.0: 617283945060, 9e-9: 0, 0.1: 1, 0.09999999999: 0, float("9" * 19): None, float("9" * 25): None}
