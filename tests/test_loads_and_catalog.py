"""Load jobs round-trip through storage, reruns do not duplicate, and SQL names match the DataFrame API."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tests.conftest import data_dir
from tests.oracle import normalise
from tillroll import schema as S
from tillroll.plans import catalog, customers, loads, notices, quality, rankings
from tillroll.plans.refresh import daily_report_refresh
from tillroll.sources.tables import RetailTables

AS_OF = dt.date(2025, 1, 1)


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_loads_round_trip_and_rerun(spark):
    t = RetailTables.read(spark, data_dir("odd"))
    target = tempfile.mkdtemp(prefix="run-load-")
    for table in S.TABLES:
        written = loads.load_table(t, table, target)
        assert _rows(written) == _rows(loads.conformed(t, table))
        assert written.schema == S.CONFORMED_SCHEMAS[table]
        count = written.count()
        assert loads.load_table(t, table, target).count() == count
    sales = spark.read.parquet(os.path.join(target, S.SALES))
    assert sales.count() == t.raw_sales.count()
    rejected = spark.read.parquet(os.path.join(target, "rejected_quantity"))
    assert rejected.count() > 0


def test_customer_load_collapses_copies(spark):
    t = RetailTables.read(spark, data_dir("odd"))
    target = tempfile.mkdtemp(prefix="run-load-")
    written = loads.load_table(t, S.CUSTOMER_DIM, target)
    assert written.count() == t.customer_dim.distinct().count() == written.select("customer_id").distinct().count()


def test_sql_names_match_dataframe_reports(spark):
    t = RetailTables.read(spark, data_dir("sf0.001"))
    registered = catalog.register_catalog(t, AS_OF)
    assert [r[0] for r in registered.collect()] == [name for name, _ in catalog.OBJECTS]
    assert _rows(spark.table("agegroupsales")) == _rows(notices.age_group_sales(t, AS_OF))
    assert _rows(spark.table("BULK_ORDER_MESSAGE")) == _rows(notices.bulk_order_messages(t, AS_OF))
    t.customers.createOrReplaceTempView("c")
    ages = spark.sql("SELECT customer_id, get_age(birthdate) AS age FROM c")
    assert _rows(ages) == _rows(customers.customer_ages(t, AS_OF))
    addresses = spark.sql("SELECT customer_id, Full_Address_Func(address, city, state, pincode) AS full_address FROM c")
    assert _rows(addresses) == _rows(customers.customer_addresses(t))
    day = t.customers.where("birthdate IS NOT NULL").first()["birthdate"]
    via_sql = spark.sql(f"SELECT * FROM display_image(DATE'{day.isoformat()}')")
    assert _rows(via_sql) == _rows(notices.delay_image(t, AS_OF, day))
    assert spark.sql("SELECT * FROM Display_Image(NULL)").count() == notices.delay_image(t, AS_OF).count()


def test_daily_refresh_rerun_replaces(spark):
    t = RetailTables.read(spark, data_dir("sf0.001"))
    target = tempfile.mkdtemp(prefix="run-refresh-")
    first = dict(daily_report_refresh(t, target, AS_OF).collect())
    second = dict(daily_report_refresh(t, target, AS_OF).collect())
    assert first == second and len(first) == 31
    top = spark.read.parquet(os.path.join(target, "reports", "top_customers"))
    assert _rows(top) == _rows(customers.top_customers(t))


def _file_of(path):
    return path.split(".parquet")[0].rsplit("/", 1)[-1]


def test_checking_one_table_leaves_the_others_unread(spark):
    t = RetailTables.read(spark, data_dir("sf0.001"))
    report = loads.constraint_report(t)
    found = report.where(f"table_name = '{S.CUSTOMER_DIM}'")
    assert {_file_of(f) for f in found.inputFiles()} == {S.CUSTOMER_DIM}
    assert _rows(found) == normalise(tuple(r) for r in report.collect() if r["table_name"] == S.CUSTOMER_DIM)


def test_daily_refresh_checks_the_raw_tables_once(spark, monkeypatch):
    t = RetailTables.read(spark, data_dir("sf0.001"))
    target = tempfile.mkdtemp(prefix="run-refresh-")
    expected = loads.constraint_report(t)
    calls = []
    for name, audit in list(quality.AUDITS.items()):
        monkeypatch.setitem(quality.AUDITS, name, lambda t, n=name, a=audit: calls.append(n) or a(t))
    daily_report_refresh(t, target, AS_OF)
    assert sorted(calls) == sorted(quality.AUDITS)
    for table in S.TABLES:
        stored = spark.read.parquet(os.path.join(target, "conformed", "constraints", table))
        assert _rows(stored) == _rows(expected.where(f"table_name = '{table}'"))


def test_reports_of_customers_agree_with_stored_totals(spark):
    """Unknown ids, missing amounts and quantities, and repeated rows are counted as in the sales."""
    day, seen = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    bought = [
        (1, "2", 10.5, "Household"), (1, "2", 10.5, "Household"), (1, "NA", None, "Industrial"), (1, "2.5", 7.0, "Industrial"),
        (2, None, None, "Household"), (3, "1", 5.0, "Industrial"), (3, "1", 5.0, None), (None, "4", 9.0, "Household"), (9, "1", 1.0, "Household"),
    ]
    sales = [("P1", c, q, a, day, None, u, seen) for c, q, a, u in bought]
    people = [(i, f"name {i % 2}", "a@example.com", dt.date(1990, 1, 1), None, None, None, None, 2020, None, None) for i in (1, 2, 3, 3)]
    made_up = {S.SALES: sales, S.CUSTOMER_DIM: people}

    def tables():
        return RetailTables(*[spark.createDataFrame(made_up.get(n, []), S.RAW_SCHEMAS[n]) for n in S.TABLES])

    plain, stored = tables(), tables()
    customers.store_purchase_totals(stored, os.path.join(tempfile.mkdtemp(prefix="run-totals-"), "totals"))
    stored._cache["sales"] = None  # the reports below do without the sales
    for report in (
        customers.top_customers, customers.repeat_buyers, rankings.customer_rank_by_amount, rankings.customer_rank_by_quantity,
        rankings.customer_dense_rank, rankings.spend_segment_base, notices.age_group_sales, notices.delay_image,
    ):
        assert _rows(report(stored)) == _rows(report(plain)), report.__name__
        assert report(stored).schema.simpleString() == report(plain).schema.simpleString()
