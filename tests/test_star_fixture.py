"""The reports on a hand-computed star of eight sales, including ordering, ties and dirty variants.

The star covers a leap day, a quarter boundary, Q1 in two years, namesake
customers and stores, ties and dimension rows with no sales.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators.star import WIDE_COLUMNS, relationships, star_join
from starmart.plans import reports
from starmart.sources.schemas import declared_schema
from starmart.sources.tables import Star

D = Decimal

SALES = [
    (10001, 20200101, 1, 1001, 5001, D("300.00"), 1),
    (10002, 20200229, 2, 1002, 5002, D("300.00"), 2),
    (10003, 20210331, 3, 1001, 5003, D("500.00"), 10),
    (10004, 20210401, 4, 1003, 5004, D("400.00"), 5),
    (10005, 20210401, 4, 1001, 5005, D("200.10"), 4),
    (10006, 20241229, 3, 1003, 5006, D("100.00"), 3),
    (10007, 20241229, 1, 1002, 5007, D("80.00"), 1),
    (10008, 20200101, 4, 1002, 5007, D("20.00"), 6),
]
DATES = [
    (20200101, dt.date(2020, 1, 1), 1, "January", 2020, "Q1"),
    (20200229, dt.date(2020, 2, 29), 29, "February", 2020, "Q1"),
    (20210331, dt.date(2021, 3, 31), 31, "March", 2021, "Q1"),
    (20210401, dt.date(2021, 4, 1), 1, "April", 2021, "Q2"),
    (20241229, dt.date(2024, 12, 29), 29, "December", 2024, "Q4"),
]
PRODUCTS = [
    (1001, "Lamp", "Electronics", D("19.99")),
    (1002, "Lamp", "Stationery", D("10.00")),
    (1003, "Scarf", "Clothing", D("45.50")),
    (1004, "Rice", "Groceries", D("1000.00")),
]
# Invented customer and store names, made up for this test.
CUSTOMERS = [
    (5001, "Ada Stone", "USA"),
    (5002, "Ada Stone", "UK"),
    (5003, "Bo Reed", "Germany"),
    (5004, "Cy Park", "France"),
    (5005, "Di Moss", "Canada"),
    (5006, "Ed Vale", "Australia"),
    (5007, "Flo Hart", "USA"),
]
STORES = [
    (1, "North Co", "Berlin", "USA"),
    (2, "North Co", "Paris", "USA"),
    (3, "North Co", "London", "UK"),
    (4, "South Ltd", "Sydney", "USA"),
    (5, "West Inc", "Toronto", "Canada"),
]


def make_star(spark, sales=SALES, products=PRODUCTS) -> Star:
    def frame(rows, table):
        return spark.createDataFrame(rows, declared_schema(table, with_audit=False))

    return Star(
        fact=frame(sales, "sales_fact"),
        date=frame(DATES, "date_dim"),
        customer=frame(CUSTOMERS, "customer_dim"),
        product=frame(products, "product_dim"),
        store=frame(STORES, "store_dim"),
    )


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_wide_view_columns_and_rows(star):
    wide = star_join(star)
    assert wide.columns == WIDE_COLUMNS
    assert wide.count() == 8


def test_sales_by_country_uses_store_country(star):
    assert sorted(rows(reports.sales_by_country(star))) == [("UK", 600.0), ("USA", 1300.1)]


def test_sales_by_country_category_order_and_tie_break(star):
    assert rows(reports.sales_by_country_category(star)) == [
        ("USA", "Electronics", 500.1),
        ("UK", "Electronics", 500.0),
        ("USA", "Clothing", 400.0),
        ("USA", "Stationery", 400.0),
        ("UK", "Clothing", 100.0),
    ]


def test_avg_sales_by_quarter_pools_years(star):
    assert rows(reports.avg_sales_by_quarter(star)) == [("Q2", 300.05), ("Q1", 280.0), ("Q4", 90.0)]


def test_top_customers_merges_namesakes_and_cuts_ties(star):
    assert rows(reports.top_customers(star)) == [
        ("Ada Stone", 600.0),
        ("Bo Reed", 500.0),
        ("Cy Park", 400.0),
        ("Di Moss", 200.1),
        ("Ed Vale", 100.0),
    ]


def test_quantity_by_store_merges_stores_and_sorts_ascending(star):
    assert rows(reports.quantity_by_store(star)) == [
        ("North Co", "UK", 13),
        ("North Co", "USA", 4),
        ("South Ltd", "USA", 15),
    ]


def test_sales_by_category(star):
    assert rows(reports.sales_by_category(star.fact, star.product)) == [
        ("Electronics", 1000.1),
        ("Clothing", 500.0),
        ("Stationery", 400.0),
    ]


def test_relationships_clean_star(star):
    got = {r["dimension"]: r for r in relationships(star).collect()}
    assert got["product_dim"]["unused_keys"] == 1
    assert got["store_dim"]["unused_keys"] == 1
    assert got["customer_dim"]["unused_keys"] == 0
    assert got["date_dim"]["unused_keys"] == 0
    assert all(r["orphan_rows"] == 0 and r["duplicate_keys"] == 0 and r["fact_rows"] == 8 for r in got.values())


def test_orphan_store_drops_from_full_join_only(spark):
    sales = [(10001, 20200101, 99, 1001, 5001, D("300.00"), 1)] + SALES[1:]
    dirty = make_star(spark, sales=sales)
    assert star_join(dirty).count() == 7
    country_total = sum(r[1] for r in rows(reports.sales_by_country(dirty)))
    category_total = sum(r[1] for r in rows(reports.sales_by_category(dirty.fact, dirty.product)))
    assert country_total == pytest.approx(1600.10)
    assert category_total == pytest.approx(1900.10)
    store = [r for r in relationships(dirty).collect() if r["dimension"] == "store_dim"][0]
    assert store["orphan_rows"] == 1


def test_repeated_product_multiplies_sales(spark):
    dirty = make_star(spark, products=PRODUCTS + [PRODUCTS[0]])
    assert star_join(dirty).count() == 11
    totals = dict(rows(reports.sales_by_category(dirty.fact, dirty.product)))
    assert totals["Electronics"] == pytest.approx(2000.20)
    product = [r for r in relationships(dirty).collect() if r["dimension"] == "product_dim"][0]
    assert product["duplicate_keys"] == 1


def test_empty_fact_gives_empty_reports(spark):
    empty = make_star(spark, sales=[])
    for report in (
        reports.sales_by_country,
        reports.sales_by_country_category,
        reports.avg_sales_by_quarter,
        reports.top_customers,
        reports.quantity_by_store,
    ):
        assert report(empty).count() == 0
    assert reports.sales_by_category(empty.fact, empty.product).count() == 0


def test_null_category_is_its_own_group(spark):
    products = [(1001, "Lamp", None, D("19.99"))] + PRODUCTS[1:]
    dirty = make_star(spark, products=products)
    totals = dict(rows(reports.sales_by_category(dirty.fact, dirty.product)))
    assert totals[None] == pytest.approx(1000.10)


def test_pruned_joins_agree_on_a_clean_star(star):
    from starmart.operators.star import dimensions_for, summarize_star

    assert dimensions_for(["Country", "Category"]) == ["product_dim", "store_dim"]
    measures = {"Total_Sales": ("sum", "Sales_Amount")}
    full = sorted(rows(summarize_star(star, ["Country", "Category"], measures)))
    pruned = sorted(rows(summarize_star(star, ["Country", "Category"], measures, prune_joins=True)))
    assert full == pruned


def test_preview_orders_and_limits(star):
    from pyspark.sql import functions as F

    from starmart.sources.tables import preview

    first = rows(preview(star.fact, 3, [F.desc("Sales_Amount"), F.asc("SalesID")]))
    assert [r[0] for r in first] == [10003, 10004, 10001]
    assert preview(star.fact, 5).count() == 5
