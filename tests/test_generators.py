"""Properties of the repeatable synthetic tables and of foreign-key sampling."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart.functions.labels import CATEGORIES, CITIES, COUNTRIES, REGIONS
from starmart.sources import synthetic


def test_calendar_is_gapless_and_consistent(spark):
    rows = synthetic.gen_date_dim(spark, "2020-01-01", 1825).orderBy("Date").collect()
    assert len(rows) == 1825
    assert rows[0]["DateID"] == 20200101 and rows[-1]["Date"] == dt.date(2024, 12, 29)
    leap = [r for r in rows if r["DateID"] == 20200229][0]
    assert (leap["Day"], leap["Month"], leap["Year"], leap["Quarter"]) == (29, "February", 2020, "Q1")
    for a, b in zip(rows, rows[1:]):
        assert (b["Date"] - a["Date"]).days == 1
    con = duckdb.connect()
    expected = con.execute(
        "SELECT CAST(strftime(d, '%Y%m%d') AS INT), d, day(d), monthname(d), year(d), concat('Q', quarter(d)) "
        "FROM (SELECT DATE '2020-01-01' + CAST(i AS INT) AS d FROM range(1825) t(i)) ORDER BY d"
    ).fetchall()
    assert [tuple(r) for r in rows] == [tuple(e) for e in expected]


@pytest.mark.parametrize(
    "make,key,first,column,domain",
    [
        (synthetic.gen_product_dim, "ProductID", 1001, "Category", CATEGORIES),
        (synthetic.gen_customer_dim, "CustomerID", 5001, "Region", REGIONS),
        (synthetic.gen_store_dim, "StoreID", 1, "City", CITIES),
        (synthetic.gen_store_dim, "StoreID", 1, "Country", COUNTRIES),
    ],
)
def test_dimension_keys_domains_and_spread(spark, make, key, first, column, domain):
    n = 3000
    df = make(spark, n, 42)
    rows = df.collect()
    assert sorted(r[key] for r in rows) == list(range(first, first + n))
    assert all(v is not None for r in rows for v in r)
    counts = Counter(r[column] for r in rows)
    assert set(counts) == set(domain)
    expected = n / len(domain)
    assert all(abs(c - expected) < 0.2 * expected for c in counts.values())


def test_names_and_prices_have_the_promised_shape(spark):
    products = synthetic.gen_product_dim(spark, 2000, 7).collect()
    assert all(p["Product"].isalpha() and p["Product"][0].isupper() and p["Product"][1:].islower() for p in products)
    prices = [p["Price"] for p in products]
    assert min(prices) >= Decimal("10.00") and max(prices) <= Decimal("1000.00")
    assert all(p == p.quantize(Decimal("0.01")) for p in prices)
    customers = synthetic.gen_customer_dim(spark, 500, 7).collect()
    assert all(len(c["Customer_Name"].split(" ")) == 2 for c in customers)


def test_same_seed_same_rows_other_seed_other_rows(spark):
    a = {tuple(r) for r in synthetic.gen_customer_dim(spark, 300, 42).collect()}
    b = {tuple(r) for r in synthetic.gen_customer_dim(spark, 300, 42).repartition(7).collect()}
    c = {tuple(r) for r in synthetic.gen_customer_dim(spark, 300, 43).collect()}
    assert a == b
    assert a != c


def test_sales_sample_existing_keys_uniformly(spark):
    date = synthetic.gen_date_dim(spark, "2020-01-01", 1825)
    product = synthetic.gen_product_dim(spark, 50, 42)
    customer = synthetic.gen_customer_dim(spark, 80, 42)
    store = synthetic.gen_store_dim(spark, 20, 42)
    # Repeated dimension rows are one choice each.
    store = store.unionByName(store.where(F.col("StoreID") == 1))
    fact = synthetic.gen_sales_fact(date, store, product, customer, 20000, 42).cache()
    rows = fact.collect()
    assert sorted(r["SalesID"] for r in rows) == list(range(10001, 30001))
    assert all(v is not None for r in rows for v in r)
    stores = Counter(r["StoreID"] for r in rows)
    assert set(stores) == set(range(1, 21))
    assert max(stores.values()) < 1.25 * 20000 / 20 and min(stores.values()) > 0.75 * 20000 / 20
    dates = {r["DateID"] for r in date.collect()}
    assert {r["DateID"] for r in rows} <= dates
    amounts = [r["Sales_Amount"] for r in rows]
    assert min(amounts) >= Decimal("20.00") and max(amounts) <= Decimal("5000.00")
    assert {r["Quantity_Sold"] for r in rows} == set(range(1, 11))
    again = {tuple(r) for r in synthetic.gen_sales_fact(date, store, product, customer, 20000, 42).collect()}
    assert again == {tuple(r) for r in rows}


def test_sample_foreign_keys_covers_month_ends(spark):
    date = synthetic.gen_date_dim(spark, "2020-01-01", 1825)
    customers = synthetic.gen_customer_dim(spark, 20000, 1)
    picks = synthetic.sample_foreign_keys(customers, date, 42).collect()
    assert len(picks) == 20000
    keys = {r["DateID"] for r in date.collect()}
    assert all(r["DateID"] in keys for r in picks)
    by_day = Counter(r["DateID"] % 100 for r in picks)
    # Days 29 to 31 exist in fewer months, so they are drawn less often; every other day about equally.
    common = [by_day[d] for d in range(1, 29)]
    assert max(common) < 1.5 * min(common)


def test_rows_do_not_depend_on_the_partition_count(spark):
    def star(partitions):
        date = synthetic.gen_date_dim(spark, "2020-01-01", 100, partitions)
        product = synthetic.gen_product_dim(spark, 40, 9, partitions=partitions)
        customer = synthetic.gen_customer_dim(spark, 50, 9, partitions=partitions)
        store = synthetic.gen_store_dim(spark, 10, 9, partitions=partitions)
        fact = synthetic.gen_sales_fact(date, store, product, customer, 5000, 9, partitions=partitions)
        return [sorted(tuple(r) for r in df.collect()) for df in (date, product, customer, store, fact)]

    assert star(1) == star(7)


def test_keys_are_numbered_in_order_across_ranges(spark):
    keys = [5_000_000, -3, 0, 999_999, 1_000_000, 1_000_001, None, 0]
    dim = spark.createDataFrame([(key,) for key in keys], "k long")
    index, n = synthetic.dense_index(dim, "k")
    assert n == 6 and [tuple(r) for r in index.orderBy("_idx").collect()] == list(enumerate(sorted({k for k in keys if k is not None})))
