"""Point-in-time sales, baskets, reconciliation and repurchase chances on small hand-worked tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from starmart import jobs
from starmart.plans.baskets import products_bought_together
from starmart.plans.history import sales_point_in_time
from starmart.plans.repurchase import HORIZON_DAYS, customer_repurchase_score

FACT = ("SalesID long, DateID int, StoreID long, ProductID long, CustomerID long, Sales_Amount decimal(18,2),"
        " Quantity_Sold int, Ingested_At timestamp")
NIGHT = datetime(2024, 1, 1, 2)


def sale(sale_id, day, product, customer, amount="10.00", at=NIGHT):
    return (sale_id, day, 1, product, customer, Decimal(amount), 1, at)


def test_sales_keep_the_versions_of_their_day(spark):
    fact = spark.createDataFrame(
        [
            sale(1, 20240109, 7, 1), sale(2, 20240110, 7, 1), sale(3, 20250101, 7, 1),
            sale(4, 20200101, 7, None),  # before the first version: the earliest applies
            sale(5, None, 7, 1), sale(6, 20240231, 7, 1),  # no day, no real day
            sale(7, 20240109, 99, 2), sale(7, 20240110, 99, 2, at=NIGHT + timedelta(1)),  # unknown keys; restated
        ],
        FACT,
    )
    versions = [(7, "Pen", "Stationery", Decimal("2.00"), datetime(2023, 5, 1)), (7, "Pen", "Gifts", Decimal("3.00"), datetime(2024, 1, 10, 23, 59))]
    product = spark.createDataFrame(versions + versions[:1], "ProductID long, Product string, Category string, Price decimal(18,2), Updated_At timestamp")
    customer = spark.createDataFrame([(1, "Ann", None, datetime(2022, 1, 1))], "CustomerID long, Customer_Name string, Region string, Updated_At timestamp")
    rows = {r.SalesID: r for r in sales_point_in_time(fact, product, customer).collect()}
    assert {i: r.Category for i, r in rows.items()} == {
        1: "Stationery", 2: "Gifts", 3: "Gifts", 4: "Stationery", 5: "Stationery", 6: "Stationery", 7: None,
    }
    assert rows[7].DateID == 20240110 and rows[4].Customer_Name is None and rows[1].Customer_Name == "Ann"

    later = product.union(spark.createDataFrame([(7, "Pen", "Toys", Decimal("9.00"), datetime(2024, 6, 1))], product.schema))
    moved = {r.SalesID for r in sales_point_in_time(fact, later, customer).collect() if r.Category == "Toys"}
    assert moved == {3}


@pytest.mark.parametrize("part", [3, 256])
def test_every_pair_of_a_basket_is_counted(spark, part):
    baskets = {(1, 20240101): set(range(40)), (1, 20240102): {3, 5}, (2, 20240101): {5, 3, 100}, (3, 20240101): {7}}
    rows = [(c, d, p) for (c, d), products in baskets.items() for p in products]
    sales = [sale(i, d, p, c) for i, (c, d, p) in enumerate(rows)]
    sales += [sale(900, 20240101, 3, 1), sales[0], sale(901, 20240101, 3, None), sale(902, None, 3, 1), sale(903, 20240101, None, 1)]
    found = {(r.product_a, r.product_b): (r.baskets, r.baskets_a, r.baskets_b, r.lift)
             for r in products_bought_together(spark.createDataFrame(sales, FACT), part).collect()}
    pairs = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    sold = Counter(p for products in baskets.values() for p in products)
    assert found == {(a, b): (n, sold[a], sold[b], n * 4 / (sold[a] * sold[b])) for (a, b), n in pairs.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_reconciliation_adds_up_to_the_star_join(spark, data_root, folder):
    rows = {r.step: r for r in jobs.report_total_reconciliation(spark, f"{data_root}/{folder}").collect()}
    assert sorted(rows) == list(range(1, 10))
    assert sum(rows[i].sales_rows for i in range(1, 9)) == rows[9].sales_rows == jobs.star_join(spark, f"{data_root}/{folder}").count()
    assert sum(rows[i].amount for i in range(1, 9)) == rows[9].amount


def test_repurchase_chances_rank_buyers_and_match_their_share(spark, data_root):
    rows = jobs.customer_repurchase_score(spark, f"{data_root}/sf0.01").collect()
    buyers = sorted(r.buy_probability for r in rows if r.bought)
    others = sorted(r.buy_probability for r in rows if not r.bought)
    ahead = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
    assert ahead >= 0.6 * len(buyers) * len(others)
    assert abs(sum(r.buy_probability for r in rows) / len(rows) - len(buyers) / len(rows)) <= 0.1


def test_later_sales_change_only_what_followed(spark):
    start = date(2024, 1, 1)
    days = [start + timedelta(i) for i in range(400)]
    calendar = spark.createDataFrame([(int(f"{d:%Y%m%d}"), d) for d in days], "DateID int, Date date")
    key = lambda i: int(f"{days[i]:%Y%m%d}")
    early = [sale(c * 1000 + i, key(i), 1, c) for c in range(1, 30) for i in range(c, 300, 5 * c)]
    cutoff = days[300]
    score = lambda sales: {r.CustomerID: r for r in customer_repurchase_score(spark.createDataFrame(sales, FACT), calendar, cutoff).collect()}
    before, after = score(early), score(early + [sale(99_000, key(310), 1, 3), sale(99_001, key(300 + HORIZON_DAYS + 1), 1, 4), sale(99_002, key(310), 1, 77)])
    assert {c: r.buy_probability for c, r in before.items()} == {c: r.buy_probability for c, r in after.items()}
    assert [c for c, r in after.items() if r.bought] == [3] and not any(r.bought for r in before.values())
    few = score([sale(1, key(299), 1, 5)])
    assert few[5].buy_probability == 0.5 and few[5].purchases == 1 and few[5].last_purchase == days[299]
    assert score([sale(1, key(299), 1, None)]) == {}
