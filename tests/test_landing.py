"""Validation and typed loading of raw text sale records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from starmart.sources.schemas import landing_schema

ARRIVAL = dt.datetime(2024, 1, 2, 3, 4, 5)

# Made-up landing records: one clean, and one broken field at a time.
CLEAN = ("0010001", "20240229", " 7 ", "1001", "5001", " -12.50", "3", ARRIVAL, "in/a.csv")


def record(**changes):
    names = ["SalesID", "DateID", "StoreID", "ProductID", "CustomerID", "Sales_Amount", "Quantity_Sold"]
    values = list(CLEAN)
    for name, value in changes.items():
        values[names.index(name)] = value
    return tuple(values)


BAD = [
    (record(Sales_Amount="abc"), ["Sales_Amount"]),
    (record(Sales_Amount="N/A"), ["Sales_Amount"]),
    (record(Sales_Amount=""), ["Sales_Amount"]),
    (record(Sales_Amount="12,50"), ["Sales_Amount"]),
    (record(Sales_Amount="1,234.00"), ["Sales_Amount"]),
    (record(Sales_Amount="$12.00"), ["Sales_Amount"]),
    (record(Sales_Amount="1.234"), ["Sales_Amount"]),
    (record(DateID="2023-05-01"), ["DateID"]),
    (record(DateID="01/05/2023"), ["DateID"]),
    (record(DateID="20230230"), ["DateID"]),
    (record(Quantity_Sold="two"), ["Quantity_Sold"]),
    (record(Quantity_Sold="3.0"), ["Quantity_Sold"]),
    (record(Quantity_Sold="-"), ["Quantity_Sold"]),
    (record(Quantity_Sold="3000000000"), ["Quantity_Sold"]),
    (record(ProductID="SKU-1001"), ["ProductID"]),
    (record(CustomerID=None, StoreID="x"), ["CustomerID", "StoreID"]),
    (record(SalesID="99999999999999999999"), ["SalesID"]),
]


@pytest.fixture(scope="module")
def landing(spark):
    rows = [CLEAN, record(Quantity_Sold=" 4 ")] + [r for r, _ in BAD]
    return spark.createDataFrame(rows, landing_schema())


def test_conform_checks_unread_columns(spark):
    from starmart.sources.schemas import conform, declared_schema

    rows = [(1, "Lamp", None, Decimal("1.00"))]
    product = spark.createDataFrame(rows, declared_schema("product_dim", with_audit=False))
    with pytest.raises(PySparkException, match="Category"):
        conform(product, "product_dim").select("ProductID").count()


@pytest.mark.parametrize("key, price, column", [("1.9", "1.25", "ProductID"), ("1", "1.239", "Price")])
def test_conform_fails_on_values_a_cast_would_change(spark, key, price, column):
    from starmart.sources.schemas import conform

    text = f"SELECT {key} AS ProductID, 'Lamp' AS Product, 'Stationery' AS Category, {price} AS Price"
    with pytest.raises(PySparkException, match=column):
        conform(spark.sql(text), "product_dim").collect()
    assert conform(spark.sql(text.replace(key, "1").replace(price, "1.25")), "product_dim").count() == 1
