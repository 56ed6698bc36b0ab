"""Approximate answers within their error bounds, and laws of whole-workflow jobs."""

from __future__ import annotations

import math

import pytest

from starmart import jobs
from starmart.functions.labels import CATEGORIES
from starmart.plans import workflow
from starmart.sources.catalog import new_database
from tests.support import duck_connection, duck_rows


@pytest.fixture(scope="module")
def mid(data_root):
    folder = f"{data_root}/sf0.01"
    return folder, duck_connection(folder)


def test_distinct_customers_within_five_percent(spark, mid):
    folder, con = mid
    exact = dict(
        duck_rows(
            con,
            "SELECT s.Country, count(DISTINCT f.CustomerID) FROM sales_fact f JOIN store_dim s ON f.StoreID = s.StoreID "
            "GROUP BY 1",
        )
    )
    got = {r["Country"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= max(0.05 * n, 2)


def test_median_rank_error_within_one_percent(spark, mid):
    folder, con = mid
    amounts: dict = {}
    for category, amount in duck_rows(
        con, "SELECT p.Category, f.Sales_Amount FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID"
    ):
        if amount is not None:
            amounts.setdefault(category, []).append(amount)
    for row in jobs.approx_median_sale_by_category(spark, folder).collect():
        values = sorted(amounts.get(row["Category"], []))
        assert row["amount_count"] == len(values)
        if not values:
            assert row["approx_median"] is None
            continue
        n = len(values)
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == row["approx_median"]]
        assert positions and min(abs(p - target) for p in positions) <= math.ceil(0.01 * n)


def test_sampled_totals_within_twenty_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    con = duck_connection(folder)
    exact = {
        c: (n, t)
        for c, n, t in duck_rows(
            con,
            "SELECT p.Category, count(*), CAST(sum(f.Sales_Amount) AS DOUBLE) FROM sales_fact f "
            "JOIN product_dim p ON f.ProductID = p.ProductID GROUP BY 1",
        )
    }
    got = {r["Category"]: r for r in jobs.sampled_category_totals(spark, folder).collect()}
    checked = 0
    for category, (n, total) in exact.items():
        if n >= 10_000:
            checked += 1
            assert got[category]["est_total"] == pytest.approx(total, rel=0.2)
            assert 0.08 * n < got[category]["sampled_rows"] < 0.12 * n
    assert checked > 0
    again = {r["Category"]: r["sampled_rows"] for r in jobs.sampled_category_totals(spark, folder).collect()}
    assert again == {c: r["sampled_rows"] for c, r in got.items()}


def test_schema_conformance_names_types_and_nulls(spark, mid):
    folder, con = mid
    rows = {(r["table_name"], r["column_name"]): r for r in jobs.schema_conformance_report(spark, folder).collect()}
    assert rows[("sales_fact", "Sales_Amount")]["type_matches"] is True
    assert rows[("sales_fact", "Sales_Amount")]["actual_type"] == "DECIMAL(18,2)"
    audit = rows[("product_dim", "Updated_At")]
    assert (audit["declared_type"], audit["actual_type"], audit["type_matches"]) == (None, "TIMESTAMP", False)
    nulls = duck_rows(con, "SELECT count(*) - count(CustomerID) FROM sales_fact")[0][0]
    assert rows[("sales_fact", "CustomerID")]["null_count"] == nulls
    assert len(rows) == 7 + 1 + 6 + 4 + 1 + 3 + 1 + 4


def test_notebook_workflow_laws(spark):
    size = workflow.StarSize(days=400, products=30, customers=60, stores=8, sales=3000)
    first = workflow.star_schema_notebook_run(spark, size, new_database(spark), seed=5).collect()
    again = workflow.star_schema_notebook_run(spark, size, new_database(spark), seed=5).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert 1 <= len(first) <= 4 and {r["Category"] for r in first} <= set(CATEGORIES)
    totals = [r["Total_Sales"] for r in first]
    assert totals == sorted(totals, reverse=True)
    star = workflow.generate_star(spark, size, seed=5)
    generated = star.fact.agg({"Sales_Amount": "sum"}).first()[0]
    assert sum(totals) == pytest.approx(float(generated))
