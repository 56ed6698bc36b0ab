"""OLAP views of the star: subtotals (rollup), every margin (cube) and pivots.

Rollup and cube run as one grouping-sets aggregate, so the fact is read and
shuffled once for all levels. ``grouping_id`` tells a subtotal's null label
apart from a null stored label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import join_dimensions
from starmart.sources.tables import Star

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def _level(levels: dict[int, str]) -> F.Column:
    gid = F.grouping_id()
    expr = None
    for value, label in levels.items():
        expr = F.when(gid == value, F.lit(label)) if expr is None else expr.when(gid == value, F.lit(label))
    return expr


def sales_rollup_country_category(star: Star) -> DataFrame:
    """Sales by store country and category, with country subtotals and a grand total."""
    joined = join_dimensions(
        star.fact.select("StoreID", "ProductID", "Sales_Amount"),
        star,
        ["store_dim", "product_dim"],
        {"store_dim": ["Country"], "product_dim": ["Category"]},
    )
    return joined.rollup("Country", "Category").agg(
        _level({0: "country_category", 1: "country", 3: "total"}).alias("level"),
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("Sales_Amount").cast("double").alias("Total_Sales"),
    ).select("level", "Country", "Category", "sales_rows", "Total_Sales")


def sales_cube_country_quarter(star: Star) -> DataFrame:
    """Sales for every combination of store country and quarter label, with all margins."""
    joined = join_dimensions(
        star.fact.select("StoreID", "DateID", "Sales_Amount"),
        star,
        ["store_dim", "date_dim"],
        {"store_dim": ["Country"], "date_dim": ["Quarter"]},
    )
    return joined.cube("Country", "Quarter").agg(
        _level({0: "country_quarter", 1: "country", 2: "quarter", 3: "total"}).alias("level"),
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("Sales_Amount").cast("double").alias("Total_Sales"),
    ).select("level", "Country", "Quarter", "sales_rows", "Total_Sales")


def category_quarter_pivot(star: Star) -> DataFrame:
    """One row per category with each quarter label's sales in its own column.

    The quarter labels are listed up front, so the pivot needs no extra pass
    to find them.
    """
    joined = join_dimensions(
        star.fact.select("ProductID", "DateID", "Sales_Amount"),
        star,
        ["product_dim", "date_dim"],
        {"product_dim": ["Category"], "date_dim": ["Quarter"]},
    )
    pivoted = joined.groupBy("Category").pivot("Quarter", QUARTERS).agg(F.sum("Sales_Amount"))
    return pivoted.select("Category", *[F.col(q).cast("double").alias(q) for q in QUARTERS])


SALES_ROLLUP_COUNTRY_CATEGORY_SQL = """
SELECT CASE grouping(s.Country, p.Category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       s.Country, p.Category, count(*) AS sales_rows, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales
FROM sales_fact f JOIN store_dim s ON f.StoreID = s.StoreID JOIN product_dim p ON f.ProductID = p.ProductID
GROUP BY ROLLUP (s.Country, p.Category)
"""

SALES_CUBE_COUNTRY_QUARTER_SQL = """
SELECT CASE grouping(s.Country, d.Quarter) WHEN 0 THEN 'country_quarter' WHEN 1 THEN 'country'
            WHEN 2 THEN 'quarter' ELSE 'total' END AS level,
       s.Country, d.Quarter, count(*) AS sales_rows, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales
FROM sales_fact f JOIN store_dim s ON f.StoreID = s.StoreID JOIN date_dim d ON f.DateID = d.DateID
GROUP BY CUBE (s.Country, d.Quarter)
"""

CATEGORY_QUARTER_PIVOT_SQL = """
SELECT p.Category,
       CAST(sum(f.Sales_Amount) FILTER (WHERE d.Quarter = 'Q1') AS DOUBLE) AS Q1,
       CAST(sum(f.Sales_Amount) FILTER (WHERE d.Quarter = 'Q2') AS DOUBLE) AS Q2,
       CAST(sum(f.Sales_Amount) FILTER (WHERE d.Quarter = 'Q3') AS DOUBLE) AS Q3,
       CAST(sum(f.Sales_Amount) FILTER (WHERE d.Quarter = 'Q4') AS DOUBLE) AS Q4
FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID JOIN date_dim d ON f.DateID = d.DateID
GROUP BY p.Category
"""
