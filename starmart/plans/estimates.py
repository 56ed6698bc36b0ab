"""Distribution estimates: approximate distinct counts and medians, heavy hitters, exact medians.

The approximate aggregates are mergeable sketches (HyperLogLog++ for
distinct counts, a quantile summary for medians), so each task summarises its
own rows and only the small sketches are shuffled, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.selection import group_medians
from starmart.sources.tables import Star

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct customers buying in each store country."""
    joined = star.fact.select("StoreID", "CustomerID").join(star.store.select("StoreID", "Country"), "StoreID")
    return joined.groupBy("Country").agg(F.approx_count_distinct("CustomerID", rsd).alias("approx_customers"))


def approx_median_sale_by_category(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median of sale amounts per category (rank error below n / accuracy)."""
    joined = star.fact.select("ProductID", "Sales_Amount").join(star.product.select("ProductID", "Category"), "ProductID")
    return joined.groupBy("Category").agg(
        F.count("Sales_Amount").alias("amount_count"),
        F.percentile_approx("Sales_Amount", 0.5, accuracy).cast("decimal(18,2)").alias("approx_median"),
    )


def approx_top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the sales lines that name a product, with their line counts.

    Line counts per product are exact (a partial-then-final count, so hot
    products are counted inside each task), which meets any error bound; the
    total is a scalar subquery.
    """
    named = fact.select("ProductID").where(F.col("ProductID").isNotNull())
    counts = named.groupBy("ProductID").agg(F.count(F.lit(1)).alias("est_rows"))
    total = named.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= F.lit(min_share) * total).select("ProductID", "est_rows")


def sales_median_by_category(star: Star) -> DataFrame:
    """Exact median sale amount per category (mean of the two middle values when the count is even).

    The medians are found by narrowing value ranges, so a category may have any
    number of distinct amounts. Categories without any amount are kept.
    """
    joined = star.fact.select("ProductID", "Sales_Amount").join(star.product.select("ProductID", "Category"), "ProductID")
    medians = group_medians(joined, "Category", "Sales_Amount")
    return medians.withColumnsRenamed({"value_count": "amount_count", "median": "median_amount"})


APPROX_TOP_PRODUCTS_SQL = """
WITH c AS (SELECT ProductID, count(*) AS est_rows FROM sales_fact WHERE ProductID IS NOT NULL GROUP BY 1)
SELECT ProductID, est_rows FROM c
WHERE est_rows >= 0.01 * (SELECT count(*) FROM sales_fact WHERE ProductID IS NOT NULL)
"""

SALES_MEDIAN_BY_CATEGORY_SQL = """
WITH j AS (SELECT p.Category, f.Sales_Amount AS a FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID),
n AS (SELECT Category, count(a) AS amount_count FROM j GROUP BY 1),
r AS (SELECT j.Category, j.a, row_number() OVER (PARTITION BY j.Category ORDER BY j.a) AS rn, n.amount_count
      FROM j JOIN n ON j.Category IS NOT DISTINCT FROM n.Category WHERE j.a IS NOT NULL),
m AS (SELECT Category, CAST(sum(a) AS DOUBLE) / count(*) AS median_amount FROM r
      WHERE rn IN ((amount_count + 1) // 2, amount_count // 2 + 1) GROUP BY 1)
SELECT n.Category, n.amount_count, m.median_amount FROM n LEFT JOIN m ON n.Category IS NOT DISTINCT FROM m.Category
"""
