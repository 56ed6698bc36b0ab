"""Market baskets: products that customers buy on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.versions import latest_by
from starmart.session import checkpointed

#: Products of a basket that are paired in one step. Larger baskets are cut into parts, and the parts are paired.
PART_PRODUCTS = 256


def basket_pairs(items: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """(product_a, product_b), a < b, once for every basket that holds both.

    ``items`` has one row per CustomerID, DateID and ProductID. A basket of many
    products is cut into parts of about ``part_products``; every two parts meet in a
    group of their own, so one basket's pairs are made by many tasks.
    """
    basket = ["CustomerID", "DateID"]
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    parts = F.ceil(F.col("products") / part_products).cast("int")
    dealt = items.join(sizes, basket).select(
        *basket, "ProductID", parts.alias("parts"), F.pmod(F.xxhash64("ProductID"), parts).cast("int").alias("part")
    )
    met = dealt.select(*basket, "ProductID", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    groups = met.groupBy(*basket, "low", "high").agg(
        F.collect_list(F.when(F.col("part") == F.col("low"), F.col("ProductID"))).alias("first"),
        F.collect_list(F.when(F.col("part") == F.col("high"), F.col("ProductID"))).alias("second"),
    )
    # Within one part, each pair is met from both sides.
    pairs = F.expr(
        "flatten(transform(first, a -> transform(filter(second, b -> low < high or a < b),"
        " b -> struct(least(a, b) as product_a, greatest(a, b) as product_b))))"
    )
    return groups.select(F.inline(pairs))


def products_bought_together(fact: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """How often two products share a basket, and how much more often than by chance (``lift``).

    A basket holds the distinct products that one customer bought on one day, by each
    sale's latest delivery. Sales without a customer, day or product are left out.
    Every pair that occurs is counted, however rare.
    """
    sales = latest_by(fact.select("SalesID", "Ingested_At", "CustomerID", "DateID", "ProductID"), "SalesID", ["Ingested_At"])
    named = sales.select("CustomerID", "DateID", "ProductID").dropna()
    items = checkpointed(named.distinct())
    together = basket_pairs(items, part_products).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    sold = items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n"))
    every = items.select("CustomerID", "DateID").distinct().agg(F.count(F.lit(1))).scalar()
    counted = together.join(sold.select(F.col("ProductID").alias("product_a"), F.col("n").alias("baskets_a")), "product_a").join(
        sold.select(F.col("ProductID").alias("product_b"), F.col("n").alias("baskets_b")), "product_b"
    )
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return counted.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", (F.col("baskets") * every.cast("double") / chance).alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH s AS (
  SELECT SalesID, CustomerID, DateID, ProductID FROM sales_fact
  QUALIFY row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) = 1),
i AS (SELECT DISTINCT CustomerID, DateID, ProductID FROM s
      WHERE CustomerID IS NOT NULL AND DateID IS NOT NULL AND ProductID IS NOT NULL),
n AS (SELECT ProductID, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT CustomerID, DateID FROM i)),
p AS (SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS baskets
      FROM i a JOIN i b ON a.CustomerID = b.CustomerID AND a.DateID = b.DateID AND a.ProductID < b.ProductID GROUP BY 1, 2)
SELECT p.*, x.n AS baskets_a, y.n AS baskets_b, p.baskets * CAST(t.n AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.ProductID = product_a JOIN n y ON y.ProductID = product_b, t
"""
