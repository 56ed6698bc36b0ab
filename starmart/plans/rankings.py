"""Rankings: best products per category, stores within their country, top customers by id.

Every ranking aggregates first (one row per ranked member), then ranks the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import competition_rank, top_k_per_group
from starmart.operators.versions import latest_by
from starmart.sources.tables import Star


def product_current(product: DataFrame) -> DataFrame:
    """The latest version of each product, values as stored."""
    return latest_by(product, "ProductID", ["Updated_At"])


def customer_current(customer: DataFrame) -> DataFrame:
    """The latest version of each customer, values as stored."""
    return latest_by(customer, "CustomerID", ["Updated_At"])


def _sold_per_member(fact: DataFrame, dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Exact sales (``_exact``) per ``label`` and ``key``, for keys on both sides.

    Sales are summed per key before the join, so a key with a large share of all
    sales is reduced in every task. A key with several dimension rows under a
    label counts as often there.
    """
    sold = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("Sales_Amount").alias("_sold"))
    listed = dimension.groupBy(label, key).agg(F.count(F.lit(1)).alias("_rows"))
    exact = (F.col("_sold") * F.col("_rows").cast("decimal(9,0)")).cast("decimal(38,2)")
    return listed.join(sold, key).select(label, key, exact.alias("_exact"))


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by amount within each category (ties by ProductID)."""
    ranked = top_k_per_group(
        _sold_per_member(star.fact, star.product, "ProductID", "Category"),
        ["Category"],
        [F.desc_nulls_last("_exact"), F.asc("ProductID")],
        k,
        rank_name="product_rank",
        tiebreak=["ProductID"],
    )
    return ranked.select("Category", "product_rank", "ProductID", F.col("_exact").cast("double").alias("Total_Sales"))


def store_rank_in_country(star: Star) -> DataFrame:
    """Every store ranked within its country by total sales (ties share a rank)."""
    totals = _sold_per_member(star.fact, star.store, "StoreID", "Country")
    ranked = competition_rank(totals, ["Country"], "_exact", "sales_rank")
    return ranked.select("Country", "StoreID", F.col("_exact").cast("double").alias("Total_Sales"), "sales_rank")


def top_customers_by_id(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` customers (by id) with the largest total purchase, named by their latest version.

    Sales are totalled per customer first; only known customers count, each
    sale once however many versions the customer has. The names are looked up
    for the ``k`` winners only.
    """
    totals = (
        star.fact.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.sum("Sales_Amount").alias("_exact"))
    )
    known = star.customer.select("CustomerID").distinct()
    top = (
        totals.join(known, "CustomerID", "left_semi")
        .orderBy(F.desc_nulls_last("_exact"), F.asc("CustomerID"))
        .limit(k)
    )
    # The winners are at most k rows, so broadcasting them is bounded.
    names = customer_current(
        star.customer.select("CustomerID", "Customer_Name", "Updated_At").join(
            F.broadcast(top.select("CustomerID")), "CustomerID", "left_semi"
        )
    )
    return (
        top.join(F.broadcast(names), "CustomerID", "left")
        .select("CustomerID", "Customer_Name", F.col("_exact").cast("double").alias("Total_purchase"))
        .orderBy(F.desc_nulls_last("Total_purchase"), F.asc("CustomerID"))
    )


def realized_price_by_product(star: Star) -> DataFrame:
    """Average amount received per unit for each product, against its current list price."""
    sold = star.fact.where(
        F.col("ProductID").isNotNull()
        & F.col("Sales_Amount").isNotNull()
        & F.col("Quantity_Sold").isNotNull()
        & (F.col("Quantity_Sold") > 0)
    )
    totals = sold.groupBy("ProductID").agg(
        F.sum(F.col("Quantity_Sold").cast("long")).alias("units"),
        F.sum("Sales_Amount").alias("revenue"),
    )
    prices = product_current(star.product.select("ProductID", "Price", "Updated_At")).select(
        "ProductID", F.col("Price").alias("list_price")
    )
    unit_price = F.col("revenue").cast("double") / F.col("units").cast("double")
    return totals.join(prices, "ProductID", "left").select(
        "ProductID",
        "units",
        "revenue",
        unit_price.alias("unit_price"),
        "list_price",
        F.when(F.col("list_price") != 0, unit_price / F.col("list_price").cast("double")).alias("price_ratio"),
    )


PRODUCT_CURRENT_SQL = """
SELECT ProductID, Product, Category, Price, Updated_At FROM product_dim
QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY Updated_At DESC) = 1
"""

CUSTOMER_CURRENT_SQL = """
SELECT CustomerID, Customer_Name, Region, Updated_At FROM customer_dim
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY Updated_At DESC) = 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH t AS (
  SELECT p.Category, f.ProductID, sum(f.Sales_Amount) AS exact
  FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY Category ORDER BY exact DESC NULLS LAST, ProductID) AS product_rank FROM t)
SELECT Category, CAST(product_rank AS INT) AS product_rank, ProductID, CAST(exact AS DOUBLE) AS Total_Sales
FROM r WHERE product_rank <= 3
"""

STORE_RANK_IN_COUNTRY_SQL = """
WITH t AS (
  SELECT s.Country, f.StoreID, sum(f.Sales_Amount) AS exact
  FROM sales_fact f JOIN store_dim s ON f.StoreID = s.StoreID GROUP BY 1, 2)
SELECT Country, StoreID, CAST(exact AS DOUBLE) AS Total_Sales,
       CASE WHEN exact IS NOT NULL THEN CAST(rank() OVER (PARTITION BY Country ORDER BY exact DESC NULLS LAST) AS INT) END
         AS sales_rank
FROM t
"""

TOP_CUSTOMERS_BY_ID_SQL = f"""
WITH t AS (
  SELECT CustomerID, sum(Sales_Amount) AS exact FROM sales_fact
  WHERE CustomerID IN (SELECT CustomerID FROM customer_dim) GROUP BY 1),
c AS ({CUSTOMER_CURRENT_SQL})
SELECT t.CustomerID, c.Customer_Name, CAST(t.exact AS DOUBLE) AS Total_purchase
FROM t LEFT JOIN c ON t.CustomerID = c.CustomerID
ORDER BY t.exact DESC NULLS LAST, t.CustomerID LIMIT 5
"""

REALIZED_PRICE_BY_PRODUCT_SQL = f"""
WITH t AS (
  SELECT ProductID, CAST(sum(Quantity_Sold) AS BIGINT) AS units, sum(Sales_Amount) AS revenue FROM sales_fact
  WHERE ProductID IS NOT NULL AND Sales_Amount IS NOT NULL AND Quantity_Sold IS NOT NULL AND Quantity_Sold > 0
  GROUP BY 1),
c AS ({PRODUCT_CURRENT_SQL})
SELECT t.ProductID, t.units, t.revenue, CAST(t.revenue AS DOUBLE) / t.units AS unit_price, c.Price AS list_price,
       CASE WHEN c.Price <> 0 THEN (CAST(t.revenue AS DOUBLE) / t.units) / CAST(c.Price AS DOUBLE) END AS price_ratio
FROM t LEFT JOIN c ON t.ProductID = c.ProductID
"""
