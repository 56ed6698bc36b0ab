"""Sales as they were: each sale with the product and customer versions of its own day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.operators.versions import join_as_of, latest_by
from starmart.sources.schemas import FACT_COLUMNS


def sales_point_in_time(fact: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Every sale once, by its latest delivery, with the product and customer as of its sale day.

    A later price, category or region never changes an earlier sale.
    """
    day = date_from_key(F.col("DateID"))
    sales = latest_by(fact.select(*FACT_COLUMNS, "Ingested_At"), "SalesID", ["Ingested_At"])
    products = product.select("ProductID", "Updated_At", "Product", "Category", "Price")
    customers = customer.select("CustomerID", "Updated_At", "Customer_Name", "Region")
    priced = join_as_of(sales, products, "ProductID", "Updated_At", "product_since", day)
    return join_as_of(priced, customers, "CustomerID", "Updated_At", "customer_since", day)


SALES_POINT_IN_TIME_SQL = """
WITH s AS (
  SELECT *, CAST(try_strptime(lpad(CAST(DateID AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS day FROM sales_fact
  QUALIFY row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) = 1),
p AS (
  SELECT s.SalesID, d.* EXCLUDE (ProductID) FROM s JOIN product_dim d ON s.ProductID = d.ProductID
  QUALIFY row_number() OVER (PARTITION BY s.SalesID ORDER BY coalesce(CAST(d.Updated_At AS DATE) <= s.day, false) DESC,
    CASE WHEN CAST(d.Updated_At AS DATE) <= s.day THEN d.Updated_At END DESC, d.Updated_At) = 1),
c AS (
  SELECT s.SalesID, d.* EXCLUDE (CustomerID) FROM s JOIN customer_dim d ON s.CustomerID = d.CustomerID
  QUALIFY row_number() OVER (PARTITION BY s.SalesID ORDER BY coalesce(CAST(d.Updated_At AS DATE) <= s.day, false) DESC,
    CASE WHEN CAST(d.Updated_At AS DATE) <= s.day THEN d.Updated_At END DESC, d.Updated_At) = 1)
SELECT s.SalesID, s.DateID, s.StoreID, s.ProductID, s.CustomerID, s.Sales_Amount, s.Quantity_Sold, s.Ingested_At,
       p.Product, p.Category, p.Price, p.Updated_At AS product_since,
       c.Customer_Name, c.Region, c.Updated_At AS customer_since
FROM s LEFT JOIN p ON s.SalesID = p.SalesID LEFT JOIN c ON s.SalesID = c.SalesID
"""
