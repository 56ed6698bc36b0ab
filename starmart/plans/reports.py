"""The standing reports over the star, and the wide-view detail listings.

Six grouped reports answer the warehouse's standing questions: sales by
store country, by country and category, the mean sale per quarter label
(all years pooled), the top five customer names, quantity per store name
and country, and sales by category. All but the last run over the full
star join, so a sale with an unmatched key in any dimension drops out and a
key with k dimension rows counts k times. Sales by category joins only the
product dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import WIDE_COLUMNS, fact_product_join, star_join
from starmart.operators.summary import summarize
from starmart.sources.tables import Star

# Columns of the sales detail listing, in order.
DETAIL_COLUMNS = [
    "Category", "Store_Name", "Date", "Product", "Sales_Amount",
    "Quantity_Sold", "Customer_Name", "City", "Country",
]
# Columns of the detail listing over stored tables: the same without the store name.
STORED_DETAIL_COLUMNS = [c for c in DETAIL_COLUMNS if c != "Store_Name"]


def sales_by_country(star: Star) -> DataFrame:
    """Total sales amount per store country over the full star join; no order."""
    return summarize(star_join(star), ["Country"], {"Total_Sales": ("sum", "Sales_Amount")})


def sales_by_country_category(star: Star) -> DataFrame:
    """Total sales per store country and product category, largest first."""
    return summarize(
        star_join(star),
        ["Country", "Category"],
        {"Total_Sales": ("sum", "Sales_Amount")},
        order_by=[F.desc_nulls_last("Total_Sales"), F.asc_nulls_first("Country"), F.asc_nulls_first("Category")],
    )


def avg_sales_by_quarter(star: Star) -> DataFrame:
    """Mean sale amount per quarter label, pooling all years, largest first."""
    return summarize(
        star_join(star),
        ["Quarter"],
        {"Average_sales": ("avg", "Sales_Amount")},
        order_by=[F.desc_nulls_last("Average_sales"), F.asc_nulls_first("Quarter")],
    )


def top_customers(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` customer names with the largest total purchase; namesakes merge."""
    return summarize(
        star_join(star),
        ["Customer_Name"],
        {"Total_purchase": ("sum", "Sales_Amount")},
        order_by=[F.desc_nulls_last("Total_purchase"), F.asc_nulls_first("Customer_Name")],
        limit=k,
    )


def quantity_by_store(star: Star) -> DataFrame:
    """Total quantity per store name and country, by country then quantity ascending."""
    return summarize(
        star_join(star),
        ["Store_Name", "Country"],
        {"Total_Quantity": ("total", "Quantity_Sold")},
        order_by=[F.asc_nulls_first("Country"), F.asc_nulls_first("Total_Quantity"), F.asc_nulls_first("Store_Name")],
    ).select("Store_Name", "Country", F.col("Total_Quantity").cast("long"))


def sales_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Total sales per product category, largest first, joining only the product dimension."""
    joined = fact.select("ProductID", "Sales_Amount").join(product.select("ProductID", "Category"), "ProductID")
    return summarize(
        joined,
        ["Category"],
        {"Total_Sales": ("sum", "Sales_Amount")},
        order_by=[F.desc_nulls_last("Total_Sales"), F.asc_nulls_first("Category")],
    )


def sales_detail(star: Star) -> DataFrame:
    """One row per row of the wide view, with the nine detail columns."""
    return star_join(star).select(*DETAIL_COLUMNS)


def sales_detail_stored(star: Star) -> DataFrame:
    """The detail listing without the store name, as read from stored tables."""
    return star_join(star).select(*STORED_DETAIL_COLUMNS)


def fact_product(star: Star) -> DataFrame:
    """Every sale joined to its product rows only, audit columns kept."""
    return fact_product_join(star)


WIDE_SQL = (
    "SELECT " + ", ".join(WIDE_COLUMNS) + " FROM sales_fact JOIN date_dim USING (DateID) "
    "JOIN customer_dim USING (CustomerID) JOIN product_dim USING (ProductID) JOIN store_dim USING (StoreID)"
)

STAR_JOIN_SQL = WIDE_SQL

SALES_DETAIL_SQL = f"SELECT {', '.join(DETAIL_COLUMNS)} FROM ({WIDE_SQL}) w"

SALES_DETAIL_STORED_SQL = f"SELECT {', '.join(STORED_DETAIL_COLUMNS)} FROM ({WIDE_SQL}) w"

FACT_PRODUCT_JOIN_SQL = """
SELECT f.ProductID, f.SalesID, f.DateID, f.StoreID, f.CustomerID, f.Sales_Amount, f.Quantity_Sold,
       f.Ingested_At, p.Product, p.Category, p.Price, p.Updated_At
FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID
"""

SALES_BY_COUNTRY_SQL = f"""
SELECT Country, CAST(sum(Sales_Amount) AS DOUBLE) AS Total_Sales FROM ({WIDE_SQL}) w GROUP BY Country
"""

SALES_BY_COUNTRY_CATEGORY_SQL = f"""
SELECT Country, Category, CAST(sum(Sales_Amount) AS DOUBLE) AS Total_Sales
FROM ({WIDE_SQL}) w GROUP BY Country, Category
ORDER BY Total_Sales DESC NULLS LAST, Country ASC NULLS FIRST, Category ASC NULLS FIRST
"""

AVG_SALES_BY_QUARTER_SQL = f"""
SELECT Quarter, CAST(sum(Sales_Amount) AS DOUBLE) / count(Sales_Amount) AS Average_sales
FROM ({WIDE_SQL}) w GROUP BY Quarter ORDER BY Average_sales DESC NULLS LAST, Quarter ASC NULLS FIRST
"""

TOP_CUSTOMERS_SQL = f"""
SELECT Customer_Name, CAST(sum(Sales_Amount) AS DOUBLE) AS Total_purchase
FROM ({WIDE_SQL}) w GROUP BY Customer_Name
ORDER BY Total_purchase DESC NULLS LAST, Customer_Name ASC NULLS FIRST LIMIT 5
"""

QUANTITY_BY_STORE_SQL = f"""
SELECT Store_Name, Country, CAST(sum(Quantity_Sold) AS BIGINT) AS Total_Quantity
FROM ({WIDE_SQL}) w GROUP BY Store_Name, Country
ORDER BY Country ASC NULLS FIRST, Total_Quantity ASC NULLS FIRST, Store_Name ASC NULLS FIRST
"""

SALES_BY_CATEGORY_SQL = """
SELECT Category, CAST(sum(Sales_Amount) AS DOUBLE) AS Total_Sales
FROM sales_fact JOIN product_dim USING (ProductID) GROUP BY Category
ORDER BY Total_Sales DESC NULLS LAST, Category ASC NULLS FIRST
"""
