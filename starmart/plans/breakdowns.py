"""Grouped breakdowns of sales by one or two attributes of the star.

Each report joins the fact only to the dimensions it reads (inner joins: a
null or unmatched key drops out, a key with k rows counts k times) and sums
money exactly before converting to double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, iso_weekday, lateness_band, utc_date, weekday_name
from starmart.functions.draws import unit_interval
from starmart.functions.labels import COUNTRIES, canonical, normalized
from starmart.operators.star import join_dimensions, star_join
from starmart.operators.summary import share_of_total, summarize
from starmart.sources.tables import Star

# Price bands of the product sold, as (label, upper bound exclusive); the last has no bound.
PRICE_BANDS: list[tuple[str, float | None]] = [
    ("under 50", 50),
    ("50 to 199.99", 200),
    ("200 to 499.99", 500),
    ("500 and over", None),
]


def _joined(star: Star, dims: list[str], columns: dict[str, list[str]], fact_cols: list[str]) -> DataFrame:
    return join_dimensions(star.fact.select(*fact_cols), star, dims, columns)


def sales_count_min_max(star: Star) -> DataFrame:
    """Count, smallest and largest sale amount per product category."""
    joined = _joined(star, ["product_dim"], {"product_dim": ["Category"]}, ["ProductID", "Sales_Amount"])
    return summarize(
        joined,
        ["Category"],
        {"sales_count": ("count", "Sales_Amount"), "min_amount": ("min", "Sales_Amount"), "max_amount": ("max", "Sales_Amount")},
    )


def grouped_measures(star: Star) -> DataFrame:
    """All measure kinds per store country and year over the full star join."""
    return summarize(
        star_join(star),
        ["Country", "Year"],
        {
            "sales_rows": ("rows", None),
            "amount_count": ("count", "Sales_Amount"),
            "total_amount": ("total", "Sales_Amount"),
            "avg_amount": ("avg", "Sales_Amount"),
            "min_amount": ("min", "Sales_Amount"),
            "max_amount": ("max", "Sales_Amount"),
            "total_quantity": ("total", "Quantity_Sold"),
        },
    ).withColumn("total_quantity", F.col("total_quantity").cast("long"))


def sales_by_year_quarter(star: Star) -> DataFrame:
    """Total and mean sale per year and quarter, years kept apart."""
    joined = _joined(star, ["date_dim"], {"date_dim": ["Year", "Quarter"]}, ["DateID", "Sales_Amount"])
    return summarize(
        joined,
        ["Year", "Quarter"],
        {"sales_rows": ("rows", None), "Total_Sales": ("sum", "Sales_Amount"), "Average_sales": ("avg", "Sales_Amount")},
        order_by=["Year", "Quarter"],
    )


def monthly_sales_trend(star: Star) -> DataFrame:
    """Monthly totals over the calendar, ordered by year and month."""
    joined = _joined(
        star, ["date_dim"], {"date_dim": ["Date", "Year", "Month"]}, ["DateID", "Sales_Amount", "Quantity_Sold"]
    ).withColumn("month_number", F.month("Date"))
    return (
        joined.groupBy("Year", "month_number")
        .agg(
            F.min("Month").alias("Month"),
            F.count(F.lit(1)).alias("sales_rows"),
            F.sum("Sales_Amount").cast("double").alias("Total_Sales"),
            F.sum("Quantity_Sold").cast("long").alias("total_quantity"),
        )
        .orderBy("Year", "month_number")
    )


def weekday_sales(star: Star) -> DataFrame:
    """Sales count, total and mean per day of the week (1 Monday to 7 Sunday)."""
    joined = _joined(star, ["date_dim"], {"date_dim": ["Date"]}, ["DateID", "Sales_Amount"])
    return summarize(
        joined.withColumn("day_number", iso_weekday(F.col("Date"))).withColumn("day_name", weekday_name(F.col("Date"))),
        ["day_number", "day_name"],
        {"sales_rows": ("rows", None), "Total_Sales": ("sum", "Sales_Amount"), "Average_sales": ("avg", "Sales_Amount")},
    )


def sales_by_city(star: Star) -> DataFrame:
    """Sales rows, amount and quantity per store city (never combined with country)."""
    joined = _joined(star, ["store_dim"], {"store_dim": ["City"]}, ["StoreID", "Sales_Amount", "Quantity_Sold"])
    return summarize(
        joined,
        ["City"],
        {"sales_rows": ("rows", None), "Total_Sales": ("sum", "Sales_Amount"), "total_quantity": ("total", "Quantity_Sold")},
    ).withColumn("total_quantity", F.col("total_quantity").cast("long"))


def cross_border_sales(star: Star) -> DataFrame:
    """Sales by customer region against store country, flagging purchases across borders."""
    joined = _joined(
        star,
        ["customer_dim", "store_dim"],
        {"customer_dim": ["Region"], "store_dim": ["Country"]},
        ["CustomerID", "StoreID", "Sales_Amount"],
    )
    labelled = joined.select(
        normalized(F.col("Region")).alias("customer_region"),
        normalized(F.col("Country")).alias("store_country"),
        "Sales_Amount",
    )
    return summarize(
        labelled,
        ["customer_region", "store_country"],
        {"sales_rows": ("rows", None), "Total_Sales": ("sum", "Sales_Amount")},
    ).withColumn("cross_border", F.col("customer_region") != F.col("store_country"))


def region_category_mix(star: Star) -> DataFrame:
    """Within each customer region, each category's share of the sales amount."""
    joined = _joined(
        star,
        ["customer_dim", "product_dim"],
        {"customer_dim": ["Region"], "product_dim": ["Category"]},
        ["CustomerID", "ProductID", "Sales_Amount"],
    )
    totals = joined.groupBy("Region", "Category").agg(F.sum("Sales_Amount").alias("exact"))
    shared = share_of_total(totals, "exact", "region_share", ["Region"])
    return shared.select(
        "Region", "Category", F.col("exact").cast("double").alias("Total_Sales"), F.col("region_share").cast("double")
    )


def category_revenue_share(star: Star) -> DataFrame:
    """Each category's share of the total sales amount (product join only)."""
    joined = _joined(star, ["product_dim"], {"product_dim": ["Category"]}, ["ProductID", "Sales_Amount"])
    totals = joined.groupBy("Category").agg(F.sum("Sales_Amount").alias("exact"))
    shared = share_of_total(totals, "exact", "share")
    return shared.select("Category", F.col("exact").cast("double").alias("Total_Sales"), F.col("share").cast("double"))


def price_band_sales(star: Star) -> DataFrame:
    """Sales by list-price band of the product row each sale joins."""
    joined = _joined(
        star, ["product_dim"], {"product_dim": ["Price"]}, ["ProductID", "Sales_Amount", "Quantity_Sold"]
    )
    band = F.when(F.col("Price").isNull(), F.lit("unknown"))
    for label, upper in PRICE_BANDS:
        band = band.when(F.col("Price") < upper, F.lit(label)) if upper is not None else band.otherwise(F.lit(label))
    return summarize(
        joined.withColumn("band", band),
        ["band"],
        {"sales_rows": ("rows", None), "Total_Sales": ("sum", "Sales_Amount"), "total_quantity": ("total", "Quantity_Sold")},
    ).withColumn("total_quantity", F.col("total_quantity").cast("long"))


def sales_slice_year_country(star: Star, year: int = 2023, country: str = "Germany") -> DataFrame:
    """Sales per category for one calendar year and one store country (exact label match)."""
    sliced = Star(
        fact=star.fact,
        date=star.date.where(F.col("Year") == F.lit(year)),
        customer=star.customer,
        product=star.product,
        store=star.store.where(F.col("Country") == F.lit(country)),
    )
    joined = _joined(
        sliced,
        ["date_dim", "store_dim", "product_dim"],
        {"date_dim": ["Year"], "store_dim": ["Country"], "product_dim": ["Category"]},
        ["DateID", "StoreID", "ProductID", "Sales_Amount"],
    )
    return summarize(
        joined,
        ["Category"],
        {"sales_rows": ("rows", None), "Total_Sales": ("sum", "Sales_Amount")},
        order_by=[F.desc_nulls_last("Total_Sales"), F.asc_nulls_first("Category")],
    )


def amount_histogram(fact: DataFrame, width: int = 250) -> DataFrame:
    """Rows per fixed-width bucket of sale amount; the bucket is the multiple of ``width`` at or below."""
    bucket = (F.floor(F.col("Sales_Amount") / F.lit(width)) * F.lit(width)).cast("long")
    return fact.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("rows"))


def quantity_distribution(fact: DataFrame) -> DataFrame:
    """Rows per quantity sold (null included) and their share of all rows."""
    counts = fact.groupBy("Quantity_Sold").agg(F.count(F.lit(1)).alias("rows"))
    return share_of_total(counts, "rows", "share").select("Quantity_Sold", "rows", F.col("share").cast("double"))


def late_arrival_report(fact: DataFrame) -> DataFrame:
    """Rows per lateness band between sale day and UTC arrival day, with their share."""
    days = F.datediff(utc_date(F.col("Ingested_At")), date_from_key(F.col("DateID")))
    counts = fact.groupBy(lateness_band(days).alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    return share_of_total(counts, "rows", "share").select("band", "rows", F.col("share").cast("double"))


def sampled_rows(fact: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the whole row.

    The decision depends only on the row's values and the seed, so the same
    rows are kept on any cluster layout, and identical rows share one fate.
    """
    row_id = F.xxhash64(*[F.col(c) for c in fact.columns])
    return fact.where(unit_interval(seed, "sample", row_id) < F.lit(fraction))


def sampled_category_totals(star: Star, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Estimated sales per category from a row sample, scaled up by the sampling fraction."""
    kept = sampled_rows(star.fact, fraction, seed).select("ProductID", "Sales_Amount")
    joined = kept.join(star.product.select("ProductID", "Category"), "ProductID")
    return joined.groupBy("Category").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum("Sales_Amount").cast("double") / F.lit(fraction)).alias("est_total"),
    )


SALES_COUNT_MIN_MAX_SQL = """
SELECT Category, count(Sales_Amount) AS sales_count, min(Sales_Amount) AS min_amount, max(Sales_Amount) AS max_amount
FROM sales_fact JOIN product_dim USING (ProductID) GROUP BY Category
"""

GROUPED_MEASURES_SQL = """
SELECT s.Country, d.Year, count(*) AS sales_rows, count(f.Sales_Amount) AS amount_count,
       sum(f.Sales_Amount) AS total_amount,
       CAST(sum(f.Sales_Amount) AS DOUBLE) / count(f.Sales_Amount) AS avg_amount,
       min(f.Sales_Amount) AS min_amount, max(f.Sales_Amount) AS max_amount,
       CAST(sum(f.Quantity_Sold) AS BIGINT) AS total_quantity
FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID JOIN customer_dim c ON f.CustomerID = c.CustomerID
JOIN product_dim p ON f.ProductID = p.ProductID JOIN store_dim s ON f.StoreID = s.StoreID
GROUP BY s.Country, d.Year
"""

SALES_BY_YEAR_QUARTER_SQL = """
SELECT d.Year, d.Quarter, count(*) AS sales_rows, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales,
       CAST(sum(f.Sales_Amount) AS DOUBLE) / count(f.Sales_Amount) AS Average_sales
FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID GROUP BY d.Year, d.Quarter ORDER BY 1, 2
"""

MONTHLY_SALES_TREND_SQL = """
SELECT d.Year, CAST(month(d.Date) AS INT) AS month_number, min(d.Month) AS Month, count(*) AS sales_rows,
       CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales, CAST(sum(f.Quantity_Sold) AS BIGINT) AS total_quantity
FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID GROUP BY 1, 2 ORDER BY 1, 2
"""

WEEKDAY_SALES_SQL = """
SELECT CAST(isodow(d.Date) AS INT) AS day_number, dayname(d.Date) AS day_name, count(*) AS sales_rows,
       CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales,
       CAST(sum(f.Sales_Amount) AS DOUBLE) / count(f.Sales_Amount) AS Average_sales
FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID GROUP BY 1, 2
"""

SALES_BY_CITY_SQL = """
SELECT s.City, count(*) AS sales_rows, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales,
       CAST(sum(f.Quantity_Sold) AS BIGINT) AS total_quantity
FROM sales_fact f JOIN store_dim s ON f.StoreID = s.StoreID GROUP BY s.City
"""

CROSS_BORDER_SALES_SQL = """
SELECT upper(trim(c.Region)) AS customer_region, upper(trim(s.Country)) AS store_country, count(*) AS sales_rows,
       CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales,
       upper(trim(c.Region)) <> upper(trim(s.Country)) AS cross_border
FROM sales_fact f JOIN customer_dim c ON f.CustomerID = c.CustomerID JOIN store_dim s ON f.StoreID = s.StoreID
GROUP BY 1, 2
"""

REGION_CATEGORY_MIX_SQL = """
WITH t AS (
  SELECT c.Region, p.Category, sum(f.Sales_Amount) AS exact
  FROM sales_fact f JOIN customer_dim c ON f.CustomerID = c.CustomerID JOIN product_dim p ON f.ProductID = p.ProductID
  GROUP BY c.Region, p.Category)
SELECT Region, Category, CAST(exact AS DOUBLE) AS Total_Sales,
       CASE WHEN sum(exact) OVER (PARTITION BY Region) <> 0
            THEN CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY Region) AS DOUBLE) END AS region_share
FROM t
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH t AS (SELECT Category, sum(Sales_Amount) AS exact FROM sales_fact JOIN product_dim USING (ProductID) GROUP BY Category)
SELECT Category, CAST(exact AS DOUBLE) AS Total_Sales,
       CASE WHEN sum(exact) OVER () <> 0 THEN CAST(exact AS DOUBLE) / CAST(sum(exact) OVER () AS DOUBLE) END AS share
FROM t
"""

PRICE_BAND_SALES_SQL = """
SELECT CASE WHEN p.Price IS NULL THEN 'unknown' WHEN p.Price < 50 THEN 'under 50'
            WHEN p.Price < 200 THEN '50 to 199.99' WHEN p.Price < 500 THEN '200 to 499.99'
            ELSE '500 and over' END AS band,
       count(*) AS sales_rows, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales,
       CAST(sum(f.Quantity_Sold) AS BIGINT) AS total_quantity
FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID GROUP BY 1
"""

SALES_SLICE_YEAR_COUNTRY_SQL = """
SELECT p.Category, count(*) AS sales_rows, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales
FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID JOIN store_dim s ON f.StoreID = s.StoreID
JOIN product_dim p ON f.ProductID = p.ProductID
WHERE d.Year = 2023 AND s.Country = 'Germany'
GROUP BY p.Category ORDER BY Total_Sales DESC NULLS LAST, p.Category ASC NULLS FIRST
"""

AMOUNT_HISTOGRAM_SQL = """
SELECT CAST(floor(Sales_Amount / 250) * 250 AS BIGINT) AS bucket_start, count(*) AS rows FROM sales_fact GROUP BY 1
"""

QUANTITY_DISTRIBUTION_SQL = """
SELECT Quantity_Sold, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM sales_fact GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT date_diff('day', try_strptime(lpad(CAST(DateID AS VARCHAR), 8, '0'), '%Y%m%d')::DATE,
                   CAST(timezone('UTC', Ingested_At) AS DATE)) AS days
  FROM sales_fact)
SELECT CASE WHEN days IS NULL THEN 'unknown' WHEN days <= 1 THEN '0-1' WHEN days <= 7 THEN '2-7'
            WHEN days <= 30 THEN '8-30' WHEN days <= 90 THEN '31-90' ELSE 'over 90' END AS band,
       count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY 1
"""


def sales_by_clean_country(star: Star) -> DataFrame:
    """Total sales per store country after mapping raw labels to their canonical spelling.

    ' Germany' and 'germany' count as Germany; labels that match no country form
    the null group. Every sale of a known store counts once: a store listed several
    times gives its smallest country, and no other dimension is joined.
    """
    clean = canonical(F.col("Country"), COUNTRIES)
    stores = star.store.groupBy("StoreID").agg(F.min(clean).alias("Country"))
    sales = star.fact.select("StoreID", "Sales_Amount").join(stores, "StoreID")
    return summarize(sales, ["Country"], {"Total_Sales": ("sum", "Sales_Amount")})


SALES_BY_CLEAN_COUNTRY_SQL = """
WITH canon(value) AS (VALUES ('USA'), ('Germany'), ('UK'), ('France'), ('Canada'), ('Australia'))
SELECT s.Country, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales
FROM sales_fact f JOIN (
  SELECT StoreID, min(c.value) AS Country FROM store_dim
  LEFT JOIN canon c ON upper(regexp_replace(store_dim.Country, '^\\s+|\\s+$', '', 'g')) = upper(c.value)
  GROUP BY StoreID) s ON f.StoreID = s.StoreID
GROUP BY s.Country
"""
