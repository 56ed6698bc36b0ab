"""Quality reports over the star: profiles, schema checks, label cleanup and key problems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_attributes, date_from_key, date_key
from starmart.functions.labels import LABEL_COLUMNS, canonical
from starmart.operators.quality import (
    column_profile,
    orphan_problems,
    repeat_report,
    repeated_rows,
    schema_conformance,
    shared_labels,
)
from starmart.operators.star import relationships, unused_members
from starmart.operators.versions import latest_by, version_history
from starmart.sources.schemas import FACT_COLUMNS
from starmart.sources.tables import Star

CALENDAR_CHECKS = ("DateID", "Day", "Month", "Year", "Quarter")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, null and distinct-value counts for every column of every given table."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def schema_conformance_report(spark: SparkSession, star: Star) -> DataFrame:
    """Each star table's columns against its declared schema, with null counts."""
    return schema_conformance(spark, star.tables())


def label_cleanup(star: Star) -> DataFrame:
    """Every raw category, region, country and city label with its canonical spelling and row count."""
    tables = star.tables()
    parts = []
    for table, column, values in LABEL_COLUMNS:
        counts = tables[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                canonical(F.col("raw_value"), values).alias("clean_value"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def date_dim_consistency(spark: SparkSession, date_dim: DataFrame) -> DataFrame:
    """Calendar rows that disagree with their date, repeated keys, and missing days.

    Missing days are found by generating every day between the calendar's
    first and last date as a distributed range and anti-joining the stored
    dates; only the two bounds reach the driver.
    """
    expected = calendar_attributes(F.col("Date"))
    mismatches = [
        date_dim.where(~F.col(c).eqNullSafe(expected[c])).select("DateID", F.lit(c).alias("problem"))
        for c in CALENDAR_CHECKS
    ]
    repeated = (
        date_dim.groupBy("DateID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select("DateID", F.lit("repeated_key").alias("problem"))
    )
    bounds = date_dim.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi")).first()
    parts = mismatches + [repeated]
    if bounds is not None and bounds["lo"] is not None:
        span = (bounds["hi"] - bounds["lo"]).days + 1
        days = spark.range(span).select(F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("Date"))
        missing = days.join(date_dim.select("Date").distinct(), "Date", "left_anti").select(
            date_key(F.col("Date")).alias("DateID"), F.lit("missing_day").alias("problem")
        )
        parts.append(missing)
    return reduce(DataFrame.unionByName, parts).distinct()


def sales_calendar_attributes(star: Star) -> DataFrame:
    """Calendar attributes of every sale computed from its day key, and whether the calendar has it."""
    day = date_from_key(F.col("DateID"))
    attrs = calendar_attributes(day)
    keys = star.date.select("DateID").distinct().withColumn("in_calendar", F.lit(True))
    return star.fact.select("SalesID", "Ingested_At", "DateID").join(keys, "DateID", "left").select(
        "SalesID",
        "Ingested_At",
        "DateID",
        attrs["Date"].alias("Date"),
        attrs["Day"].alias("Day"),
        attrs["Month"].alias("Month"),
        attrs["Year"].alias("Year"),
        attrs["Quarter"].alias("Quarter"),
        F.coalesce(F.col("in_calendar"), F.lit(False)).alias("in_calendar"),
    )


def star_relationships(star: Star) -> DataFrame:
    """Orphan sales, unused keys and repeated keys of each fact-to-dimension relationship."""
    return relationships(star)


def unused_dimension_members(star: Star) -> DataFrame:
    """Dimension keys that no sale uses."""
    return unused_members(star)


def orphan_sales(star: Star) -> DataFrame:
    """Sales whose keys are missing or match no dimension row, with the reasons."""
    dims = {"date_dim": star.date, "store_dim": star.store, "product_dim": star.product, "customer_dim": star.customer}
    return orphan_problems(star.fact, dims)


def duplicate_sales_report(fact: DataFrame) -> DataFrame:
    """Sales delivered more than once: exact repeats versus restatements that change values."""
    return repeat_report(fact, "SalesID", "Ingested_At", [c for c in FACT_COLUMNS if c != "SalesID"])


def fact_current_rows(fact: DataFrame) -> DataFrame:
    """One row per sale: its most recent delivery."""
    return latest_by(fact, "SalesID", ["Ingested_At"])


def customer_version_history(customer: DataFrame) -> DataFrame:
    """Customer versions with validity intervals, current flag and version number."""
    history = version_history(customer, "CustomerID", "Updated_At")
    return history.select(
        "CustomerID",
        "Customer_Name",
        "Region",
        F.col("Updated_At").alias("valid_from"),
        "valid_to",
        "is_current",
        "version_number",
    )


def namesake_customers(customer: DataFrame) -> DataFrame:
    """Customer names (exact) shared by at least two customer ids."""
    return shared_labels(customer, ["Customer_Name"], "CustomerID", "customers", non_null=["Customer_Name"])


def store_name_country_collisions(store: DataFrame) -> DataFrame:
    """(Store_Name, Country) pairs shared by at least two store ids; null is a value of its own."""
    return shared_labels(store, ["Store_Name", "Country"], "StoreID", "stores")


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count(\"{c}\") AS null_count, count(DISTINCT \"{c}\") AS distinct_values FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, cols)
    for t, cols in [
        ("sales_fact", FACT_COLUMNS + ["Ingested_At"]),
        ("sales_landing", FACT_COLUMNS + ["Ingested_At", "Source_File"]),
        ("date_dim", ["DateID", "Date", "Day", "Month", "Year", "Quarter"]),
        ("product_dim", ["ProductID", "Product", "Category", "Price", "Updated_At"]),
        ("customer_dim", ["CustomerID", "Customer_Name", "Region", "Updated_At"]),
        ("store_dim", ["StoreID", "Store_Name", "City", "Country"]),
    ]
)

LABEL_CLEANUP_SQL = """
WITH canon(table_name, column_name, value) AS (VALUES
  ('product_dim', 'Category', 'Electronics'), ('product_dim', 'Category', 'Stationery'),
  ('product_dim', 'Category', 'Clothing'), ('product_dim', 'Category', 'Groceries'),
  ('customer_dim', 'Region', 'USA'), ('customer_dim', 'Region', 'UK'), ('customer_dim', 'Region', 'Germany'),
  ('customer_dim', 'Region', 'France'), ('customer_dim', 'Region', 'Canada'), ('customer_dim', 'Region', 'Australia'),
  ('store_dim', 'Country', 'USA'), ('store_dim', 'Country', 'Germany'), ('store_dim', 'Country', 'UK'),
  ('store_dim', 'Country', 'France'), ('store_dim', 'Country', 'Canada'), ('store_dim', 'Country', 'Australia'),
  ('store_dim', 'City', 'New York'), ('store_dim', 'City', 'Berlin'), ('store_dim', 'City', 'London'),
  ('store_dim', 'City', 'Paris'), ('store_dim', 'City', 'Toronto'), ('store_dim', 'City', 'Sydney')),
raw AS (
  SELECT 'product_dim' AS table_name, 'Category' AS column_name, Category AS raw_value, count(*) AS rows FROM product_dim GROUP BY 3
  UNION ALL SELECT 'customer_dim', 'Region', Region, count(*) FROM customer_dim GROUP BY 3
  UNION ALL SELECT 'store_dim', 'Country', Country, count(*) FROM store_dim GROUP BY 3
  UNION ALL SELECT 'store_dim', 'City', City, count(*) FROM store_dim GROUP BY 3)
SELECT r.table_name, r.column_name, r.raw_value, c.value AS clean_value, r.rows
FROM raw r LEFT JOIN canon c ON c.table_name = r.table_name AND c.column_name = r.column_name
  AND upper(regexp_replace(r.raw_value, '^\\s+|\\s+$', '', 'g')) = upper(c.value)
"""

SALES_CALENDAR_ATTRIBUTES_SQL = """
WITH f AS (
  SELECT SalesID, Ingested_At, DateID,
         CASE WHEN DateID BETWEEN 10000101 AND 99991231
              THEN try_strptime(lpad(CAST(DateID AS VARCHAR), 8, '0'), '%Y%m%d')::DATE END AS d
  FROM sales_fact)
SELECT f.SalesID, f.Ingested_At, f.DateID, f.d AS Date, CAST(day(f.d) AS INT) AS Day, monthname(f.d) AS Month,
       CAST(year(f.d) AS INT) AS Year, CASE WHEN f.d IS NOT NULL THEN concat('Q', quarter(f.d)) END AS Quarter,
       f.DateID IN (SELECT DateID FROM date_dim) AND f.DateID IS NOT NULL AS in_calendar
FROM f
"""

STAR_RELATIONSHIPS_SQL = """
WITH dims(dimension, join_key) AS (VALUES ('date_dim', 'DateID'), ('customer_dim', 'CustomerID'),
                                          ('product_dim', 'ProductID'), ('store_dim', 'StoreID')),
fk AS (
  SELECT 'date_dim' AS dimension, CAST(DateID AS BIGINT) AS k FROM sales_fact
  UNION ALL SELECT 'customer_dim', CustomerID FROM sales_fact
  UNION ALL SELECT 'product_dim', ProductID FROM sales_fact
  UNION ALL SELECT 'store_dim', StoreID FROM sales_fact),
dk AS (
  SELECT 'date_dim' AS dimension, CAST(DateID AS BIGINT) AS k FROM date_dim
  UNION ALL SELECT 'customer_dim', CustomerID FROM customer_dim
  UNION ALL SELECT 'product_dim', ProductID FROM product_dim
  UNION ALL SELECT 'store_dim', StoreID FROM store_dim),
dkc AS (SELECT dimension, k, count(*) AS n FROM dk GROUP BY 1, 2),
fkc AS (SELECT dimension, k, count(*) AS n FROM fk GROUP BY 1, 2)
SELECT d.dimension, d.join_key,
  (SELECT count(*) FROM sales_fact) AS fact_rows,
  (SELECT coalesce(sum(fkc.n), 0) FROM fkc WHERE fkc.dimension = d.dimension
     AND NOT EXISTS (SELECT 1 FROM dkc WHERE dkc.dimension = fkc.dimension AND dkc.k = fkc.k)) AS orphan_rows,
  (SELECT coalesce(sum(n), 0) FROM dkc WHERE dkc.dimension = d.dimension) AS dim_rows,
  (SELECT count(*) FROM dkc WHERE dkc.dimension = d.dimension AND dkc.k IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM fkc WHERE fkc.dimension = dkc.dimension AND fkc.k = dkc.k)) AS unused_keys,
  (SELECT count(*) FROM dkc WHERE dkc.dimension = d.dimension AND dkc.k IS NOT NULL AND dkc.n > 1) AS duplicate_keys
FROM dims d
"""

UNUSED_DIMENSION_MEMBERS_SQL = """
SELECT DISTINCT 'date_dim' AS dimension, CAST(DateID AS BIGINT) AS key_value FROM date_dim
  WHERE DateID NOT IN (SELECT DateID FROM sales_fact WHERE DateID IS NOT NULL)
UNION ALL SELECT DISTINCT 'customer_dim', CustomerID FROM customer_dim
  WHERE CustomerID NOT IN (SELECT CustomerID FROM sales_fact WHERE CustomerID IS NOT NULL)
UNION ALL SELECT DISTINCT 'product_dim', ProductID FROM product_dim
  WHERE ProductID NOT IN (SELECT ProductID FROM sales_fact WHERE ProductID IS NOT NULL)
UNION ALL SELECT DISTINCT 'store_dim', StoreID FROM store_dim
  WHERE StoreID NOT IN (SELECT StoreID FROM sales_fact WHERE StoreID IS NOT NULL)
"""

ORPHAN_SALES_QUARANTINE_SQL = """
WITH p AS (
  SELECT f.*, list_sort(list_filter([
      CASE WHEN f.CustomerID IS NULL THEN 'customer_null' END,
      CASE WHEN f.CustomerID IS NOT NULL AND f.CustomerID NOT IN (SELECT CustomerID FROM customer_dim) THEN 'customer_unknown' END,
      CASE WHEN f.DateID IS NULL THEN 'date_null' END,
      CASE WHEN f.DateID IS NOT NULL AND f.DateID NOT IN (SELECT DateID FROM date_dim) THEN 'date_unknown' END,
      CASE WHEN f.ProductID IS NULL THEN 'product_null' END,
      CASE WHEN f.ProductID IS NOT NULL AND f.ProductID NOT IN (SELECT ProductID FROM product_dim) THEN 'product_unknown' END,
      CASE WHEN f.StoreID IS NULL THEN 'store_null' END,
      CASE WHEN f.StoreID IS NOT NULL AND f.StoreID NOT IN (SELECT StoreID FROM store_dim) THEN 'store_unknown' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM sales_fact f)
SELECT * FROM p WHERE len(problems) > 0
"""

DUPLICATE_SALES_REPORT_SQL = """
SELECT SalesID, count(*) AS rows, count(DISTINCT Ingested_At) AS versions,
       count(*) - count(DISTINCT Ingested_At) AS exact_repeats,
       count(DISTINCT (DateID, StoreID, ProductID, CustomerID, Sales_Amount, Quantity_Sold)) > 1 AS conflicting
FROM sales_fact GROUP BY SalesID HAVING count(*) > 1
"""

FACT_CURRENT_ROWS_SQL = """
SELECT * FROM sales_fact QUALIFY row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) = 1
"""

CUSTOMER_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (CustomerID, Updated_At) CustomerID, Customer_Name, Region, Updated_At FROM customer_dim)
SELECT CustomerID, Customer_Name, Region, Updated_At AS valid_from,
       lead(Updated_At) OVER (PARTITION BY CustomerID ORDER BY Updated_At) AS valid_to,
       lead(Updated_At) OVER (PARTITION BY CustomerID ORDER BY Updated_At) IS NULL AS is_current,
       CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY Updated_At) AS INT) AS version_number
FROM v
"""

NAMESAKE_CUSTOMERS_SQL = """
SELECT Customer_Name, count(DISTINCT CustomerID) AS customers FROM customer_dim
WHERE Customer_Name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT CustomerID) >= 2
"""

STORE_NAME_COUNTRY_COLLISIONS_SQL = """
SELECT Store_Name, Country, count(DISTINCT StoreID) AS stores FROM store_dim
GROUP BY 1, 2 HAVING count(DISTINCT StoreID) >= 2
"""

DATE_DIM_CONSISTENCY_SQL = """
WITH checks AS (
  SELECT DateID, 'DateID' AS problem FROM date_dim WHERE DateID IS DISTINCT FROM CAST(strftime(Date, '%Y%m%d') AS INT)
  UNION ALL SELECT DateID, 'Day' FROM date_dim WHERE Day IS DISTINCT FROM day(Date)
  UNION ALL SELECT DateID, 'Month' FROM date_dim WHERE Month IS DISTINCT FROM monthname(Date)
  UNION ALL SELECT DateID, 'Year' FROM date_dim WHERE Year IS DISTINCT FROM year(Date)
  UNION ALL SELECT DateID, 'Quarter' FROM date_dim WHERE Quarter IS DISTINCT FROM concat('Q', quarter(Date))
  UNION ALL SELECT DateID, 'repeated_key' FROM date_dim GROUP BY DateID HAVING count(*) > 1
  UNION ALL SELECT CAST(strftime(d, '%Y%m%d') AS INT), 'missing_day'
    FROM (SELECT CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY)) AS DATE) AS d FROM date_dim) g
    WHERE d NOT IN (SELECT Date FROM date_dim))
SELECT DISTINCT DateID, problem FROM checks
"""


def product_price_history(product: DataFrame) -> DataFrame:
    """Product versions with validity intervals, so each list price's period is explicit."""
    history = version_history(product, "ProductID", "Updated_At")
    return history.select(
        "ProductID",
        "Product",
        "Category",
        "Price",
        F.col("Updated_At").alias("valid_from"),
        "valid_to",
        "is_current",
        "version_number",
    )


def restatement_impact(fact: DataFrame) -> DataFrame:
    """Net effect of restated sales per sale month of their latest delivery.

    A sale is restated when it has deliveries at two or more arrival times.
    Exact repeats collapse first; then per sale the earliest and the latest
    delivery are compared (two partial aggregations, no window). Per
    (sale_year, sale_month): restated sales, those whose amount changed, and
    the net change of amount and quantity from first to latest delivery.
    """
    versions = repeated_rows(fact, "SalesID").groupBy("SalesID", "Ingested_At").agg(
        F.max(F.struct("DateID", "Sales_Amount", "Quantity_Sold")).alias("v")
    )
    per_sale = versions.groupBy("SalesID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(F.col("Ingested_At"), F.col("v.Sales_Amount"), F.col("v.Quantity_Sold"))).alias("first"),
        F.max(F.struct(F.col("Ingested_At"), F.col("v.DateID"), F.col("v.Sales_Amount"), F.col("v.Quantity_Sold"))).alias(
            "last"
        ),
    )
    restated = per_sale.where(F.col("versions") > 1)
    amount_change = F.col("last.Sales_Amount") - F.col("first.Sales_Amount")
    quantity_change = F.col("last.Quantity_Sold") - F.col("first.Quantity_Sold")
    month_key = F.col("last.DateID")
    return restated.groupBy(
        (month_key / 10000).cast("int").alias("sale_year"),
        F.pmod((month_key / 100).cast("int"), F.lit(100)).cast("int").alias("sale_month"),
    ).agg(
        F.count(F.lit(1)).alias("restated_sales"),
        F.count(F.when(~F.col("last.Sales_Amount").eqNullSafe(F.col("first.Sales_Amount")), 1)).alias(
            "amount_changed_sales"
        ),
        F.sum(amount_change).alias("net_amount_change"),
        F.sum(quantity_change).cast("long").alias("net_quantity_change"),
    )


PRODUCT_PRICE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (ProductID, Updated_At) ProductID, Product, Category, Price, Updated_At FROM product_dim)
SELECT ProductID, Product, Category, Price, Updated_At AS valid_from,
       lead(Updated_At) OVER (PARTITION BY ProductID ORDER BY Updated_At) AS valid_to,
       lead(Updated_At) OVER (PARTITION BY ProductID ORDER BY Updated_At) IS NULL AS is_current,
       CAST(row_number() OVER (PARTITION BY ProductID ORDER BY Updated_At) AS INT) AS version_number
FROM v
"""

RESTATEMENT_IMPACT_SQL = """
WITH v AS (SELECT DISTINCT ON (SalesID, Ingested_At) SalesID, Ingested_At, DateID, Sales_Amount, Quantity_Sold
           FROM sales_fact),
r AS (SELECT *, row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At) AS asc_n,
             row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) AS desc_n,
             count(*) OVER (PARTITION BY SalesID) AS versions FROM v),
p AS (SELECT f.SalesID, l.DateID, f.Sales_Amount AS a0, l.Sales_Amount AS a1, f.Quantity_Sold AS q0, l.Quantity_Sold AS q1
      FROM r f JOIN r l ON f.SalesID = l.SalesID AND f.asc_n = 1 AND l.desc_n = 1 WHERE f.versions > 1)
SELECT CAST(DateID // 10000 AS INT) AS sale_year, CAST((DateID // 100) % 100 AS INT) AS sale_month,
       count(*) AS restated_sales, count(*) FILTER (WHERE a1 IS DISTINCT FROM a0) AS amount_changed_sales,
       sum(a1 - a0) AS net_amount_change, CAST(sum(q1 - q0) AS BIGINT) AS net_quantity_change
FROM p GROUP BY 1, 2
"""
