"""Sales over time: period-over-period change, running totals, moving averages, outliers.

Periods are first aggregated (partial then final aggregation), so the window
functions run over one row per period and group, never over raw sales.
Windows are partitioned by a group whose size the calendar bounds (the days
of a year, or of one store's history), and previous periods are found by
period number so gaps in the history are never skipped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import quarter_index
from starmart.operators.star import join_dimensions
from starmart.sources.tables import Star


def _previous(df: DataFrame, keys: list[str], period: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the same keys in the period just before (null keys are equal).

    Every row also reports its value to the period after it, so ``df`` is computed once.
    """
    own, before = F.col("_later") == 0, (F.col("_later") == 1) & F.col(f"_row.{period}").isNotNull()
    reported = df.select(F.struct("*").alias("_row"), F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    at = [F.col(f"_row.{key}") for key in keys] + [F.col(f"_row.{period}") + F.col("_later")]
    met = reported.groupBy(*[column.alias(f"_at{i}") for i, column in enumerate(at)]).agg(
        F.max(F.when(own, F.col("_row"))).alias("_row"), F.max(F.when(before, F.col(f"_row.{value}"))).alias(name)
    )
    return met.where("_row is not null").select("_row.*", name)


def _growth(change: F.Column, base: F.Column) -> F.Column:
    return F.when(base != 0, change / base)


def yoy_category_growth(star: Star) -> DataFrame:
    """Sales per category and year with the previous year's sales and the growth rate."""
    joined = join_dimensions(
        star.fact.select("ProductID", "DateID", "Sales_Amount"),
        star,
        ["product_dim", "date_dim"],
        {"product_dim": ["Category"], "date_dim": ["Year"]},
    )
    totals = joined.groupBy("Category", "Year").agg(F.sum("Sales_Amount").cast("double").alias("Total_Sales"))
    with_prev = _previous(totals, ["Category"], "Year", "Total_Sales", "prev_year_sales")
    return with_prev.withColumn(
        "growth", _growth(F.col("Total_Sales") - F.col("prev_year_sales"), F.col("prev_year_sales"))
    ).select("Category", "Year", "Total_Sales", "prev_year_sales", "growth")


def quarter_over_quarter_sales(star: Star) -> DataFrame:
    """Sales per calendar quarter with the previous quarter's sales, the change and growth."""
    joined = join_dimensions(
        star.fact.select("DateID", "Sales_Amount"), star, ["date_dim"], {"date_dim": ["Year", "Quarter"]}
    )
    totals = (
        joined.groupBy("Year", "Quarter")
        .agg(F.sum("Sales_Amount").cast("double").alias("Total_Sales"))
        .withColumn("q", quarter_index(F.col("Year"), F.col("Quarter")))
    )
    with_prev = _previous(totals, [], "q", "Total_Sales", "prev_quarter_sales")
    change = F.col("Total_Sales") - F.col("prev_quarter_sales")
    return with_prev.select(
        "Year",
        "Quarter",
        "Total_Sales",
        "prev_quarter_sales",
        change.alias("change"),
        _growth(change, F.col("prev_quarter_sales")).alias("growth"),
    )


def daily_sales_running_total(star: Star) -> DataFrame:
    """Daily sales with the running total from the start of the same year."""
    joined = join_dimensions(
        star.fact.select("DateID", "Sales_Amount"), star, ["date_dim"], {"date_dim": ["Date", "Year"]}
    )
    days = joined.groupBy("Date", "Year").agg(F.sum("Sales_Amount").alias("day_total"))
    ytd = Window.partitionBy("Year").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("Date", "Year", "day_total", F.sum("day_total").over(ytd).alias("year_to_date"))


def store_day_totals(star: Star) -> DataFrame:
    """Sales per (StoreID, Date) for sales whose day is in the calendar; 0 when no amount is known."""
    joined = join_dimensions(
        star.fact.select("StoreID", "DateID", "Sales_Amount").where(F.col("StoreID").isNotNull()),
        star,
        ["date_dim"],
        {"date_dim": ["Date"]},
    )
    return joined.groupBy("StoreID", "Date").agg(
        F.coalesce(F.sum("Sales_Amount"), F.lit(0).cast("decimal(28,2)")).alias("day_total")
    )


def store_moving_average_7d(star: Star) -> DataFrame:
    """Each store's daily sales and the trailing seven-calendar-day average (missing days count 0)."""
    days = store_day_totals(star).withColumn("_day", F.unix_date("Date"))
    week = Window.partitionBy("StoreID").orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        "StoreID", "Date", "day_total", (F.sum("day_total").over(week).cast("double") / F.lit(7.0)).alias("avg_7d")
    )


def store_daily_outliers(star: Star, threshold: float = 3.0) -> DataFrame:
    """Store days whose sales lie more than ``threshold`` population deviations from the store's mean day."""
    days = store_day_totals(star)
    stats = days.groupBy("StoreID").agg(
        F.avg(F.col("day_total").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("day_total").cast("double")).alias("_std"),
    )
    scored = days.join(stats, "StoreID").where(F.col("_std") > 0)
    z = (F.col("day_total").cast("double") - F.col("_mean")) / F.col("_std")
    return scored.select("StoreID", "Date", "day_total", z.alias("z_score")).where(F.abs("z_score") > threshold)


YOY_CATEGORY_GROWTH_SQL = """
WITH t AS (
  SELECT p.Category, d.Year, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales
  FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID JOIN date_dim d ON f.DateID = d.DateID
  GROUP BY 1, 2)
SELECT c.Category, c.Year, c.Total_Sales, p.Total_Sales AS prev_year_sales,
       CASE WHEN p.Total_Sales <> 0 THEN (c.Total_Sales - p.Total_Sales) / p.Total_Sales END AS growth
FROM t c LEFT JOIN t p ON p.Category IS NOT DISTINCT FROM c.Category AND p.Year = c.Year - 1
"""

QUARTER_OVER_QUARTER_SALES_SQL = """
WITH t AS (
  SELECT d.Year, d.Quarter, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales,
         d.Year * 4 + CAST(substr(d.Quarter, 2, 1) AS INT) - 1 AS q
  FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID GROUP BY d.Year, d.Quarter)
SELECT c.Year, c.Quarter, c.Total_Sales, p.Total_Sales AS prev_quarter_sales,
       c.Total_Sales - p.Total_Sales AS change,
       CASE WHEN p.Total_Sales <> 0 THEN (c.Total_Sales - p.Total_Sales) / p.Total_Sales END AS growth
FROM t c LEFT JOIN t p ON p.q = c.q - 1
"""

DAILY_SALES_RUNNING_TOTAL_SQL = """
WITH t AS (
  SELECT d.Date, d.Year, sum(f.Sales_Amount) AS day_total
  FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID GROUP BY d.Date, d.Year)
SELECT Date, Year, day_total,
       sum(day_total) OVER (PARTITION BY Year ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_to_date
FROM t
"""

STORE_DAY_TOTALS_SQL = """
SELECT f.StoreID, d.Date, coalesce(sum(f.Sales_Amount), 0) AS day_total
FROM sales_fact f JOIN date_dim d ON f.DateID = d.DateID WHERE f.StoreID IS NOT NULL GROUP BY 1, 2
"""

STORE_MOVING_AVERAGE_7D_SQL = f"""
WITH t AS ({STORE_DAY_TOTALS_SQL})
SELECT a.StoreID, a.Date, a.day_total, CAST(sum(b.day_total) AS DOUBLE) / 7.0 AS avg_7d
FROM t a JOIN t b ON a.StoreID = b.StoreID AND b.Date BETWEEN a.Date - INTERVAL 6 DAY AND a.Date
GROUP BY a.StoreID, a.Date, a.day_total
"""

STORE_DAILY_OUTLIERS_SQL = f"""
WITH t AS ({STORE_DAY_TOTALS_SQL}),
s AS (SELECT StoreID, avg(CAST(day_total AS DOUBLE)) AS m, stddev_pop(CAST(day_total AS DOUBLE)) AS sd FROM t GROUP BY 1)
SELECT t.StoreID, t.Date, t.day_total, (CAST(t.day_total AS DOUBLE) - s.m) / s.sd AS z_score
FROM t JOIN s ON t.StoreID = s.StoreID
WHERE s.sd > 0 AND abs((CAST(t.day_total AS DOUBLE) - s.m) / s.sd) > 3
"""
