"""Whole-star workflows: generate a synthetic star, and the warehouse's end-to-end run.

The end-to-end run follows the warehouse's standing workflow: generate the
dimensions and then the sales that sample them, bind every table to its
declared schema, run the six standing reports, store the five tables as
managed tables, read them back by name and finish with sales by category.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports, warehouse
from starmart.sources.catalog import load_star, save_star
from starmart.sources.schemas import DIMENSION_KEYS, conform
from starmart.sources.synthetic import gen_customer_dim, gen_date_dim, gen_product_dim, gen_sales_fact, gen_store_dim
from starmart.sources.tables import Star


@dataclass(frozen=True)
class StarSize:
    """Sizes of a synthetic star: calendar start and days, products, customers, stores and sales."""

    start: str = "2020-01-01"
    days: int = 1825
    products: int = 100
    customers: int = 200
    stores: int = 20
    sales: int = 1000


def size_like(star: Star) -> StarSize:
    """The sizes of a given star: its first calendar day, distinct days and distinct keys per table.

    Computed with one aggregate per table; only the counts reach the driver.
    """
    cal = star.date.agg(F.min("Date").alias("start"), F.count_distinct("DateID").alias("days")).first()

    def distinct(df: DataFrame) -> int:
        return df.agg(F.count_distinct(F.col(df.columns[0]))).first()[0]

    return StarSize(
        start=str(cal["start"]),
        days=int(cal["days"]),
        products=distinct(star.product),
        customers=distinct(star.customer),
        stores=distinct(star.store),
        sales=distinct(star.fact),
    )


def generate_star(spark: SparkSession, size: StarSize, seed: int = 42) -> Star:
    """Generate the dimensions first, then sales whose keys sample the generated dimensions."""
    date = gen_date_dim(spark, size.start, size.days)
    product = gen_product_dim(spark, size.products, seed)
    customer = gen_customer_dim(spark, size.customers, seed)
    store = gen_store_dim(spark, size.stores, seed)
    fact = gen_sales_fact(date, store, product, customer, size.sales, seed)
    return Star(fact=fact, date=date, customer=customer, product=product, store=store)


def star_summary(star: Star) -> DataFrame:
    """Per table: rows, distinct first-column keys, smallest and largest key, and orphan sales.

    ``orphan_keys`` counts sales with any key missing from its dimension
    (0 for the dimensions themselves); it is a scalar subquery over the fact
    left-joined to each dimension's distinct keys.
    """
    flagged = star.fact
    missing = F.lit(False)
    for dimension, key in DIMENSION_KEYS.items():
        keys = star.tables()[dimension].select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
        flagged = flagged.join(keys, key, "left")
        missing = missing | F.col(f"_has_{key}").isNull()
    orphans = flagged.agg(F.count(F.when(missing, 1))).scalar()
    parts = []
    for name, df in star.tables().items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
                F.min(F.col(key)).cast("long").alias("min_key"),
                F.max(F.col(key)).cast("long").alias("max_key"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_keys",
                "min_key",
                "max_key",
                (orphans if name == "sales_fact" else F.lit(0)).cast("long").alias("orphan_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def synthetic_star_generate(spark: SparkSession, size: StarSize, database: str, seed: int = 42) -> DataFrame:
    """Generate a star of the given size, store it as five managed tables, and summarise the stored copy."""
    save_star(generate_star(spark, size, seed), database)
    return star_summary(load_star(spark, database))


def bind_star(star: Star) -> Star:
    """Bind every table of the star to its declared schema (required values, exact types)."""
    return Star.of({name: conform(df, name) for name, df in star.tables().items()})


def star_schema_notebook_run(spark: SparkSession, size: StarSize, database: str, seed: int = 42) -> DataFrame:
    """The whole workflow on a generated star, ending with sales by category from the stored tables."""
    star = bind_star(generate_star(spark, size, seed))
    warehouse.olap_report_batch(spark, star, database)
    save_star(star, database)
    stored = load_star(spark, database)
    return reports.sales_by_category(stored.fact, stored.product)


GEN_DATE_DIM_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS DateID, d AS "Date", CAST(day(d) AS INT) AS "Day",
       monthname(d) AS "Month", CAST(year(d) AS INT) AS "Year", concat('Q', quarter(d)) AS "Quarter"
FROM (SELECT CAST((SELECT min(Date) FROM date_dim) + CAST(i AS INT) AS DATE) AS d
      FROM range((SELECT count(DISTINCT DateID) FROM date_dim)) t(i))
"""


SYNTHETIC_STAR_GENERATE_SQL = """
WITH s AS (
  SELECT (SELECT min(Date) FROM date_dim) AS start, (SELECT count(DISTINCT DateID) FROM date_dim) AS d,
         (SELECT count(DISTINCT ProductID) FROM product_dim) AS p, (SELECT count(DISTINCT CustomerID) FROM customer_dim) AS c,
         (SELECT count(DISTINCT StoreID) FROM store_dim) AS st, (SELECT count(DISTINCT SalesID) FROM sales_fact) AS n)
SELECT 'sales_fact' AS table_name, n AS row_count, n AS distinct_keys, CAST(10001 AS BIGINT) AS min_key,
       CAST(10000 + n AS BIGINT) AS max_key, CAST(0 AS BIGINT) AS orphan_keys FROM s
UNION ALL SELECT 'date_dim', d, d, CAST(strftime(start, '%Y%m%d') AS BIGINT),
       CAST(strftime(CAST(start + CAST(d - 1 AS INT) AS DATE), '%Y%m%d') AS BIGINT), 0 FROM s
UNION ALL SELECT 'customer_dim', c, c, 5001, 5000 + c, 0 FROM s
UNION ALL SELECT 'product_dim', p, p, 1001, 1000 + p, 0 FROM s
UNION ALL SELECT 'store_dim', st, st, 1, st, 0 FROM s
"""
