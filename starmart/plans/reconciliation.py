"""Why the star reports' total differs from true sales, step by step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import JOIN_ORDER
from starmart.sources.schemas import DIMENSION_KEYS
from starmart.sources.tables import Star

AMOUNT = "decimal(38,2)"


def delivery_steps(fact: DataFrame) -> DataFrame:
    """One row with the rows and amounts of current sales, of older deliveries, and of repeated rows."""
    value = F.coalesce(F.col("Sales_Amount"), F.lit(0))
    # Rows of one delivery are copies, so any of them stands for it.
    deliveries = fact.groupBy("SalesID", "Ingested_At").agg(
        F.count(F.lit(1)).alias("copies"), F.max(value).alias("once"), F.sum(value).alias("whole")
    )
    sales = deliveries.groupBy("SalesID").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("deliveries"),
        F.max_by("once", "Ingested_At").alias("latest"), F.sum("once").alias("once"), F.sum("whole").alias("whole"),
    )
    return sales.agg(
        F.count(F.lit(1)).alias("rows1"), F.sum("latest").alias("amount1"),
        F.sum(F.col("deliveries") - 1).alias("rows2"), F.sum(F.col("once") - F.col("latest")).alias("amount2"),
        F.sum(F.col("copies") - F.col("deliveries")).alias("rows3"), F.sum(F.col("whole") - F.col("once")).alias("amount3"),
    )


def join_steps(star: Star) -> DataFrame:
    """One row with the rows and amounts that each join of the star drops, that repeated dimension rows add, and of the result.

    The wide view is never built: each dimension is reduced to its rows per key, and a
    sale occurs in the view as often as the product of its four counts.
    """
    fact = star.fact.select(*(DIMENSION_KEYS[d] for d in JOIN_ORDER), F.coalesce("Sales_Amount", F.lit(0)).alias("value"))
    for dimension in JOIN_ORDER:
        key = DIMENSION_KEYS[dimension]
        counts = star.tables()[dimension].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(dimension))
        fact = fact.join(counts, key, "left")
    matches = reduce(lambda a, b: a * b, [F.coalesce(F.col(d), F.lit(0)).cast("decimal(18,0)") for d in JOIN_ORDER])
    unmatched = reduce(
        lambda chain, at: chain.when(F.col(at[1]).isNull(), F.lit(at[0])), enumerate(JOIN_ORDER, 4), F.when(F.lit(False), 0)
    )
    counted = fact.select("value", matches.cast("decimal(18,0)").alias("matches"), unmatched.alias("step"))
    columns = []
    for step in range(4, 8):
        here = F.col("step") == step
        columns += [-F.count(F.when(here, 1)), -F.sum(F.when(here, F.col("value")))]
    extra = F.when(F.col("matches") > 0, F.col("matches") - 1)
    columns += [F.sum(extra), F.sum(extra * F.col("value")), F.sum("matches"), F.sum(F.col("matches") * F.col("value"))]
    names = [f"{kind}{step}" for step in range(4, 10) for kind in ("rows", "amount")]
    return counted.agg(*[column.alias(name) for column, name in zip(columns, names)])


STEPS = [
    "current_sales", "older_versions", "repeated_rows", "date_unmatched", "customer_unmatched",
    "product_unmatched", "store_unmatched", "extra_matches", "report_total",
]


def report_total_reconciliation(star: Star) -> DataFrame:
    """From current sales to the total of the star reports: step, item, sales_rows, amount.

    Steps 1 to 8 add up to step 9, in rows and in amount. A sale that misses several
    dimensions counts at the first join that drops it.
    """

    def rows(totals: DataFrame, steps: range) -> DataFrame:
        entries = [
            F.struct(
                F.lit(step).alias("step"), F.lit(STEPS[step - 1]).alias("item"),
                F.coalesce(F.col(f"rows{step}"), F.lit(0)).cast("long").alias("sales_rows"),
                F.coalesce(F.col(f"amount{step}"), F.lit(0)).cast(AMOUNT).alias("amount"),
            )
            for step in steps
        ]
        return totals.select(F.inline(F.array(*entries)))

    return rows(delivery_steps(star.fact), range(1, 4)).union(rows(join_steps(star), range(4, 10)))


REPORT_TOTAL_RECONCILIATION_SQL = """
WITH f AS (
  SELECT *, coalesce(Sales_Amount, 0) AS v, dense_rank() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) AS version,
         row_number() OVER (PARTITION BY SalesID, Ingested_At) AS copy,
         (SELECT count(*) FROM date_dim d WHERE d.DateID = f.DateID) AS d,
         (SELECT count(*) FROM customer_dim c WHERE c.CustomerID = f.CustomerID) AS c,
         (SELECT count(*) FROM product_dim p WHERE p.ProductID = f.ProductID) AS p,
         (SELECT count(*) FROM store_dim s WHERE s.StoreID = f.StoreID) AS s
  FROM sales_fact f),
r AS (
  SELECT 1 AS step, 'current_sales' AS item, 1 AS n, v FROM f WHERE version = 1 AND copy = 1
  UNION ALL SELECT 2, 'older_versions', 1, v FROM f WHERE version > 1 AND copy = 1
  UNION ALL SELECT 3, 'repeated_rows', 1, v FROM f WHERE copy > 1
  UNION ALL SELECT 4, 'date_unmatched', -1, -v FROM f WHERE d = 0
  UNION ALL SELECT 5, 'customer_unmatched', -1, -v FROM f WHERE d > 0 AND c = 0
  UNION ALL SELECT 6, 'product_unmatched', -1, -v FROM f WHERE d > 0 AND c > 0 AND p = 0
  UNION ALL SELECT 7, 'store_unmatched', -1, -v FROM f WHERE d > 0 AND c > 0 AND p > 0 AND s = 0
  UNION ALL SELECT 8, 'extra_matches', d * c * p * s - 1, v * (d * c * p * s - 1) FROM f WHERE d * c * p * s > 0
  UNION ALL SELECT 9, 'report_total', d * c * p * s, v * (d * c * p * s) FROM f WHERE d * c * p * s > 0),
k AS (SELECT unnest(range(1, 10)) AS step, unnest(['current_sales', 'older_versions', 'repeated_rows', 'date_unmatched',
  'customer_unmatched', 'product_unmatched', 'store_unmatched', 'extra_matches', 'report_total']) AS item)
SELECT CAST(k.step AS INT) AS step, k.item, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS sales_rows,
       CAST(coalesce(sum(r.v), 0) AS DECIMAL(38,2)) AS amount
FROM k LEFT JOIN r ON k.step = r.step GROUP BY 1, 2
"""
