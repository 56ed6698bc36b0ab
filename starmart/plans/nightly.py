"""A stored monthly summary that follows the merged fact by signed changes instead of a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.versions import latest_by
from starmart.plans import warehouse
from starmart.session import checkpointed
from starmart.sources.catalog import load_table, save_table, set_table_property, table_property
from starmart.sources.landing import valid_records
from starmart.sources.tables import Star

SUMMARY = "monthly_category_sales"
GROUP = ["Year", "month_number", "Category"]
#: Property of the summary that names the state of its last update.
STATE_PROPERTY = "starmart.summary"


def monthly_groups(sales: DataFrame, star: Star) -> DataFrame:
    """Sales and exact totals per month and category; ``sign`` is 1 for a sale that counts and -1 for one that is taken back.

    The month comes from the calendar and the category from the product's latest
    version, as stored. Sales without either drop out. Sales are summed per day and
    product before they are joined.
    """
    summed = sales.groupBy("DateID", "ProductID").agg(
        F.sum("sign").alias("sales"),
        F.sum(F.col("sign") * F.coalesce("Sales_Amount", F.lit(0))).alias("total"),
    )
    days = star.date.select("DateID", F.year("Date").alias("Year"), F.month("Date").alias("month_number"))
    products = latest_by(star.product.select("ProductID", "Updated_At", "Category"), "ProductID", ["Updated_At"])
    joined = summed.join(days, "DateID").join(products.select("ProductID", "Category"), "ProductID")
    return joined.groupBy(*GROUP).agg(
        F.sum("sales").alias("sales"), F.sum("total").cast("decimal(28,2)").alias("total")
    )


def fresh_summary(fact: DataFrame, star: Star) -> DataFrame:
    """The summary made from the whole fact."""
    return monthly_groups(fact.select("DateID", "ProductID", "Sales_Amount", F.lit(1).alias("sign")), star)


def _save_summary(summary: DataFrame, database: str) -> None:
    save_table(checkpointed(summary), SUMMARY, database)
    set_table_property(summary.sparkSession, SUMMARY, database, STATE_PROPERTY, "current")


def nightly_sales_update(
    spark: SparkSession, star: Star, landing: DataFrame, database: str, buckets: int = warehouse.DEFAULT_BUCKETS
) -> DataFrame:
    """Merge the landing batch into the stored fact and carry its changes into the stored summary.

    The stored rows that the batch replaces leave their groups, and the rows that replace
    them enter theirs, so only sales named in the batch are summed again. Merging the
    same batch again changes neither table. The summary is marked before the fact
    changes: an update that was cut off is found by its mark, and the next run rebuilds
    the summary from the fact. Returns every group before and after the merge. The
    calendar and the products' categories are taken as they are at the first load;
    after they change, drop the summary table to have it made anew.
    """
    if not spark.catalog.tableExists(f"{database}.sales_fact"):
        warehouse.create_mergeable_fact(star.fact, "sales_fact", database, buckets)
    kept = spark.catalog.tableExists(f"{database}.{SUMMARY}")
    if not kept or table_property(spark, SUMMARY, database, STATE_PROPERTY) != "current":
        _save_summary(fresh_summary(load_table(spark, "sales_fact", database), star), database)

    warehouse.save_landing_quarantine(landing, database)
    merge = warehouse.planned_merge(spark, checkpointed(valid_records(landing)), "sales_fact", database)
    columns = ["DateID", "ProductID", "Sales_Amount"]
    signed = merge.replaced.select(*columns, F.lit(-1).alias("sign")).union(merge.winners.select(*columns, F.lit(1).alias("sign")))
    before = load_table(spark, SUMMARY, database).select(*GROUP, "sales", "total", F.lit(1).alias("stored"))
    changes = monthly_groups(signed, star).select(*GROUP, "sales", "total", F.lit(0).alias("stored"))

    def summed(column: str, type_name: str) -> tuple[F.Column, F.Column]:
        stored = F.sum(F.when(F.col("stored") == 1, F.col(column)).otherwise(0))
        return stored.cast(type_name).alias(f"{column}_before"), F.sum(column).cast(type_name).alias(f"{column}_after")

    groups = before.unionByName(changes).groupBy(*GROUP).agg(*summed("sales", "long"), *summed("total", "decimal(28,2)"))
    both = checkpointed(groups.where("sales_before > 0 or sales_after > 0"))
    set_table_property(spark, SUMMARY, database, STATE_PROPERTY, "updating")
    warehouse.write_merge(spark, merge, "sales_fact", database)
    after = both.where("sales_after > 0").select(*GROUP, F.col("sales_after").alias("sales"), F.col("total_after").alias("total"))
    _save_summary(after, database)
    return both


NIGHTLY_SALES_UPDATE_SQL = f"""
WITH b AS (SELECT * FROM sales_fact QUALIFY row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) = 1),
a AS ({warehouse.SALES_LANDING_UPSERT_SQL}),
p AS (SELECT ProductID, Category FROM product_dim
      QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY Updated_At DESC) = 1),
s AS (SELECT DateID, ProductID, Sales_Amount, 1 AS is_before, 0 AS is_after FROM b
      UNION ALL SELECT DateID, ProductID, Sales_Amount, 0, 1 FROM a)
SELECT CAST(year(d.Date) AS INT) AS Year, CAST(month(d.Date) AS INT) AS month_number, p.Category,
       CAST(sum(is_before) AS BIGINT) AS sales_before, CAST(sum(is_after) AS BIGINT) AS sales_after,
       CAST(coalesce(sum(Sales_Amount) FILTER (WHERE is_before = 1), 0) AS DECIMAL(28,2)) AS total_before,
       CAST(coalesce(sum(Sales_Amount) FILTER (WHERE is_after = 1), 0) AS DECIMAL(28,2)) AS total_after
FROM s JOIN date_dim d ON s.DateID = d.DateID JOIN p ON s.ProductID = p.ProductID GROUP BY 1, 2, 3
"""
