"""Hot keys: a product or a sale holding a third of all rows still gives exact results in split tasks."""

from __future__ import annotations

import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.selection import group_medians
from starmart.operators.versions import latest_by
from starmart.plans import rankings, reports
from starmart.sources.tables import Star

FORCED_SHUFFLE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def shuffled_joins(spark):
    """Dimensions too big to broadcast, as at scale: joins shuffle and adaptive execution may split hot keys."""
    previous = {k: spark.conf.get(k, None) for k in FORCED_SHUFFLE}
    for key, value in FORCED_SHUFFLE.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_hot_product_is_split_and_totals_stay_exact(shuffled_joins):
    spark = shuffled_joins
    n = 120_000
    fact = spark.range(0, n, 1, 8).select(
        F.col("id").alias("SalesID"),
        F.when(F.col("id") % 3 == 0, F.lit(1001)).otherwise(1002 + F.col("id") % 400).alias("ProductID"),
        (F.col("id") % 1000).cast("decimal(18,2)").alias("Sales_Amount"),
    )
    product = spark.range(1001, 1402, 1, 2).select(
        F.col("id").alias("ProductID"), F.concat(F.lit("C"), (F.col("id") % 4).cast("string")).alias("Category")
    )
    result = reports.sales_by_category(fact, product)
    got = {r["Category"]: r["Total_Sales"] for r in result.collect()}
    want: dict[str, Decimal] = {}
    for i in range(n):
        pid = 1001 if i % 3 == 0 else 1002 + i % 400
        want[f"C{pid % 4}"] = want.get(f"C{pid % 4}", Decimal(0)) + Decimal(i % 1000)
    assert got == {k: float(v) for k, v in want.items()}
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_hot_product_is_summed_before_it_is_ranked(shuffled_joins):
    spark = shuffled_joins
    fact = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(2 + F.col("id") % 9).alias("ProductID"),
        F.lit(2).cast("decimal(18,2)").alias("Sales_Amount"),
    )
    # Product 1 is listed twice, so its sales count twice.
    product = spark.createDataFrame([(1, "A"), (1, "A"), (3, "A"), (4, "B")], "ProductID long, Category string")
    result = rankings.top_products_per_category(Star(fact, None, None, product, None), k=1)
    totals = {(r["Category"], r["ProductID"]): r["Total_Sales"] for r in result.collect()}
    others = sum(1 for i in range(60_000) if i % 3 and 2 + i % 9 == 4)
    assert totals == {("A", 1): 80_000.0, ("B", 4): 2.0 * others}
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Join" in plan


def test_latest_version_of_a_hot_key_is_reduced_in_each_task(spark):
    n = 90_000
    rows = spark.range(0, n, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("SalesID"),
        F.col("id").alias("version"),
        (F.col("id") * 2).alias("value"),
    )
    latest = latest_by(rows, "SalesID", ["version"])
    hot = latest.where(F.col("SalesID") == 7).collect()
    assert [(r["version"], r["value"]) for r in hot] == [(n - 3, 2 * (n - 3))]
    # Multiples of 3 all become sale 7, which also exists on its own: one group.
    assert latest.count() == n - n // 3
    assert "partial_max" in latest._jdf.queryExecution().executedPlan().toString()


def test_median_of_a_hot_group_with_unique_values_spans_tasks(shuffled_joins):
    spark = shuffled_joins
    n = 120_001
    # Every value is unique; group 0 holds two thirds of them, in no order.
    rows = spark.range(0, n, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 50 + 1).otherwise(0).alias("g"),
        (F.col("id") * 7919 % n).cast("decimal(18,2)").alias("v"),
    )
    got = {r["g"]: (r["value_count"], r["median"]) for r in group_medians(rows, "g", "v").collect()}
    values: dict[int, list[int]] = {}
    for i in range(n):
        values.setdefault(i % 50 + 1 if i % 3 == 0 else 0, []).append(i * 7919 % n)
    assert got == {g: (len(found), float(statistics.median(found))) for g, found in values.items()}


def test_attach_keeps_every_row_and_broadcasts_hot_keys_only(spark):
    from starmart.operators.skew import attach

    rows = spark.range(5000).selectExpr("id", "case when id % 7 = 0 then null when id % 3 = 0 then 1L else id end as k")
    counts = rows.where("k is not null").groupBy("k").count().where("k <> 5 and k <> 8")
    lookup = counts.selectExpr("k", "count as n", "concat('name ', k) as name")
    found = {r.id: (r.k, r.name) for r in attach(rows, lookup, "k", "n").collect()}
    keys = {r.id: r.k for r in rows.collect()}
    assert len(found) == 5000
    assert found == {i: (k, None if k in (None, 5, 8) else f"name {k}") for i, k in keys.items()}
    assert attach(rows, lookup.limit(0), "k", "n").where("name is null").count() == 5000
