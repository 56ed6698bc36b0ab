"""Which customers will buy again: chances learned from earlier sales only."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.versions import latest_by
from starmart.session import checkpointed

#: Days after the cut-off in which a purchase counts.
HORIZON_DAYS = 90
#: Recent periods, in days, whose purchases are counted apart.
RECENT_DAYS = (30, 90, 180, 365)


def customer_days(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """(CustomerID, day, sales): each customer's sales per calendar day, by the latest delivery of each sale."""
    sales = latest_by(fact.select("SalesID", "Ingested_At", "CustomerID", "DateID"), "SalesID", ["Ingested_At"])
    dated = sales.where(F.col("CustomerID").isNotNull()).join(calendar.select("DateID", F.col("Date").alias("day")), "DateID")
    return dated.groupBy("CustomerID", "day").agg(F.count(F.lit(1)).alias("sales"))


def buyers_until(days: DataFrame, cutoff: Column) -> DataFrame:
    """One row per customer with a sale up to ``cutoff``: what was known then, and ``bought``, what followed."""
    before = F.col("day") <= cutoff
    ago = F.date_diff(cutoff, F.col("day"))
    recent = [F.coalesce(F.sum(F.when(before & (ago < n), F.col("sales"))), F.lit(0)).alias(f"last_{n}") for n in RECENT_DAYS]
    after = (F.col("day") > cutoff) & (F.col("day") <= F.date_add(cutoff, HORIZON_DAYS))
    rows = days.groupBy("CustomerID").agg(
        F.sum(F.when(before, F.col("sales"))).alias("purchases"),
        F.max(F.when(before, F.col("day"))).alias("last_purchase"),
        F.date_diff(cutoff, F.min("day")).alias("known_days"),
        F.coalesce(F.bool_or(after), F.lit(False)).alias("bought"),
        *recent,
    )
    return rows.where(F.col("purchases") > 0).withColumn("silent_days", F.date_diff(cutoff, F.col("last_purchase")))


def features(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector of what was known of each customer: counts on a logarithmic scale, and yearly purchases."""
    counts = ["purchases", "known_days", "silent_days", *[f"last_{n}" for n in RECENT_DAYS]]
    scaled = {f"_{c}": F.log1p(F.col(c).cast("double")) for c in counts}
    scaled["_yearly"] = F.log1p(365.0 * F.col("purchases") / (F.col("known_days") + 30))
    return VectorAssembler(inputCols=list(scaled), outputCol="_features").transform(rows.withColumns(scaled))


def customer_repurchase_score(fact: DataFrame, calendar: DataFrame, cutoff: date) -> DataFrame:
    """Each customer's chance of buying within ``HORIZON_DAYS`` after ``cutoff``, beside whether they did.

    A logistic regression learns from the same view of the customers one horizon
    earlier, so nothing after ``cutoff`` enters a score. Without customers to learn
    from, every chance is one half; if none or all of them bought again, it is their
    share, moved off 0 and 1 by one customer.
    """
    days = checkpointed(customer_days(fact, calendar))
    known = days.where(F.col("day") <= F.lit(cutoff))
    past = checkpointed(buyers_until(known, F.date_sub(F.lit(cutoff), HORIZON_DAYS)))
    n, again = past.agg(F.count(F.lit(1)), F.count_if("bought")).head()
    now = buyers_until(days, F.lit(cutoff))
    if 0 < again < n:
        learner = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001, probabilityCol="_chance")
        model = learner.fit(features(past).withColumn("_label", F.col("bought").cast("double")))
        scored = model.transform(features(now)).withColumn("buy_probability", vector_to_array("_chance")[1])
    else:
        scored = now.withColumn("buy_probability", F.lit((again + 1) / (n + 2)))
    return scored.select("CustomerID", "purchases", "last_purchase", "buy_probability", "bought")
