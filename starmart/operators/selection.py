"""Exact order statistics over a distributed column without sorting it.

``kth_largest`` narrows the value range in passes. Each pass counts the values
per equal-width bucket (``width_bucket``, a handful of rows back to the driver)
and goes on with the range of the bucket that holds the k-th largest value,
until one value is left. The lowest and the highest value always fall into
different buckets, so every pass narrows the range, usually by about the bucket
count. The input should be materialised (checkpointed) first, since every pass
rescans it.

``group_medians`` does the same for all groups of a table at once. The ranges
then form a table with a row per group, and nothing but the question whether a
group is still open reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpointed


def kth_largest(values: DataFrame, column: str, k: int, buckets: int = 1024):
    """The k-th largest non-null value of ``column`` (finite numbers; 1-based, duplicates counted), or None."""
    v = F.col(column)
    summary = [F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")]
    found = values.agg(*summary).first()
    if not 1 <= k <= found["n"]:
        return None
    while found["low"] != found["high"]:
        low, high = found["low"], found["high"]
        above = (v - F.lit(low)).cast("double")
        bucket = F.width_bucket(above, F.lit(0.0), F.lit(float(high - low)), F.lit(buckets))
        inside = values.where(v.between(F.lit(low), F.lit(high)))
        for found in sorted(inside.groupBy(bucket.alias("bucket")).agg(*summary).collect(), reverse=True):
            if k <= found["n"]:
                break
            k -= found["n"]
    return found["low"]


def top_k_total(values: DataFrame, column: str, k: int):
    """Sum of the ``k`` largest non-null values (ties at the cut do not change it), or None."""
    t = kth_largest(values, column, k)
    if t is None:
        return None
    row = values.where(F.col(column) > F.lit(t)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(column).alias("s")
    ).first()
    above_n = row["n"]
    above_s = row["s"] if row["s"] is not None else 0
    return above_s + (k - above_n) * t


def group_medians(values: DataFrame, group: str, column: str, buckets: int = 1024) -> DataFrame:
    """Exact median of ``column`` (finite numbers) for every value of ``group``, null included.

    Returns ``group``, value_count (non-null values) and median as double: the
    middle value, or the mean of the two middle ones. It is null for groups
    without a value. A group's values are never brought together: tasks count
    them per bucket, and only the buckets of a group, ``buckets`` + 1 at most,
    are put in order.
    """
    v, low, high = F.col("v"), F.col("low"), F.col("high")
    counted = values.groupBy(F.col(group).alias("g"), F.col(column).alias("v")).agg(F.count(column).alias("n"))
    counted = checkpointed(counted)
    # The lower middle value is the ``rank``-th of the ``n`` values from low to high; ``after`` follows them.
    ranges = counted.groupBy("g").agg(F.sum("n").alias("value_count"), F.min("v").alias("low"), F.max("v").alias("high"))
    ranges = ranges.withColumn("n", F.col("value_count")).withColumn("rank", F.expr("(value_count + 1) div 2"))
    ranges = checkpointed(ranges.withColumn("after", F.when(F.lit(False), high)))
    columns, done = ranges.columns, []
    while True:
        done.append(ranges.where(low.eqNullSafe(high)))
        still_open = ranges.where(low != high)
        if still_open.isEmpty():
            break
        wanted = still_open.select(F.col("g").alias("of"), "value_count", "low", "high", "rank", "after")
        inside = counted.join(wanted, F.col("g").eqNullSafe(F.col("of")) & v.between(low, high))
        bucket = F.width_bucket((v - low).cast("double"), F.lit(0.0), (high - low).cast("double"), F.lit(buckets))
        parts = inside.groupBy("g", "value_count", "rank", "after", bucket.alias("bucket")).agg(
            F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")
        )
        in_order = Window.partitionBy("g").orderBy("bucket")
        parts = parts.withColumn("before", F.sum("n").over(in_order) - F.col("n"))
        parts = parts.withColumn("after", F.coalesce(F.lead("low").over(in_order), "after"))
        holder = parts.where("rank > before and rank <= before + n")
        ranges = checkpointed(holder.withColumn("rank", F.col("rank") - F.col("before")).select(*columns))
    upper = F.when((F.col("value_count") % 2 == 0) & (F.col("rank") == F.col("n")), F.col("after")).otherwise(low)
    median = ((low + upper) / F.lit(2)).cast("double")
    return reduce(DataFrame.union, done).select(F.col("g").alias(group), "value_count", median.alias("median"))
