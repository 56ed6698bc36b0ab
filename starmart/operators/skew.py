"""Joins to a lookup table that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one in this many rows, so there are always fewer hot keys than this.
HOT_SHARE = 1000


def attach(rows: DataFrame, lookup: DataFrame, key: str, weight: str) -> DataFrame:
    """Left join of ``rows`` to ``lookup``, which has one row per non-null ``key``.

    ``weight`` is the lookup column with the number of rows per key; it is not
    returned. Hot keys are few by definition, so their lookup rows are broadcast
    and their rows stay where they are. Rows without a key do too. Only the other
    rows are shuffled, and none of their keys can fill a task. Both inputs are read
    twice: store them first if they are costly to compute.
    """
    total = F.coalesce(lookup.agg(F.sum(weight)).scalar(), F.lit(0))
    is_hot = F.col(weight) * HOT_SHARE > total
    hot = F.broadcast(lookup.where(is_hot).drop(weight).withColumn("_hot", F.lit(True)))
    cold = lookup.where(~is_hot).drop(weight)
    stay = rows.join(hot, key, "left").where(F.col("_hot") | F.col(key).isNull()).drop("_hot")
    move = rows.where(F.col(key).isNotNull()).join(hot.select(key), key, "left_anti").join(cold, key, "left")
    return stay.unionByName(move)
