"""Top-k within groups, planned so that no group is ranked whole in one task.

A plain ranking window partitioned by the group sends all of a group's rows
to one task. ``top_k_per_group`` first ranks inside (group, hash bucket)
partitions, keeps each bucket's best ``k``, and only then ranks the at most
``k * buckets`` survivors of each group. The result is the same, because a
row in a group's top k is in the top k of its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    tiebreak: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_name``.

    ``order`` must fully order the rows of a group (end it with a unique
    column); ``tiebreak`` lists the columns hashed to split a group into
    ``buckets`` sub-partitions for the first pass.
    """
    group = list(group)
    if tiebreak:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(buckets))
        first = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(first)).where(F.col("_r1") <= k).drop("_r1")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(final).cast("int")).where(F.col(rank_name) <= k)


def competition_rank(df: DataFrame, group: Sequence[str], value: str, rank_name: str) -> DataFrame:
    """1 plus the number of rows of the same group with a strictly larger ``value``.

    Ties share a rank and the next rank is skipped; null values get a null
    rank. The window runs over one row per ranked member of the group.
    """
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(value))
    return df.withColumn(rank_name, F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("int"))
