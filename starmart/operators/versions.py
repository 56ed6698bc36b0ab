"""Versioned rows: the latest version per key, and validity intervals of every version.

The latest version is found with a grouped ``max`` over a struct that leads
with the ordering columns, not with a ranking window: the aggregate runs
partially before the shuffle, so a key with a huge number of rows is reduced
inside each task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right).

    Rows tied on every ordering column are compared on their remaining
    columns, so the choice never depends on row order. Columns keep their
    original order and types.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_v")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, valid_from: str, since: str, day: Column) -> DataFrame:
    """``rows`` with the version of ``key`` that was valid on ``day``, in the columns of ``versions``.

    The latest version that began on or before that UTC day applies; without one, or
    without a day, the earliest does. Its start is returned as ``since``. Rows whose key
    is null or has no version stay, with nulls. No row is repeated: each key joins as
    one row that holds its versions in order, and adaptive execution splits the rows
    of hot keys.
    """
    attributes = [c for c in versions.columns if c not in (key, valid_from)]
    distinct = latest_by(versions, [key, valid_from], [])
    history = distinct.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(valid_from, *attributes))).alias("_versions")
    )
    begun = F.filter("_versions", lambda v: utc_date(v[valid_from]) <= F.col("_day"))
    chosen = F.when(F.size(begun) > 0, F.element_at(begun, -1)).otherwise(F.try_element_at("_versions", F.lit(1)))
    joined = rows.withColumn("_day", day).join(history, key, "left").withColumn("_version", chosen)
    picked = [F.col(f"_version.{c}").alias(c) for c in attributes] + [F.col(f"_version.{valid_from}").alias(since)]
    return joined.select(*rows.columns, *picked)


def version_history(df: DataFrame, key: str, valid_from: str) -> DataFrame:
    """Validity intervals of versioned rows.

    Repeated rows (same key and ``valid_from``) count once. Each version gets
    ``valid_to`` (the key's next ``valid_from``, null for the latest),
    ``is_current`` and ``version_number`` (1 for the earliest). The window is
    partitioned by key, over that key's distinct versions only.
    """
    versions = latest_by(df, [key, valid_from], [])
    w = Window.partitionBy(key).orderBy(valid_from)
    return (
        versions.withColumn("valid_to", F.lead(valid_from).over(w))
        .withColumn("version_number", F.row_number().over(w).cast("int"))
        .withColumn("is_current", F.col("valid_to").isNull())
    )
