"""Grouped measures over a joined star: the building block of every report.

Money is summed exactly as decimal and converted to double only at the end,
so totals do not depend on how rows are split into partitions. Means divide
the exact sum by the count of non-null values. Aggregation is partial then
final, so low-cardinality groups shrink before any shuffle, and a group that
holds a large share of rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measure kinds accepted by ``summarize``.
KINDS = ("sum", "total", "avg", "count", "rows", "min", "max")


def money_total(column: str) -> Column:
    """Exact sum of a decimal amount, given as double (null when there are no values)."""
    return F.sum(F.col(column)).cast("double")


def money_mean(column: str) -> Column:
    """Exact sum divided by the number of non-null values, as double."""
    return F.sum(F.col(column)).cast("double") / F.count(F.col(column)).cast("double")


def measure(kind: str, column: str | None) -> Column:
    """One aggregate column.

    - ``sum``: exact sum, as double; ``total``: exact sum in the column's own type
      (decimal sums widen, integer sums become bigint);
    - ``avg``: exact mean as double; ``count``: non-null values; ``rows``: rows;
    - ``min`` / ``max``: extremes in the column's type.
    """
    if kind == "rows":
        return F.count(F.lit(1))
    if column is None:
        raise ValueError(f"measure kind {kind!r} needs a column")
    if kind == "sum":
        return money_total(column)
    if kind == "total":
        return F.sum(F.col(column))
    if kind == "avg":
        return money_mean(column)
    if kind == "count":
        return F.count(F.col(column))
    if kind == "min":
        return F.min(F.col(column))
    if kind == "max":
        return F.max(F.col(column))
    raise ValueError(f"unknown measure kind {kind!r}; expected one of {KINDS}")


def summarize(
    df: DataFrame,
    by: Sequence[str | Column],
    measures: dict[str, tuple[str, str | None]],
    order_by: Sequence[Column | str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Group ``df`` by ``by`` and compute named measures.

    ``measures`` maps an output name to ``(kind, column)``. Groups without
    rows are absent. ``order_by`` sorts the result (one global sort); ``limit``
    keeps the first rows of that order, which Spark plans as a top-k without
    sorting all groups.
    """
    aggregated = df.groupBy(*by).agg(*[measure(kind, col).alias(name) for name, (kind, col) in measures.items()])
    if order_by:
        aggregated = aggregated.orderBy(*order_by)
    if limit is not None:
        aggregated = aggregated.limit(limit)
    return aggregated


def share_of_total(df: DataFrame, value: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = value / total of value over the rows of the same partition.

    Totals come from a separate aggregate joined back on the partition
    columns (null-safe). With no partition columns the grand total is a scalar
    subquery, evaluated once and used as a value in every task (no join).
    Null values are ignored in totals; the share is null when the total is
    null or 0.
    """
    keys = list(partition_by)
    if not keys:
        joined = df.withColumn("_total", df.agg(F.sum(F.col(value))).scalar())
    else:
        total = df.groupBy(*keys).agg(F.sum(F.col(value)).alias("_total"))
        d, t = df.alias("d"), total.alias("t")
        cond = None
        for c in keys:
            part = F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}"))
            cond = part if cond is None else cond & part
        joined = d.join(t, cond, "left").select("d.*", F.col("t._total").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col(value).cast("double") / F.col("_total").cast("double"))
    return joined.withColumn(name, share).drop("_total")


def join_on_labels(left: DataFrame, right: DataFrame, labels: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on label columns where a null label matches a null label (null is a group of its own).

    The result has each label column once, taken from the left side.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for c in labels:
        part = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = part if cond is None else cond & part
    right_rest = [c for c in right.columns if c not in labels]
    return l.join(r, cond, how).select("_l.*", *[F.col(f"_r.{c}") for c in right_rest])
