"""Joining the fact to its dimensions, and measuring the relationships between them.

Joins are inner equi-joins on one shared key name: a sale with a null or
unmatched key drops out, and a sale whose key has k rows in a dimension
appears k times. No join strategy is forced. Spark broadcasts a dimension
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides on the key, where adaptive execution splits
partitions of hot keys (one product or store can hold a large share of all
sales). Each dimension is projected to the columns the caller needs before the
join, so scans read only those columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import DECLARED_COLUMNS, DIMENSION_KEYS, FACT_COLUMNS
from starmart.sources.tables import Star

# Order in which the wide view joins the dimensions.
JOIN_ORDER: tuple[str, ...] = ("date_dim", "customer_dim", "product_dim", "store_dim")

# Columns of the wide view: each join by name moves its key to the front, so the
# keys come out in reverse join order, followed by the fact's other columns and
# each dimension's attributes in join order.
WIDE_COLUMNS: list[str] = [
    "StoreID", "ProductID", "CustomerID", "DateID", "SalesID", "Sales_Amount", "Quantity_Sold",
    "Date", "Day", "Month", "Year", "Quarter",
    "Customer_Name", "Region",
    "Product", "Category", "Price",
    "Store_Name", "City", "Country",
]


def dimension_columns(dimension: str) -> list[str]:
    """Declared columns of a dimension, key first."""
    return [name for name, _ in DECLARED_COLUMNS[dimension]]


def _dimension_of(star: Star, dimension: str) -> DataFrame:
    return star.tables()[dimension]


def join_dimensions(
    fact: DataFrame,
    star: Star,
    dimensions: tuple[str, ...] | list[str],
    columns: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Inner-join ``fact`` to each named dimension on its key, in the given order.

    ``columns`` limits a dimension to the listed attributes (its key is always
    kept); by default all declared attributes are joined.
    """
    result = fact
    for dimension in dimensions:
        key = DIMENSION_KEYS[dimension]
        wanted = (columns or {}).get(dimension, dimension_columns(dimension)[1:])
        dim = _dimension_of(star, dimension).select(key, *[c for c in wanted if c != key])
        result = result.join(dim, key, "inner")
    return result


def star_join(star: Star, dimensions: tuple[str, ...] = JOIN_ORDER) -> DataFrame:
    """The wide view: every sale joined to its date, customer, product and store rows.

    With all four dimensions the result has the twenty ``WIDE_COLUMNS``;
    with fewer, the columns the joins produce, key of the last join first.
    """
    fact = star.fact.select(*FACT_COLUMNS)
    wide = join_dimensions(fact, star, dimensions)
    if tuple(dimensions) == JOIN_ORDER:
        return wide.select(*WIDE_COLUMNS)
    return wide


def fact_product_join(star: Star) -> DataFrame:
    """Every fact row, audit column included, joined to its product rows (versions included)."""
    return star.fact.join(star.product, "ProductID", "inner")


def relationships(star: Star) -> DataFrame:
    """Profile each fact-to-dimension relationship of the star.

    One row per dimension: all fact rows, fact rows whose key is null or
    unmatched (orphans), dimension rows, distinct dimension keys no fact uses,
    and distinct dimension keys with more than one row. Both sides are first
    reduced to one row per key (with partial aggregation, so a hot key costs
    no more than any other), then matched with a full outer join.
    """
    rows = []
    for dimension in JOIN_ORDER:
        key = DIMENSION_KEYS[dimension]
        fact_keys = star.fact.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("fact_n"))
        dim_keys = (
            _dimension_of(star, dimension)
            .groupBy(F.col(key).cast("long").alias("k"))
            .agg(F.count(F.lit(1)).alias("dim_n"))
        )
        fact_keys = fact_keys.select(F.col("k").cast("long").alias("k"), "fact_n")
        # A null key never equals anything, so null-key facts stay unmatched (orphans).
        matched = fact_keys.join(dim_keys, "k", "full")
        rows.append(
            matched.agg(
                F.coalesce(F.sum("fact_n"), F.lit(0)).alias("fact_rows"),
                F.coalesce(F.sum(F.when(F.col("dim_n").isNull(), F.col("fact_n"))), F.lit(0)).alias("orphan_rows"),
                F.coalesce(F.sum("dim_n"), F.lit(0)).alias("dim_rows"),
                F.count(F.when(F.col("fact_n").isNull() & F.col("k").isNotNull(), 1)).alias("unused_keys"),
                F.count(F.when((F.col("dim_n") > 1) & F.col("k").isNotNull(), 1)).alias("duplicate_keys"),
            ).select(
                F.lit(dimension).alias("dimension"),
                F.lit(key).alias("join_key"),
                F.col("fact_rows").cast("long"),
                F.col("orphan_rows").cast("long"),
                F.col("dim_rows").cast("long"),
                F.col("unused_keys").cast("long"),
                F.col("duplicate_keys").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def unused_members(star: Star) -> DataFrame:
    """Distinct dimension keys that no fact row uses: (dimension, key_value as bigint)."""
    parts = []
    for dimension in JOIN_ORDER:
        key = DIMENSION_KEYS[dimension]
        keys = _dimension_of(star, dimension).select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
        used = star.fact.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
        parts.append(
            keys.join(used, "k", "left_anti").select(
                F.lit(dimension).alias("dimension"), F.col("k").cast("long").alias("key_value")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dimensions_for(columns: list[str]) -> list[str]:
    """The dimensions, in join order, that supply any of ``columns``."""
    return [d for d in JOIN_ORDER if set(dimension_columns(d)[1:]) & set(columns)]


def summarize_star(star: Star, by: list[str], measures: dict, order_by=None, limit=None, prune_joins: bool = False):
    """Grouped measures over the star join.

    By default every dimension is joined, so a sale with an unmatched key in
    any dimension drops out and repeated dimension keys multiply sales.
    ``prune_joins=True`` joins only the dimensions that supply the grouping
    and measure columns; that gives the same result only when every fact key
    matches exactly one dimension row (see ``relationships``), and saves the
    other joins.
    """
    from starmart.operators.summary import summarize

    if prune_joins:
        used = list(by) + [column for _, column in measures.values() if column]
        joined = join_dimensions(star.fact.select(*FACT_COLUMNS), star, dimensions_for(used))
    else:
        joined = star_join(star)
    return summarize(joined, by, measures, order_by=order_by, limit=limit)
