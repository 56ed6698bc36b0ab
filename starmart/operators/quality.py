"""Data-quality operators: column profiles, schema checks, key problems and repeats.

Null counts of a table come from one aggregate, whose single wide row is turned
into one row per column. Distinct values are counted column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.schemas import DECLARED_COLUMNS, DIMENSION_KEYS, type_label


def _stack(row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per name: (column_name, fields...).

    The aggregate's columns are named ``<name>::<field>``.
    """
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(f"`{name}::{field}`").alias(field) for field in fields],
        )
        for name in names
    ]
    return row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of ``df``.

    Strings compare exactly (case, spaces and Unicode form matter). Each column is
    read and counted per value on its own, so no row is copied once per column.
    """

    def profile(column: str) -> DataFrame:
        counted = df.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return counted.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_values"),
        )

    return reduce(DataFrame.union, map(profile, df.columns))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column of ``df``, from one aggregate."""
    row = df.agg(*[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"{c}::nulls") for c in df.columns])
    return _stack(row, df.columns, ["nulls"]).withColumnRenamed("nulls", "null_count")


def schema_conformance(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Compare each table with its declared schema, one row per declared or present column.

    The comparison of names and types uses only the tables' schemas; null
    counts come from one aggregate per table.
    """
    meta_schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("declared_type", T.StringType()),
            T.StructField("actual_type", T.StringType()),
            T.StructField("type_matches", T.BooleanType()),
            T.StructField("_order", T.IntegerType()),
        ]
    )
    parts = []
    for table, df in tables.items():
        declared = {name: kind.upper() for name, kind in DECLARED_COLUMNS[table]}
        actual = {f.name: type_label(f.dataType) for f in df.schema.fields}
        names = list(declared) + [n for n in actual if n not in declared]
        meta = spark.createDataFrame(
            [
                (table, n, declared.get(n), actual.get(n), n in declared and n in actual and declared[n] == actual[n], i)
                for i, n in enumerate(names)
            ],
            meta_schema,
        )
        nulls = null_counts(df).withColumn("table_name", F.lit(table))
        parts.append(meta.join(nulls, ["table_name", "column_name"], "left"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "declared_type", "actual_type", "type_matches", F.col("null_count").cast("long")
    )


def orphan_problems(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with a missing or unmatched key, each with the sorted list of its problems.

    Each dimension contributes its distinct keys (so a key with several rows
    never multiplies a fact row), matched with a left join; problems are
    ``<dimension>_null`` for a null key and ``<dimension>_unknown`` for a key
    absent from the dimension.
    """
    labels = {"date_dim": "date", "customer_dim": "customer", "product_dim": "product", "store_dim": "store"}
    flagged = fact
    checks = []
    for dimension, dim in dimensions.items():
        key = DIMENSION_KEYS[dimension]
        flag = f"_has_{labels[dimension]}"
        keys = dim.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
        flagged = flagged.join(keys, key, "left")
        checks.append(F.when(F.col(key).isNull(), F.lit(f"{labels[dimension]}_null")))
        checks.append(F.when(F.col(key).isNotNull() & F.col(flag).isNull(), F.lit(f"{labels[dimension]}_unknown")))
    problems = F.array_sort(F.filter(F.array(*checks), lambda p: p.isNotNull()))
    return (
        flagged.withColumn("problems", problems)
        .where(F.size("problems") > 0)
        .select(*fact.columns, "problems")
    )


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs more than once (null is a key of its own).

    Repeated keys are found from the key column alone, so full rows are only
    compared where a key repeats.
    """
    repeated = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return df.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")


def repeat_report(fact: DataFrame, key: str, version: str, values: list[str]) -> DataFrame:
    """Keys delivered more than once: rows, distinct versions, exact repeats and conflicts.

    Only rows of repeated keys are compared, in two aggregation steps: first per
    (key, version), then per key. ``conflicting`` is true when two rows of a
    key differ in any of ``values`` (nulls equal each other).
    """
    packed = F.struct(*[F.col(c) for c in values])
    per_version = repeated_rows(fact, key).groupBy(key, version).agg(
        F.count(F.lit(1)).alias("n"), F.min(packed).alias("lo"), F.max(packed).alias("hi")
    )
    per_key = per_version.groupBy(key).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_key.select(
        key,
        F.col("rows").cast("long"),
        F.col("versions").cast("long"),
        (F.col("rows") - F.col("versions")).cast("long").alias("exact_repeats"),
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"),
    )


def shared_labels(df: DataFrame, labels: list[str], member: str, name: str, non_null: list[str] = ()) -> DataFrame:
    """Label combinations shared by at least two distinct members, with the member count."""
    rows = df
    for c in non_null:
        rows = rows.where(F.col(c).isNotNull())
    distinct_members = rows.select(*labels, member).where(F.col(member).isNotNull()).distinct()
    return (
        distinct_members.groupBy(*labels)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) >= 2)
        .select(*labels, F.col(name).cast("long"))
    )
