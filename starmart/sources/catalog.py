"""Managed tables: databases, overwrites, partition rewrites and reads by name.

Tables are written with ``saveAsTable`` into a database of the session's
catalog, so they live under the cluster's warehouse folder. The format is the
session's ``spark.sql.sources.default`` (Parquet unless set); choose ``delta``
where Delta Lake is installed to get atomic overwrites. A Parquet overwrite replaces the table's files in place and
is not atomic: readers running during the write can see a partial table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import Star


def new_database(spark: SparkSession, prefix: str = "starmart") -> str:
    """Create a database with a fresh, unique name and return the name.

    Jobs that must not meet tables left behind by an earlier session (whose
    folders would block a new managed table of the same name) write into a
    database of their own.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` when it does not exist yet and return its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def qualified(database: str | None, name: str) -> str:
    """``database.name`` with quoting, or ``name`` alone when no database is given."""
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def save_table(
    df: DataFrame,
    name: str,
    database: str | None = None,
    fmt: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Create or fully replace managed table ``name``; returns the qualified name.

    A second save replaces the first rather than adding to it. Rows of a
    partitioned table are gathered by partition first, so that tasks do not each
    write a file into every partition; large partitions are split over tasks.
    """
    target = qualified(database, name)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if fmt:
        writer = writer.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(target)
    return target


def load_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a managed table by name from the catalog."""
    return spark.table(qualified(database, name))


def set_table_property(spark: SparkSession, name: str, database: str | None, key: str, value: str) -> None:
    """Record ``value`` under ``key`` with a stored table. Replacing the table drops it."""
    spark.sql(f"ALTER TABLE {qualified(database, name)} SET TBLPROPERTIES ('{key}' = '{value}')")


def table_property(spark: SparkSession, name: str, database: str | None, key: str) -> str | None:
    """What ``set_table_property`` recorded, or None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, name)}").collect()
    return {row["key"]: row["value"] for row in rows}.get(key)


def overwrite_partitions(df: DataFrame, name: str, database: str | None = None) -> None:
    """Replace only the partitions of an existing partitioned table that ``df`` holds.

    Columns are matched by name; partitions absent from ``df`` stay as they
    are. The write may read the table it rewrites: rows are staged before
    the touched partitions are swapped in. The session's partition overwrite
    mode is set to dynamic for the write and restored afterwards.
    """
    spark = df.sparkSession
    target = qualified(database, name)
    columns = spark.table(target).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        partitions = [c.name for c in spark.catalog.listColumns(target) if c.isPartition]
        df.select(*columns).hint("rebalance", *partitions).write.insertInto(target, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_version(df: DataFrame, name: str, database: str | None, partition: str) -> str:
    """Write new contents of some partitions of a Parquet table beside its live files; return their folder."""
    target = qualified(database, name)
    described = df.sparkSession.sql(f"DESCRIBE FORMATTED {target}").where("col_name = 'Location'").head()
    # Folders with a leading underscore are not taken for data of the table itself.
    folder = f"{described['data_type']}/_version-{uuid.uuid4().hex}"
    df.hint("rebalance", partition).write.partitionBy(partition).parquet(folder)
    return folder


def switch_partitions(spark: SparkSession, folder: str, name: str, database: str | None, partition: str) -> list[int]:
    """Point the partitions that ``folder`` holds, by an integer column, to the files there; return them.

    Each partition changes over in one catalog update and is complete before and
    after it, so a crash at any point loses no rows. Replaced files stay, for
    readers that still use them, until the table is dropped or replaced.
    """
    target = qualified(database, name)
    present = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {target}").collect()}
    written = sorted(row[partition] for row in spark.read.schema(f"{partition} int").parquet(folder).distinct().collect())
    for value in written:
        place = f"'{folder}/{partition}={value}'"
        if f"{partition}={value}" in present:
            spark.sql(f"ALTER TABLE {target} PARTITION ({partition}={value}) SET LOCATION {place}")
        else:
            spark.sql(f"ALTER TABLE {target} ADD PARTITION ({partition}={value}) LOCATION {place}")
    spark.catalog.refreshTable(target)
    return written


def save_star(
    star: Star, database: str | None = None, fmt: str | None = None, fact_partition_by: list[str] | None = None
) -> dict[str, str]:
    """Overwrite the five star tables as managed tables of the same names.

    ``fact_partition_by=["DateID"]`` stores the fact in one partition per sale
    day: a query that filters the calendar (a year, a quarter) then reads only
    the matching days, because Spark prunes the fact's partitions at run time
    from the filtered dimension (dynamic partition pruning). The dimensions
    stay unpartitioned.
    """
    saved = {}
    for name, df in star.tables().items():
        partitions = fact_partition_by if name == "sales_fact" else None
        saved[name] = save_table(df, name, database, fmt, partition_by=partitions)
    return saved


def load_star(spark: SparkSession, database: str | None = None) -> Star:
    """Read the five star tables back by name."""
    return Star.of(
        {
            name: load_table(spark, name, database)
            for name in ("sales_fact", "date_dim", "customer_dim", "product_dim", "store_dim")
        }
    )
