"""Warehouse jobs: managed tables written, refreshed, merged and read back by name.

All writes go through ``saveAsTable`` or partition overwrites of managed
tables in a database the caller names. Every job replaces what it writes, so
running it again with the same input leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.star import star_join
from starmart.operators.versions import latest_by
from starmart.plans import reports
from starmart.session import checkpointed
from starmart.sources.catalog import (
    ensure_database,
    load_star,
    load_table,
    overwrite_partitions,
    qualified,
    save_star,
    save_table,
    set_table_property,
    switch_partitions,
    table_property,
    write_version,
)
from starmart.sources.landing import invalid_records, valid_records
from starmart.sources.schemas import AUDIT_COLUMN, FACT_COLUMNS, declared_schema
from starmart.sources.tables import Star, preview

# Column holding the hash bucket of a sale in a merge-friendly fact table.
SALE_BUCKET = "sale_bucket"
# Default number of hash buckets of a merge-friendly fact table, and the table property that records it.
DEFAULT_BUCKETS = 16
BUCKETS_PROPERTY = "starmart.sale_buckets"
# Table property of the fact that a complete warehouse load leaves.
LOADED_PROPERTY = "starmart.load"


def stored_star(spark: SparkSession, star: Star, database: str) -> Star:
    """Overwrite the five star tables as managed tables, then read them back by name."""
    save_star(star, database)
    return load_star(spark, database)


def save_dimensions(spark: SparkSession, star: Star, database: str) -> DataFrame:
    """Overwrite the four dimensions as managed tables; report each stored table's row count."""
    counts = []
    for name in ("date_dim", "product_dim", "customer_dim", "store_dim"):
        save_table(star.tables()[name], name, database)
        counts.append(
            load_table(spark, name, database).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def table_scan(spark: SparkSession, product: DataFrame, database: str) -> DataFrame:
    """Save the product dimension as a managed table and read it back by name."""
    save_table(product, "product_dim", database)
    return load_table(spark, "product_dim", database)


def table_preview(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` sales in SalesID order (then arrival order), planned as a top-n."""
    return preview(fact, n, [F.asc_nulls_first("SalesID"), F.asc_nulls_first("Ingested_At")])


def multiset_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row frame with ``differences``: distinct rows whose counts differ between the two multisets.

    Rows of ``a`` count +1 and rows of ``b`` count -1; grouping by every
    column (nulls group together) and summing gives 0 exactly for rows that
    occur equally often on both sides. One aggregate, partial before its
    shuffle, so repeated rows collapse early.
    """
    signed = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    counts = signed.groupBy(*[F.col(f"`{c}`") for c in a.columns]).agg(F.sum("_side").alias("_net"))
    return counts.where(F.col("_net") != 0).agg(F.count(F.lit(1)).alias("differences"))


def warehouse_round_trip(spark: SparkSession, star: Star, database: str) -> DataFrame:
    """Save the five tables, read them back, and check each copy equals its input.

    Rows are compared as multisets (repeats and nulls included) with one
    signed-count aggregate over both copies; names, order and types of
    columns are compared from the schemas.
    """
    save_star(star, database)
    rows = []
    for name, df in star.tables().items():
        stored = load_table(spark, name, database)
        same_schema = [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in stored.schema.fields
        ]
        same = (
            multiset_differences(df, stored).scalar() == 0 if same_schema else F.lit(False)
        )
        rows.append(
            _one_row(
                spark,
                table_name=F.lit(name),
                rows_in=_row_count(df),
                rows_stored=_row_count(stored),
                same=same,
            )
        )
    return reduce(DataFrame.unionByName, rows)


def _row_count(df: DataFrame) -> F.Column:
    """The row count of ``df`` as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


def _one_row(spark: SparkSession, **columns: F.Column) -> DataFrame:
    """A one-row frame of named scalar columns (typically scalar subqueries)."""
    return spark.range(1).select(*[value.alias(name) for name, value in columns.items()])


def _check_schema(name: str, df: DataFrame) -> None:
    expected = [(f.name, f.dataType) for f in declared_schema(name).fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    if expected != actual:
        raise ValueError(f"{name}: columns {actual} differ from the declared schema {expected}")


def _null_columns(df: DataFrame) -> F.Column:
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns]
    return F.filter(F.array(*names), lambda n: n.isNotNull())


def star_warehouse_load(spark: SparkSession, star: Star, database: str, fmt: str | None = None) -> DataFrame:
    """Load the five tables against their declared schemas into managed warehouse tables.

    A table whose columns or types differ from its declared schema fails the
    job. Rows with a null in any column go to the ``quarantine`` table with
    the table name, the null columns and the row as JSON. Kept fact rows
    reduce to the latest delivery per SalesID; kept product and customer rows
    to the latest version per key; the calendar and stores are kept as read,
    identical repeats once. The finished load is marked on the fact table, which is
    written first, so a load that was cut off never passes for a complete one.
    """
    for name, df in star.tables().items():
        _check_schema(name, df)
    rejected = []
    results = []
    for name, df in star.tables().items():
        flagged = df.withColumn("_nulls", _null_columns(df))
        bad = flagged.where(F.size("_nulls") > 0)
        good = flagged.where(F.size("_nulls") == 0).drop("_nulls")
        rejected.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.col("_nulls").alias("null_columns"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"),
            )
        )
        key = df.columns[0]
        if name in AUDIT_COLUMN:
            kept = latest_by(good, key, [AUDIT_COLUMN[name]])
        else:
            kept = good.dropDuplicates()
        save_table(kept, name, database, fmt)
    save_table(reduce(DataFrame.unionByName, rejected), "quarantine", database, fmt)
    set_table_property(spark, "sales_fact", database, LOADED_PROPERTY, "complete")
    quarantine = load_table(spark, "quarantine", database)
    for name, df in star.tables().items():
        results.append(
            _one_row(
                spark,
                table_name=F.lit(name),
                rows_read=_row_count(df),
                rows_written=_row_count(load_table(spark, name, database)),
                rows_rejected=_row_count(quarantine.where(F.col("table_name") == name)),
            )
        )
    return reduce(DataFrame.unionByName, results)


def dimension_refresh(spark: SparkSession, star: Star, database: str) -> DataFrame:
    """Refresh managed dimensions: current versions of products and customers, stores and calendar as read."""
    plan = {
        "product_dim": latest_by(star.product, "ProductID", ["Updated_At"]),
        "customer_dim": latest_by(star.customer, "CustomerID", ["Updated_At"]),
        "store_dim": star.store,
        "date_dim": star.date,
    }
    results = []
    for name, df in plan.items():
        save_table(df, name, database)
        stored = load_table(spark, name, database)
        key = stored.columns[0]
        results.append(
            _one_row(
                spark,
                table_name=F.lit(name),
                rows_read=_row_count(star.tables()[name]),
                rows_written=_row_count(stored),
                distinct_keys=stored.agg(F.count_distinct(F.col(key))).scalar(),
            )
        )
    return reduce(DataFrame.unionByName, results)


# The six standing reports: (name, first label, second label or None, measure, order).
REPORT_LAYOUT: list[tuple[str, str, str | None, str]] = [
    ("sales_by_country", "Country", None, "Total_Sales"),
    ("sales_by_country_category", "Country", "Category", "Total_Sales"),
    ("avg_sales_by_quarter", "Quarter", None, "Average_sales"),
    ("top_customers", "Customer_Name", None, "Total_purchase"),
    ("quantity_by_store", "Store_Name", "Country", "Total_Quantity"),
    ("sales_by_category", "Category", None, "Total_Sales"),
]

def report_order(name: str) -> list[F.Column]:
    """The sort order of a standing report (sales_by_country, unordered itself, by Country)."""
    orders = {
        "sales_by_country": [F.asc_nulls_first("Country")],
        "sales_by_country_category": [
            F.desc_nulls_last("Total_Sales"), F.asc_nulls_first("Country"), F.asc_nulls_first("Category"),
        ],
        "avg_sales_by_quarter": [F.desc_nulls_last("Average_sales"), F.asc_nulls_first("Quarter")],
        "top_customers": [F.desc_nulls_last("Total_purchase"), F.asc_nulls_first("Customer_Name")],
        "quantity_by_store": [
            F.asc_nulls_first("Country"), F.asc_nulls_first("Total_Quantity"), F.asc_nulls_first("Store_Name"),
        ],
        "sales_by_category": [F.desc_nulls_last("Total_Sales"), F.asc_nulls_first("Category")],
    }
    return orders[name]


# Grouping columns of the five reports over the full star join, in one grouping-sets aggregate.
BATCH_LABELS = ["Country", "Category", "Quarter", "Customer_Name", "Store_Name"]
BATCH_SETS = {
    "sales_by_country": ["Country"],
    "sales_by_country_category": ["Country", "Category"],
    "avg_sales_by_quarter": ["Quarter"],
    "top_customers": ["Customer_Name"],
    "quantity_by_store": ["Store_Name", "Country"],
}


def _grouping_id(columns: list[str]) -> int:
    """``grouping_id()`` of a grouping set over ``BATCH_LABELS``: a bit per label left out, first label highest."""
    bits = 0
    for label in BATCH_LABELS:
        bits = (bits << 1) | (0 if label in columns else 1)
    return bits


def report_groups(star: Star) -> DataFrame:
    """The groups of the five reports over the full star join, from one grouping-sets aggregate.

    The fact is joined, read and shuffled once (after partial aggregation) for all five.
    """
    wide = star_join(star).select(*BATCH_LABELS, "Sales_Amount", "Quantity_Sold")
    return wide.groupingSets([list(cols) for cols in BATCH_SETS.values()], *BATCH_LABELS).agg(
        F.grouping_id().alias("_set"),
        F.sum("Sales_Amount").alias("_amount"),
        F.count("Sales_Amount").alias("_amounts"),
        F.sum("Quantity_Sold").alias("_quantity"),
    )


def positioned_reports(star: Star, grouped: DataFrame) -> dict[str, DataFrame]:
    """The six standing reports by name, each row with its ``position``; ``grouped`` holds ``report_groups``."""

    def report_rows(name: str) -> DataFrame:
        return grouped.where(F.col("_set") == _grouping_id(BATCH_SETS[name]))

    built = {
        "sales_by_country": report_rows("sales_by_country").select(
            "Country", F.col("_amount").cast("double").alias("Total_Sales")
        ),
        "sales_by_country_category": report_rows("sales_by_country_category").select(
            "Country", "Category", F.col("_amount").cast("double").alias("Total_Sales")
        ),
        "avg_sales_by_quarter": report_rows("avg_sales_by_quarter").select(
            "Quarter", (F.col("_amount").cast("double") / F.col("_amounts").cast("double")).alias("Average_sales")
        ),
        "top_customers": report_rows("top_customers")
        .select("Customer_Name", F.col("_amount").cast("double").alias("Total_purchase"))
        .orderBy(*report_order("top_customers"))
        .limit(5),
        "quantity_by_store": report_rows("quantity_by_store").select(
            "Store_Name", "Country", F.col("_quantity").cast("long").alias("Total_Quantity")
        ),
        "sales_by_category": reports.sales_by_category(star.fact, star.product),
    }
    # Positions are numbered over the aggregated report, whose size is bounded by its labels.
    return {
        name: report.withColumn("position", F.row_number().over(Window.orderBy(*report_order(name))))
        for name, report in built.items()
    }


def long_reports(positioned: dict[str, DataFrame]) -> DataFrame:
    """All reports in one long result: report, position, label_1, label_2, value."""
    return reduce(
        DataFrame.unionByName,
        [
            positioned[name].select(
                F.lit(name).alias("report"),
                F.col("position").cast("int"),
                F.col(first).cast("string").alias("label_1"),
                (F.col(second) if second else F.lit(None)).cast("string").alias("label_2"),
                F.col(value).cast("double").alias("value"),
            )
            for name, first, second, value in REPORT_LAYOUT
        ],
    )


def olap_report_batch(spark: SparkSession, star: Star, database: str) -> DataFrame:
    """Run the six standing reports in one job, write each as a managed table, return them long.

    Only the aggregated groups are persisted while the report tables are written.
    Each report is stored with its position in the report's order; the result reads
    the stored tables back.
    """
    grouped = report_groups(star).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, report in positioned_reports(star, grouped).items():
            save_table(report, name, database)
    finally:
        grouped.unpersist()
    return long_reports({name: load_table(spark, name, database) for name, *_ in REPORT_LAYOUT})


def is_loaded(spark: SparkSession, database: str) -> bool:
    """Whether ``database`` holds a complete warehouse load."""
    return (
        spark.catalog.databaseExists(database)
        and spark.catalog.tableExists(f"{database}.sales_fact")
        and table_property(spark, "sales_fact", database, LOADED_PROPERTY) == "complete"
    )


def stored_warehouse_reports(spark: SparkSession, star: Star, database: str, fmt: str | None = None) -> DataFrame:
    """The six standing reports over the warehouse in ``database``, which is loaded from ``star`` only if it isn't yet.

    The reports read the stored tables by name and change none of them. ``fmt`` is the
    table format of a load; tables that are already there keep theirs. The database
    stays until its owner drops it.
    """
    if not is_loaded(spark, database):
        star_warehouse_load(spark, star, ensure_database(spark, database), fmt)
    stored = load_star(spark, database)
    return long_reports(positioned_reports(stored, checkpointed(report_groups(stored))))


def fact_partitions(fact: DataFrame) -> DataFrame:
    """The fact with its partition columns: sale year and month from the day key (null when DateID is)."""
    return fact.withColumn("sale_year", (F.col("DateID") / 10000).cast("int")).withColumn(
        "sale_month", F.pmod((F.col("DateID") / 100).cast("int"), F.lit(100)).cast("int")
    )


def write_fact_by_month(fact: DataFrame, name: str, database: str) -> str:
    """Create or replace a managed fact table partitioned by sale year and month."""
    return save_table(fact_partitions(fact), name, database, partition_by=["sale_year", "sale_month"])


def rewrite_months(fact: DataFrame, name: str, database: str) -> None:
    """Replace exactly the (sale_year, sale_month) partitions present in ``fact``; others stay."""
    overwrite_partitions(fact_partitions(fact), name, database)


def partition_summary(spark: SparkSession, name: str, database: str) -> DataFrame:
    """Rows and total amount per (sale_year, sale_month) partition of a stored fact table."""
    return load_table(spark, name, database).groupBy("sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("Sales_Amount").alias("total_amount")
    )


def sale_bucket(key: F.Column, buckets: int) -> F.Column:
    """Hash bucket of a sale id: the partition a sale lives in within a merge-friendly fact table."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def create_mergeable_fact(
    fact: DataFrame, name: str, database: str, buckets: int = DEFAULT_BUCKETS, updates: DataFrame | None = None
) -> str:
    """Create or replace a managed table of each sale's latest delivery, partitioned by hash bucket of SalesID.

    ``updates`` are merged in before the first write, as ``merge_latest`` would after
    it. Every version of a sale lives in one bucket, so a merge rewrites only the
    buckets its batch touches. The per-sale aggregate runs at full shuffle
    parallelism; its result is then gathered by bucket, and large buckets are
    split over tasks. The bucket count is stored with the table, and every merge
    reads it back. Choose ``buckets`` so that a bucket holds on the order of a
    gigabyte.
    """
    rows = _deliveries(fact, 0, buckets)
    if updates is not None:
        rows = rows.unionByName(_deliveries(updates, 1, buckets))
    latest = latest_by(rows, "SalesID", MERGE_ORDER).select(*FACT_COLUMNS, "Ingested_At", SALE_BUCKET)
    target = save_table(latest, name, database, "parquet", [SALE_BUCKET])
    set_table_property(fact.sparkSession, name, database, BUCKETS_PROPERTY, str(buckets))
    return target


def _deliveries(sales: DataFrame, from_batch: int, buckets: int) -> DataFrame:
    """Fact rows with what ``MERGE_ORDER`` compares and with their bucket."""
    if "Source_File" not in sales.columns:
        sales = sales.withColumn("Source_File", F.lit(None).cast("string"))
    return (
        sales.select(*FACT_COLUMNS, "Ingested_At", "Source_File")
        .withColumn("_from_batch", F.lit(from_batch))
        .withColumn(SALE_BUCKET, sale_bucket(F.col("SalesID"), buckets))
    )


def stored_buckets(spark: SparkSession, name: str, database: str) -> int:
    """The bucket count a mergeable fact table was created with."""
    found = table_property(spark, name, database, BUCKETS_PROPERTY)
    if found is None:
        raise ValueError(f"{database}.{name} was not created by create_mergeable_fact")
    return int(found)


# Order in which competing deliveries of one sale are ranked (greatest wins).
MERGE_ORDER = [
    "Ingested_At", "_from_batch", "Source_File",
    "Sales_Amount", "Quantity_Sold", "DateID", "StoreID", "ProductID", "CustomerID",
]


@dataclass(frozen=True)
class Merge:
    """What a batch does to a mergeable fact table, before anything is written."""

    untouched: DataFrame
    replaced: DataFrame
    winners: DataFrame

    def rows(self) -> DataFrame:
        """The new contents of all buckets that the batch touches."""
        columns = [*FACT_COLUMNS, "Ingested_At", SALE_BUCKET]
        return self.untouched.select(*columns).unionByName(self.winners.select(*columns))


def plan_merge(updates: DataFrame, stored: DataFrame, buckets: int) -> Merge:
    """Compare a batch with the stored rows of the buckets it touches.

    The list of touched buckets, at most one row per bucket, is broadcast and prunes
    the scan. Since the table holds one row per sale, only sales named in the batch are
    compared: ``replaced`` holds their stored rows and ``winners`` their new ones. Rows
    of other sales pass through an anti-join on the batch's keys, which adaptive
    execution broadcasts when the batch is small, so they are never shuffled then.
    """
    batch = _deliveries(updates, 1, buckets)
    touched = batch.select(SALE_BUCKET).distinct()
    current = (
        stored.join(F.broadcast(touched), SALE_BUCKET, "left_semi")
        .withColumn("_from_batch", F.lit(0))
        .withColumn("Source_File", F.lit(None).cast("string"))
    )
    keys = batch.select("SalesID").distinct()
    replaced = current.join(keys, "SalesID", "left_semi")
    return Merge(
        untouched=current.join(keys, "SalesID", "left_anti"),
        replaced=replaced,
        winners=latest_by(replaced.unionByName(batch), "SalesID", MERGE_ORDER),
    )


def planned_merge(spark: SparkSession, updates: DataFrame, name: str, database: str) -> Merge:
    """``plan_merge`` against the stored table ``name``."""
    # Another session, such as a stream's, may have merged since this one last read the table.
    spark.catalog.refreshTable(qualified(database, name))
    return plan_merge(updates, load_table(spark, name, database), stored_buckets(spark, name, database))


def write_merge(spark: SparkSession, merge: Merge, name: str, database: str) -> None:
    """Write the buckets of a planned merge beside the live ones, then switch to them."""
    switch_partitions(spark, write_version(merge.rows(), name, database, SALE_BUCKET), name, database, SALE_BUCKET)


def merge_latest(spark: SparkSession, updates: DataFrame, name: str, database: str) -> None:
    """Merge typed sale rows into a mergeable fact table by SalesID, the newest delivery winning.

    ``updates`` holds the fact columns, ``Ingested_At`` and optionally
    ``Source_File``. Per SalesID the row greatest in ``MERGE_ORDER`` wins: the
    latest arrival; on equal arrival a batch row beats a stored row; between
    batch rows the greatest source file, then amount, quantity and keys.

    Only the hash buckets the batch touches are read and rewritten. Old bucket
    files stay live until the new ones are complete. Merging the same batch
    again changes nothing, so a merge that was cut off can simply be rerun.
    """
    write_merge(spark, planned_merge(spark, updates, name, database), name, database)


def save_landing_quarantine(landing: DataFrame, database: str) -> None:
    """Write the landing records that fail validation with their bad fields as the reason."""
    reason = F.concat(F.lit("invalid: "), F.array_join("bad_fields", ", "))
    save_table(invalid_records(landing).withColumn("reason", reason), "landing_quarantine", database)


def sales_landing_upsert(
    spark: SparkSession, landing: DataFrame, fact: DataFrame, database: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Validate the landing batch, quarantine bad records, and merge the valid ones into the managed fact.

    When the database does not hold the managed fact ``sales_fact`` yet, it is created
    from ``fact`` with the batch merged in. Invalid records are written to
    ``landing_quarantine``. Returns the merged fact read back, one row per SalesID.
    """
    save_landing_quarantine(landing, database)
    if spark.catalog.tableExists(f"{database}.sales_fact"):
        # The text is parsed once, not at every use of the batch.
        merge_latest(spark, checkpointed(valid_records(landing)), "sales_fact", database)
    else:
        create_mergeable_fact(fact, "sales_fact", database, buckets, valid_records(landing))
    return load_table(spark, "sales_fact", database).select(*FACT_COLUMNS, "Ingested_At")


def landing_quarantine(spark: SparkSession, landing: DataFrame, database: str) -> DataFrame:
    """Write the landing records that fail validation to a quarantine table and read it back."""
    save_table(invalid_records(landing), "landing_quarantine", database)
    return load_table(spark, "landing_quarantine", database)


LANDING_VALID_SQL = """
  SELECT *,
    (TRY_CAST(trim(SalesID) AS BIGINT) IS NOT NULL AND regexp_full_match(trim(SalesID), '-?[0-9]+')) AS ok_SalesID,
    (regexp_full_match(trim(DateID), '[0-9]{8}') AND try_strptime(trim(DateID), '%Y%m%d') IS NOT NULL) AS ok_DateID,
    (TRY_CAST(trim(StoreID) AS BIGINT) IS NOT NULL AND regexp_full_match(trim(StoreID), '-?[0-9]+')) AS ok_StoreID,
    (TRY_CAST(trim(ProductID) AS BIGINT) IS NOT NULL AND regexp_full_match(trim(ProductID), '-?[0-9]+')) AS ok_ProductID,
    (TRY_CAST(trim(CustomerID) AS BIGINT) IS NOT NULL AND regexp_full_match(trim(CustomerID), '-?[0-9]+')) AS ok_CustomerID,
    (TRY_CAST(trim(Sales_Amount) AS DECIMAL(18,2)) IS NOT NULL
       AND regexp_full_match(trim(Sales_Amount), '-?[0-9]+(\\.[0-9]{1,2})?')) AS ok_Sales_Amount,
    (TRY_CAST(trim(Quantity_Sold) AS INT) IS NOT NULL AND regexp_full_match(trim(Quantity_Sold), '-?[0-9]+'))
      AS ok_Quantity_Sold
  FROM sales_landing
"""

LANDING_QUARANTINE_SQL = f"""
WITH v AS ({LANDING_VALID_SQL})
SELECT SalesID, DateID, StoreID, ProductID, CustomerID, Sales_Amount, Quantity_Sold, Ingested_At, Source_File,
  list_sort(list_filter([
    CASE WHEN ok_CustomerID IS NOT TRUE THEN 'CustomerID' END, CASE WHEN ok_DateID IS NOT TRUE THEN 'DateID' END,
    CASE WHEN ok_ProductID IS NOT TRUE THEN 'ProductID' END, CASE WHEN ok_Quantity_Sold IS NOT TRUE THEN 'Quantity_Sold' END,
    CASE WHEN ok_SalesID IS NOT TRUE THEN 'SalesID' END, CASE WHEN ok_Sales_Amount IS NOT TRUE THEN 'Sales_Amount' END,
    CASE WHEN ok_StoreID IS NOT TRUE THEN 'StoreID' END], lambda x: x IS NOT NULL)) AS bad_fields
FROM v
WHERE NOT (coalesce(ok_SalesID AND ok_DateID AND ok_StoreID AND ok_ProductID AND ok_CustomerID
                    AND ok_Sales_Amount AND ok_Quantity_Sold, false))
"""

SALES_LANDING_UPSERT_SQL = f"""
WITH v AS ({LANDING_VALID_SQL}),
typed AS (
  SELECT CAST(trim(SalesID) AS BIGINT) AS SalesID, CAST(trim(DateID) AS INT) AS DateID,
         CAST(trim(StoreID) AS BIGINT) AS StoreID, CAST(trim(ProductID) AS BIGINT) AS ProductID,
         CAST(trim(CustomerID) AS BIGINT) AS CustomerID, CAST(trim(Sales_Amount) AS DECIMAL(18,2)) AS Sales_Amount,
         CAST(trim(Quantity_Sold) AS INT) AS Quantity_Sold, Ingested_At, 1 AS from_batch, Source_File
  FROM v WHERE ok_SalesID AND ok_DateID AND ok_StoreID AND ok_ProductID AND ok_CustomerID AND ok_Sales_Amount
    AND ok_Quantity_Sold),
allrows AS (
  SELECT SalesID, DateID, StoreID, ProductID, CustomerID, Sales_Amount, Quantity_Sold, Ingested_At,
         0 AS from_batch, NULL AS Source_File FROM sales_fact
  UNION ALL SELECT * FROM typed)
SELECT SalesID, DateID, StoreID, ProductID, CustomerID, Sales_Amount, Quantity_Sold, Ingested_At FROM allrows
QUALIFY row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC, from_batch DESC, Source_File DESC NULLS LAST,
  Sales_Amount DESC NULLS LAST, Quantity_Sold DESC NULLS LAST, DateID DESC NULLS LAST, StoreID DESC NULLS LAST,
  ProductID DESC NULLS LAST, CustomerID DESC NULLS LAST) = 1
"""

STAR_JOIN_STORED_SQL = reports.STAR_JOIN_SQL
SALES_DETAIL_STORED_SQL = reports.SALES_DETAIL_STORED_SQL
TABLE_SCAN_SQL = "SELECT * FROM product_dim"
TABLE_PREVIEW_SQL = "SELECT * FROM sales_fact ORDER BY SalesID NULLS FIRST, Ingested_At NULLS FIRST LIMIT 20"
SAVE_DIMENSIONS_SQL = """
SELECT 'date_dim' AS table_name, count(*) AS row_count FROM date_dim
UNION ALL SELECT 'product_dim', count(*) FROM product_dim
UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim
UNION ALL SELECT 'store_dim', count(*) FROM store_dim
"""
WAREHOUSE_ROUND_TRIP_SQL = """
SELECT 'sales_fact' AS table_name, count(*) AS rows_in, count(*) AS rows_stored, true AS same FROM sales_fact
UNION ALL SELECT 'date_dim', count(*), count(*), true FROM date_dim
UNION ALL SELECT 'customer_dim', count(*), count(*), true FROM customer_dim
UNION ALL SELECT 'product_dim', count(*), count(*), true FROM product_dim
UNION ALL SELECT 'store_dim', count(*), count(*), true FROM store_dim
"""
DIMENSION_REFRESH_SQL = """
SELECT 'product_dim' AS table_name, count(*) AS rows_read, count(DISTINCT ProductID) AS rows_written,
       count(DISTINCT ProductID) AS distinct_keys FROM product_dim
UNION ALL SELECT 'customer_dim', count(*), count(DISTINCT CustomerID), count(DISTINCT CustomerID) FROM customer_dim
UNION ALL SELECT 'store_dim', count(*), count(*), count(DISTINCT StoreID) FROM store_dim
UNION ALL SELECT 'date_dim', count(*), count(*), count(DISTINCT DateID) FROM date_dim
"""

STAR_WAREHOUSE_LOAD_SQL = """
SELECT 'sales_fact' AS table_name, count(*) AS rows_read,
       count(DISTINCT SalesID) FILTER (WHERE SalesID IS NOT NULL AND DateID IS NOT NULL AND StoreID IS NOT NULL
         AND ProductID IS NOT NULL AND CustomerID IS NOT NULL AND Sales_Amount IS NOT NULL
         AND Quantity_Sold IS NOT NULL AND Ingested_At IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE SalesID IS NULL OR DateID IS NULL OR StoreID IS NULL OR ProductID IS NULL
         OR CustomerID IS NULL OR Sales_Amount IS NULL OR Quantity_Sold IS NULL OR Ingested_At IS NULL) AS rows_rejected
FROM sales_fact
UNION ALL
SELECT 'date_dim', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM date_dim WHERE DateID IS NOT NULL AND Date IS NOT NULL
          AND Day IS NOT NULL AND Month IS NOT NULL AND Year IS NOT NULL AND Quarter IS NOT NULL)),
       count(*) FILTER (WHERE DateID IS NULL OR Date IS NULL OR Day IS NULL OR Month IS NULL OR Year IS NULL
         OR Quarter IS NULL)
FROM date_dim
UNION ALL
SELECT 'customer_dim', count(*),
       count(DISTINCT CustomerID) FILTER (WHERE CustomerID IS NOT NULL AND Customer_Name IS NOT NULL
         AND Region IS NOT NULL AND Updated_At IS NOT NULL),
       count(*) FILTER (WHERE CustomerID IS NULL OR Customer_Name IS NULL OR Region IS NULL OR Updated_At IS NULL)
FROM customer_dim
UNION ALL
SELECT 'product_dim', count(*),
       count(DISTINCT ProductID) FILTER (WHERE ProductID IS NOT NULL AND Product IS NOT NULL AND Category IS NOT NULL
         AND Price IS NOT NULL AND Updated_At IS NOT NULL),
       count(*) FILTER (WHERE ProductID IS NULL OR Product IS NULL OR Category IS NULL OR Price IS NULL
         OR Updated_At IS NULL)
FROM product_dim
UNION ALL
SELECT 'store_dim', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_dim WHERE StoreID IS NOT NULL AND Store_Name IS NOT NULL
          AND City IS NOT NULL AND Country IS NOT NULL)),
       count(*) FILTER (WHERE StoreID IS NULL OR Store_Name IS NULL OR City IS NULL OR Country IS NULL)
FROM store_dim
"""

OLAP_REPORT_BATCH_SQL = f"""
WITH w AS ({reports.WIDE_SQL}),
c AS (SELECT Country, CAST(sum(Sales_Amount) AS DOUBLE) AS v FROM w GROUP BY 1),
cc AS (SELECT Country, Category, CAST(sum(Sales_Amount) AS DOUBLE) AS v FROM w GROUP BY 1, 2),
q AS (SELECT Quarter, CAST(sum(Sales_Amount) AS DOUBLE) / count(Sales_Amount) AS v FROM w GROUP BY 1),
t AS (SELECT Customer_Name, CAST(sum(Sales_Amount) AS DOUBLE) AS v FROM w GROUP BY 1),
s AS (SELECT Store_Name, Country, CAST(sum(Quantity_Sold) AS BIGINT) AS v FROM w GROUP BY 1, 2),
k AS (SELECT Category, CAST(sum(Sales_Amount) AS DOUBLE) AS v FROM sales_fact JOIN product_dim USING (ProductID)
      GROUP BY 1)
SELECT 'sales_by_country' AS report, CAST(row_number() OVER (ORDER BY Country NULLS FIRST) AS INT) AS position,
       Country AS label_1, CAST(NULL AS VARCHAR) AS label_2, v AS value FROM c
UNION ALL SELECT 'sales_by_country_category',
       CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, Country NULLS FIRST, Category NULLS FIRST) AS INT),
       Country, Category, v FROM cc
UNION ALL SELECT 'avg_sales_by_quarter', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, Quarter NULLS FIRST) AS INT),
       Quarter, NULL, v FROM q
UNION ALL SELECT * FROM (
  SELECT 'top_customers', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, Customer_Name NULLS FIRST) AS INT) AS p,
         Customer_Name, NULL, v FROM t) WHERE p <= 5
UNION ALL SELECT 'quantity_by_store',
       CAST(row_number() OVER (ORDER BY Country NULLS FIRST, v NULLS FIRST, Store_Name NULLS FIRST) AS INT),
       Store_Name, Country, CAST(v AS DOUBLE) FROM s
UNION ALL SELECT 'sales_by_category', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, Category NULLS FIRST) AS INT),
       Category, NULL, v FROM k
"""

# The standing reports over what a warehouse load keeps: rows without nulls, the latest version per key.
STORED_WAREHOUSE_REPORTS_SQL = """
WITH sales_fact_kept AS (
  SELECT * FROM (SELECT * FROM sales_fact WHERE SalesID IS NOT NULL AND DateID IS NOT NULL AND StoreID IS NOT NULL
    AND ProductID IS NOT NULL AND CustomerID IS NOT NULL AND Sales_Amount IS NOT NULL AND Quantity_Sold IS NOT NULL
    AND Ingested_At IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) = 1),
product_kept AS (
  SELECT * FROM (SELECT * FROM product_dim WHERE ProductID IS NOT NULL AND Product IS NOT NULL AND Category IS NOT NULL
    AND Price IS NOT NULL AND Updated_At IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY Updated_At DESC) = 1),
customer_kept AS (
  SELECT * FROM (SELECT * FROM customer_dim WHERE CustomerID IS NOT NULL AND Customer_Name IS NOT NULL
    AND Region IS NOT NULL AND Updated_At IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY Updated_At DESC) = 1),
store_kept AS (SELECT DISTINCT * FROM store_dim WHERE StoreID IS NOT NULL AND Store_Name IS NOT NULL AND City IS NOT NULL
  AND Country IS NOT NULL),
date_kept AS (SELECT DISTINCT * FROM date_dim WHERE DateID IS NOT NULL AND Date IS NOT NULL AND Day IS NOT NULL
  AND Month IS NOT NULL AND Year IS NOT NULL AND Quarter IS NOT NULL),
""" + OLAP_REPORT_BATCH_SQL.strip().removeprefix("WITH ").replace("FROM sales_fact", "FROM sales_fact_kept").replace(
    "JOIN product_dim", "JOIN product_kept"
).replace("JOIN customer_dim", "JOIN customer_kept").replace("JOIN store_dim", "JOIN store_kept").replace(
    "JOIN date_dim", "JOIN date_kept"
)
