"""Streaming jobs over the sales fact: current-state ingest, running totals, hourly windows, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.warehouse import DEFAULT_BUCKETS, create_mergeable_fact, merge_latest
from starmart.sources.catalog import load_table, overwrite_partitions, qualified, save_table
from starmart.sources.schemas import FACT_COLUMNS, declared_schema

#: Files that a micro-batch takes at most, so that a backlog is worked off in steps of bounded size.
FILES_PER_BATCH = 1000


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``, so one file or a folder of files streams the same way."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The sales fact at ``path`` read as a stream with its declared schema (no inference)."""
    reader = spark.readStream.schema(declared_schema("sales_fact"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_sales_ingest(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Upsert the streamed fact into managed table ``table``: one row per SalesID, latest arrival wins.

    Each micro-batch merges into the hash-bucketed table, rewriting only the
    buckets it touches. A later arrival replaces an earlier one whatever
    batch it comes in; an earlier one arriving late does not. Replaying a
    batch gives the same table, so a restart never loses or doubles rows.
    """
    if not spark.catalog.tableExists(qualified(database, table).replace("`", "")):
        empty = spark.createDataFrame([], declared_schema("sales_fact"))
        create_mergeable_fact(empty, table, database, buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (touched buckets, merge rows); keep it for the merge.
        batch.persist()
        try:
            merge_latest(batch.sparkSession, batch, table, database)
        finally:
            batch.unpersist()

    stream = sales_stream(spark, path, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(upsert), checkpoint, available_now)


def latest_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A table as its stream left it. Micro-batches write in a session of their own, so this one must look again."""
    spark.catalog.refreshTable(qualified(database, table))
    return load_table(spark, table, database)


def current_sales(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The ingested fact table's rows, without its bucket column."""
    return latest_table(spark, database, table).select(*FACT_COLUMNS, "Ingested_At")


def start_category_totals(
    spark: SparkSession,
    path: str,
    product_dim: DataFrame,
    database: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Running sales rows and exact totals per category, kept in managed table ``table``.

    The stream joins the static product dimension (a product with k rows
    counts k times); the aggregation state holds one row per category, and
    every micro-batch replaces the table with the complete, small result.
    """
    stream = sales_stream(spark, path, max_files_per_trigger).select("ProductID", "Sales_Amount")
    joined = stream.join(product_dim.select("ProductID", "Category"), "ProductID")
    totals = joined.groupBy("Category").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("Sales_Amount").alias("total_amount")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        save_table(batch, table, database)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, available_now)


def category_totals(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The running category totals as published: Category, sales_rows, Total_Sales (double)."""
    return latest_table(spark, database, table).select(
        "Category", "sales_rows", F.col("total_amount").cast("double").alias("Total_Sales")
    )


def start_hourly_store_sales(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Rows and exact amount per store per UTC arrival hour, however late a row arrives.

    The stream keeps no state. Each micro-batch writes its own sums to its own
    partition of the managed table, and ``hourly_store_sales`` adds them up on
    reading. A replayed batch replaces its partition, so nothing counts twice.
    Batches are numbered by the checkpoint: keep one table per checkpoint.
    """
    if not spark.catalog.tableExists(qualified(database, table).replace("`", "")):
        columns = "window_start timestamp, StoreID bigint, sales_rows bigint, total_amount decimal(28,2), batch_id bigint"
        save_table(spark.createDataFrame([], columns), table, database, partition_by=["batch_id"])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(F.window("Ingested_At", "1 hour").alias("w"), "StoreID").agg(
            F.count(F.lit(1)).alias("sales_rows"), F.sum("Sales_Amount").alias("total_amount")
        )
        sums = sums.withColumn("window_start", F.col("w.start")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(sums, table, database)

    stream = sales_stream(spark, path, max_files_per_trigger).select("Ingested_At", "StoreID", "Sales_Amount")
    return _run(stream.writeStream.foreachBatch(add_batch), checkpoint, available_now)


def hourly_store_sales(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Hourly store totals over all micro-batches."""
    return latest_table(spark, database, table).groupBy("window_start", "StoreID").agg(
        F.sum("sales_rows").alias("sales_rows"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")
    )


ALERT_LABELS = {"ProductID": "product", "StoreID": "store"}
ALERT_KEY = ["SalesID", "Ingested_At", "problem"]
#: Alerts are stored by arrival in periods of thirty days, counted from 1970 in UTC.
PERIOD_SECONDS = 30 * 24 * 60 * 60


def start_orphan_alerts(
    spark: SparkSession,
    path: str,
    product_dim: DataFrame,
    store_dim: DataFrame,
    database: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Alert once per (SalesID, Ingested_At, problem) for streamed sales with a missing or unknown product or store.

    Streamed rows are matched with the static dimensions' distinct keys. Each
    micro-batch appends only alerts the sink does not hold yet (an anti-join
    on the alert key, nulls included), so repeated rows, replays and restarts add
    nothing twice, and no per-alert state is kept in the stream. The sink is
    partitioned by arrival period, and a batch is compared with its own periods only.
    """
    stream = sales_stream(spark, path, max_files_per_trigger).select("SalesID", "Ingested_At", "ProductID", "StoreID")
    checks = []
    for key, dim in (("ProductID", product_dim), ("StoreID", store_dim)):
        flag = f"_known_{key}"
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
        stream = stream.join(keys, key, "left")
        label = ALERT_LABELS[key]
        checks.append(F.when(F.col(key).isNull(), F.lit(f"{label}_null")))
        checks.append(F.when(F.col(key).isNotNull() & F.col(flag).isNull(), F.lit(f"{label}_unknown")))
    alerts = stream.select(
        "SalesID", "Ingested_At", F.explode(F.filter(F.array(*checks), lambda p: p.isNotNull())).alias("problem")
    )
    if not spark.catalog.tableExists(qualified(database, table).replace("`", "")):
        columns = "SalesID bigint, Ingested_At timestamp, problem string, period int"
        save_table(spark.createDataFrame([], columns), table, database, partition_by=["period"])

    period = F.coalesce(F.floor(F.unix_seconds("Ingested_At") / PERIOD_SECONDS), F.lit(-1)).cast("int")
    alerts = alerts.withColumn("period", period)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice: for its periods, then for its alerts.
        batch.persist()
        try:
            periods = [row["period"] for row in batch.select("period").distinct().collect()]
            known = load_table(batch.sparkSession, table, database).where(F.col("period").isin(periods)).alias("known")
            fresh = batch.dropDuplicates(ALERT_KEY).alias("fresh")
            same = [F.col(f"fresh.{key}").eqNullSafe(F.col(f"known.{key}")) for key in [*ALERT_KEY, "period"]]
            new = fresh.join(known, same, "left_anti")
            new.hint("rebalance", "period").write.insertInto(qualified(database, table))
        finally:
            batch.unpersist()

    writer = alerts.writeStream.foreachBatch(append_new)
    return _run(writer, checkpoint, available_now)


def orphan_alerts(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The alerts as stored."""
    return latest_table(spark, database, table).select(*ALERT_KEY)


SALES_STREAM_INGEST_SQL = """
SELECT * FROM sales_fact QUALIFY row_number() OVER (PARTITION BY SalesID ORDER BY Ingested_At DESC) = 1
"""

STREAMING_CATEGORY_TOTALS_SQL = """
SELECT p.Category, count(*) AS sales_rows, CAST(sum(f.Sales_Amount) AS DOUBLE) AS Total_Sales
FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID GROUP BY p.Category
"""

STREAMING_HOURLY_STORE_SALES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, Ingested_At) AS window_start, StoreID, count(*) AS sales_rows,
       sum(Sales_Amount) AS total_amount
FROM sales_fact GROUP BY 1, 2
"""

STREAMING_ORPHAN_ALERTS_SQL = """
SELECT DISTINCT SalesID, Ingested_At, problem FROM (
  SELECT SalesID, Ingested_At, 'product_null' AS problem FROM sales_fact WHERE ProductID IS NULL
  UNION ALL SELECT SalesID, Ingested_At, 'product_unknown' FROM sales_fact
    WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM product_dim)
  UNION ALL SELECT SalesID, Ingested_At, 'store_null' FROM sales_fact WHERE StoreID IS NULL
  UNION ALL SELECT SalesID, Ingested_At, 'store_unknown' FROM sales_fact
    WHERE StoreID IS NOT NULL AND StoreID NOT IN (SELECT StoreID FROM store_dim))
"""
