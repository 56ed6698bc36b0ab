"""Repeatable synthetic star tables, generated on the executors.

Rows come from ``spark.range`` and every random value is a hash of (seed,
column label, row id) (see ``starmart.functions.draws``), so the same
parameters give the same tables on any cluster layout, and nothing is built
on the driver. Names are made of syllables, so no word list limits the number
of distinct names.

Foreign keys are drawn uniformly from a dimension's distinct keys through a
dense index 0..n-1 of those keys. The index is built without a global
window: keys are numbered within ranges of fixed width, and shifted by the
running total of the (few) range sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_attributes
from starmart.functions.draws import pick, uniform_cents, uniform_index, uniform_int
from starmart.functions.labels import CATEGORIES, CITIES, COUNTRIES, REGIONS

# Letters that syllables of invented names are made of: a consonant then a vowel.
CONSONANTS = "bcdfghjklmnprstvz"
VOWELS = "aeiou"
# Words that end invented company names.
COMPANY_SUFFIXES = ("Group", "Stores", "Trading", "Markets", "Retail", "Goods", "Supply", "Outlet")

# Width of the key ranges that a dense index numbers one by one: at most as many keys meet in a task.
KEY_RANGE = 1_000_000


def invented_word(seed: int, label: str, row_id: Column, min_syllables: int, max_syllables: int) -> Column:
    """A capitalised word of consonant-vowel syllables, its length drawn per row."""
    length = uniform_int(seed, f"{label}.length", row_id, min_syllables, max_syllables)
    parts = []
    for i in range(max_syllables):
        consonant = pick(seed, f"{label}.c{i}", row_id, list(CONSONANTS))
        vowel = pick(seed, f"{label}.v{i}", row_id, list(VOWELS))
        parts.append(F.when(F.lit(i) < length, F.concat(consonant, vowel)).otherwise(F.lit("")))
    return F.initcap(F.concat(*parts))


def _ids(spark: SparkSession, first: int, n: int, partitions: int | None) -> DataFrame:
    """Row ids ``first`` .. ``first + n - 1`` spread over ``partitions`` tasks (Spark's default when None)."""
    return spark.range(first, first + n, 1, partitions) if partitions else spark.range(first, first + n)


def gen_date_dim(
    spark: SparkSession, start: str = "2020-01-01", days: int = 1825, partitions: int | None = None
) -> DataFrame:
    """One row per consecutive day from ``start``: key, date, day, month name, year, quarter."""
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    attrs = calendar_attributes(day)
    return _ids(spark, 0, days, partitions).select(*[expr.alias(name) for name, expr in attrs.items()])


def gen_product_dim(
    spark: SparkSession, n: int = 100, seed: int = 42, first_id: int = 1001, partitions: int | None = None
) -> DataFrame:
    """Products ``first_id`` onwards: an invented word, one of four categories, a price 10.00 to 1000.00."""
    rid = F.col("id")
    return _ids(spark, first_id, n, partitions).select(
        rid.alias("ProductID"),
        invented_word(seed, "product_dim.Product", rid, 2, 3).alias("Product"),
        pick(seed, "product_dim.Category", rid, CATEGORIES).alias("Category"),
        uniform_cents(seed, "product_dim.Price", rid, 10, 1000).alias("Price"),
    )


def gen_customer_dim(
    spark: SparkSession, n: int = 200, seed: int = 42, first_id: int = 5001, partitions: int | None = None
) -> DataFrame:
    """Customers ``first_id`` onwards: an invented given and family name, one of six regions."""
    rid = F.col("id")
    given = invented_word(seed, "customer_dim.given", rid, 2, 3)
    family = invented_word(seed, "customer_dim.family", rid, 2, 4)
    return _ids(spark, first_id, n, partitions).select(
        rid.alias("CustomerID"),
        F.concat_ws(" ", given, family).alias("Customer_Name"),
        pick(seed, "customer_dim.Region", rid, REGIONS).alias("Region"),
    )


def gen_store_dim(
    spark: SparkSession, n: int = 20, seed: int = 42, first_id: int = 1, partitions: int | None = None
) -> DataFrame:
    """Stores ``first_id`` onwards: an invented company name, a city and a country drawn independently."""
    rid = F.col("id")
    name = F.concat_ws(
        " ",
        invented_word(seed, "store_dim.name", rid, 2, 3),
        pick(seed, "store_dim.suffix", rid, COMPANY_SUFFIXES),
    )
    return _ids(spark, first_id, n, partitions).select(
        rid.alias("StoreID"),
        name.alias("Store_Name"),
        pick(seed, "store_dim.City", rid, CITIES).alias("City"),
        pick(seed, "store_dim.Country", rid, COUNTRIES).alias("Country"),
    )


def dense_index(dim: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The distinct non-null integer keys of ``dim`` numbered 0..n-1 in key order, and n.

    Returns ``(index, n)`` where ``index`` has columns ``_idx`` and ``key``.
    Only the key count reaches the driver, and only the range sizes (one row per
    range that holds keys) a single task.
    """
    keys = dim.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    n = keys.count()
    ranged = keys.withColumn("_b", F.floor(F.col(key) / KEY_RANGE))
    numbered = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    sizes = ranged.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: surrogate keys are dense, so there are few.
    offsets = sizes.select("_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_offset"))
    index = numbered.join(offsets, "_b").select((F.col("_offset") + F.col("_r")).alias("_idx"), key)
    return index, n


def sample_keys(rows: DataFrame, row_id: str, dim: DataFrame, key: str, seed: int, label: str) -> DataFrame:
    """Give each row of ``rows`` a key drawn uniformly, with replacement, from the distinct keys of ``dim``.

    A key with several dimension rows is one choice. The draw depends only on
    the seed, the label and the row id. Spark chooses the join by the index's size.
    """
    index, n = dense_index(dim, key)
    if n == 0:
        return rows.withColumn(key, F.lit(None).cast(dim.schema[key].dataType))
    drawn = rows.withColumn("_idx", uniform_index(seed, label, F.col(row_id), n))
    return drawn.join(index, "_idx", "left").drop("_idx")


def gen_sales_fact(
    date_dim: DataFrame,
    store_dim: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    n: int = 1000,
    seed: int = 42,
    first_id: int = 10001,
    partitions: int | None = None,
) -> DataFrame:
    """Sales ``first_id`` onwards with keys drawn from the given dimensions, an amount and a quantity.

    ``partitions`` sets how many tasks generate the rows; the rows do not depend on it.
    """
    spark = date_dim.sparkSession
    rows = _ids(spark, first_id, n, partitions).withColumnRenamed("id", "SalesID")
    for dim, key in ((date_dim, "DateID"), (store_dim, "StoreID"), (product_dim, "ProductID"), (customer_dim, "CustomerID")):
        rows = sample_keys(rows, "SalesID", dim, key, seed, f"sales_fact.{key}")
    sid = F.col("SalesID")
    return rows.select(
        "SalesID",
        F.col("DateID").cast("int"),
        F.col("StoreID").cast("long"),
        F.col("ProductID").cast("long"),
        F.col("CustomerID").cast("long"),
        uniform_cents(seed, "sales_fact.Sales_Amount", sid, 20, 5000).alias("Sales_Amount"),
        uniform_int(seed, "sales_fact.Quantity_Sold", sid, 1, 10).alias("Quantity_Sold"),
    )


def sample_foreign_keys(customer_dim: DataFrame, date_dim: DataFrame, seed: int = 42) -> DataFrame:
    """One day key per distinct customer, drawn uniformly from the calendar's distinct keys."""
    customers = customer_dim.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    return sample_keys(customers, "CustomerID", date_dim, "DateID", seed, "sample_foreign_keys.DateID").select(
        "CustomerID", F.col("DateID").cast("int")
    )
