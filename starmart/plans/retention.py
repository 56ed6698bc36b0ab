"""A managed fact whose latest versions stay readable while files that only older ones need are deleted."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date
from starmart.operators.versions import latest_by
from starmart.plans.warehouse import MERGE_ORDER
from starmart.sources.catalog import load_table, qualified
from starmart.sources.schemas import FACT_COLUMNS

#: Runs up to this many rows are always rewritten by the next merge, which is cheaper than reading many small files.
SMALL_RUN = 1_000_000
#: Rows of the whole fact that one bucket is meant to hold.
BUCKET_ROWS = 2_000_000


class VersionedFact:
    """Merges sales into a new managed table and keeps its newest ``keep`` versions as they were.

    A merge adds the newest delivery of each of its sales to the managed table
    ``<name>_runs``, as a *run* of its own. A version is a list of runs, and a sale's
    newest delivery in them counts. Runs are bucketed by SalesID, so versions are read,
    and runs joined, without shuffling stored rows. A merge joins its run with those
    before it that are small or at most twice as large: the rows written grow with the
    sales and the logarithm of the merges, not with merges times table. The view
    ``name`` shows the newest version.

    Runs are never changed, and go only when no kept version needs them: a read of a
    kept version can't fail, and the space used grows with ``keep``, not with the
    merges. Only files that this object wrote are ever deleted.
    """

    def __init__(self, fact: DataFrame, name: str, database: str, keep: int, buckets: int):
        if keep < 1:
            raise ValueError("keep at least one version")
        self.spark, self.name, self.database, self.keep, self.buckets = fact.sparkSession, name, database, keep, buckets
        self.columns = [*FACT_COLUMNS, "Ingested_At"]
        #: Rows of every stored run, and runs of every version, oldest first.
        self.rows: dict[int, int] = {}
        self.versions: dict[int, list[int]] = {0: []}
        self.written = 0
        self._save(fact.select(*self.columns).limit(0), "overwrite")
        self._show([])

    def merge(self, sales: DataFrame) -> int:
        """Merge a batch, the newest delivery of each sale winning; return the number of the new version."""
        latest = max(self.versions)
        runs = [*self.versions[latest], self._add(self._newest(sales.repartition(self.buckets, "SalesID")))]
        first, size = len(runs) - 1, self.rows[runs[-1]]
        while first and self.rows[runs[first - 1]] <= max(2 * size, SMALL_RUN):
            first -= 1
            size += self.rows[runs[first]]
        if first < len(runs) - 1:
            runs[first:] = [self._add(self._read(runs[first:]))]
        self.versions[latest + 1] = runs
        self._show(runs)
        self._expire()
        return latest + 1

    def read(self, version: int) -> DataFrame:
        """A kept version, one row per sale."""
        return self._read(self.versions[version])

    def _read(self, runs: list[int]) -> DataFrame:
        stored = load_table(self.spark, f"{self.name}_runs", self.database).where(F.col("run").isin(runs))
        return self._newest(stored.withColumnRenamed("run", "_from_batch"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_by(rows, "SalesID", [c for c in MERGE_ORDER if c in rows.columns]).select(*self.columns)

    def _save(self, rows: DataFrame, mode: str) -> None:
        writer = rows.withColumn("run", F.lit(self.written)).write.mode(mode).format("parquet")
        writer.partitionBy("run").bucketBy(self.buckets, "SalesID").saveAsTable(qualified(self.database, f"{self.name}_runs"))

    def _add(self, rows: DataFrame) -> int:
        """Store ``rows``, one per sale, as a new run and return its number."""
        self.written += 1
        self._save(rows, "append")
        self.rows[self.written] = load_table(self.spark, f"{self.name}_runs", self.database).where(F.col("run") == self.written).count()
        return self.written

    def _show(self, runs: list[int]) -> None:
        """Let the view show the newest delivery of each sale in ``runs``."""
        order = ["run" if c == "_from_batch" else c for c in MERGE_ORDER if c != "Source_File"]
        columns = ", ".join("SalesID" if c == "SalesID" else f"latest.{c}" for c in self.columns)
        chosen = f"run IN ({', '.join(map(str, runs))})" if runs else "false"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified(self.database, self.name)} AS SELECT {columns} FROM"
            f" (SELECT SalesID, max(struct({', '.join(order)})) AS latest FROM {qualified(self.database, f'{self.name}_runs')}"
            f" WHERE {chosen} GROUP BY SalesID)"
        )

    def _expire(self) -> None:
        self.versions = {version: self.versions[version] for version in sorted(self.versions)[-self.keep :]}
        needed = {run for runs in self.versions.values() for run in runs}
        for run in set(self.rows) - needed:
            del self.rows[run]
            # An empty batch wrote no partition.
            self.spark.sql(f"ALTER TABLE {qualified(self.database, f'{self.name}_runs')} DROP IF EXISTS PARTITION (run = {run})")


def arrival_quarters(fact: DataFrame) -> list[tuple[datetime, datetime]]:
    """Start and end of every UTC calendar quarter in which sales arrived, oldest first."""
    day = utc_date(F.col("Ingested_At"))
    # One row per quarter of the calendar.
    found = sorted(row[0] for row in fact.select((F.year(day) * 4 + F.quarter(day) - 1).alias("q")).distinct().collect())
    start = lambda quarter: datetime(quarter // 4, quarter % 4 * 3 + 1, 1, tzinfo=timezone.utc)
    return [(start(quarter), start(quarter + 1)) for quarter in found]


def fact_version_retention(spark: SparkSession, fact: DataFrame, database: str, keep: int = 4, buckets: int | None = None) -> DataFrame:
    """Merge the fact quarter by quarter of arrival; report each version that is still readable.

    Columns: version, last_arrival, sales (its rows) and total_amount, as read back.
    Without ``buckets``, their number follows the size of the fact.
    """
    buckets = buckets or max(4, math.ceil(fact.count() / BUCKET_ROWS))
    versioned = VersionedFact(fact, "sales_fact_versions", database, keep, buckets)
    for start, end in arrival_quarters(fact):
        versioned.merge(fact.where((F.col("Ingested_At") >= F.lit(start)) & (F.col("Ingested_At") < F.lit(end))))
    reports = [
        versioned.read(version).agg(
            F.lit(version).alias("version"),
            F.max("Ingested_At").alias("last_arrival"),
            F.count(F.lit(1)).alias("sales"),
            F.sum("Sales_Amount").cast("decimal(28,2)").alias("total_amount"),
        )
        for version in sorted(versioned.versions)
        if version > 0
    ]
    empty = spark.createDataFrame([], "version int, last_arrival timestamp, sales long, total_amount decimal(28,2)")
    return reduce(DataFrame.unionByName, reports, empty)


FACT_VERSION_RETENTION_SQL = """
WITH q AS (SELECT date_trunc('quarter', Ingested_At) AS quarter, row_number() OVER (ORDER BY date_trunc('quarter', Ingested_At)) AS version
           FROM sales_fact GROUP BY 1),
k AS (SELECT * FROM q WHERE version > (SELECT max(version) FROM q) - 4),
v AS (SELECT k.version, f.* FROM k JOIN sales_fact f ON date_trunc('quarter', f.Ingested_At) <= k.quarter
      QUALIFY row_number() OVER (PARTITION BY k.version, f.SalesID ORDER BY f.Ingested_At DESC) = 1)
SELECT CAST(version AS INT) AS version, max(Ingested_At) AS last_arrival, count(*) AS sales,
       CAST(sum(Sales_Amount) AS DECIMAL(28,2)) AS total_amount FROM v GROUP BY version
"""
