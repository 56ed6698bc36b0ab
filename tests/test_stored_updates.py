"""Warehouses that are loaded once, and summaries that follow the merged fact."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import nightly, retention, warehouse
from starmart.sources.catalog import load_table, new_database, table_property
from starmart.sources.tables import read_star, read_table
from tests.support import diff_rows, spark_rows


def test_reports_load_a_warehouse_once(spark, small_dir, monkeypatch):
    star, database = read_star(spark, small_dir), new_database(spark)
    first = spark_rows(warehouse.stored_warehouse_reports(spark, star, database, "orc"))
    described = spark.sql(f"DESCRIBE FORMATTED {database}.sales_fact").where("col_name = 'Provider'").head()
    assert described["data_type"].lower() == "orc"

    monkeypatch.setattr(warehouse, "star_warehouse_load", lambda *args: pytest.fail("loaded again"))
    empty = type(star).of({name: table.limit(0) for name, table in star.tables().items()})
    assert diff_rows(spark_rows(warehouse.stored_warehouse_reports(spark, empty, database)), first) is None


def test_a_load_that_was_cut_off_is_repeated(spark, small_dir, monkeypatch):
    star, database = read_star(spark, small_dir), new_database(spark)
    save = warehouse.save_table

    def failing(frame, name, *args):
        if name == "store_dim":
            raise OSError("disk full")
        return save(frame, name, *args)

    monkeypatch.setattr(warehouse, "save_table", failing)
    with pytest.raises(OSError):
        warehouse.stored_warehouse_reports(spark, star, database)
    monkeypatch.setattr(warehouse, "save_table", save)
    assert not warehouse.is_loaded(spark, database)
    assert warehouse.stored_warehouse_reports(spark, star, database).count() > 0
    assert warehouse.is_loaded(spark, database)


def summary(spark, database):
    return spark_rows(load_table(spark, nightly.SUMMARY, database).select(*nightly.GROUP, "sales", "total"))


def test_summary_follows_the_fact(spark, small_dir):
    star, database = read_star(spark, small_dir), new_database(spark)
    landing = read_table(spark, small_dir, "sales_landing")
    nightly.nightly_sales_update(spark, star, landing, database, buckets=3)
    fact = load_table(spark, "sales_fact", database)
    merged = spark_rows(fact)
    fresh = spark_rows(nightly.fresh_summary(fact, star))
    assert diff_rows(summary(spark, database), fresh) is None

    again = nightly.nightly_sales_update(spark, star, landing, database).collect()
    assert all(r.sales_before == r.sales_after and r.total_before == r.total_after for r in again)
    assert diff_rows(spark_rows(load_table(spark, "sales_fact", database)), merged) is None

    # A sale that moves to another day leaves its month and enters the new one.
    stored = load_table(spark, "sales_fact", database).where("DateID between 20230101 and 20231231 and ProductID is not null and Sales_Amount > 0")
    one = stored.join(star.product.select("ProductID"), "ProductID", "left_semi").orderBy("SalesID").limit(1)
    moved = one.select(*[F.col(c).cast("string") for c in ("SalesID", "StoreID", "ProductID", "Quantity_Sold")],
                       F.lit("20200115").alias("DateID"), F.lit("7").alias("CustomerID"), F.lit("1.25").alias("Sales_Amount"),
                       (F.col("Ingested_At") + F.expr("interval 900 days")).alias("Ingested_At"), F.lit("late.csv").alias("Source_File"))
    changed = [r for r in nightly.nightly_sales_update(spark, star, moved.select(landing.columns), database).collect() if r.sales_before != r.sales_after]
    assert sorted((r.Year, r.sales_after - r.sales_before) for r in changed) == [(2020, 1), (2023, -1)]
    assert [r.total_after - r.total_before for r in changed if r.Year == 2020] == [Decimal("1.25")]


def test_an_update_that_was_cut_off_is_repaired(spark, small_dir, monkeypatch):
    star, database = read_star(spark, small_dir), new_database(spark)
    landing = read_table(spark, small_dir, "sales_landing")
    nightly.nightly_sales_update(spark, star, landing.limit(0), database, buckets=2)
    save = nightly._save_summary
    monkeypatch.setattr(nightly, "_save_summary", lambda *args: (_ for _ in ()).throw(OSError("driver lost")))
    with pytest.raises(OSError):
        nightly.nightly_sales_update(spark, star, landing, database)
    monkeypatch.setattr(nightly, "_save_summary", save)
    assert table_property(spark, nightly.SUMMARY, database, nightly.STATE_PROPERTY) == "updating"
    nightly.nightly_sales_update(spark, star, landing, database)
    assert diff_rows(summary(spark, database), spark_rows(nightly.fresh_summary(load_table(spark, "sales_fact", database), star))) is None


def test_versions_stay_as_they_were_and_old_files_go(spark, scratch):
    day = datetime(2024, 1, 1)
    schema = ("SalesID long, DateID int, StoreID long, ProductID long, CustomerID long, Sales_Amount decimal(18,2),"
              " Quantity_Sold int, Ingested_At timestamp")
    batch = lambda n, ids: spark.createDataFrame([(i, 20240101, 1, 1, None, Decimal(n), 1, day + timedelta(n)) for i in ids], schema)
    fact = retention.VersionedFact(batch(0, [1]), "versions", new_database(spark), keep=2, buckets=3)
    expected, current, files = {}, {}, []
    for n in range(1, 12):
        ids = range(40) if n == 1 else [n, 100 + n]
        reader = fact.read(max(fact.versions))
        version = fact.merge(batch(n, ids))
        assert reader.count() == len(current)  # a read of the version before still works
        current = current | dict.fromkeys(ids, Decimal(n))
        expected[version] = current
        files.append(sum(name.endswith(".parquet") for _, _, names in os.walk(f"{scratch}/warehouse/{fact.database}.db") for name in names))
    assert sorted(fact.versions) == [10, 11]
    for version in fact.versions:
        assert {r.SalesID: r.Sales_Amount for r in fact.read(version).collect()} == expected[version]
    assert {r.SalesID for r in load_table(spark, "versions", fact.database).collect()} == set(current)
    assert max(files[3:]) <= 2 * 3 + 1


def test_merges_leave_large_runs_in_place(spark, monkeypatch):
    monkeypatch.setattr(retention, "SMALL_RUN", 0)
    schema = ("SalesID long, DateID int, StoreID long, ProductID long, CustomerID long, Sales_Amount decimal(18,2),"
              " Quantity_Sold int, Ingested_At timestamp")
    batch = lambda n, ids: spark.createDataFrame(
        [(i, 20240101, 1, None, None, Decimal(n), 1, datetime(2024, 1, 1) + timedelta(n)) for i in ids], schema)
    fact = retention.VersionedFact(batch(0, [1]), "versions", new_database(spark), keep=3, buckets=3)
    written, add = [], fact._add
    monkeypatch.setattr(fact, "_add", lambda rows: written.append(fact.rows[run := add(rows)]) or run)
    expected, current = {0: {}}, {}
    for n in range(1, 17):
        # Every batch restates one sale of the batch before it and one of the first.
        ids = {*range(20 * n, 20 * n + 20), 20 * n - 1, 20 + n}
        current = current | dict.fromkeys(ids, Decimal(n))
        expected[fact.merge(batch(n, ids))] = current
    assert sorted(fact.versions) == [14, 15, 16]
    for version, runs in fact.versions.items():
        assert {r.SalesID: r.Sales_Amount for r in fact.read(version).collect()} == expected[version]
        assert len(runs) <= 4
    rows = load_table(spark, "versions", fact.database).collect()
    assert len(rows) == len(current) and {r.SalesID: r.Sales_Amount for r in rows} == current
    # Rewriting the table with every merge would write over eight times its rows.
    assert sum(written) < 5 * len(current)
    plan = fact.read(16)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
