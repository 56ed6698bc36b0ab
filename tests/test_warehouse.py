"""Warehouse jobs: reruns replace rather than append, merges are idempotent, plans stay lean."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import reports, warehouse
from starmart.sources.catalog import load_table, new_database, save_table
from starmart.sources.tables import read_star, read_table
from tests.support import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_warehouse_load_twice_gives_same_tables(spark, small_dir):
    database = new_database(spark)
    first = _sorted(jobs.star_warehouse_load(spark, small_dir, database))
    tables = {n: _sorted(load_table(spark, n, database)) for n in ("sales_fact", "product_dim", "quarantine")}
    second = _sorted(jobs.star_warehouse_load(spark, small_dir, database))
    assert first == second
    for name, rows in tables.items():
        assert _sorted(load_table(spark, name, database)) == rows
    fact = load_table(spark, "sales_fact", database)
    assert fact.groupBy("SalesID").count().where("count > 1").count() == 0


def test_warehouse_load_rejects_a_wrong_schema(spark, small_dir):
    star = read_star(spark, small_dir)
    broken = star.tables()
    broken["store_dim"] = broken["store_dim"].withColumn("StoreID", F.col("StoreID").cast("int"))
    from starmart.sources.tables import Star

    with pytest.raises(ValueError, match="store_dim"):
        warehouse.star_warehouse_load(spark, Star.of(broken), new_database(spark))


def test_dimension_refresh_rerun_replaces(spark, small_dir):
    database = new_database(spark)
    first = _sorted(jobs.dimension_refresh(spark, small_dir, database))
    assert _sorted(jobs.dimension_refresh(spark, small_dir, database)) == first


def test_landing_upsert_rerun_changes_nothing(spark, small_dir):
    database = new_database(spark)
    first = _sorted(jobs.sales_landing_upsert(spark, small_dir, database))
    assert _sorted(jobs.sales_landing_upsert(spark, small_dir, database)) == first
    quarantine = load_table(spark, "landing_quarantine", database)
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_partition_rewrite_touches_only_its_months(spark, small_dir):
    fact = read_table(spark, small_dir, "sales_fact")
    database = new_database(spark)
    warehouse.write_fact_by_month(fact, "by_month", database)
    before = _sorted(warehouse.partition_summary(spark, "by_month", database))
    # Rewrite one month with a tenth of its rows: only that month changes.
    march = fact.where((F.col("DateID") >= 20230301) & (F.col("DateID") < 20230401)).limit(10)
    warehouse.rewrite_months(march, "by_month", database)
    after = {(r[0], r[1]): r for r in spark_rows(warehouse.partition_summary(spark, "by_month", database))}
    for row in before:
        if (row[0], row[1]) == (2023, 3):
            assert after[(2023, 3)][2] == 10
        else:
            assert after[(row[0], row[1])] == row


def test_second_save_replaces_the_first(spark, small_dir):
    fact = read_table(spark, small_dir, "sales_fact")
    database = new_database(spark)
    save_table(fact.limit(5), "sales_fact", database)
    save_table(fact, "sales_fact", database)
    assert load_table(spark, "sales_fact", database).count() == fact.count()


def test_report_plans_read_only_needed_columns_and_run_in_the_jvm(spark, small_dir):
    star = read_star(spark, small_dir)
    plan = reports.sales_by_category(star.fact, star.product)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ProductID:bigint,Sales_Amount:decimal(18,2)>" in plan
    for report in (reports.sales_by_country, reports.top_customers, reports.quantity_by_store):
        text = report(star)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_batch_equals_the_six_reports(spark, data_root):
    from pyspark.sql import Window

    folder = f"{data_root}/odd"
    star = read_star(spark, folder)
    got = _sorted(jobs.olap_report_batch(spark, folder, new_database(spark)))
    layout = {name: (first, second, value) for name, first, second, value in warehouse.REPORT_LAYOUT}
    singles = {
        "sales_by_country": reports.sales_by_country(star),
        "sales_by_country_category": reports.sales_by_country_category(star),
        "avg_sales_by_quarter": reports.avg_sales_by_quarter(star),
        "top_customers": reports.top_customers(star),
        "quantity_by_store": reports.quantity_by_store(star),
        "sales_by_category": reports.sales_by_category(star.fact, star.product),
    }
    want = []
    for name, df in singles.items():
        first, second, value = layout[name]
        numbered = df.withColumn("position", F.row_number().over(Window.orderBy(*warehouse.report_order(name))))
        for r in numbered.collect():
            measure = None if r[value] is None else float(r[value])
            want.append((name, r["position"], r[first], r[second] if second else None, measure))
    assert got == sorted(want, key=repr)


def test_multiset_comparison_sees_repeats_and_nulls(spark):
    from starmart.plans.warehouse import multiset_differences

    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    same = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "k int, v string")
    fewer = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    assert multiset_differences(a, same).first()["differences"] == 0
    assert multiset_differences(a, fewer).first()["differences"] == 1


def test_day_partitioned_fact_is_pruned_by_a_calendar_filter(spark, small_dir):
    from starmart.plans.breakdowns import sales_slice_year_country
    from starmart.sources.catalog import load_star, save_star

    star = read_star(spark, small_dir)
    database = new_database(spark)
    save_star(star, database, fact_partition_by=["DateID"])
    stored = load_star(spark, database)
    result = sales_slice_year_country(stored, 2023, "Germany")
    expected = sorted(spark_rows(sales_slice_year_country(star, 2023, "Germany")))
    assert sorted(spark_rows(result)) == expected
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression" in plan.lower()


def test_flagship_reads_stored_managed_tables(spark, small_dir):
    database = new_database(spark)
    result = jobs.sales_by_category(spark, small_dir, database)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert f"spark_catalog.{database}.sales_fact" in plan
    assert f"spark_catalog.{database}.product_dim" in plan
    assert spark.catalog.tableExists(f"{database}.sales_fact") and spark.catalog.tableExists(f"{database}.product_dim")


@pytest.mark.parametrize(
    "job,tables",
    [
        (jobs.star_join_stored, ["sales_fact", "date_dim", "customer_dim", "product_dim", "store_dim"]),
        (jobs.sales_detail_stored, ["sales_fact", "date_dim", "customer_dim", "product_dim", "store_dim"]),
        (jobs.table_scan, ["product_dim"]),
    ],
    ids=["star_join_stored", "sales_detail_stored", "table_scan"],
)
def test_stored_jobs_read_tables_by_name(spark, small_dir, job, tables):
    database = new_database(spark)
    result = job(spark, small_dir, database)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    for table in tables:
        assert f"spark_catalog.{database}.{table}" in plan


def test_report_batch_leaves_six_report_tables(spark, small_dir):
    database = new_database(spark)
    jobs.olap_report_batch(spark, small_dir, database).collect()
    for name, *_ in warehouse.REPORT_LAYOUT:
        assert spark.catalog.tableExists(f"{database}.{name}")
        assert "position" in load_table(spark, name, database).columns


def test_quarantine_names_table_and_null_columns(spark, data_root):
    database = new_database(spark)
    jobs.star_warehouse_load(spark, f"{data_root}/odd", database).collect()
    rows = load_table(spark, "quarantine", database).collect()
    assert rows
    for r in rows:
        assert r["table_name"] in {"sales_fact", "date_dim", "customer_dim", "product_dim", "store_dim"}
        assert r["null_columns"] and all(f'"{c}"' not in r["record"] for c in r["null_columns"])


def test_merge_cut_off_before_the_switch_loses_nothing(spark, small_dir, monkeypatch):
    database = new_database(spark)
    fact = read_table(spark, small_dir, "sales_fact")
    warehouse.create_mergeable_fact(fact, "current", database, buckets=5)
    before = spark_rows(load_table(spark, "current", database))
    updates = fact.where("SalesID % 3 = 0").withColumn("Quantity_Sold", F.lit(77)).withColumn(
        "Ingested_At", F.expr("timestamp'2030-01-01 00:00:00'")
    )

    def crash(*args):
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "switch_partitions", crash)
        with pytest.raises(RuntimeError):
            warehouse.merge_latest(spark, updates, "current", database)
    assert sorted(map(str, spark_rows(load_table(spark, "current", database)))) == sorted(map(str, before))

    for _ in range(2):
        warehouse.merge_latest(spark, updates, "current", database)
        merged = load_table(spark, "current", database)
        assert merged.count() == len(before) == merged.select("SalesID").distinct().count()
        assert merged.where("Quantity_Sold = 77").count() == updates.select("SalesID").distinct().count()


def test_reports_read_an_existing_database(spark, small_dir):
    database = new_database(spark)
    jobs.star_join_stored(spark, small_dir, database)
    tables = sorted(t.name for t in spark.catalog.listTables(database))
    for job in (jobs.sales_by_category, jobs.sales_by_country, jobs.top_customers):
        stored, fresh = job(spark, f"catalog:{database}"), job(spark, small_dir)
        assert sorted(map(str, spark_rows(stored))) == sorted(map(str, spark_rows(fresh)))
    assert sorted(t.name for t in spark.catalog.listTables(database)) == tables
