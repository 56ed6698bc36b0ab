"""Job entry points: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds one Parquet table per star table (``sales_fact``,
``date_dim``, ``customer_dim``, ``product_dim``, ``store_dim``) and the raw
landing batch ``sales_landing``. ``catalog:DATABASE`` in its place reads tables
that are already stored, without writing them again. Jobs that store managed tables write into a
database of their own with a fresh name unless one is given, so reruns in
another session never meet stale table folders. Run one from the command
line with ``python -m starmart JOB DATA_FOLDER``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.star import star_join as wide_view
from starmart.plans import (
    baskets,
    breakdowns,
    customers,
    estimates,
    history,
    models,
    nightly,
    olap,
    quality,
    rankings,
    reconciliation,
    reports,
    repurchase,
    retention,
    trends,
    warehouse,
    workflow,
)
from starmart.session import stream_checkpoint
from starmart.sources import synthetic
from starmart.sources.catalog import load_table, new_database, save_table
from starmart.sources.landing import load_typed as strict_load
from starmart.sources.tables import CATALOG, read_star, read_table, table_path
from starmart.streaming import jobs as streams


def _database(spark: SparkSession, database: str | None) -> str:
    return database or new_database(spark)


# The standing reports.


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Total sales amount per store country over the full star join."""
    return reports.sales_by_country(read_star(spark, root))


def sales_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per store country and category, largest first."""
    return reports.sales_by_country_category(read_star(spark, root))


def avg_sales_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Mean sale amount per quarter label, all years pooled, largest first."""
    return reports.avg_sales_by_quarter(read_star(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The five customer names with the largest total purchase."""
    return reports.top_customers(read_star(spark, root))


def quantity_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity per store name and country."""
    return reports.quantity_by_store(read_star(spark, root))


def sales_by_category(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Flagship report: sales per category from managed tables, which are written first if ``root`` is a folder."""
    star = read_star(spark, root)
    if root.startswith(CATALOG):
        return reports.sales_by_category(star.fact, star.product)
    db = _database(spark, database)
    save_table(star.fact, "sales_fact", db)
    save_table(star.product, "product_dim", db)
    return reports.sales_by_category(load_table(spark, "sales_fact", db), load_table(spark, "product_dim", db))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """The wide view: every sale with its date, customer, product and store rows."""
    return wide_view(read_star(spark, root))


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """Sales listed with category, store, date, product, customer and location."""
    return reports.sales_detail(read_star(spark, root))


def fact_product_join(spark: SparkSession, root: str) -> DataFrame:
    """Every sale joined to its product rows only."""
    return reports.fact_product(read_star(spark, root))


# Breakdowns.


def sales_by_clean_country(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per canonical store country."""
    return breakdowns.sales_by_clean_country(read_star(spark, root))


def sales_count_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Count, smallest and largest sale amount per category."""
    return breakdowns.sales_count_min_max(read_star(spark, root))


def grouped_measures(spark: SparkSession, root: str) -> DataFrame:
    """All measure kinds per store country and year."""
    return breakdowns.grouped_measures(read_star(spark, root))


def sales_by_year_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean sale per year and quarter."""
    return breakdowns.sales_by_year_quarter(read_star(spark, root))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales totals."""
    return breakdowns.monthly_sales_trend(read_star(spark, root))


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day of the week."""
    return breakdowns.weekday_sales(read_star(spark, root))


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store city."""
    return breakdowns.sales_by_city(read_star(spark, root))


def cross_border_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales by customer region against store country."""
    return breakdowns.cross_border_sales(read_star(spark, root))


def region_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Category shares within each customer region."""
    return breakdowns.region_category_mix(read_star(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of total sales."""
    return breakdowns.category_revenue_share(read_star(spark, root))


def price_band_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales by list-price band."""
    return breakdowns.price_band_sales(read_star(spark, root))


def sales_slice_year_country(spark: SparkSession, root: str, year: int = 2023, country: str = "Germany") -> DataFrame:
    """Sales per category for one year and one store country."""
    return breakdowns.sales_slice_year_country(read_star(spark, root), year, country)


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sale amounts in buckets of 250."""
    return breakdowns.amount_histogram(read_table(spark, root, "sales_fact"))


def quantity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per quantity sold."""
    return breakdowns.quantity_distribution(read_table(spark, root, "sales_fact"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per lateness band of arrival."""
    return breakdowns.late_arrival_report(read_table(spark, root, "sales_fact"))


def sampled_category_totals(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Sales per category estimated from a ten percent row sample."""
    return breakdowns.sampled_category_totals(read_star(spark, root), 0.1, seed)


# OLAP views.


def sales_rollup_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Country and category sales with subtotals and a grand total."""
    return olap.sales_rollup_country_category(read_star(spark, root))


def sales_cube_country_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Country and quarter sales with every margin."""
    return olap.sales_cube_country_quarter(read_star(spark, root))


def category_quarter_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Categories by quarter label, pivoted."""
    return olap.category_quarter_pivot(read_star(spark, root))


# Trends.


def yoy_category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth per category."""
    return trends.yoy_category_growth(read_star(spark, root))


def quarter_over_quarter_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly sales with the change against the previous quarter."""
    return trends.quarter_over_quarter_sales(read_star(spark, root))


def daily_sales_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales with the year-to-date total."""
    return trends.daily_sales_running_total(read_star(spark, root))


def store_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    """Store daily sales with the trailing seven-day average."""
    return trends.store_moving_average_7d(read_star(spark, root))


def store_daily_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Store days more than three deviations from the store's mean day."""
    return trends.store_daily_outliers(read_star(spark, root))


# Rankings and current versions.


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of each category."""
    return rankings.top_products_per_category(read_star(spark, root))


def store_rank_in_country(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked within their country."""
    return rankings.store_rank_in_country(read_star(spark, root))


def top_customers_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The five customers, by id, with the largest total purchase."""
    return rankings.top_customers_by_id(read_star(spark, root))


def realized_price_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Amount received per unit against the current list price."""
    return rankings.realized_price_by_product(read_star(spark, root))


def product_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each product."""
    return rankings.product_current(read_table(spark, root, "product_dim"))


def customer_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each customer."""
    return rankings.customer_current(read_table(spark, root, "customer_dim"))


# Customers.


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return customers.customer_rfm(read_star(spark, root))


def customer_quarterly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly cohort retention."""
    return customers.customer_quarterly_cohorts(read_star(spark, root))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """New and returning customers per month."""
    return customers.new_vs_returning_customers(read_star(spark, root))


def customer_pareto_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of sales from the top fifth of customers."""
    return customers.customer_pareto_share(spark, read_table(spark, root, "sales_fact"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that customers buy on the same day, and their lift."""
    return baskets.products_bought_together(read_table(spark, root, "sales_fact"))


def customer_repurchase_score(spark: SparkSession, root: str, cutoff: date = date(2024, 9, 30)) -> DataFrame:
    """Each customer's chance of buying in the 90 days after ``cutoff``, and whether they did."""
    return repurchase.customer_repurchase_score(read_table(spark, root, "sales_fact"), read_table(spark, root, "date_dim"), cutoff)


# Estimates.


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per store country."""
    return estimates.approx_distinct_customers_by_country(read_star(spark, root))


def approx_median_sale_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median sale per category."""
    return estimates.approx_median_sale_by_category(read_star(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least one percent of sales lines."""
    return estimates.approx_top_products(read_table(spark, root, "sales_fact"))


def sales_median_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact median sale per category."""
    return estimates.sales_median_by_category(read_star(spark, root))


# Quality.


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and distinct counts of every column of the six tables."""
    names = ["sales_fact", "sales_landing", "date_dim", "product_dim", "customer_dim", "store_dim"]
    return quality.column_null_profile({n: read_table(spark, root, n) for n in names})


def schema_conformance_report(spark: SparkSession, root: str) -> DataFrame:
    """Star tables against their declared schemas."""
    return quality.schema_conformance_report(spark, read_star(spark, root))


def label_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Raw labels with their canonical spelling."""
    return quality.label_cleanup(read_star(spark, root))


def date_dim_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows disagreeing with their date, repeated keys and missing days."""
    return quality.date_dim_consistency(spark, read_table(spark, root, "date_dim"))


def sales_calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every sale from its day key."""
    return quality.sales_calendar_attributes(read_star(spark, root))


def star_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphans, unused keys and repeated keys per relationship."""
    return quality.star_relationships(read_star(spark, root))


def unused_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys no sale uses."""
    return quality.unused_dimension_members(read_star(spark, root))


def duplicate_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales delivered more than once."""
    return quality.duplicate_sales_report(read_table(spark, root, "sales_fact"))


def fact_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The most recent delivery of each sale."""
    return quality.fact_current_rows(read_table(spark, root, "sales_fact"))


def sales_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the product and customer versions valid on its sale day."""
    return history.sales_point_in_time(
        read_table(spark, root, "sales_fact"), read_table(spark, root, "product_dim"), read_table(spark, root, "customer_dim")
    )


def report_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Nine steps from current sales to the total of the star reports."""
    return reconciliation.report_total_reconciliation(read_star(spark, root))


def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions with validity intervals."""
    return quality.customer_version_history(read_table(spark, root, "customer_dim"))


def namesake_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer names shared by several ids."""
    return quality.namesake_customers(read_table(spark, root, "customer_dim"))


def store_name_country_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Store name and country pairs shared by several stores."""
    return quality.store_name_country_collisions(read_table(spark, root, "store_dim"))


# Warehouse jobs over managed tables.


def star_join_stored(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The wide view built from the five tables after storing them and reading them back by name."""
    return wide_view(warehouse.stored_star(spark, read_star(spark, root), _database(spark, database)))


def sales_detail_stored(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The eight-column detail listing from the stored tables."""
    return reports.sales_detail_stored(warehouse.stored_star(spark, read_star(spark, root), _database(spark, database)))


def save_dimensions(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Overwrite the four dimensions as managed tables and report their stored row counts."""
    return warehouse.save_dimensions(spark, read_star(spark, root), _database(spark, database))


def table_scan(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Store the product dimension and read it back by name."""
    return warehouse.table_scan(spark, read_table(spark, root, "product_dim"), _database(spark, database))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 sales in SalesID order."""
    return warehouse.table_preview(read_table(spark, root, "sales_fact"))


def warehouse_round_trip(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Store the five tables, read them back and compare each with its input."""
    return warehouse.warehouse_round_trip(spark, read_star(spark, root), _database(spark, database))


def star_warehouse_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Schema-bound load of the star into managed tables, with quarantine and latest versions."""
    return warehouse.star_warehouse_load(spark, read_star(spark, root), _database(spark, database))


def dimension_refresh(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Refresh managed dimensions to one current row per key."""
    return warehouse.dimension_refresh(spark, read_star(spark, root), _database(spark, database))


def olap_report_batch(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The six standing reports in one job, stored and returned in one long result."""
    return warehouse.olap_report_batch(spark, read_star(spark, root), _database(spark, database))


def stored_warehouse_reports(
    spark: SparkSession, root: str, database: str | None = None, fmt: str | None = None
) -> DataFrame:
    """The six standing reports over a loaded warehouse; the load runs only if ``database`` lacks it."""
    return warehouse.stored_warehouse_reports(spark, read_star(spark, root), _database(spark, database), fmt)


def fact_version_retention(
    spark: SparkSession, root: str, database: str | None = None, keep: int = 4, buckets: int | None = None
) -> DataFrame:
    """Merge the fact by quarter of arrival, keep its newest versions readable and delete outdated files."""
    return retention.fact_version_retention(spark, read_table(spark, root, "sales_fact"), _database(spark, database), keep, buckets)


def nightly_sales_update(
    spark: SparkSession, root: str, database: str | None = None, buckets: int = warehouse.DEFAULT_BUCKETS
) -> DataFrame:
    """Merge the landing batch into the stored fact and update the stored monthly summary by its changes."""
    landing = read_table(spark, root, "sales_landing")
    return nightly.nightly_sales_update(spark, read_star(spark, root), landing, _database(spark, database), buckets)


def landing_quarantine(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Landing records failing validation, written to a quarantine table."""
    return warehouse.landing_quarantine(spark, read_table(spark, root, "sales_landing"), _database(spark, database))


def sales_landing_upsert(
    spark: SparkSession, root: str, database: str | None = None, buckets: int = warehouse.DEFAULT_BUCKETS
) -> DataFrame:
    """Validate the landing batch and merge its valid records into the managed fact.

    ``buckets`` counts only when the managed fact is created.
    """
    return warehouse.sales_landing_upsert(
        spark, read_table(spark, root, "sales_landing"), read_table(spark, root, "sales_fact"), _database(spark, database), buckets
    )


def load_typed(spark: SparkSession, root: str) -> DataFrame:
    """The landing batch converted to the fact schema; fails on any null or bad value."""
    return strict_load(read_table(spark, root, "sales_landing"))


def orphan_sales_quarantine(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Sales with missing or unmatched keys, written to their own quarantine table and read back."""
    db = _database(spark, database)
    save_table(quality.orphan_sales(read_star(spark, root)), "orphan_sales", db)
    return load_table(spark, "orphan_sales", db)


# Synthetic data.


def _distinct_keys(spark: SparkSession, root: str, table: str) -> int:
    df = read_table(spark, root, table)
    return df.agg(F.count_distinct(F.col(df.columns[0]))).first()[0]


def gen_date_dim(spark: SparkSession, root: str, start: str | None = None, days: int | None = None) -> DataFrame:
    """Generate the calendar; by default it starts and spans like the stored calendar."""
    if start is None or days is None:
        cal = read_table(spark, root, "date_dim").agg(F.min("Date"), F.count_distinct("DateID")).first()
        start = start or str(cal[0])
        days = days if days is not None else cal[1]
    return synthetic.gen_date_dim(spark, start, days)


def gen_product_dim(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Generate products; by default as many as product_dim has distinct ids."""
    return synthetic.gen_product_dim(spark, n if n is not None else _distinct_keys(spark, root, "product_dim"), seed)


def gen_customer_dim(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Generate customers; by default as many as customer_dim has distinct ids."""
    return synthetic.gen_customer_dim(spark, n if n is not None else _distinct_keys(spark, root, "customer_dim"), seed)


def gen_store_dim(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Generate stores; by default as many as store_dim has distinct ids."""
    return synthetic.gen_store_dim(spark, n if n is not None else _distinct_keys(spark, root, "store_dim"), seed)


def gen_sales_fact(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Generate sales whose keys are drawn from the stored dimensions."""
    star = read_star(spark, root)
    return synthetic.gen_sales_fact(star.date, star.store, star.product, star.customer, n, seed)


def sample_foreign_keys(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One calendar day key per customer, drawn uniformly."""
    star = read_star(spark, root)
    return synthetic.sample_foreign_keys(star.customer, star.date, seed)


def synthetic_star_generate(spark: SparkSession, root: str, database: str | None = None, seed: int = 42) -> DataFrame:
    """Generate a star sized like the stored one and save it as five managed tables."""
    size = workflow.size_like(read_star(spark, root))
    return workflow.synthetic_star_generate(spark, size, _database(spark, database), seed)


def star_schema_notebook_run(spark: SparkSession, root: str, database: str | None = None, seed: int = 42) -> DataFrame:
    """The whole workflow on a generated star sized like the stored one."""
    size = workflow.size_like(read_star(spark, root))
    return workflow.star_schema_notebook_run(spark, size, _database(spark, database), seed)


# Streaming jobs: each runs over everything available now, then returns its sink.


def _stream_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sales_stream_ingest(spark: SparkSession, root: str, database: str | None = None, run_id: str | None = None) -> DataFrame:
    """Stream the sales fact into a managed table holding each sale's latest delivery."""
    db = _database(spark, database)
    checkpoint = stream_checkpoint(spark, "sales_stream_ingest", run_id)
    path = table_path(root, "sales_fact")
    _stream_to_end(streams.start_sales_ingest(spark, path, db, "sales_fact_current", checkpoint))
    return streams.current_sales(spark, db, "sales_fact_current")


def streaming_category_totals(spark: SparkSession, root: str, database: str | None = None, run_id: str | None = None) -> DataFrame:
    """Running sales totals per category from the streamed fact."""
    db = _database(spark, database)
    checkpoint = stream_checkpoint(spark, "streaming_category_totals", run_id)
    product = read_table(spark, root, "product_dim")
    _stream_to_end(
        streams.start_category_totals(spark, table_path(root, "sales_fact"), product, db, "category_totals", checkpoint)
    )
    return streams.category_totals(spark, db, "category_totals")


def streaming_hourly_store_sales(
    spark: SparkSession, root: str, database: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Hourly arrival totals per store from the streamed fact."""
    db = _database(spark, database)
    checkpoint = stream_checkpoint(spark, "streaming_hourly_store_sales", run_id)
    _stream_to_end(streams.start_hourly_store_sales(spark, table_path(root, "sales_fact"), db, "hourly_store_sales", checkpoint))
    return streams.hourly_store_sales(spark, db, "hourly_store_sales")


def streaming_orphan_alerts(spark: SparkSession, root: str, database: str | None = None, run_id: str | None = None) -> DataFrame:
    """Alerts for streamed sales with a missing or unknown product or store."""
    db = _database(spark, database)
    checkpoint = stream_checkpoint(spark, "streaming_orphan_alerts", run_id)
    product = read_table(spark, root, "product_dim")
    store = read_table(spark, root, "store_dim")
    _stream_to_end(
        streams.start_orphan_alerts(spark, table_path(root, "sales_fact"), product, store, db, "orphan_alerts", checkpoint)
    )
    return streams.orphan_alerts(spark, db, "orphan_alerts")


# Models.


def customer_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Customers grouped into segments by recency, frequency and spend."""
    return models.customer_segments(read_star(spark, root), k, seed)


def category_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next quarter's sales forecast per category."""
    return models.category_sales_forecast(read_star(spark, root))


# Further reports of the warehouse's domain.


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Product versions with validity intervals."""
    return quality.product_price_history(read_table(spark, root, "product_dim"))


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Net effect of restated sales per sale month."""
    return quality.restatement_impact(read_table(spark, root, "sales_fact"))


def customer_segment_profile(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Size and mean recency, frequency and spend of each customer segment."""
    return models.customer_segment_profile(models.customer_segments(read_star(spark, root), k, seed))
