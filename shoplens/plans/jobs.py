"""Runnable jobs: one function of ``(spark, data_dir)`` per query.

Each job reads the tables it needs from ``data_dir`` (one Parquet folder per
table), runs the query with its default parameters, stores it where the query
is a stored report, and returns the result as a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.context import store_root, tune
from shoplens.model import DEFAULT_AS_OF, schema_of
from shoplens.plans import (
    affinity, catalogue, checks, close, customers, estimates, followup, fulfillment, orders, pricing, recommendations, reviews,
    sales, supply, usage,
)
from shoplens.sources import layout
from shoplens.sources.folders import fingerprint
from shoplens.sources.order_log import OrderLog
from shoplens.sources.store import store_report as _store, write_version
from shoplens.sources.tables import load_tables
from shoplens.streaming import orders as stream

# The files, or folders of files, of the order feed in a data folder.
FEED = "order_headers*.parquet"


def store_report(report: DataFrame, name: str, as_of) -> DataFrame:
    """Store a report in its presentation order under its name for ``as_of``."""
    from shoplens.plans.refresh import ordered

    return _store(ordered(name, report), name, as_of)


def _tables(spark: SparkSession, data_dir: str):
    tune(spark)
    return load_tables(spark, data_dir)


# Customer reports and their stages.

def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = customers.customer_lifetime_value(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "customer_lifetime_value", DEFAULT_AS_OF)


def customer_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_order_summary(_tables(spark, data_dir), DEFAULT_AS_OF)


def favorite_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.favorite_category(_tables(spark, data_dir))


def cohort_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_activity(_tables(spark, data_dir), DEFAULT_AS_OF)


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = customers.cohort_retention(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "cohort_retention", DEFAULT_AS_OF)


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_tables(spark, data_dir), DEFAULT_AS_OF)


def rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segments(_tables(spark, data_dir), DEFAULT_AS_OF)


def rfm_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = customers.rfm_segmentation(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "rfm_segmentation", DEFAULT_AS_OF)


# Sales reports and their stages.

def period_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.period_comparison(_tables(spark, data_dir), DEFAULT_AS_OF)


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(_tables(spark, data_dir), DEFAULT_AS_OF)


def sales_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = sales.sales_dashboard(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "sales_dashboard", DEFAULT_AS_OF)


def monthly_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_category_revenue(_tables(spark, data_dir), DEFAULT_AS_OF)


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = sales.revenue_forecast(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "revenue_forecast", DEFAULT_AS_OF)


def order_sla_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_sla_timeline(_tables(spark, data_dir), DEFAULT_AS_OF)


def fulfillment_sla_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = sales.fulfillment_sla(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "fulfillment_sla", DEFAULT_AS_OF)


# Supply reports and their stages.

def sales_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.sales_velocity(_tables(spark, data_dir), DEFAULT_AS_OF)


def stock_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.stock_position(_tables(spark, data_dir))


def supplier_lead_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.supplier_lead_time(_tables(spark, data_dir))


def reorder_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.reorder_plan(_tables(spark, data_dir), DEFAULT_AS_OF)


def inventory_reorder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = supply.inventory_reorder(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "inventory_reorder", DEFAULT_AS_OF)


def supplier_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.supplier_sales(_tables(spark, data_dir), DEFAULT_AS_OF)


def supplier_stock_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.supplier_stock_health(_tables(spark, data_dir))


def review_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.review_quality(_tables(spark, data_dir), DEFAULT_AS_OF)


def supplier_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = supply.supplier_scorecard(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "supplier_scorecard", DEFAULT_AS_OF)


# Affinity and pricing.

def basket_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.basket_pairs(_tables(spark, data_dir))


def basket_pairs_from_arrays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.basket_pairs_from_arrays(_tables(spark, data_dir))


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = affinity.product_affinity(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "product_affinity", DEFAULT_AS_OF)


def price_change_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_change_intervals(_tables(spark, data_dir), DEFAULT_AS_OF)


def before_after_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.before_after_sales(_tables(spark, data_dir), DEFAULT_AS_OF)


def product_price_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.product_price_context(_tables(spark, data_dir), DEFAULT_AS_OF)


def elasticity_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.elasticity_estimate(_tables(spark, data_dir), DEFAULT_AS_OF)


def price_elasticity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = pricing.price_elasticity(_tables(spark, data_dir), DEFAULT_AS_OF)
    return store_report(report, "price_elasticity", DEFAULT_AS_OF)


def customer_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.customer_recommendations(_tables(spark, data_dir), DEFAULT_AS_OF)


def fulfillment_bottlenecks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.fulfillment_bottlenecks(_tables(spark, data_dir), DEFAULT_AS_OF)


def reconcile_monthly_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close.reconcile_monthly_close(_tables(spark, data_dir))


def load_review_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the folder's review batch into the review table kept for it."""
    t = _tables(spark, data_dir)
    table = reviews.ReviewTable(t, _home(spark, data_dir, "reviews"))
    files = fingerprint(spark, f"{data_dir}/review_imports.parquet")
    table.load(t["review_imports"], hashlib.sha256(repr(files).encode()).hexdigest()[:32])
    return table.rows()


def forecast_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.forecast_accuracy(_tables(spark, data_dir), DEFAULT_AS_OF)


def rfm_segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.rfm_segment_migration(_tables(spark, data_dir))


# Order feed, usage log and estimates.

def _home(spark: SparkSession, data_dir: str, job: str) -> str:
    """The lasting folder of a job over this data folder, the same on every call."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{store_root(spark)}/feeds/{source}/{job}"


def merge_order_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the folder's feed to the log of current orders kept for that folder. A feed
    whose files haven't changed since the last call isn't added again."""
    t = _tables(spark, data_dir)
    log = OrderLog(spark, _home(spark, data_dir, "current-orders"))
    files = fingerprint(spark, f"{data_dir}/{FEED}")
    log.append(t["order_headers"], hashlib.sha256(repr(files).encode()).hexdigest()[:32])
    return log.current()


def order_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_history(_tables(spark, data_dir))


def latest_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.latest_orders(_tables(spark, data_dir))


def customer_total_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_total_thresholds(_tables(spark, data_dir))


def distinct_ordering_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.distinct_ordering_customers(_tables(spark, data_dir))


def running_customer_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.running_customer_revenue(_tables(spark, data_dir))


def monthly_customer_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.sources.layout import write_month_partitioned

    rollup = orders.monthly_customer_revenue(_tables(spark, data_dir))
    return write_month_partitioned(rollup, "monthly_customer_revenue", "month", "customer_id")


def heaviest_jobs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.heaviest_jobs(_tables(spark, data_dir), DEFAULT_AS_OF)


def usage_cost_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_cost_rollup(_tables(spark, data_dir), DEFAULT_AS_OF)


def materialization_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.materialization_candidates(_tables(spark, data_dir), DEFAULT_AS_OF)


def approx_distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers(_tables(spark, data_dir))


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(_tables(spark, data_dir))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_products(_tables(spark, data_dir))


# Layouts and retention.

def write_orders_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.write_orders_by_day(_tables(spark, data_dir)["order_headers"])


def read_orders_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout.write_orders_by_day(_tables(spark, data_dir)["order_headers"], "orders_by_day_for_reads")
    return layout.read_orders_date_range(spark, "2025-01-01 00:00:00", "2025-04-01 00:00:00",
                                         "orders_by_day_for_reads")


def expire_old_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout.write_orders_by_day(_tables(spark, data_dir)["order_headers"], "orders_by_day_retained")
    return layout.expire_old_orders(spark, DEFAULT_AS_OF, 730, "orders_by_day_retained")


def partition_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout.write_orders_by_day(_tables(spark, data_dir)["order_headers"], "orders_by_day_profiled")
    profile = layout.partition_profile(spark, "orders_by_day_profiled", "order_day")
    return profile.select(F.lit("order_headers").alias("table_name"), "order_day", "row_count", "bytes")


def write_products_by_id_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.write_products_by_id_range(_tables(spark, data_dir)["products"])


def write_order_items_clustered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.write_order_items_clustered(_tables(spark, data_dir)["order_items"])


def current_orders_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with their lines, from the two tables that the nightly refresh also builds."""
    t = _tables(spark, data_dir)
    orders_by_month = layout.write_current_orders_by_month(t["order_headers"])
    lines_by_month = layout.write_current_lines_by_month(t["order_headers"], t["order_items"])
    return layout.orders_with_lines(orders_by_month, lines_by_month)


def low_stock_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.low_stock_extract(_tables(spark, data_dir)["inventory"])


# Checks and profiles.

def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.constraint_violations(_tables(spark, data_dir))


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_keys(_tables(spark, data_dir))


def orphan_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_rows(_tables(spark, data_dir))


def derive_line_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.derive_line_totals(_tables(spark, data_dir))


def assign_surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assign_surrogate_keys(_tables(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.operators.profile import column_profile

    return column_profile(_tables(spark, data_dir)["order_headers"])


# Catalogue lookups and nested orders.

def product_keyword_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.product_keyword_search(_tables(spark, data_dir))


def product_inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    index = catalogue.product_inverted_index(_tables(spark, data_dir))
    table = write_version(index.orderBy("term", "product_id"), "product_inverted_index")
    return spark.table(table)


def products_by_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.products_by_tags(_tables(spark, data_dir))


def products_by_json_attribute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.products_by_json_attribute(_tables(spark, data_dir))


def _first_product_name(t) -> str:
    """The name of the product with the smallest id (one row to the driver)."""
    row = t["products"].orderBy("product_id").select("product_name").first()
    return row[0] if row else ""


def product_name_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looks up the first catalogue name in upper case (matching ignores case)."""
    t = _tables(spark, data_dir)
    return catalogue.product_name_lookup(t, _first_product_name(t).upper())


def product_name_prefix_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches by the first four characters of the first catalogue name."""
    t = _tables(spark, data_dir)
    return catalogue.product_name_prefix_search(t, _first_product_name(t)[:4])


def nest_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nested = catalogue.nest_order_items(_tables(spark, data_dir))
    return spark.table(write_version(nested, "nested_orders"))


def unnest_large_quantity_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nested = spark.table(write_version(catalogue.nest_order_items(_tables(spark, data_dir)), "nested_orders"))
    return catalogue.unnest_large_quantity_lines(nested)


# Streaming over the order feed. What a job has read and written stays, so the next call goes on from there.


def stream_ingest_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the feed's new files to the table kept for this folder."""
    tune(spark)
    home = _home(spark, data_dir, "ingested")
    stream.ingest_orders(spark, f"{data_dir}/{FEED}", f"{home}/target", f"{home}/checkpoint").awaitTermination()
    return spark.read.schema(schema_of("order_headers")).parquet(f"{home}/target")


def stream_current_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the feed's new files to the current orders kept for this folder."""
    tune(spark)
    home = _home(spark, data_dir, "streamed-orders")
    stream.stream_current_orders(spark, f"{data_dir}/{FEED}", f"{home}/log", f"{home}/checkpoint").awaitTermination()
    return OrderLog(spark, f"{home}/log").current()


def stream_monthly_customer_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the monthly revenue kept for this folder up to date with the feed's new files."""
    tune(spark)
    home = _home(spark, data_dir, "monthly-revenue")
    stream.stream_monthly_revenue(spark, f"{data_dir}/{FEED}", f"{home}/rollup", f"{home}/checkpoint").awaitTermination()
    return stream.read_rollup(spark, f"{home}/rollup")


# Loading, declaration and refresh.

def validate_and_load_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans.loading import validate_and_load

    return validate_and_load(_tables(spark, data_dir))


def create_shop_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declares the shop tables and reports, per column, the NULLs of the given data."""
    from shoplens.sources.catalog import create_shop_tables

    return create_shop_tables(spark, source=_tables(spark, data_dir))


def materialize_customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans.refresh import materialize_report

    return materialize_report(_tables(spark, data_dir), "customer_lifetime_value", DEFAULT_AS_OF)


def nightly_report_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans.refresh import nightly_report_refresh

    return nightly_report_refresh(_tables(spark, data_dir), DEFAULT_AS_OF)



# Stages registered as queries of their own.

def customer_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_activity(_tables(spark, data_dir), DEFAULT_AS_OF)


def association_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.pair_association_metrics(_tables(spark, data_dir), DEFAULT_AS_OF)


def cross_sell_opportunity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.pair_cross_sell_opportunity(_tables(spark, data_dir), DEFAULT_AS_OF)


def trend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_trend_forecast(_tables(spark, data_dir), DEFAULT_AS_OF)
