"""Approximate shop metrics: distinct buyers, order-value percentiles and the
most frequently ordered products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sketches import approx_distinct, approx_percentiles, approx_top_items
from shoplens.operators.versions import current_orders
from shoplens.sources.tables import Tables


def approx_distinct_customers(t: Tables) -> DataFrame:
    """Estimated number of distinct customers over all order rows (within 2%)."""
    return approx_distinct(t["order_headers"], "customer_id").select(
        F.col("approx_unique").alias("approx_unique_customers")
    )


def approx_order_value_quantiles(t: Tables) -> DataFrame:
    """Percentiles 0..100 of current order totals, each an actual order total
    with rank error far below 1% of the order count."""
    current = current_orders(t["order_headers"], ("order_id", "total_amount", "loaded_at"))
    return approx_percentiles(current, "total_amount").select(
        F.col("percentile").cast("int"), F.col("value").cast("decimal(12,2)").alias("order_value")
    )


def approx_top_products(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` products on the most order lines, with estimated line counts."""
    top = approx_top_items(t["order_items"], "product_id", k)
    return top.select("rank", F.col("item").cast("bigint").alias("product_id"), "approx_count")
