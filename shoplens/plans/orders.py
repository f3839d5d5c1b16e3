"""Order-feed queries: current orders, recent orders, running and monthly
revenue, spend thresholds and distinct buyers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_first_day, ts_lit
from shoplens.functions.text import folded
from shoplens.model import ORDER_STATUSES
from shoplens.operators.running import running_sum
from shoplens.operators.versions import current_orders
from shoplens.sources.tables import Tables

ORDER_FIELDS = (
    "order_id", "customer_id", "order_date", "total_amount", "shipping_cost", "tax_amount",
    "order_status", "payment_method", "shipping_country", "loaded_at",
)


def merge_order_updates(t: Tables) -> DataFrame:
    """The current-orders table: each order's latest version, unchanged."""
    return current_orders(t["order_headers"]).select(*ORDER_FIELDS)


def order_status_history(t: Tables) -> DataFrame:
    """Every version of every order, with the status it brought and how long that lasted.

    Replayed rows count once. ``valid_to`` is when the next version was loaded, NULL
    for the current one. Statuses are given their usual spelling; unknown ones stay.
    """
    status = F.coalesce(*[F.when(folded(F.col("order_status")) == s.lower(), s) for s in ORDER_STATUSES], "order_status")
    # Partitioned by order first, so that one shuffle serves both the grouping and the window.
    versions = (
        t["order_headers"].select("order_id", "loaded_at", status.alias("order_status")).repartition("order_id")
        .groupBy("order_id", "loaded_at").agg(F.min("order_status").alias("order_status"))
    )
    by_time = Window.partitionBy("order_id").orderBy("loaded_at")
    return versions.select(
        "order_id", F.row_number().over(by_time).alias("version"), "order_status",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"),
    ).withColumn("seconds_in_status", (F.col("valid_to") - F.col("valid_from")).cast("interval second").cast("bigint"))


def latest_orders(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` current orders with the latest order date (ties by order id
    descending), ranked from 1. Planned as a per-task top-k and a final merge."""
    order = [F.col("order_date").desc(), F.col("order_id").desc()]
    top = current_orders(t["order_headers"]).orderBy(*order).limit(k)
    # The window ranks at most k rows that are already on one task.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *ORDER_FIELDS)


def customer_totals(t: Tables, since: str = "2024-01-01") -> DataFrame:
    """Per customer: the sum of current order totals since ``since`` (every status)."""
    recent = current_orders(t["order_headers"], ("order_id", "customer_id", "order_date", "total_amount"))
    return (
        recent.filter(F.col("order_date") >= ts_lit(since))
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast("decimal(18,2)").alias("total"))
    )


def customer_total_thresholds(t: Tables, since: str = "2024-01-01",
                              thresholds: Sequence[int] = (1000, 5000)) -> DataFrame:
    """Customers listed once per spend threshold they pass, all branches read
    from one shared aggregate (Spark reuses its exchange across the union)."""
    totals = customer_totals(t, since)
    branches = [
        totals.filter(F.col("total") > F.lit(level)).withColumn("threshold", F.lit(level).cast("int"))
        for level in thresholds
    ]
    result = branches[0]
    for branch in branches[1:]:
        result = result.unionByName(branch)
    return result


def distinct_ordering_customers(t: Tables) -> DataFrame:
    """Every customer id that appears on any order row."""
    return t["order_headers"].select("customer_id").distinct()


def running_customer_revenue(t: Tables, since: str = "2024-01-01") -> DataFrame:
    """Cumulative order revenue per customer in (order_date, order_id) order."""
    recent = current_orders(
        t["order_headers"], ("order_id", "customer_id", "order_date", "total_amount")
    ).filter(F.col("order_date") >= ts_lit(since))
    with_sum = running_sum(recent, "customer_id", "order_date", ["order_id"], "total_amount", "cumulative_revenue")
    return with_sum.select(
        "order_id", "customer_id", "order_date", "total_amount",
        F.col("cumulative_revenue").cast("decimal(18,2)").alias("cumulative_revenue"),
    )


def monthly_customer_revenue_from(current: DataFrame, since: str = "2023-01-01") -> DataFrame:
    """Revenue and order count per customer and calendar month of a
    current-orders frame."""
    return (
        current.filter(F.col("order_date") >= ts_lit(since))
        .groupBy("customer_id", month_first_day(F.col("order_date")).alias("month"))
        .agg(
            F.sum("total_amount").cast("decimal(18,2)").alias("monthly_revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def monthly_customer_revenue(t: Tables, since: str = "2023-01-01") -> DataFrame:
    """Stored monthly rollup of order revenue and count per customer."""
    current = current_orders(t["order_headers"], ("order_id", "customer_id", "order_date", "total_amount"))
    return monthly_customer_revenue_from(current, since)
