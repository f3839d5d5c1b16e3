"""Nested orders: one row per order holding its lines as an array of structs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_lines(lines: DataFrame) -> DataFrame:
    """One row per order with at least one line: ``items`` is the array of
    (product_id, product_name, quantity, unit_price) structs sorted by product,
    quantity and price. ``lines`` carries the order's columns and the struct fields."""
    line = F.struct("product_id", "quantity", "unit_price", "product_name")
    grouped = lines.groupBy("order_id", "customer_id", "order_date").agg(F.array_sort(F.collect_list(line)).alias("_lines"))
    items = F.transform(
        F.col("_lines"),
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["product_name"].alias("product_name"),
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
        ),
    )
    return grouped.select("order_id", "customer_id", "order_date", items.alias("items"))


def unnest_lines(nested: DataFrame, min_quantity: int = 5) -> DataFrame:
    """Flatten nested orders, keeping lines with quantity above ``min_quantity``."""
    flat = nested.select("order_id", F.inline("items"))
    return flat.filter(F.col("quantity") > min_quantity).select("order_id", "product_id", "quantity")
