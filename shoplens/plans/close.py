"""Reconciling a month's close with what later versions of its orders say."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_first_day, ts_lit
from shoplens.sources.store import write_version
from shoplens.sources.tables import Tables

DEFAULT_CLOSE = "2026-02-01 00:00:00"


def revenue_then_and_now(t: Tables, close=DEFAULT_CLOSE, since: str = "2023-01-01") -> DataFrame:
    """Monthly revenue and orders of each customer, as booked when only rows loaded
    before ``close`` were there, and as they are now. Orders dated from ``since`` to ``close``.

    Both versions come from one grouping by order and one by customer and month.
    """
    version = F.struct("loaded_at", "customer_id", "order_date", "total_amount")
    latest = t["order_headers"].groupBy("order_id").agg(
        F.max(F.when(F.col("loaded_at") < ts_lit(close), version)).alias("booked"), F.max(version).alias("current")
    )
    sides = F.array(
        F.struct(F.lit(True).alias("was_booked"), F.col("booked").alias("v")),
        F.struct(F.lit(False).alias("was_booked"), F.col("current").alias("v")),
    )
    rows = latest.select(F.inline(sides)).select("was_booked", "v.*").filter(
        (F.col("order_date") >= ts_lit(since)) & (F.col("order_date") < ts_lit(close))
    )
    booked = F.col("was_booked")
    return rows.groupBy("customer_id", month_first_day(F.col("order_date")).alias("month")).agg(
        *[
            column
            for name, of in (("booked", booked), ("current", ~booked))
            for column in (
                F.sum(F.when(of, F.col("total_amount"))).cast("decimal(18,2)").alias(f"{name}_revenue"),
                F.count_if(of).alias(f"{name}_orders"),
            )
        ]
    )


def with_status(rows: DataFrame, tolerance=Decimal("0.01")) -> DataFrame:
    """Add how each customer and month differs between the versions, NULL where it doesn't."""
    off = F.abs(F.col("booked_revenue") - F.col("current_revenue")) > F.lit(tolerance)
    return rows.withColumn(
        "difference",
        F.when(F.col("current_orders") == 0, "only_booked").when(F.col("booked_orders") == 0, "only_current")
        .when(off | (F.col("booked_orders") != F.col("current_orders")), "changed"),
    )


def reconcile_monthly_close(t: Tables, close=DEFAULT_CLOSE, tolerance=Decimal("0.01")) -> DataFrame:
    """Per month: customers, revenue and orders as booked at the close and now, and how
    many customers differ. Every differing customer and month is stored, with both
    versions of each value, as ``monthly_close_differences`` for that close."""
    rows = with_status(revenue_then_and_now(t, close), tolerance)
    write_version(rows.filter("difference IS NOT NULL"), "monthly_close_differences", as_of=close)
    kinds = ("only_booked", "only_current", "changed")
    months = rows.groupBy("month").agg(
        *[F.count_if(F.col(f"{v}_orders") > 0).alias(f"{v}_rows") for v in ("booked", "current")],
        *[F.coalesce(F.sum(f"{v}_revenue"), F.lit(0)).cast("decimal(18,2)").alias(f"{v}_revenue") for v in ("booked", "current")],
        *[F.sum(f"{v}_orders").alias(f"{v}_orders") for v in ("booked", "current")],
        *[F.count_if(F.coalesce(F.col("difference") == kind, F.lit(False))).alias(kind) for kind in kinds],
    )
    return months.withColumn("reconciled", F.col("only_booked") + F.col("only_current") + F.col("changed") == 0)
