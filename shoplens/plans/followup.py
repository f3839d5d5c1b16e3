"""Looking back at earlier reports: how good forecasts were, and where customers have moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import add_months, month_start, ts_lit
from shoplens.functions.numbers import round_div
from shoplens.model import DEFAULT_AS_OF
from shoplens.operators.versions import current_orders
from shoplens.plans.customers import rfm_segments
from shoplens.plans.sales import revenue_forecast
from shoplens.sources.tables import Tables


def forecast_accuracy(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per category: next-month forecasts against what was sold in that month, if it has
    ended, and the same for a forecast of no change."""
    report = revenue_forecast(t, as_of).withColumn("_month", F.to_date(F.concat("month", F.lit("-01"))))
    following = report.select(
        "category", F.add_months("_month", -1).alias("_month"), F.col("actual_revenue").alias("_sold")
    ).filter(F.col("_month") < F.lit(add_months(month_start(as_of), -1).date()))
    pairs = report.filter(F.col("forecast_next_month").isNotNull()).join(following, ["category", "_month"])
    error, sold = F.col("forecast_next_month") - F.col("_sold"), F.col("_sold").cast("double")

    def share(off):
        return F.avg(F.when(F.col("_sold") > 0, 100 * F.abs(off).cast("double") / sold))

    return pairs.groupBy("category").agg(
        F.count("*").alias("months_compared"),
        round_div(F.sum(error), F.count("*"), 2, "decimal(18,2)").alias("mean_error"),
        share(error).alias("mape_pct"),
        share(F.col("actual_revenue") - F.col("_sold")).alias("naive_mape_pct"),
    )


def rfm_segment_migration(t: Tables, start: str | dt.datetime = "2025-08-17 00:00:00", end=DEFAULT_AS_OF) -> DataFrame:
    """How many customers of each RFM segment at ``start`` (NULL: none yet) are in which segment at ``end``."""
    orders = t["current_orders"] if t.has("current_orders") else current_orders(
        t["order_headers"], ("order_id", "customer_id", "order_date", "total_amount", "order_status")
    )

    def segments(moment, name: str) -> DataFrame:
        known = t.with_frames(current_orders=orders.filter(F.col("order_date") < ts_lit(moment)))
        return rfm_segments(known, moment).select("customer_id", F.col("rfm_segment").alias(name))

    moves = segments(end, "to_segment").join(segments(start, "from_segment"), "customer_id", "left")
    counts = moves.groupBy("from_segment", "to_segment").agg(F.count("*").alias("customers"))
    # As many rows as there are pairs of segments.
    of_all = F.sum("customers").over(Window.partitionBy("from_segment"))
    return counts.withColumn("pct_of_from", round_div(F.col("customers") * 100, of_all, 2, "decimal(5,2)"))
