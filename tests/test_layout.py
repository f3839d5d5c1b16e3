"""Layouts: round trips keep every row, partitions hold only their range,
bounded reads refuse open ranges and compose, and retention drops only
expired partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.sources import layout
from shoplens.sources.tables import load_tables


def test_orders_by_day_round_trip_and_ranges(spark, sf0001):
    t = load_tables(spark, sf0001)
    orders = t["order_headers"]
    stored = layout.write_orders_by_day(orders, "test_orders_by_day")
    assert stored.drop("order_day").exceptAll(orders).count() == 0
    assert orders.exceptAll(stored.drop("order_day")).count() == 0
    assert stored.filter(F.to_date("order_date") != F.col("order_day")).count() == 0
    with pytest.raises(ValueError):
        layout.read_orders_date_range(spark, None, "2025-01-01", "test_orders_by_day")
    a = layout.read_orders_date_range(spark, "2024-01-01", "2024-07-01 12:00:00", "test_orders_by_day")
    b = layout.read_orders_date_range(spark, "2024-07-01 12:00:00", "2025-01-01", "test_orders_by_day")
    span = layout.read_orders_date_range(spark, "2024-01-01", "2025-01-01", "test_orders_by_day")
    assert a.unionByName(b).exceptAll(span).count() == 0 and span.count() == a.count() + b.count()
    plan = span._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_expire_drops_only_old_partitions_and_is_idempotent(spark, sf0001):
    orders = load_tables(spark, sf0001)["order_headers"]
    layout.write_orders_by_day(orders, "test_orders_retention")
    kept = layout.expire_old_orders(spark, "2026-02-17 00:00:00", 730, "test_orders_retention")
    want = orders.filter(F.to_date("order_date") >= F.lit("2024-02-18").cast("date"))
    assert kept.exceptAll(want).count() == 0 and want.exceptAll(kept).count() == 0
    again = layout.expire_old_orders(spark, "2026-02-17 00:00:00", 730, "test_orders_retention")
    assert again.count() == kept.count()


def test_id_range_buckets(spark):
    df = spark.createDataFrame([(i,) for i in (-5, 0, 9999, 10000, 999999, 1000000, 5)], "product_id bigint")
    got = {r[0]: r[1] for r in df.select("product_id", layout.id_bucket("product_id", 0, 1000000, 10000)).collect()}
    assert got == {-5: None, 0: 0, 9999: 0, 10000: 1, 999999: 99, 1000000: None, 5: 0}


def test_clustered_files_have_disjoint_order_ranges(spark, sf0001):
    items = load_tables(spark, sf0001)["order_items"]
    stored = layout.write_order_items_clustered(items, "test_items_clustered")
    assert stored.exceptAll(items).count() == 0 and items.exceptAll(stored).count() == 0
    files = spark.read.parquet(*stored.inputFiles())
    ranges = (
        files.groupBy(F.col("_metadata.file_path").alias("f"))
        .agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"))
        .orderBy("lo").collect()
    )
    for left, right in zip(ranges, ranges[1:]):
        assert left["hi"] < right["lo"]
