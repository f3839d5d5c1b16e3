"""Exact values at edges: tied ranks, zoneless times, rounding once, and feeds that are folders."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.operators.profile import _text
from shoplens.operators.sketches import approx_top_items
from shoplens.plans import jobs


def test_tied_items_are_ranked_by_value(spark):
    rows = spark.range(36).select((F.col("id") % 12 * 7 % 12).alias("product"))
    assert [r["item"] for r in approx_top_items(rows, "product", k=12).collect()] == list(range(12))


def test_zoneless_time_keeps_its_text_in_every_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [(dt.datetime(2025, 3, 9, 2, 30),), (dt.datetime(2025, 3, 9, 2, 30, 0, 500000),)]
        df = spark.createDataFrame(times, "t timestamp_ntz")
        got = [r[0] for r in df.select(_text(F.col("t"), df.schema["t"].dataType)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-03-09 02:30:00", "2025-03-09 02:30:00.500000"]


def test_feed_may_be_a_folder(spark, sf0001, tmp_path):
    source = spark.read.parquet(os.path.join(sf0001, "order_headers.parquet"))
    source.repartition(3).write.parquet(str(tmp_path / "order_headers.parquet"))
    assert jobs.stream_ingest_orders_job(spark, str(tmp_path)).count() == source.count()
