"""Streaming jobs survive stops and restarts: files arrive in several rounds,
late versions arrive after newer ones, and results equal the batch queries."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens.model import schema_of
from shoplens.operators.versions import current_orders
from shoplens.plans import jobs
from shoplens.plans import orders as batch
from shoplens.sources.order_log import OrderLog
from shoplens.sources.tables import load_tables
from shoplens.streaming import orders as streams


def _land_in_rounds(spark, src_dir, work):
    """Split the feed into three files by load time and return them newest first,
    so older versions arrive late."""
    feed = spark.read.schema(schema_of("order_headers")).parquet(f"{src_dir}/order_headers.parquet")
    part = F.when(F.col("loaded_at") < "2024-06-01", 2).when(F.col("loaded_at") < "2025-06-01", 1).otherwise(0)
    files = []
    for i in range(3):
        out = f"{work}/split{i}"
        feed.filter(part == i).coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append(os.path.join(out, name))
    return files


def test_ingest_current_and_rollup_across_restarts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    os.makedirs(landing)
    files = _land_in_rounds(spark, sf0001, work)
    for i, path in enumerate(files):
        shutil.copy(path, f"{landing}/feed-{i}.parquet")
        streams.ingest_orders(spark, landing, f"{work}/ingested", f"{work}/ck-ingest").awaitTermination()
        streams.stream_current_orders(spark, landing, f"{work}/log", f"{work}/ck-current").awaitTermination()
        streams.stream_monthly_revenue(spark, landing, f"{work}/rollup", f"{work}/ck-rollup").awaitTermination()
        if i == 1:
            OrderLog(spark, f"{work}/rollup/orders").compact()
    # A restart with nothing new changes nothing.
    streams.ingest_orders(spark, landing, f"{work}/ingested", f"{work}/ck-ingest").awaitTermination()
    t = load_tables(spark, sf0001)
    source = t["order_headers"]
    ingested = spark.read.schema(schema_of("order_headers")).parquet(f"{work}/ingested")
    assert ingested.exceptAll(source).count() == 0 and source.exceptAll(ingested).count() == 0
    current = OrderLog(spark, f"{work}/log").current()
    want = batch.merge_order_updates(t)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0
    rollup = streams.read_rollup(spark, f"{work}/rollup")
    want = batch.monthly_customer_revenue(t)
    assert rollup.exceptAll(want).count() == 0 and want.exceptAll(rollup).count() == 0


def test_log_keeps_its_rows_through_compaction_and_repeats(spark, sf0001):
    feed = load_tables(spark, sf0001)["order_headers"]
    log = OrderLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert log.current().count() == 0
    early, late = feed.filter("loaded_at < '2025-06-01'"), feed.filter("loaded_at >= '2025-06-01'")
    assert log.append(late, "late") and not log.append(late, "late")
    log.compact()
    assert log.append(early, "early") and log.append(late, "again")
    want = sorted(current_orders(feed).collect())
    assert sorted(log.current().collect()) == want
    log.compact()
    assert sorted(log.current().collect()) == want
    assert len(log.current().inputFiles()) == len(spark.read.parquet(log._base()[0]).inputFiles())
    # A small batch writes its own rows only.
    log.append(feed.limit(5), "small")
    assert spark.read.parquet(f"{log.root}/batches/small/*").count() == 5
    assert sorted(log.current().collect()) == want


def test_batch_that_fails_between_its_writes_is_repeated_after_restart(spark, sf0001, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    os.makedirs(landing)
    files = _land_in_rounds(spark, sf0001, work)

    def run():
        return streams.stream_monthly_revenue(spark, landing, f"{work}/rollup", f"{work}/ck")

    shutil.copy(files[0], f"{landing}/feed-0.parquet")
    run().awaitTermination()
    shutil.copy(files[1], f"{landing}/feed-1.parquet")

    def crash(*_):
        raise RuntimeError("simulated failure after the months were written")

    with monkeypatch.context() as patched:
        patched.setattr(OrderLog, "append", crash)
        with pytest.raises(StreamingQueryException):
            run().awaitTermination()
    shutil.copy(files[2], f"{landing}/feed-2.parquet")
    run().awaitTermination()
    rollup = streams.read_rollup(spark, f"{work}/rollup")
    want = batch.monthly_customer_revenue(load_tables(spark, sf0001))
    assert rollup.exceptAll(want).count() == 0 and want.exceptAll(rollup).count() == 0


def test_jobs_go_on_where_they_stopped(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _land_in_rounds(spark, sf0001, work)
    feed = f"{work}/shop"
    os.makedirs(feed)
    for i, path in enumerate(files):
        shutil.copy(path, f"{feed}/order_headers-{i}.parquet")
        ingested = jobs.stream_ingest_orders_job(spark, feed)
        landed = spark.read.parquet(feed)
        assert sorted(ingested.collect()) == sorted(landed.collect())
        assert sorted(jobs.stream_current_orders_job(spark, feed).collect()) == sorted(current_orders(landed).collect())
