"""Streaming jobs over the order feed.

* :func:`ingest_orders` appends arriving feed files to a Parquet table; the
  file sink and the checkpoint together give exactly-once output across stops
  and restarts.
* :func:`stream_current_orders` adds each micro-batch to a log of order versions
  (:class:`~shoplens.sources.order_log.OrderLog`), which writes its own rows only.
* :func:`stream_monthly_revenue` keeps the monthly customer revenue rollup
  current: each batch turns into exact changes per customer and month (new
  versions added, superseded ones subtracted), and only the months that it
  touches are written anew.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import month_first_day, ts_lit
from shoplens.model import schema_of
from shoplens.operators.versions import current_orders
from shoplens.sources.folders import complete_folder, subfolders
from shoplens.sources.order_log import OrderLog

ROLLUP_SCHEMA = "customer_id bigint, month date, monthly_revenue decimal(18,2), order_count bigint"


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The order feed as a stream of arriving Parquet files, under its declared schema."""
    reader = spark.readStream.schema(schema_of("order_headers")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def ingest_orders(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                  file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving feed file to ``target_dir`` once, processing all
    available input and stopping (``availableNow``). Rerun to pick up new files."""
    stream = feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target_dir)
    )


def _each_batch(stream: DataFrame, checkpoint_dir: str, apply: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Call ``apply(batch, name)`` for all available input. A repeated batch has the same name, and no other has it."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        # The id of the query lives as long as its checkpoint, which numbers the batches.
        query = json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        apply(batch, f"{batch_id:012d}-{query}")

    return (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_current_orders(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                          file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the log of current orders in the folder ``root`` up to date from the feed."""
    log = OrderLog(spark, root)
    return _each_batch(feed_stream(spark, source_dir, file_glob, max_files_per_trigger), checkpoint_dir, log.append)


def _contributions(orders: DataFrame, since: str, sign: int) -> DataFrame:
    return orders.filter(F.col("order_date") >= ts_lit(since)).select(
        "customer_id",
        month_first_day(F.col("order_date")).alias("month"),
        (F.col("total_amount") * F.lit(sign)).alias("monthly_revenue"),
        F.lit(sign).cast("bigint").alias("order_count"),
    )


def _newest_months(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each month's newest complete version (as many as there are months)."""
    batches = [complete_folder(spark, f"{root}/months/{name}") for name in subfolders(spark, f"{root}/months")]
    newest = {}
    # Their own names begin with the time of writing.
    for found in sorted(filter(None, batches), key=lambda path: path.rsplit("/", 1)[1]):
        newest |= {month: f"{found}/{month}" for month in subfolders(spark, found)}
    return newest


def _read_months(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return spark.read.schema(ROLLUP_SCHEMA.replace("month date", "order_month date")).parquet(*paths).select(
        "customer_id", F.col("order_month").alias("month"), "monthly_revenue", "order_count"
    )


def update_monthly_rollup(batch: DataFrame, name: str, root: str, since: str = "2023-01-01") -> None:
    """Apply one feed batch to the rollup and the order log in the folder ``root``.

    The months that the batch touches are written as a new version beside the old
    one, before the batch joins the log. A repeated batch finds its months written
    and only joins the log, if it hasn't yet.
    """
    spark = batch.sparkSession
    log = OrderLog(spark, f"{root}/orders")
    if not complete_folder(spark, f"{root}/months/{name}"):
        before = log.versions_of(batch)
        after = current_orders(before.unionByName(batch.select(*before.columns)))
        change = _contributions(after, since, 1).unionByName(_contributions(before, since, -1))
        newest = _newest_months(spark, root)
        touched = {f"month={r.month}" for r in change.select("month").distinct().collect()}
        old = _read_months(spark, [newest[m] for m in sorted(touched & set(newest))])
        rollup = old.unionByName(change).groupBy("customer_id", "month").agg(
            F.sum("monthly_revenue").cast("decimal(18,2)").alias("monthly_revenue"), F.sum("order_count").alias("order_count")
        )
        # Customers who left a month stay with no orders, so that an emptied month is known as such.
        rollup.withColumn("order_month", F.col("month")).repartition("month").write.partitionBy("month").parquet(
            f"{root}/months/{name}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
    log.append(batch, name)


def stream_monthly_revenue(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                           since: str = "2023-01-01", file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the monthly customer revenue rollup in the folder ``root`` current as the feed streams in."""
    def apply(batch: DataFrame, name: str) -> None:
        batch.persist()
        try:
            update_monthly_rollup(batch, name, root, since)
        finally:
            batch.unpersist()

    return _each_batch(feed_stream(spark, source_dir, file_glob, max_files_per_trigger), checkpoint_dir, apply)


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The rollup in the folder ``root``: the newest version of every month."""
    return _read_months(spark, sorted(_newest_months(spark, root).values())).filter("order_count > 0")
