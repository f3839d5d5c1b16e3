"""Physical layouts: date and range partitioning, clustering, bounded reads,
retention and narrow sorted extracts.

Partition folders let Spark skip whole directories for filters on the
partition column; range partitioning before the write makes each file cover
a narrow, sorted key range, so Parquet min/max statistics skip files and row
groups for lookups on the clustering keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import add_days, parse_ts, ts_lit
from shoplens.functions.numbers import int_div
from shoplens.model import column_names
from shoplens.sources.store import DATABASE, _quote, ensure_database, write_version


def qualified(name: str) -> str:
    return f"{DATABASE}.{_quote(name)}"


TABLE_PROPERTY = "shoplens.table"


def _save_partitioned(df: DataFrame, name: str, partition_col: str, cluster: Sequence[str]) -> str:
    """Save ``df`` as a new managed table partitioned by ``partition_col`` (each
    task holding one contiguous range of partition and cluster keys) and point
    the view ``name`` at it. Nothing that exists is overwritten."""
    import datetime as _dt
    import uuid

    spark = df.sparkSession
    ensure_database(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + uuid.uuid4().hex[:6]
    version = f"{name}__{stamp}"
    laid_out = df.repartitionByRange(partition_col, *cluster).sortWithinPartitions(partition_col, *cluster)
    laid_out.write.mode("errorifexists").format("parquet").partitionBy(partition_col).saveAsTable(qualified(version))
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(name)} TBLPROPERTIES ('{TABLE_PROPERTY}' = '{version}') "
        f"AS SELECT * FROM {qualified(version)}"
    )
    return qualified(name)


def resolve_table(spark: SparkSession, name: str) -> str:
    """The partitioned table behind the view ``name`` (or ``name`` itself)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(name)}").collect()
    props = {r["key"]: r["value"] for r in rows}
    return qualified(props.get(TABLE_PROPERTY, name))


def write_month_partitioned(df: DataFrame, name: str, month_col: str, cluster_col: str) -> DataFrame:
    """Store ``df`` as a new version partitioned by ``month_col`` and clustered
    by ``cluster_col``; returns the stored rows in the input's column order."""
    columns = df.columns
    laid_out = df.repartitionByRange(month_col, cluster_col).sortWithinPartitions(month_col, cluster_col)
    spark = df.sparkSession
    ensure_database(spark)
    from shoplens.sources.store import publish, version_path
    from shoplens.context import store_root

    path = version_path(store_root(spark), name)
    laid_out.write.mode("errorifexists").partitionBy(month_col).parquet(path)
    table = publish(spark, name, path, partitioned=True)
    return spark.table(table).select(*columns)


def write_orders_by_day(orders: DataFrame, name: str = "orders_by_day") -> DataFrame:
    """Store orders with one partition per calendar date of ``order_date``,
    clustered by customer and status inside each date."""
    with_day = orders.withColumn("order_day", F.to_date("order_date"))
    table = _save_partitioned(with_day, name, "order_day", ["customer_id", "order_status"])
    return with_day.sparkSession.table(table).select(*with_day.columns)


def write_current_orders_by_month(orders: DataFrame, name: str = "current_orders_by_month") -> DataFrame:
    """Store each order's latest version once, partitioned by the first day of
    its order month and clustered by order id, as a shared input for reports."""
    from shoplens.operators.versions import current_orders

    current = current_orders(orders).withColumn("order_month", F.trunc(F.to_date("order_date"), "month"))
    columns = current.columns
    laid_out = current.repartitionByRange("order_month", "order_id").sortWithinPartitions("order_month", "order_id")
    spark = orders.sparkSession
    from shoplens.context import store_root
    from shoplens.sources.store import publish, version_path

    path = version_path(store_root(spark), name)
    laid_out.write.mode("errorifexists").partitionBy("order_month").parquet(path)
    return spark.table(publish(spark, name, path, partitioned=True)).select(*columns)


def write_current_lines_by_month(orders: DataFrame, items: DataFrame, name: str = "current_lines_by_month") -> DataFrame:
    """Store the distinct lines of current orders joined to their order's
    columns once, partitioned by order month and clustered by order id: the
    shared fact input of the reports (no per-report join of lines to orders)."""
    from shoplens.operators.versions import current_orders, lines_of_orders

    current = current_orders(orders)
    item_cols = [c for c in items.columns if c not in ("order_id", "order_item_id")]
    joined = lines_of_orders(items, current, item_cols).withColumn(
        "order_month", F.trunc(F.to_date("order_date"), "month")
    )
    columns = joined.columns
    laid_out = joined.repartitionByRange("order_month", "order_id").sortWithinPartitions("order_month", "order_id")
    spark = orders.sparkSession
    from shoplens.context import store_root
    from shoplens.sources.store import publish, version_path

    path = version_path(store_root(spark), name)
    laid_out.write.mode("errorifexists").partitionBy("order_month").parquet(path)
    return spark.table(publish(spark, name, path, partitioned=True)).select(*columns)


def orders_with_lines(orders_by_month: DataFrame, lines_by_month: DataFrame) -> DataFrame:
    """One row for each line of each order, and one without line columns for an order
    that has none. Both tables hold an order in one month, so a filter on
    ``order_month`` reads that month's folders only."""
    keys = ["order_month", "order_id"]
    columns = [*keys, *[c for c in orders_by_month.columns if c not in keys]]
    line_columns = [c for c in column_names("order_items") if c != "order_id"]
    return orders_by_month.select(*columns).join(lines_by_month.select(*keys, *line_columns), keys, "left")


def read_orders_date_range(spark: SparkSession, start, end, name: str = "orders_by_day") -> DataFrame:
    """Orders with ``start <= order_date < end`` from the day-partitioned table.

    Both bounds are required: an unbounded read of a fact table is refused.
    The bounds are applied to the partition column too, so only the folders of
    the dates in range are listed and read.
    """
    if start is None or end is None:
        raise ValueError("read_orders_date_range needs both a start and an end")
    lo, hi = parse_ts(start), parse_ts(end)
    table = spark.table(qualified(name))
    day_filter = (F.col("order_day") >= F.lit(lo.date())) & (F.col("order_day") <= F.lit(hi.date()))
    rows = table.filter(day_filter).filter((F.col("order_date") >= ts_lit(lo)) & (F.col("order_date") < ts_lit(hi)))
    return rows.drop("order_day")


def expire_partitions(spark: SparkSession, name: str, column: str, cutoff: dt.date) -> list[str]:
    """Drop every partition of the table behind ``name`` whose ``column`` date is
    before ``cutoff``. Newer partitions are not touched. Returns the dropped
    partition values. The partition list is bounded by the number of dates."""
    dropped = []
    table = resolve_table(spark, name)
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        value = spec.get(column)
        if value is None or value == "__HIVE_DEFAULT_PARTITION__":
            continue
        if dt.date.fromisoformat(value) < cutoff:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = DATE '{value}')")
            dropped.append(value)
    return dropped


def expire_old_orders(spark: SparkSession, as_of=None, days: int = 730, name: str = "orders_by_day") -> DataFrame:
    """Retention: drop the day partitions older than ``as_of - days`` and return
    what the table holds afterwards."""
    cutoff = add_days(as_of, -days).date()
    expire_partitions(spark, name, "order_day", cutoff)
    return spark.table(qualified(name)).drop("order_day")


def id_bucket(col: str, start: int, end: int, step: int):
    """Fixed-width range bucket ``(id - start) div step``; NULL outside [start, end)."""
    c = F.col(col)
    return F.when((c >= start) & (c < end), int_div(c - F.lit(start), F.lit(step)))


def write_products_by_id_range(products: DataFrame, start: int = 0, end: int = 1_000_000, step: int = 10_000,
                               name: str = "products_by_id_range") -> DataFrame:
    """Store products partitioned by fixed-width product_id ranges, with one
    partition (NULL bucket) for ids outside ``[start, end)``."""
    bucketed = products.withColumn("id_bucket", id_bucket("product_id", start, end, step).cast("bigint"))
    table = _save_partitioned(bucketed, name, "id_bucket", ["product_id"])
    return products.sparkSession.table(table).select(*bucketed.columns)


def write_order_items_clustered(items: DataFrame, name: str = "order_items_clustered") -> DataFrame:
    """Store order lines range-partitioned by order_id and sorted by
    (order_id, product_id) within each file, so files cover disjoint order_id
    ranges. The range split uses order_id alone, so no order straddles files."""
    columns = items.columns
    laid_out = items.repartitionByRange("order_id").sortWithinPartitions("order_id", "product_id")
    table = write_version(laid_out, name)
    return items.sparkSession.table(table).select(*columns)


def low_stock_extract(inventory: DataFrame, name: str = "low_stock") -> DataFrame:
    """Narrow extract of inventory rows at or below their reorder level, stored
    sorted by (product_id, warehouse_location) like a filtered covering index."""
    low = inventory.filter(F.col("quantity_on_hand") <= F.col("reorder_level")).select(
        "inventory_id", "product_id", "warehouse_location", "quantity_on_hand", "reorder_level"
    )
    table = write_version(low.orderBy("product_id", "warehouse_location"), name)
    return inventory.sparkSession.table(table)


def partition_profile(spark: SparkSession, name: str, partition_col: str) -> DataFrame:
    """Rows and data-file bytes per partition of a stored table."""
    files = spark.table(resolve_table(spark, name)).select(
        F.col(partition_col), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    )
    per_file = files.groupBy(partition_col, "_file").agg(F.count(F.lit(1)).alias("_rows"), F.first("_size").alias("_size"))
    return per_file.groupBy(partition_col).agg(
        F.sum("_rows").cast("bigint").alias("row_count"), F.sum("_size").cast("bigint").alias("bytes")
    )
