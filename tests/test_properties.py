"""Laws: results do not depend on how the input is partitioned or on the
shuffle partition count, and flattening the nested orders gives back their
distinct lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shoplens.operators.versions import current_orders
from shoplens.plans import affinity, catalogue, customers, pricing
from shoplens.sources.tables import load_tables


def _rows(df):
    return Counter(df.collect())


def test_reports_ignore_input_partitioning(spark, sf0001):
    t = load_tables(spark, sf0001)
    shuffled = t.with_frames(
        order_headers=t["order_headers"].repartition(7, "customer_id"),
        order_items=t["order_items"].repartition(5).sortWithinPartitions(F.rand(3)),
    )
    for report in (customers.customer_lifetime_value, affinity.product_affinity, pricing.before_after_sales):
        assert _rows(report(shuffled)) == _rows(report(t)), report.__name__
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(customers.rfm_segmentation(t))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(customers.rfm_segmentation(t))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_unnest_inverts_nest(spark, sf0001):
    t = load_tables(spark, sf0001)
    nested = catalogue.nest_order_items(t)
    flat = nested.select("order_id", F.inline("items")).select("order_id", "product_id", "quantity", "unit_price")
    known = current_orders(t["order_headers"], ("order_id",))
    want = (
        t["order_items"].dropDuplicates(["order_item_id"]).join(known, "order_id")
        .select("order_id", "product_id", "quantity", "unit_price")
    )
    assert _rows(flat) == _rows(want)


def test_nesting_reads_the_orders_once(spark, sf0001):
    plan = catalogue.nest_order_items(load_tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("order_headers.parquet") == 1
