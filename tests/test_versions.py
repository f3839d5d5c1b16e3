"""Order versions: the current table keeps each order's latest version, and
merging batches gives the same table in any order and under replays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.context import scratch_path
from shoplens.operators.versions import current_orders, lines_of_orders, merge_latest
from shoplens.sources.order_log import OrderLog

SCHEMA = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(12,2), "
    "shipping_cost decimal(8,2), tax_amount decimal(10,2), order_status string, payment_method string, "
    "shipping_country string, loaded_at timestamp_ntz"
)


def _row(order_id, status, loaded_day):
    return (order_id, 1, dt.datetime(2025, 1, 1), Decimal("10.00"), None, None, status, None, None,
            dt.datetime(2025, 1, loaded_day))


def _feed(spark):
    rows = [_row(1, "Pending", 1), _row(1, "Shipped", 3), _row(1, "Processing", 2), _row(2, "Pending", 1),
            _row(2, "Pending", 1), _row(3, None, 5)]
    return spark.createDataFrame(rows, SCHEMA)


def test_current_orders_keeps_latest_version(spark):
    got = {r["order_id"]: r["order_status"] for r in current_orders(_feed(spark)).collect()}
    assert got == {1: "Shipped", 2: "Pending", 3: None}


def test_merge_any_order_and_replay(spark):
    feed = _feed(spark)
    a = feed.filter("loaded_at >= timestamp_ntz'2025-01-03 00:00:00'")
    b = feed.filter("loaded_at < timestamp_ntz'2025-01-03 00:00:00'")
    one = merge_latest(merge_latest(current_orders(a), b), a)
    two = merge_latest(current_orders(b), a)
    assert sorted(one.collect()) == sorted(two.collect()) == sorted(current_orders(feed).collect())


def test_persistent_merge_is_idempotent(spark):
    feed = _feed(spark)
    late = feed.filter("loaded_at < timestamp_ntz'2025-01-03 00:00:00'")
    early = feed.filter("loaded_at >= timestamp_ntz'2025-01-03 00:00:00'")
    log = OrderLog(spark, scratch_path(spark, "test-merge"))
    for batch, name in ((early, "early"), (late, "late"), (late, "late again")):
        log.append(batch, name)
    got = log.current()
    assert got.count() == 3
    assert sorted(got.collect()) == sorted(current_orders(feed).collect())


def test_lines_lose_exact_repeats_in_the_order_of_the_join(spark):
    items = spark.createDataFrame(
        [(1, 10, 5), (1, 10, 5), (1, 11, 5), (1, None, 6), (1, None, 6), (2, 10, 7), (3, 12, 8), (None, 13, 9)],
        "order_id bigint, order_item_id bigint, product_id bigint",
    )
    orders = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "order_id bigint, customer string")
    lines = lines_of_orders(items.repartition(3), orders, ["product_id"])
    assert sorted(map(str, (tuple(r) for r in lines.collect()))) == sorted(map(str, [
        (1, 10, 5, "a"), (1, 11, 5, "a"), (1, None, 6, "a"), (2, 10, 7, "b"),
    ]))
    # A hash table would hold every line of a task.
    assert "HashAggregate" not in lines._jdf.queryExecution().executedPlan().toString()
