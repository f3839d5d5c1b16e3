"""Order-feed versions and exact duplicates.

``order_headers`` is a change feed: each row is a version of an order stamped
with ``loaded_at``; the current order is its latest version, and rows equal in
``(order_id, loaded_at)`` are replays. ``order_items`` may repeat a line
exactly (same ``order_item_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_orders(order_headers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``order_id``: its version with the greatest ``loaded_at``.

    Planned as a per-order top-1 window; Spark limits each order's versions
    before and after the shuffle on ``order_id`` (``WindowGroupLimit``).
    Replays tie on ``loaded_at`` but are identical, so any one of them is the
    answer.
    """
    cols = list(columns) if columns else list(order_headers.columns)
    for needed in ("order_id", "loaded_at"):
        if needed not in cols:
            cols.append(needed)
    latest = Window.partitionBy("order_id").orderBy(F.col("loaded_at").desc())
    return (
        order_headers.select(*cols)
        .withColumn("_version", F.row_number().over(latest))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with exact repeats collapsed (repeats share ``order_item_id``).

    The key includes ``order_id`` so that, after a join on ``order_id``, the
    deduplication needs no shuffle of its own.
    """
    return order_items.dropDuplicates(["order_id", "order_item_id"])


def lines_of_orders(order_items: DataFrame, orders: DataFrame, item_columns: Sequence[str]) -> DataFrame:
    """Distinct lines of the given orders, with the orders' columns attached.

    Exact repeats lie next to each other once the lines are sorted for the join on
    ``order_id``, so one shuffle and one sort serve both steps, and no task holds a
    table of the lines that it has seen.
    """
    items = order_items.select(*dict.fromkeys(["order_id", "order_item_id", *item_columns])).filter("order_id IS NOT NULL")
    in_order = Window.partitionBy("order_id").orderBy("order_item_id")
    repeated = (F.row_number().over(in_order) > 1) & F.lag("order_item_id").over(in_order).eqNullSafe(F.col("order_item_id"))
    return items.withColumn("_repeated", repeated).filter(~F.col("_repeated")).drop("_repeated").join(orders, "order_id")


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch of order versions into a current-orders table.

    Later ``loaded_at`` wins; a late or replayed version never replaces a newer
    one, so applying batches in any order or more than once gives the same table.
    """
    return current_orders(current.unionByName(updates))
