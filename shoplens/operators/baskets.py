"""Co-purchase pairs.

A basket is the set of distinct items of one order. Two equivalent ways to
count the baskets holding each unordered pair are offered:

* ``pairs_by_self_join`` joins the distinct (basket, item) rows with
  themselves on the basket, keeping ``a < b``;
* ``pairs_from_arrays`` groups each basket once into a sorted array and
  expands its pairs inside the task, so the only shuffles are the grouping by
  basket and the counting by pair (which Spark pre-aggregates per task, so a
  hot pair such as a best-seller with its companions is combined map-side).

Work grows with the square of basket size in both cases; baskets are bounded
by an order's line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) rows, NULLs removed."""
    return (
        df.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .filter(F.col("basket").isNotNull() & F.col("item").isNotNull())
        .distinct()
    )


def pairs_by_self_join(items: DataFrame, min_count: int) -> DataFrame:
    """Baskets per pair ``item_a < item_b`` from distinct (basket, item) rows."""
    left = items.select("basket", F.col("item").alias("item_a"))
    right = items.select("basket", F.col("item").alias("item_b"))
    pairs = left.join(right, "basket").filter(F.col("item_a") < F.col("item_b"))
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .filter(F.col("pair_count") >= min_count)
    )


def pair_array(items_col: str = "items"):
    """All pairs ``(a, b)`` with ``a`` before ``b`` of a sorted, distinct array."""
    items = F.col(items_col)
    return F.when(
        F.size(items) >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.size(items) - 1),
                lambda i: F.transform(
                    F.slice(items, i + 1, F.size(items)),
                    lambda b: F.struct(F.element_at(items, i).alias("item_a"), b.alias("item_b")),
                ),
            )
        ),
    )


def pairs_from_arrays(items: DataFrame, min_count: int) -> DataFrame:
    """Baskets per pair from one sorted item array per basket (no self-join)."""
    baskets = items.groupBy("basket").agg(F.array_sort(F.collect_set("item")).alias("items"))
    pairs = baskets.select(F.inline(pair_array("items")))
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .filter(F.col("pair_count") >= min_count)
    )
