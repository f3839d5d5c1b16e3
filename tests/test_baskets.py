"""Basket pairs: the self-join and the array expansion agree with a brute-force
count, ignore repeats and NULLs, and are symmetric in the pair."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from shoplens.operators.baskets import basket_items, pairs_by_self_join, pairs_from_arrays


def _lines(spark):
    rng = random.Random(5)
    rows = []
    for order in range(300):
        for _ in range(rng.randint(0, 6)):
            rows.append((order, rng.choice([1, 2, 3, 4, 5, 7, 7, 7, None])))
    rows += rows[:40]  # exact repeats
    rows.append((None, 3))
    return spark.createDataFrame(rows, "order_id bigint, product_id bigint"), rows


def _brute(rows, min_count):
    baskets = {}
    for order, product in rows:
        if order is None or product is None:
            continue
        baskets.setdefault(order, set()).add(product)
    counts = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_both_pair_methods_equal_brute_force(spark):
    df, rows = _lines(spark)
    items = basket_items(df, "order_id", "product_id")
    for min_count in (1, 5, 20):
        want = _brute(rows, min_count)
        for method in (pairs_by_self_join, pairs_from_arrays):
            got = {(r["item_a"], r["item_b"]): r["pair_count"] for r in method(items, min_count).collect()}
            assert got == want


def test_pairs_are_ordered(spark):
    df, _ = _lines(spark)
    got = pairs_from_arrays(basket_items(df, "order_id", "product_id"), 1).collect()
    assert all(r["item_a"] < r["item_b"] for r in got)
