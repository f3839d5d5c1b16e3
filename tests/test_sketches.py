"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

from shoplens.operators.versions import current_orders
from shoplens.plans import estimates
from shoplens.sources.tables import load_tables


def test_approx_distinct_within_two_percent(spark, sf001):
    t = load_tables(spark, sf001)
    exact = t["order_headers"].select("customer_id").distinct().count()
    approx = estimates.approx_distinct_customers(t).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_quantiles_have_small_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    values = sorted(r[0] for r in current_orders(t["order_headers"]).select("total_amount").collect())
    n = len(values)
    got = {r["percentile"]: r["order_value"] for r in estimates.approx_order_value_quantiles(t).collect()}
    assert sorted(got) == list(range(101))
    for p, v in got.items():
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        target = p / 100 * n
        assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_top_products_bounds(spark, sf001):
    t = load_tables(spark, sf001)
    items = t["order_items"]
    n = items.count()
    counts = {r[0]: r[1] for r in items.groupBy("product_id").count().collect()}
    tenth = sorted(counts.values(), reverse=True)[9]
    got = estimates.approx_top_products(t).collect()
    assert len(got) == 10 and [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["approx_count"] - counts[r["product_id"]]) <= 0.001 * n
    must = {p for p, c in counts.items() if c > tenth + 0.002 * n}
    assert must <= {r["product_id"] for r in got}
